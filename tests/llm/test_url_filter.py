from pyspark.sql import functions as F

from margin_engine.llm.url_filter import host_scores, judge_urls


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("other"))


def test_rules(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://A.Example.NET/de/1?x=/en/": ("a.example.net", "/de/1", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://b.org/fr/x#y": ("b.org", "/fr/x", "org/fr/", "allow"),
        # No rule fits an empty path; these go by their host, all of which is blocked.
        "http://other.net": ("other.net", "", None, "block"),
        "http://other.net?q=/": ("other.net", "", None, "block"),
        "mailto:someone": ("", "", None, "allow"),
        "see http://x.net/a://b": ("x.net", "/a://b", "net/", "block"),
        None: ("", "", None, "allow"),
    }
    table = pages(spark, [(i, url, None) for i, url in enumerate(urls)])
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(table.limit(0)).count() == 0


def test_distrust_spreads_to_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="https://{}/x">'.format
    rows = [
        (1, "http://spam.net/a", ""),
        (2, "http://feeder.com/a", link("SPAM.net") * 3),
        (3, "http://second.com/a", link("feeder.com")),
        (4, "http://good.org/fr/a", link("friend.com") + '<a href="/local">'),
        (5, "http://friend.com/a", link("spam.net")),
        (6, "http://alone.com/a", ""),
        (6, "http://alone.com/a", ""),
    ]
    verdicts = {r.id: r.verdict for r in judge_urls(pages(spark, rows)).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}


def test_distrust_blocks_however_many_hosts_link_to_a_blocked_one(spark):
    spam, other = '<a href="http://spam.net/x">', '<a href="http://shop{}.com/x">'
    rows = [(0, "http://spam.net/a", ""), (1, "http://second.com/a", '<a href="http://linker2.com/">'), (2, "http://alone.com/a", "")]
    rows += [(i, f"http://linker{i}.com/a", spam + "".join(map(other.format, range(i % 2 * 20)))) for i in range(100, 200)]
    rows += [(3, "http://linker2.com/a", spam)]
    verdicts = {r.id: r.verdict for r in judge_urls(pages(spark, rows)).collect()}
    assert {i for i, verdict in verdicts.items() if verdict == "allow"} == {2}


def test_blocked_hosts_without_a_page_spread_distrust(spark):
    link = '<a href="https://{}/en/x">'.format
    rows = [
        (1, "http://feeder.com/a", link("spam.net") + link("more.spam.net")),
        (2, "http://reader.com/a", link("www.example.net")),  # some of that host is allowed
        (3, "http://friend.com/a", link("feeder.org")),
    ]
    verdicts = {r.id: r.verdict for r in judge_urls(pages(spark, rows)).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow"}


def test_a_blocked_host_distrusts_alike_whatever_page_of_it_was_crawled(spark):
    linking = (1, "http://feeder.com/a", '<a href="http://spam.net/x">')
    for crawled in ([], [(2, "http://spam.net", "")], [(2, "http://spam.net/", "")]):
        verdicts = {r.id: r.verdict for r in judge_urls(pages(spark, [linking, *crawled])).collect()}
        assert verdicts[1] == "block"


def test_scores_equal_a_plain_power_iteration(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 4, ("c", "a"): 1, ("d", "c"): 1}
    links = spark.createDataFrame([(*e, n) for e, n in edges.items()], "a string, b string, links long")
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double")
    expected = {h: [0.15 * (h == "a"), 0.15 * (h == "c")] for h in "abcd"}
    for _ in range(10):
        new = {h: [0.15 * (h == "a"), 0.15 * (h == "c")] for h in "abcd"}
        for (x, y), n in edges.items():
            new[y][0] += 0.85 * expected[x][0] * n / sum(m for (s, _), m in edges.items() if s == x)
            new[x][1] += 0.85 * expected[y][1] * n / sum(m for (_, t), m in edges.items() if t == y)
        expected = new
    for r in host_scores(links, seeds).collect():
        assert abs(r.trust - expected[r.host][0]) < 1e-9 and abs(r.distrust - expected[r.host][1]) < 1e-9
