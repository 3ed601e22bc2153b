"""Verdicts on page URLs: explicit host and path rules, then trust that spreads over links between hosts.

Where no rule fits, the host decides. Trust starts at the hosts of allowed
pages and follows links (a trusted site links to good sites); distrust starts at
wholly blocked hosts, those known from links alone included, and follows links
backwards (a site that links to spam is suspect). Both are personalised PageRank scores over the host graph. A blocked
host's distrust is divided among all hosts that link to it, so whether a host has
enough of it is also judged by an even share and by the host's own links.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.texts import read_table
from margin_engine.session import stored

DAMPING = 0.85
ITERATIONS = 10
STORE_EVERY = 5
MIN_DISTRUST = 0.02  # a blocked seed has at least 1 - DAMPING
MIN_SHARE = MIN_DISTRUST / (DAMPING * (1 - DAMPING))  # the same limit for the only host that links to a seed
#: Absolute or protocol-relative targets of links in a page.
LINKS = r"""(?i)href\s*=\s*["']?(?:https?:)?(//[^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and a path prefix, as in ``example.net/en/``; it covers all subdomains."""

    site: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.site.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


RULES = (
    UrlRule("net/", False),
    UrlRule("example.net/en/", True),
    UrlRule("example.com/de/", False),
    UrlRule("org/fr/", True),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule's site; NULL when none fits."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.site), rule.site))
    return F.coalesce(*[F.when(rule.fits(host, path), rule.site) for rule in ordered], F.lit(None).cast("string"))


def is_wholly_blocked(host: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Whether the rules block all of a host: its root, and every path that some rule allows elsewhere."""
    paths = {"/"} | {"/" + rule.site.partition("/")[2] for rule in rules if rule.allow}
    blocks = [rule.site for rule in rules if not rule.allow]
    found = [F.coalesce(matching_rule(host, F.lit(path), rules).isin(blocks), F.lit(False)) for path in sorted(paths)]
    return reduce(and_, found)


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(a, b, links): how many links lead from pages of host a to another host b."""
    target = F.explode(F.regexp_extract_all(F.col(html_col).cast("string"), F.lit(LINKS), F.lit(1)))
    found = pages.select(url_host(F.col(url_col)).alias("a"), target.alias("b"))
    found = found.select("a", _lower(F.expr("substring(b, 3)")).alias("b"))
    return found.filter("a != '' and a != b").groupBy("a", "b").agg(F.count("*").alias("links"))


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust, exposure) of hosts reached from ``seeds`` (host, trust, distrust: 1 for a seed, else 0).

    Each seed contributes its own PageRank vector, so scores do not shrink as
    the graph grows. A host passes its trust on to the hosts that it links to
    and its distrust to the hosts that link to it, in proportion to links.
    ``exposure`` is the distrust that a host's own links lead to, each weighted by
    its share of the host's links, however many other hosts link there too.
    """
    given, received = links.groupBy("a").agg(F.sum("links").alias("all")), links.groupBy("b").agg(F.sum("links").alias("all"))
    own = F.col("links") / F.col("given.all")
    both = links.join(given.alias("given"), "a").join(received.alias("received"), "b")
    forward = both.select("a", "b", own.alias("trust_part"), F.lit(0.0).alias("distrust_part"), F.lit(0.0).alias("exposure_part"))
    backward = both.select(F.col("b"), F.col("a"), F.lit(0.0), F.col("links") / F.col("received.all"), own)
    parts = stored(forward.union(backward), "host-links")
    kinds = ("trust", "distrust", "exposure")
    start = seeds.withColumn("exposure", F.col("distrust")).select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in kinds])
    scores = start
    if parts.isEmpty():
        return scores
    for i in range(1, ITERATIONS + 1):
        passed = parts.join(scores, F.col("a") == F.col("host")).select(
            F.col("b").alias("host"), *[(DAMPING * F.col(f"{c}_part") * F.col(c)).alias(c) for c in kinds]
        )
        scores = passed.union(start).groupBy("host").agg(*[F.sum(c).alias(c) for c in kinds])
        if i % STORE_EVERY == 0:
            scores = stored(scores, "host-scores")
    return scores


def even_shares(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(linking, even): the distrust of hosts that link to seeds if each seed's were divided evenly among such hosts."""
    to_seeds = links.join(seeds.filter("distrust > 0").select(F.col("host").alias("b")), "b", "left_semi")
    shares = to_seeds.groupBy("b").agg((DAMPING * (1 - DAMPING) / F.count("*")).alias("share"))
    return to_seeds.join(shares, "b").groupBy(F.col("a").alias("linking")).agg(F.sum("share").alias("even"))


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict, trust, distrust.

    ``verdict`` is ``allow`` or ``block``: the rule's, else ``block`` where the
    host's distrust exceeds its trust and is large enough: distrust or exposure
    reach MIN_DISTRUST, or distrust reaches MIN_SHARE of an even share of the seeds
    that the host links to. Hosts that no seed reaches are allowed, and so are
    pages whose URL is NULL or has no host.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = stored(judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)), "url-rules")
    links = stored(host_links(pages, url_col, html_col), "host-graph")
    # Wholly blocked hosts spread distrust, whether their pages were crawled or are only linked to.
    hosts = judged.select("host").union(links.select("b")).filter("host != ''").distinct()
    distrusted = hosts.filter(is_wholly_blocked(F.col("host"), rules)).select("host", F.lit(0.0).alias("trust"), F.lit(1.0).alias("distrust"))
    allowed = judged.filter(F.col("rule").isin([r.site for r in rules if r.allow])).select("host", F.lit(1.0), F.lit(0.0))
    seeds = distrusted.union(allowed).groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    seeds = stored(seeds, "url-seeds")
    scores = host_scores(links, seeds).join(even_shares(links, seeds), F.col("host") == F.col("linking"), "left")
    by_host = stored(scores.drop("linking"), "url-scores").withColumnRenamed("host", "scored")
    enough = (F.greatest("distrust", "exposure") >= MIN_DISTRUST) | (F.col("distrust") >= MIN_SHARE * F.col("even"))
    blocked = (F.col("distrust") > F.col("trust")) & enough
    rule_blocks = F.col("rule").isin([r.site for r in rules if not r.allow])
    verdict = F.when(F.coalesce(rule_blocks, blocked, F.lit(False)), "block").otherwise("allow")
    return judged.join(by_host, F.col("host") == F.col("scored"), "left").select(
        "id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules and the host graph allow."""
    return judge_urls(read_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")
