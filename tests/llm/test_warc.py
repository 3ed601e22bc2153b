from base64 import b32encode
from collections import defaultdict
from hashlib import sha1

from pyspark.sql import functions as F

from margin_engine.llm.warc import read_records, read_warc, write_warc

ROWS = [
    (1, "http://a/1", "same page"),
    (2, "http://a/2", "same page"),
    (3, "http://a/3\r\nX: y", "ünique\r\n\r\nWARC/1.1\r\n"),
    (4, None, None),
    (5, "http://a/5", ""),
    (6, "http://a/6", "long " * 500_000),
    (7, "http://a/7", "repeated row"),
    (7, "http://a/7", "repeated row"),
    (None, "http://a/n", "no id"),
    (None, "http://a/n", "same page"),
]


def expected(rows, least=0):
    groups = defaultdict(list)
    for page_id, _, html in rows:
        groups[html or ""].append(page_id)
    for page_id, _, html in rows:
        data = (html or "").encode()
        ids = [i for i in groups[html or ""] if i is not None]
        top = max(ids, default=None) if len(groups[html or ""]) > 1 and len(data) >= least else page_id
        same = top is None or page_id == top
        yield page_id, len(data), b32encode(sha1(data).digest()).decode(), "response" if same else "revisit", None if same else top


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    for least in (0, 6):
        index = write_warc(pages.repartition(3), str(tmp_path / f"least{least}"), min_revisit_bytes=least)
        assert index.count() == len(ROWS)
        records = read_warc(index).collect()
        found = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records]
        assert sorted(found, key=str) == sorted(expected(ROWS, least), key=str)
        stored_html = {r.payload_digest: bytes(r.payload).decode() for r in records if r.record_type == "response"}
        assert set(stored_html.values()) == {html or "" for _, _, html in ROWS}
        one = read_records(index.filter("id = 3")).collect()
        assert [bytes(r.payload).decode() for r in one] == [ROWS[2][2]] and one[0].url == "http://a/3%0D%0AX:%20y"


def test_no_pages(spark, tmp_path):
    index = write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_warc(index).count() == 0
