"""Exact duplicate documents, with frequent texts taken out before the shuffle.

A Misra-Gries sketch (Spark's frequent-items sketch) over text digests names
the digests that may be frequent. Their groups are counted exactly and, being
at most ``heavy_digests`` rows, broadcast, so that copies of frequent texts are
settled where they are read. All other digests are shuffled as usual: none of
their groups can hold more than about one in ``heavy_digests`` of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margin_engine.llm.texts import first_of_each, read_table
from margin_engine.session import stored

HEAVY_DIGESTS = 500
SKETCH_ITEMS = 2048
SKETCH_GROUPS = 64  # first merges of the map tasks' sketches, so that no task merges them all


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text in UTF-8; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def heavy_digests(digests: DataFrame, heavy: int = HEAVY_DIGESTS) -> DataFrame:
    """At most ``heavy`` values of ``digest``, among them all that hold a large share of the rows."""
    sketches = digests.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {SKETCH_ITEMS})").alias("sketch")
    )
    # Grouped by a constant, an empty table gives no sketch instead of an error.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS})").alias("sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {heavy})")).alias("top"))
    return top.filter("top.count > 1").select("top.item")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, digest, keep_id (the largest id of its group) and group_size.

    NULL texts equal empty ones. A group whose ids are all NULL has a NULL
    keep_id. Repeated rows count each time; other columns are ignored.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    heavy = stored(heavy_digests(digests), "heavy-digests").withColumnRenamed("item", "digest")
    winners = digests.join(F.broadcast(heavy), "digest", "left_semi").groupBy("digest").agg(*group)
    winners = stored(winners, "heavy-winners")
    settled = digests.join(F.broadcast(winners), "digest").select("id", "digest", "keep_id", "group_size")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti")
    same = Window.partitionBy("digest")
    return settled.union(
        rest.select(
            "id", "digest", F.max("id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size")
        )
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each text: that with the largest id.

    All columns stay as they are. Rows without an id go before rows with one;
    of rows that tie in id, any one is left.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")
    )
    digests = rows.select("id", "digest")
    heavy = stored(heavy_digests(digests), "heavy-digests").withColumnRenamed("item", "digest")
    winners = digests.join(F.broadcast(heavy), "digest", "left_semi").groupBy("digest").agg(F.max("id").alias("keep_id"))
    winners = stored(winners, "heavy-winners")
    left = rows.join(F.broadcast(winners), "digest", "left").filter(
        F.col("keep_id").isNull() | (F.col("id") == F.col("keep_id"))
    )
    return first_of_each(left, "digest", F.col("id").desc_nulls_last()).select("row.*")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-copy groups of all documents and which row of each stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
