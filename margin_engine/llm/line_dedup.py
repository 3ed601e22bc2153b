"""Boilerplate lines: lines that many different sites share are removed from all documents.

A line is boilerplate when it stands on many distinct sites and in as many
distinct texts; the second condition spares the lines of a mirrored article,
which has many sites but one text. Each line hash gets HyperLogLog sketches of
its sites and of its texts; sketches merge in the shuffle, so a line that occurs
everywhere costs no more than others. Lines with an estimate too close to the
threshold to trust are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.llm.texts import read_table, row_key
from margin_engine.session import stored

MIN_SITES = 10
SKETCH_BITS = 10
MARGIN = 0.15  # over four standard errors of a sketch with 2^10 registers


def trimmed(line: Column) -> Column:
    """A line without white space (ASCII) at its ends."""
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def line_hash(line: Column) -> Column:
    """Lines are compared without white space at their ends."""
    return F.xxhash64(trimmed(line))


def spread_lines(lines: DataFrame, min_spread: int = MIN_SITES) -> DataFrame:
    """``line``: the values of ``line`` that occur with at least ``min_spread`` distinct values of every other column."""
    others = [c for c in lines.columns if c != "line"]
    least = F.array_min(F.array(*others)).alias("least")
    sketches = lines.groupBy("line").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))).alias(c) for c in others]
    )
    likely = stored(sketches.select("line", least).filter(F.col("least") >= min_spread * (1 - MARGIN)), "line-spread")
    sure = F.col("least") > min_spread * (1 + MARGIN)
    near = lines.join(likely.filter(~sure), "line", "left_semi").groupBy("line").agg(*[F.count_distinct(c).alias(c) for c in others])
    return likely.filter(sure).select("line").union(near.filter(least >= min_spread).select("line"))


def drop_boilerplate_lines(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    id_col: str = "doc_id",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """``row`` (the whole input row), ``clean_text``, ``n_lines`` and ``n_removed`` of every document.

    Lines go that stand on ``min_sites`` sites and in ``min_sites`` different texts.
    Lines without text are never boilerplate and stay in place. A NULL site is
    no site. NULL texts stay NULL with no lines. Repeated rows are treated alike.
    """
    key = row_key(id_col, text_col)
    lines = docs.select(
        key.alias("key"), F.col(site_col).cast("string").alias("site"), F.explode(F.split(F.col(text_col), "\n")).alias("line")
    )
    lines = stored(lines.filter(trimmed(F.col("line")) != "").select("key", "site", line_hash(F.col("line")).alias("line")), "lines")
    common = stored(spread_lines(lines.select("line", "site", "key.text_hash"), min_sites), "boilerplate")
    found = lines.join(common, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("common"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    rows = rows.join(found.withColumnRenamed("key", "found"), F.col("key") == F.col("found"), "left")
    # Split only now, so that the join carries each text once.
    rows = rows.withColumn("lines", F.split(F.col("row")[text_col], "\n"))
    stays = lambda line: (trimmed(line) == "") | ~F.array_contains("common", line_hash(line))
    left = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", stays))
    rows = rows.select("row", "lines", left.alias("left"))
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return rows.select(
        "row",
        F.when(F.col("lines").isNotNull(), F.array_join("left", "\n")).alias("clean_text"),
        F.greatest(n_lines, F.lit(0)).alias("n_lines"),
        F.greatest(n_lines - F.size("left"), F.lit(0)).alias("n_removed"),
    )


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources and texts share."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", F.col("clean_text").alias("text"))
