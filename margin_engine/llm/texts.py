"""Shared pieces of the text operators: words, row keys and bounded labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words are separated by ASCII white space only.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def row_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, so that repeated and missing ids stay apart; missing ids order last."""
    return F.struct(
        F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash")
    )


def first_of_each(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """One row for each value of ``key``: the first in ``order``.

    Spark keeps only the first rows of each map task before the shuffle, so a
    value with very many rows does not gather in one task.
    """
    first = F.row_number().over(Window.partitionBy(key).orderBy(*order or [F.lit(0)]))
    return rows.withColumn("_place", first).filter("_place = 1").drop("_place")


def chosen_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (one whole row of ``docs``) for every ``key`` of ``chosen``, with its other columns.

    Copies of a row go before the join, map-side first. The key takes the type it
    has in ``chosen``, where a stored table made its fields nullable; else the
    join would shuffle the texts a second time.
    """
    key = row_key(id_col, text_col).cast(chosen.schema["key"].dataType)
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return first_of_each(rows, "key").join(chosen, "key")


def labelled_sample(labels: DataFrame, id_col: str, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids as (id, label), the same ones on every run."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    return known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
