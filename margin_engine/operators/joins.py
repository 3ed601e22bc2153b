"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_with_default(df: DataFrame, lookup: DataFrame, on: list[str], value: str, default=0) -> DataFrame:
    """Left-join ``lookup`` (one row per key) and fill a missing ``value`` with ``default``.

    NULL keys never match, so they get the default too.
    """
    return df.join(lookup.select(*on, value), on, "left").withColumn(
        value, F.coalesce(F.col(value), F.lit(default))
    )
