"""Running sums over groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from margin_engine.session import stored


def sum_before(rows: DataFrame, group: str, order: list[Column], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over the rows of the same group that come earlier in ``order``.

    Rows are dealt to tasks by ranges of (group, order), so that a large group
    is cut into many ranges. Each range adds up its own rows, and a table with
    one row per range and group says what came before. Rows that are equal in
    ``order`` stay in one range: merge them into one row first.
    """
    dealt = stored(rows.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "in-order")
    earlier = lambda of, window: F.coalesce(F.sum(of).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = dealt.groupBy("_range", group).agg(F.sum(amount).alias("_sum"))
    ranges = ranges.select(
        F.col("_range").alias("_r"), F.col(group).alias("_g"), earlier("_sum", Window.partitionBy(group).orderBy("_range")).alias("_in_earlier_ranges")
    )
    inside = earlier(amount, Window.partitionBy("_range", group).orderBy(*order))
    placed = dealt.withColumn("_inside", inside).join(ranges, (F.col("_range") == F.col("_r")) & F.col(group).eqNullSafe(F.col("_g")))
    return placed.withColumn(name, F.col("_inside") + F.col("_in_earlier_ranges")).drop("_range", "_r", "_g", "_in_earlier_ranges", "_inside")
