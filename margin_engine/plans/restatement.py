"""Inputs that are delivered again: refresh the months that really changed, and say what the correction did.

A fingerprint of each month's inputs is kept beside the stored margin. It adds
up hashes of the rows, so their order does not matter while repeats do, and it is
taken after conforming, so spelling that conforming removes is no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margin_engine.plans.jobs import read_margin_table, replace_periods
from margin_engine.plans.margin import item_margin
from margin_engine.session import path_exists, stored

PRINT_COLUMNS = ["n_rows", "print_one", "print_two"]


def period_prints(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """(period, n_rows, print_one, print_two) of every month in either input."""

    def hashed(rows: DataFrame, kind: str) -> DataFrame:
        # A hash passes over NULLs, so it also takes in which columns have them.
        columns = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
        return rows.select("period", *[F.xxhash64(F.lit(f"{kind} {i}"), *columns).cast("decimal(38,0)").alias(f"h{i}") for i in (1, 2)])

    rows = hashed(activity_conf, "activity").unionByName(hashed(pools, "pools")).filter("period IS NOT NULL")
    return rows.groupBy("period").agg(F.count("*").alias("n_rows"), F.sum("h1").alias("print_one"), F.sum("h2").alias("print_two"))


def _sums(margin: DataFrame, when: str) -> DataFrame:
    return margin.groupBy("period").agg(
        F.count("*").alias(f"n_rows_{when}"), F.sum("ingresos").alias(f"ingresos_{when}"), F.sum("cmg").alias(f"cmg_{when}")
    )


def restate_margin(activity_conf: DataFrame, pools: DataFrame, output_dir: str) -> DataFrame:
    """Brings the margin stored by period under ``output_dir`` up to date with a delivery; returns one row per changed month.

    The first delivery builds the table. The new fingerprints are written last,
    so a run that fails is made good by the next one.
    """
    spark, table, prints_path = activity_conf.sparkSession, f"{output_dir}/margin", f"{output_dir}/prints"
    # Labels and item codes are parsed once, not again for the fingerprints, the totals and the margin.
    activity_conf = stored(activity_conf, "conformed-activity")
    now = stored(period_prints(activity_conf, pools), "period-prints")
    known = spark.read.schema(now.schema).parquet(prints_path) if path_exists(spark, prints_path) else now.limit(0)
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"known.{c}")) for c in PRINT_COLUMNS]
    both = now.alias("now").join(known.alias("known"), F.col("now.period") == F.col("known.period"), "full")
    changed = both.filter(~(same[0] & same[1] & same[2])).select(F.coalesce("now.period", "known.period").alias("period"))
    periods = sorted(row["period"] for row in changed.collect())  # at most one per month

    stored_before = path_exists(spark, table)
    in_changed = F.col("period").isin(periods)
    margin = stored(item_margin(activity_conf.filter(in_changed), pools), "restated-months")
    before = read_margin_table(spark, table).filter(in_changed) if stored_before else margin.limit(0)
    before = stored(_sums(before, "before"), "sums-before")
    replace_periods(margin, table, [p.isoformat() for p in periods])
    now.write.mode("overwrite").parquet(prints_path)

    report = spark.createDataFrame([(p,) for p in periods], "period date")
    report = report.join(before, "period", "left").join(_sums(margin, "after"), "period", "left").na.fill(0, ["n_rows_before", "n_rows_after"])
    return report.select("period", *[f"{c}_{when}" for c in ("n_rows", "ingresos", "cmg") for when in ("before", "after")])
