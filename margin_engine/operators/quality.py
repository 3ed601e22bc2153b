"""Control totals of the margin table and their reconciliation against targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from margin_engine.functions.checks import deviation_pct, verdict
from margin_engine.functions.months import parse_period
from margin_engine.operators.cleaning import filter_period

METRICS = ["Sigma ingresos", "Sigma m2", "Sigma CV", "Sigma cmg"]

# Fixed control targets of January 2025: metric, expected value, relative tolerance, kind.
JANUARY_TARGETS = [
    ("Sigma ingresos", 18444872.0, 0.05, "DURO"),
    ("Sigma m2", 6618.17, 0.001, "DURO"),
    ("Sigma CV", 6640741.0, None, "INFO"),
    ("Sigma cmg", 11804132.0, None, "INFO"),
]
TARGET_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])


def _zero_sum(c: str):
    return F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0))


def control_totals(margin: DataFrame, by: list[str] | tuple[str, ...] = ("period",)) -> DataFrame:
    """Per group and metric the actual total; each sum skips NULLs on its own.

    Sigma CV adds the three cost sums (not the sum of a row-wise addition),
    so rows with some NULL costs still count their other costs.
    """
    sums = margin.groupBy(*by).agg(
        _zero_sum("ingresos").alias("s_ing"),
        _zero_sum("m2").alias("s_m2"),
        (_zero_sum("cv_pintura") + _zero_sum("cv_quimicos") + _zero_sum("cv_mod")).alias("s_cv"),
        _zero_sum("cmg").alias("s_cmg"),
    )
    return sums.select(
        *by,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(c).alias("actual"))
            for m, c in zip(METRICS, ["s_ing", "s_m2", "s_cv", "s_cmg"])
        ])).alias("x"),
    ).select(*by, "x.metric", "x.actual")


def reconcile(actuals: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per target: its actual (0 when absent), deviation and verdict."""
    return (
        targets.join(actuals, "metric", "left")
        .select("metric", "expected", "tolerance", "kind", F.coalesce(F.col("actual"), F.lit(0.0)).alias("actual"))
        .withColumn("deviation_pct", deviation_pct(F.col("actual"), F.col("expected")))
        .withColumn("verdict", verdict(F.col("deviation_pct"), F.col("tolerance"), F.col("kind")))
    )


def reconcile_period(margin: DataFrame, targets: DataFrame, period: str) -> DataFrame:
    """Checks of one month: totals of its margin rows against fixed targets."""
    month = filter_period(margin, period)
    # A single global aggregate always yields one row, zero totals for an empty month.
    actuals = control_totals(month, by=())
    return reconcile(actuals, targets)


def january_targets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(JANUARY_TARGETS, TARGET_SCHEMA)


def customer_count(margin: DataFrame) -> DataFrame:
    """Distinct non-null customers of the margin table, reported beside the checks."""
    return margin.agg(F.count_distinct("cod_cliente").alias("n_customers"))


def reconcile_summary(margin: DataFrame, targets: DataFrame) -> DataFrame:
    """Every month of the margin against the target table, keeping both sides.

    Target rows without actuals and actuals without targets get NULL
    deviation and the verdict 'SIN DATO'. Both sides hold a few rows per
    month, so the outer join is small.
    """
    actuals = control_totals(margin)
    t = targets.select(parse_period("mes").alias("t_period"), F.col("metric").alias("t_metric"),
                       "expected", "tolerance", "kind")
    j = actuals.join(t, (actuals["period"] == t["t_period"]) & (actuals["metric"] == t["t_metric"]), "full")
    both = F.col("actual").isNotNull() & F.col("expected").isNotNull()
    dev = F.when(both, deviation_pct(F.col("actual"), F.col("expected")))
    return j.select(
        F.coalesce("period", "t_period").alias("period"),
        F.coalesce("metric", "t_metric").alias("metric"),
        "expected", "tolerance", "kind", "actual",
        dev.alias("deviation_pct"),
        F.when(both, verdict(dev, F.col("tolerance"), F.col("kind"))).otherwise(F.lit("SIN DATO")).alias("verdict"),
    )
