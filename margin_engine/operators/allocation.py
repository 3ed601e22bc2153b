"""Area-driven allocation of revenue and monthly cost pools to item rows.

Two denominators drive everything:
  M  the period's area over all rows (rows without a customer included),
  C  the customer's area in the period.
Shares are m2/M and m2/C, NULL unless the denominator is above 0.

Totals are computed as aggregates and joined back, never as a window over
the activity rows: such a window would send a whole month (or a very large
customer's month) to one task, while an aggregate combines partially before
the shuffle. The monthly pools are bounded by the number of months and are
broadcast; the (period, customer) totals are joined by key, and adaptive
execution turns that join into a broadcast at run time when they turn out
small, or splits a skewed customer-month when they do not.

The operators take conformed activity rows that all have a period
(``conform_activity(..., dated_only=True)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margin_engine.session import stored


def _ratio(num: str, den: str) -> str:
    """SQL of num / den as double, NULL unless den > 0."""
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def group_totals(rows: DataFrame) -> DataFrame:
    """One row per (period, customer) with C, and the period's M and L.

    The rows are aggregated once by (period, customer), rows without a
    customer forming their own group. The period totals are a window over
    that aggregate, which holds one row per customer and month, not the
    activity rows, so no task ever holds a whole month of activity.
    """
    g = rows.groupBy("period", "cod_cliente").agg(F.expr("sum(m2) AS C"), F.expr("max(cv_mod) AS Lc"))
    return g.selectExpr(
        "period", "cod_cliente", "C",
        "CAST(sum(C) OVER (PARTITION BY period) AS DECIMAL(28,4)) AS M",
        "max(Lc) OVER (PARTITION BY period) AS L",
    )


def area_totals(activity_conf: DataFrame) -> DataFrame:
    """Denominators of the allocation as rows of level 'period' and 'customer'."""
    rows = activity_conf
    per_period = rows.groupBy("period").agg(F.sum("m2").alias("m2_total"), F.count(F.lit(1)).alias("n_rows"))
    per_customer = (
        rows.filter(F.col("cod_cliente").isNotNull())
        .groupBy("period", "cod_cliente")
        .agg(F.sum("m2").alias("m2_total"), F.count(F.lit(1)).alias("n_rows"))
    )
    return per_period.select(
        F.lit("period").alias("level"), "period", F.lit(None).cast("bigint").alias("cod_cliente"), "m2_total", "n_rows"
    ).unionByName(per_customer.select(F.lit("customer").alias("level"), "period", "cod_cliente", "m2_total", "n_rows"))


def with_totals(activity_conf: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Rows with a customer, carrying M, L and C (and any extra monthly
    columns of ``monthly``, joined by period).

    The big side is joined once, to the (period, customer) totals; the
    join is NULL-safe on the customer so that no NULL filter is pushed
    into the aggregate, and rows without a customer are dropped after it.
    The totals are stored once, so Spark knows their size in bytes: below its
    broadcast threshold the activity is never shuffled; above it the join is a
    shuffle join whose skewed customers are split.
    """
    t = group_totals(activity_conf)
    if monthly is not None:
        t = t.join(F.broadcast(monthly), "period", "left")
    t = stored(t, "area-totals")
    t = t.withColumnsRenamed({"period": "_p", "cod_cliente": "_c"})
    joined = activity_conf.join(t, F.expr("period = _p AND cod_cliente <=> _c"), "left").drop("_p", "_c")
    return joined.filter("cod_cliente IS NOT NULL")


def shares(df: DataFrame) -> DataFrame:
    """Add share_period = m2/M and share_customer = m2/C."""
    return df.selectExpr("*", f"{_ratio('m2', 'M')} AS share_period", f"{_ratio('m2', 'C')} AS share_customer")


def area_shares(activity_conf: DataFrame) -> DataFrame:
    """Each row's share of its month's and its customer's monthly area."""
    return shares(with_totals(activity_conf)).select(
        "period", "cod_cliente", "articulo", "m2", "share_period", "share_customer"
    )


def allocate(df: DataFrame, pools: dict[str, str], revenue: str = "ingresos") -> DataFrame:
    """Spread revenue by the customer share and each pool column by the period share.

    ``pools`` maps an output column to the pool column it spreads.
    """
    out = {revenue: f"CAST({revenue} AS DOUBLE) * share_customer"}
    for target, pool in pools.items():
        out[target] = f"CAST({pool} AS DOUBLE) * share_period"
    keep = [f"`{c}`" for c in df.columns if c not in out]
    return df.selectExpr(*keep, *[f"{sql} AS {name}" for name, sql in out.items()])


def attach_period_costs(activity_conf: DataFrame, pools_conf: DataFrame) -> DataFrame:
    """Every row with a period gets its month's pools; months without pools get NULL.

    The pools are one row per period (re-exports already summed), a table
    bounded by the number of months, so it is broadcast and cannot multiply rows.
    """
    p = pools_conf.select("period", "cv_pintura_mes", "cv_quimicos_mes")
    return (
        activity_conf.select("period", "articulo", "cod_cliente", "m2")
        .join(F.broadcast(p), "period", "left")
    )
