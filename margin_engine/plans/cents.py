"""The margin in whole cents that add up exactly to each pool, ready for the books.

Every row's exact part of a pool is rounded down, and the cents still missing go
one each to the rows that lost most. The arithmetic is on integers: cents times
ten-thousandths of a square metre.

Rows that are equal in all that decides their part are handled as one row with a
count. The order within a month comes from a running sum over ranges, so no task
holds a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.operators.running import sum_before
from margin_engine.plans import sql_rules
from margin_engine.plans.conform import conform_activity, conform_cost_pools
from margin_engine.session import stored
from margin_engine.sources.tables import read_table

KEY = ["cod_cliente", "articulo", "descripcion", "m2"]
#: Each amount with its pool, the area it is spread over, and the group that shares it.
AMOUNTS = {
    "ingresos": ("R", "C", ["period", "cod_cliente"]),
    "cv_pintura": ("P", "M", ["period"]),
    "cv_quimicos": ("Q", "M", ["period"]),
    "cv_mod": ("L", "M", ["period"]),
}
COPIES_AT_ONCE = 10_000


def _merged_rows(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """Equal rows once with their number, and the pools (in cents) and areas (in 1/10000 m²) of their groups."""
    rows = activity_conf.groupBy("period", *KEY).agg(
        F.count("*").alias("copies"), F.max("ingresos").alias("ingresos"), F.max("cv_mod").alias("cv_mod")
    )
    rows = stored(rows.withColumn("area", F.expr("CAST(m2 * 10000 AS DECIMAL(19,0))")), "merged-activity")
    by_customer = rows.groupBy("period", "cod_cliente").agg(
        F.sum(F.expr("CAST(area * copies AS DECIMAL(38,0))")).alias("C"), F.max("ingresos").alias("R"), F.max("cv_mod").alias("Lc")
    )
    totals = by_customer.selectExpr(
        "period AS _p", "cod_cliente AS _c", "CAST(C AS DECIMAL(38,0)) AS C", "CASE WHEN cod_cliente IS NOT NULL THEN R END AS R",
        "CAST(sum(C) OVER (PARTITION BY period) AS DECIMAL(38,0)) AS M", "max(Lc) OVER (PARTITION BY period) AS L",
    )
    monthly = pools.selectExpr("period AS _p", "cv_pintura_mes AS P", "cv_quimicos_mes AS Q")
    totals = totals.join(F.broadcast(monthly), "_p", "left").selectExpr(
        "_p", "_c", "C AS area_C", "M AS area_M", *[f"CAST({pool} * 100 AS DECIMAL(19,0)) AS pool_{pool}" for pool in "RPQL"]
    )
    return rows.drop("ingresos", "cv_mod").join(stored(totals, "pool-totals"), F.expr("period = _p AND cod_cliente <=> _c")).drop("_p", "_c")


def _in_cents(rows: DataFrame, amount: str, pool: str, area: str, group: list[str]) -> DataFrame:
    """Adds ``amount`` in cents, rounded down, and how many of the row's copies get one cent more."""
    exact = f"CAST(pool_{pool} * area AS DECIMAL(38,0))"
    rows = rows.withColumn("_group", F.struct(*group))
    rows = rows.withColumn("_lost", F.expr(f"CASE WHEN area_{area} > 0 THEN CAST(pmod({exact}, area_{area}) AS DECIMAL(38,0)) END"))
    rows = rows.withColumn(amount, F.expr(f"CAST(({exact} - _lost) / area_{area} AS DECIMAL(38,0))"))
    missing = rows.groupBy(F.col("_group").alias("_g")).agg(
        (F.max(f"pool_{pool}") - F.sum(F.expr(f"CAST({amount} * copies AS DECIMAL(38,0))"))).alias("_missing")
    )
    order = [F.col("_lost").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in KEY]]
    rows = sum_before(rows, "_group", order, "copies", "_before")
    more = F.greatest(F.lit(0), F.least(F.col("copies"), F.col("_missing") - F.col("_before"))).cast("long")
    return (
        rows.join(missing, F.col("_group").eqNullSafe(F.col("_g")))
        .withColumn(f"{amount}_more", F.coalesce(more, F.lit(0)))
        .drop("_group", "_g", "_lost", "_before", "_missing")
    )


def margin_in_cents(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """One row per activity row with a period: revenue, the three costs and the margin in whole cents.

    A group's amounts add up to its pool. They are NULL where the area, the pool
    or, for revenue, the customer is missing, or the group has no area above 0.
    Ties go by customer, item, description and area, NULLs last.
    """
    rows = _merged_rows(activity_conf, pools)
    for amount, parts in AMOUNTS.items():
        rows = _in_cents(rows, amount, *parts)
    # Copies come back in blocks, so that no list grows with the number of equal rows.
    blocks = rows.withColumn("_first", F.expr(f"explode(sequence(1, copies, {COPIES_AT_ONCE}))"))
    single = blocks.withColumn("_copy", F.expr(f"explode(sequence(_first, least(copies, _first + {COPIES_AT_ONCE - 1})))"))
    value = "CAST(CAST({0} + IF(_copy <= {0}_more, 1, 0) AS DECIMAL(28,0)) / 100 AS DECIMAL(28,2)) AS {0}"
    amounts = single.selectExpr("period", *KEY, *[value.format(amount) for amount in AMOUNTS])
    cmg = F.expr("CAST(ingresos - cv_pintura - cv_quimicos - cv_mod AS DECIMAL(28,2))")
    return amounts.select("period", *KEY, *AMOUNTS, cmg.alias("cmg"))


def run_margin_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True)
    return margin_in_cents(activity, conform_cost_pools(read_table(spark, data_dir, "cost_pools")))


# Independent DuckDB statement of the result, used by the tests.
def _amount_sql(amount: str, pool: str, area: str, group: str) -> str:
    exact = f"CAST({pool} * 100 AS HUGEINT) * a"
    lost = f"((({exact}) % {area} + {area}) % {area})"
    part = f"CASE WHEN {area} > 0 THEN CAST((({exact}) - {lost}) // {area} AS HUGEINT) END"
    return f"""{amount}_a AS (SELECT *, {part} AS f_{amount}, CASE WHEN {area} > 0 THEN {lost} END AS l_{amount} FROM {{source}}),
{amount}_b AS (SELECT *, f_{amount} + CASE WHEN row_number() OVER (PARTITION BY {group} ORDER BY l_{amount} DESC NULLS LAST,
    cod_cliente NULLS LAST, articulo NULLS LAST, descripcion NULLS LAST, m2 NULLS LAST, id)
    <= CAST({pool} * 100 AS HUGEINT) - sum(f_{amount}) OVER (PARTITION BY {group}) THEN 1 ELSE 0 END AS c_{amount} FROM {amount}_a)"""


MARGIN_IN_CENTS_SQL = f"""
WITH a AS ({sql_rules.conformed_activity()}), pools AS ({sql_rules.conformed_pools()}),
r AS (SELECT a.*, row_number() OVER () AS id, CAST(m2 * 10000 AS HUGEINT) AS a, cv_pintura_mes AS P, cv_quimicos_mes AS Q
      FROM a LEFT JOIN pools USING (period) WHERE a.period IS NOT NULL),
t AS (SELECT *, CAST(sum(a) OVER (PARTITION BY period) AS HUGEINT) AS area_m, max(cv_mod) OVER (PARTITION BY period) AS L,
             CAST(sum(a) OVER (PARTITION BY period, cod_cliente) AS HUGEINT) AS area_c,
             CASE WHEN cod_cliente IS NOT NULL THEN max(ingresos) OVER (PARTITION BY period, cod_cliente) END AS R FROM r),
{_amount_sql('ingresos', 'R', 'area_c', 'period, cod_cliente').format(source='t')},
{_amount_sql('cv_pintura', 'P', 'area_m', 'period').format(source='ingresos_b')},
{_amount_sql('cv_quimicos', 'Q', 'area_m', 'period').format(source='cv_pintura_b')},
{_amount_sql('cv_mod', 'L', 'area_m', 'period').format(source='cv_quimicos_b')}
SELECT period, cod_cliente, articulo, descripcion, m2, c_ingresos / 100 AS ingresos, c_cv_pintura / 100 AS cv_pintura,
       c_cv_quimicos / 100 AS cv_quimicos, c_cv_mod / 100 AS cv_mod,
       (c_ingresos - c_cv_pintura - c_cv_quimicos - c_cv_mod) / 100 AS cmg FROM cv_mod_b"""
