"""Questions about customers over time: who came and left, who pays too little, and when a level changed.

All start from one row per customer and month, so their groups are bounded by
the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.operators.reports import customer_month_margin
from margin_engine.plans.margin import ITEM_MARGIN_SQL, run_item_margin
from margin_engine.plans.reports import CUSTOMER_MONTH_MARGIN_SQL

SHORTFALL, TIE = 1e-9, 1e-9
LEAST_VALUES = 3


def customer_turnover(customer_months: DataFrame) -> DataFrame:
    """For every two months with customers: how many stayed, left and came, and the revenue that left and came.

    Customers are first merged by the months in which they appear. There are far
    fewer such patterns than customers, and only patterns meet pairs of months.
    """
    seen = customer_months.groupBy("cod_cliente").agg(
        F.array_sort(F.collect_list(F.struct("period", F.coalesce("ingresos", F.lit(0.0)).alias("ingresos")))).alias("months")
    )
    by_pattern = (
        seen.select(F.expr("months.period").alias("pattern"), F.inline("months"))
        .groupBy("pattern", "period")
        .agg(F.count("*").alias("n"), F.sum("ingresos").alias("ingresos"))
    )
    periods = [row["period"] for row in customer_months.select("period").distinct().orderBy("period").collect()]
    every = F.array(*map(F.lit, periods)).cast("array<date>")
    pairs = by_pattern.withColumn("other", F.explode(every)).filter("other != period").selectExpr(
        "least(period, other) AS period_from", "greatest(period, other) AS period_to", "n", "ingresos",
        "array_contains(pattern, other) AS stays", "period < other AS first",
    )
    count = lambda condition: F.expr(f"coalesce(sum(IF({condition}, n, 0)), 0)")
    revenue = lambda condition: F.expr(f"coalesce(sum(IF({condition}, ingresos, 0D)), 0D)")
    return pairs.groupBy("period_from", "period_to").agg(
        count("stays AND first").alias("n_kept"),
        count("NOT stays AND first").alias("n_lost"),
        count("NOT stays AND NOT first").alias("n_gained"),
        revenue("NOT stays AND first").alias("revenue_lost"),
        revenue("NOT stays AND NOT first").alias("revenue_gained"),
    )


def customer_price_gap(margin: DataFrame) -> DataFrame:
    """Per year and customer, the extra revenue that would lift its margin per m² to the year's average.

    Only rows with a margin count; customers need an area above 0.
    """
    sums = [F.sum("m2").cast("decimal(28,4)").alias("m2"), F.sum("ingresos").alias("ingresos"), F.sum("cmg").alias("cmg")]
    yearly = margin.filter("cmg IS NOT NULL").groupBy(F.year("period").alias("year"), "cod_cliente").agg(*sums)
    average = yearly.groupBy("year").agg(F.sum("cmg").alias("c"), F.sum("m2").cast("double").alias("a"))
    average = average.selectExpr("year", "CASE WHEN a > 0 THEN c / a END AS average_por_m2")
    gap = "average_por_m2 - cmg_por_m2"
    return (
        yearly.filter("m2 > 0")
        .withColumn("cmg_por_m2", F.expr("cmg / CAST(m2 AS DOUBLE)"))
        .join(F.broadcast(average), "year")  # one row per year
        .withColumn("missing_revenue", F.expr(
            f"CASE WHEN {gap} > {SHORTFALL}D * abs(average_por_m2) THEN ({gap}) * CAST(m2 AS DOUBLE) WHEN average_por_m2 IS NOT NULL THEN 0D END"
        ))
        .selectExpr(
            "year", "cod_cliente", "m2", "ingresos", "cmg", "cmg_por_m2", "average_por_m2", "missing_revenue",
            "CASE WHEN ingresos > 0 THEN missing_revenue / ingresos END AS price_increase",
        )
    )


def margin_level_shift(customer_months: DataFrame) -> DataFrame:
    """Per customer, the month that best splits its margins per m² into an earlier and a later level.

    Each part has at least three values and its error is the squared distance
    from its mean. Values are taken relative to the customer's mean, so that
    large levels do not swallow small differences.
    """
    series = customer_months.filter("cmg_por_m2 IS NOT NULL").select("cod_cliente", "period", F.col("cmg_por_m2").alias("v"))
    whole = "OVER (PARTITION BY cod_cliente)"
    earlier = "OVER (PARTITION BY cod_cliente ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    series = series.selectExpr("*", f"avg(v) {whole} AS mean", f"sum(v * v) {whole} AS squares", f"count(*) {whole} AS n")
    series = series.selectExpr("*", "v - mean AS d")
    series = series.selectExpr(
        "*", f"count(*) {earlier} AS n_before", f"sum(d) {earlier} AS before", f"sum(d) {whole} AS total", f"sum(d * d) {whole} AS spread"
    )
    splits = series.filter(f"n_before >= {LEAST_VALUES} AND n - n_before >= {LEAST_VALUES}").selectExpr(
        "*", "n - n_before AS n_after", "total - before AS after",
    ).selectExpr("*", "greatest(0D, spread - before * before / n_before - after * after / n_after) AS error")
    best = splits.selectExpr("*", f"min(error) {whole} AS least").filter(f"error <= least + {TIE}D * squares")
    first = best.groupBy("cod_cliente").agg(F.min_by(F.struct(*best.columns), "period").alias("s")).select("s.*")
    return first.selectExpr(
        "cod_cliente", "period", "mean + before / n_before AS level_before", "mean + after / n_after AS level_after",
        "after / n_after - before / n_before AS change", "n_before", "n_after",
        f"CASE WHEN spread > {TIE}D * squares THEN 1 - error / spread END AS explained",
    )


# Runners over a folder of raw tables.

def run_customer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_turnover(customer_month_margin(run_item_margin(spark, data_dir)))


def run_customer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_price_gap(run_item_margin(spark, data_dir))


def run_margin_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin_level_shift(customer_month_margin(run_item_margin(spark, data_dir)))


# Independent DuckDB statements of the results, used by the tests.
CUSTOMER_TURNOVER_SQL = f"""
WITH m AS MATERIALIZED (SELECT period, cod_cliente, coalesce(ingresos, 0) AS r FROM ({CUSTOMER_MONTH_MARGIN_SQL})),
p AS (SELECT DISTINCT period FROM m), pairs AS (SELECT a.period AS f, b.period AS t FROM p a JOIN p b ON a.period < b.period),
l AS (SELECT f, t, count(y.period) AS n_kept, count(*) - count(y.period) AS n_lost,
             coalesce(sum(x.r) FILTER (WHERE y.period IS NULL), 0) AS revenue_lost
      FROM pairs JOIN m x ON x.period = f LEFT JOIN m y ON y.period = t AND y.cod_cliente = x.cod_cliente GROUP BY f, t),
g AS (SELECT f, t, count(*) FILTER (WHERE x.period IS NULL) AS n_gained, coalesce(sum(y.r) FILTER (WHERE x.period IS NULL), 0) AS revenue_gained
      FROM pairs JOIN m y ON y.period = t LEFT JOIN m x ON x.period = f AND y.cod_cliente = x.cod_cliente GROUP BY f, t)
SELECT f AS period_from, t AS period_to, n_kept, n_lost, n_gained, revenue_lost, revenue_gained FROM l JOIN g USING (f, t)"""
CUSTOMER_PRICE_GAP_SQL = f"""
WITH m AS MATERIALIZED (SELECT CAST(year(period) AS INT) AS year, * FROM ({ITEM_MARGIN_SQL}) WHERE cmg IS NOT NULL),
a AS (SELECT year, CASE WHEN sum(m2) > 0 THEN sum(cmg) / CAST(sum(m2) AS DOUBLE) END AS avg_ FROM m GROUP BY year),
c AS (SELECT year, cod_cliente, CAST(sum(m2) AS DECIMAL(28,4)) AS m2, sum(ingresos) AS ingresos, sum(cmg) AS cmg,
             sum(cmg) / CAST(sum(m2) AS DOUBLE) AS own FROM m GROUP BY 1, 2 HAVING sum(m2) > 0),
g AS (SELECT *, CASE WHEN avg_ IS NULL THEN NULL WHEN avg_ - own > 1e-9 * abs(avg_) THEN (avg_ - own) * CAST(m2 AS DOUBLE) ELSE 0 END AS missing
      FROM c JOIN a USING (year))
SELECT year, cod_cliente, m2, ingresos, cmg, own AS cmg_por_m2, avg_ AS average_por_m2, missing AS missing_revenue,
       CASE WHEN ingresos > 0 THEN missing / ingresos END AS price_increase FROM g"""
MARGIN_LEVEL_SHIFT_SQL = f"""
WITH m AS MATERIALIZED (SELECT cod_cliente, period, cmg_por_m2 AS v FROM ({CUSTOMER_MONTH_MARGIN_SQL}) WHERE cmg_por_m2 IS NOT NULL),
k AS (SELECT s.cod_cliente, s.period, avg(x.v) FILTER (WHERE x.period < s.period) AS b, avg(x.v) FILTER (WHERE x.period >= s.period) AS a,
             count(*) FILTER (WHERE x.period < s.period) AS nb, count(*) FILTER (WHERE x.period >= s.period) AS na, avg(x.v) AS w
      FROM m s JOIN m x ON x.cod_cliente = s.cod_cliente GROUP BY 1, 2 HAVING nb >= 3 AND na >= 3),
e AS (SELECT k.cod_cliente, k.period, b, a, nb, na, sum((v - CASE WHEN m.period < k.period THEN b ELSE a END) ** 2) AS error,
             sum((v - w) ** 2) AS spread, sum(v * v) AS squares
      FROM k JOIN m ON m.cod_cliente = k.cod_cliente GROUP BY ALL),
o AS (SELECT *, min(error) OVER (PARTITION BY cod_cliente) AS least FROM e)
SELECT cod_cliente, period, b AS level_before, a AS level_after, a - b AS change, nb AS n_before, na AS n_after,
       CASE WHEN spread > 1e-9 * squares THEN 1 - error / spread END AS explained
FROM o WHERE error <= least + 1e-9 * squares QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY period) = 1"""
