"""Reports and checks over the item margin, as runners over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.operators import quality, reports
from margin_engine.plans.conform import conform_activity
from margin_engine.plans import sql_rules
from margin_engine.plans.margin import ITEM_MARGIN_SQL, run_item_margin
from margin_engine.sources.tables import read_table

# Customers followed in the monthly trend view, and the customer of the item view.
TREND_CUSTOMERS = [10, 20, 30]
DRILLDOWN_CUSTOMER = 10
JANUARY = "2025-01-01"


def run_customer_month_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_month_margin(run_item_margin(spark, data_dir))


def run_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_ranking(run_item_margin(spark, data_dir))


def run_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_trend(run_item_margin(spark, data_dir), TREND_CUSTOMERS)


def run_item_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_drilldown(run_item_margin(spark, data_dir), DRILLDOWN_CUSTOMER)


def run_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonality(run_item_margin(spark, data_dir))


def run_customer_margin_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_margin_change(run_item_margin(spark, data_dir))


def run_customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_pareto(run_item_margin(spark, data_dir))


def run_loss_making_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_making_items(run_item_margin(spark, data_dir))


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.control_totals(run_item_margin(spark, data_dir))


def run_reconcile_january(spark: SparkSession, data_dir: str) -> DataFrame:
    # One month is picked before the totals, so the others are not added up.
    january = run_item_margin(spark, data_dir, JANUARY)
    return quality.reconcile_period(january, quality.january_targets(spark), JANUARY)


def run_reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_summary(run_item_margin(spark, data_dir), read_table(spark, data_dir, "kpi_targets"))


def run_approx_run_summary(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers, items and supplier products (HyperLogLog++).

    Each estimate is a fixed-size sketch merged across tasks, so its cost
    does not grow with the number of distinct values.
    """
    activity = read_table(spark, data_dir, "activity_rows")
    items = conform_activity(activity)
    lines = read_table(spark, data_dir, "supplier_doc_lines")
    a = activity.agg(F.approx_count_distinct("cod_cliente", rsd).alias("v")).select(F.lit("customers").alias("k"), "v")
    i = items.agg(F.approx_count_distinct("articulo", rsd).alias("v")).select(F.lit("items").alias("k"), "v")
    p = lines.agg(F.approx_count_distinct("descripcion", rsd).alias("v")).select(F.lit("products").alias("k"), "v")
    u = a.unionByName(i).unionByName(p)
    return u.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).cast("double").alias(k) for k in ("customers", "items", "products")])


# Independent DuckDB statements of the results, used by the tests.
_M = f"({ITEM_MARGIN_SQL})"
CUSTOMER_MONTH_MARGIN_SQL = f"""
SELECT period, CAST(month(period) AS INT) AS mes, cod_cliente, min(cliente) AS cliente, CAST(sum(m2) AS DECIMAL(28,4)) AS m2,
       sum(ingresos) AS ingresos, sum(cv_pintura) AS cv_pintura, sum(cv_quimicos) AS cv_quimicos, sum(cv_mod) AS cv_mod,
       sum(cmg) AS cmg,
       CASE WHEN sum(m2) FILTER (WHERE cmg IS NOT NULL) > 0
            THEN sum(cmg) / CAST(sum(m2) FILTER (WHERE cmg IS NOT NULL) AS DOUBLE) END AS cmg_por_m2,
       count(*) AS n_items, count(*) FILTER (WHERE cmg IS NULL) AS n_excluded
FROM {_M} GROUP BY period, cod_cliente"""
CUSTOMER_RANKING_SQL = f"""
WITH y AS (
  SELECT CAST(year(period) AS INT) AS year, cod_cliente, min(cliente) AS cliente,
         CAST(sum(m2) FILTER (WHERE cmg IS NOT NULL) AS DECIMAL(28,4)) AS m2, sum(cmg) AS cmg,
         count(*) FILTER (WHERE cmg IS NULL) AS n_excluded
  FROM {_M} GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN m2 > 0 THEN cmg / CAST(m2 AS DOUBLE) END AS cmg_por_m2 FROM y)
SELECT year, cod_cliente, cliente, m2, cmg, cmg_por_m2,
       CAST(rank() OVER (PARTITION BY year ORDER BY cmg_por_m2 DESC NULLS LAST) AS INT) AS rank, n_excluded
FROM r"""
CUSTOMER_TREND_SQL = f"""
SELECT period, mes, cod_cliente, cliente, m2, cmg, cmg_por_m2 FROM ({CUSTOMER_MONTH_MARGIN_SQL})
WHERE cod_cliente IN ({', '.join(str(c) for c in TREND_CUSTOMERS)}) ORDER BY cod_cliente, period"""
ITEM_DRILLDOWN_SQL = f"""
SELECT articulo, min(descripcion) AS descripcion, CAST(sum(m2) AS DECIMAL(28,4)) AS m2, sum(cmg) AS cmg,
       CASE WHEN sum(m2) FILTER (WHERE cmg IS NOT NULL) > 0
            THEN sum(cmg) / CAST(sum(m2) FILTER (WHERE cmg IS NOT NULL) AS DOUBLE) END AS cmg_por_m2,
       count(DISTINCT period) AS n_months, count(*) FILTER (WHERE cmg IS NULL) AS n_excluded
FROM {_M} WHERE cod_cliente = {DRILLDOWN_CUSTOMER} GROUP BY articulo"""
SEASONALITY_SQL = f"""
WITH m AS (SELECT period, CAST(year(period) AS INT) AS year, CAST(month(period) AS INT) AS mes,
                  CAST(sum(m2) AS DECIMAL(28,4)) AS m2, sum(ingresos) AS ingresos, sum(cmg) AS cmg FROM {_M} GROUP BY period)
SELECT period, year, mes, m2, ingresos, cmg,
       CASE WHEN avg(CAST(m2 AS DOUBLE)) OVER w <> 0 THEN CAST(m2 AS DOUBLE) / avg(CAST(m2 AS DOUBLE)) OVER w END AS m2_index,
       CASE WHEN avg(ingresos) OVER w <> 0 THEN ingresos / avg(ingresos) OVER w END AS ingresos_index,
       CASE WHEN avg(cmg) OVER w <> 0 THEN cmg / avg(cmg) OVER w END AS cmg_index
FROM m WINDOW w AS (PARTITION BY year)"""
_TOTALS = """
  coalesce(sum(ingresos), 0) AS "Sigma ingresos", coalesce(sum(CAST(m2 AS DOUBLE)), 0) AS "Sigma m2",
  coalesce(sum(cv_pintura), 0) + coalesce(sum(cv_quimicos), 0) + coalesce(sum(cv_mod), 0) AS "Sigma CV",
  coalesce(sum(cmg), 0) AS "Sigma cmg" """
CONTROL_TOTALS_SQL = f"""
UNPIVOT (SELECT period, {_TOTALS} FROM {_M} GROUP BY period)
ON "Sigma ingresos", "Sigma m2", "Sigma CV", "Sigma cmg" INTO NAME metric VALUE actual"""
RECONCILE_JANUARY_SQL = f"""
WITH a AS (UNPIVOT (SELECT {_TOTALS} FROM {_M} WHERE period = DATE '2025-01-01')
           ON "Sigma ingresos", "Sigma m2", "Sigma CV", "Sigma cmg" INTO NAME metric VALUE actual),
t(metric, expected, tolerance, kind) AS (VALUES ('Sigma ingresos', 18444872.0, 0.05, 'DURO'),
   ('Sigma m2', 6618.17, 0.001, 'DURO'), ('Sigma CV', 6640741.0, NULL, 'INFO'), ('Sigma cmg', 11804132.0, NULL, 'INFO')),
d AS (SELECT t.metric, CAST(expected AS DOUBLE) AS expected, CAST(tolerance AS DOUBLE) AS tolerance, kind,
             CAST(actual AS DOUBLE) AS actual,
             CASE WHEN expected = 0 THEN 0.0 ELSE (actual - expected) / expected * 100 END AS deviation_pct
      FROM t JOIN a USING (metric))
SELECT *, CASE WHEN kind = 'DURO' THEN (CASE WHEN abs(deviation_pct) <= tolerance * 100 THEN 'OK' ELSE 'FALLA' END)
               ELSE '--' END AS verdict FROM d"""
RECONCILE_SUMMARY_SQL = f"""
WITH a AS ({CONTROL_TOTALS_SQL}),
t AS (SELECT {sql_rules.period('mes')} AS period, metric, expected, tolerance, kind FROM kpi_targets),
j AS (SELECT coalesce(a.period, t.period) AS period, coalesce(a.metric, t.metric) AS metric, expected, tolerance, kind,
             CAST(actual AS DOUBLE) AS actual,
             CASE WHEN actual IS NOT NULL AND expected IS NOT NULL THEN
                  CASE WHEN expected = 0 THEN 0.0 ELSE (actual - expected) / expected * 100 END END AS deviation_pct
      FROM a FULL JOIN t ON a.period = t.period AND a.metric = t.metric)
SELECT *, CASE WHEN deviation_pct IS NULL THEN 'SIN DATO'
               WHEN kind = 'DURO' THEN (CASE WHEN abs(deviation_pct) <= tolerance * 100 THEN 'OK' ELSE 'FALLA' END)
               ELSE '--' END AS verdict FROM j"""
CUSTOMER_MARGIN_CHANGE_SQL = f"""
WITH m AS ({CUSTOMER_MONTH_MARGIN_SQL})
SELECT cod_cliente, cliente, period, cmg, cmg_por_m2,
       lag(period) OVER w AS prev_period, lag(cmg_por_m2) OVER w AS prev_cmg_por_m2,
       cmg_por_m2 - lag(cmg_por_m2) OVER w AS change
FROM m WINDOW w AS (PARTITION BY cod_cliente ORDER BY period)"""
CUSTOMER_PARETO_SQL = f"""
WITH y AS (SELECT CAST(year(period) AS INT) AS year, cod_cliente, min(cliente) AS cliente, sum(cmg) AS cmg
           FROM {_M} GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN sum(cmg) OVER (PARTITION BY year) <> 0 THEN cmg / sum(cmg) OVER (PARTITION BY year) END AS share,
             CASE WHEN sum(cmg) OVER (PARTITION BY year) <> 0 THEN
               sum(cmg) OVER (PARTITION BY year ORDER BY cmg DESC NULLS LAST, cod_cliente
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(cmg) OVER (PARTITION BY year) END AS cum_share
      FROM y)
SELECT *, CASE WHEN cmg IS NULL OR share IS NULL THEN NULL WHEN cum_share - share < 0.8 THEN 'A'
               WHEN cum_share - share < 0.95 THEN 'B' ELSE 'C' END AS class FROM s"""
LOSS_MAKING_ITEMS_SQL = f"""
SELECT articulo, min(descripcion) AS descripcion, count(DISTINCT period) AS n_months, count(*) AS n_rows,
       sum(cmg) AS loss, CAST(sum(m2) AS DECIMAL(28,4)) AS m2, count(DISTINCT cod_cliente) AS n_customers
FROM {_M} WHERE cmg < 0 GROUP BY articulo"""
