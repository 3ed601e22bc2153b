"""What lies behind a warning: customers that explain a failed check, master items that an orphan may be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.operators.quality import reconcile_summary
from margin_engine.operators.similar import close_texts, comparable_text
from margin_engine.plans import sql_rules
from margin_engine.plans.conform import ITEM_MASTER_DEDUP_SQL, conform_activity, conform_cost_pools, conform_item_master, item_master_dedup
from margin_engine.plans.margin import ITEM_MARGIN_SQL, ORPHAN_ITEMS_SQL, item_margin, orphan_items
from margin_engine.plans.reports import RECONCILE_SUMMARY_SQL
from margin_engine.session import stored
from margin_engine.sources.tables import read_table

MOST_EDITS = 3


def failed_check_causes(checks: DataFrame, activity_conf: DataFrame) -> DataFrame:
    """For each failed check of area or revenue, what each customer adds to the actual total or leaves out.

    ``repeated`` is the area of rows that are copies of another, ``no_customer``
    the area of rows without a customer, which the margin drops, and ``no_area``
    the revenue of customers without painted area, which reaches no item.
    """
    failed = checks.filter("verdict = 'FALLA' AND metric IN ('Sigma m2', 'Sigma ingresos')")
    failed = failed.selectExpr("period", "metric", "actual - expected AS gap")
    # Copies combine before the shuffle, so a row that repeats very often is one row after it.
    rows = activity_conf.groupBy(*activity_conf.columns).agg(F.count("*").alias("copies"))
    sums = rows.groupBy("period", "cod_cliente").agg(
        F.sum(F.expr("m2 * (copies - 1)")).alias("repeated"), F.sum("m2").alias("once"),
        F.sum(F.expr("m2 * copies")).alias("area"), F.max("ingresos").alias("ingresos"),
    )
    known = "cod_cliente IS NOT NULL"
    causes = sums.selectExpr("period", "cod_cliente", f"""stack(3,
        'Sigma m2', 'repeated', CAST(IF({known}, repeated, 0) AS DECIMAL(28,4)),
        'Sigma m2', 'no_customer', CAST(IF({known}, 0, -once) AS DECIMAL(28,4)),
        'Sigma ingresos', 'no_area', CAST(IF({known} AND coalesce(area, 0) <= 0, -ingresos, 0) AS DECIMAL(28,4))
    ) AS (metric, cause, amount)""")
    return causes.filter("amount != 0").join(failed, ["period", "metric"]).select(
        "period", "metric", "gap", "cause", "cod_cliente", "amount"
    )


def orphan_item_matches(margin: DataFrame, orphans: DataFrame, master: DataFrame) -> DataFrame:
    """Each item missing from the master with the master items whose description is closest, up to three edits away.

    All of the closest are returned; an orphan without any gives one row of NULLs.
    """
    named = margin.join(orphans, "articulo", "left_semi").groupBy("articulo").agg(F.min("descripcion").alias("descripcion"))
    named = stored(named.withColumn("text", comparable_text("descripcion")), "orphans")
    known = master.select(F.col("articulo").alias("match_articulo"), F.col("descripcion").alias("match_descripcion"))
    known = stored(known.withColumn("text", comparable_text("match_descripcion")).filter("text IS NOT NULL"), "master-items")
    close = close_texts(named.filter("text IS NOT NULL"), known, MOST_EDITS)
    least = close.groupBy("l").agg(F.min("distance").alias("distance"))
    best = close.join(least, ["l", "distance"]).join(known, F.col("r") == F.col("text")).drop("text", "r")
    return named.join(best, F.col("text") == F.col("l"), "left").select(
        "articulo", "descripcion", "match_articulo", "match_descripcion", "distance"
    )


# Runners over a folder of raw tables.

def _margin_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    activity = conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True)
    return activity, item_margin(activity, conform_cost_pools(read_table(spark, data_dir, "cost_pools")))


def run_failed_check_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    activity, margin = _margin_inputs(spark, data_dir)
    return failed_check_causes(reconcile_summary(margin, read_table(spark, data_dir, "kpi_targets")), activity)


def run_orphan_item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    _, margin = _margin_inputs(spark, data_dir)
    master = read_table(spark, data_dir, "item_master_raw")
    return orphan_item_matches(margin, orphan_items(margin, conform_item_master(master)), item_master_dedup(master))


# Independent DuckDB statements of the results, used by the tests.
FAILED_CHECK_CAUSES_SQL = f"""
WITH k AS MATERIALIZED (SELECT period, metric, actual - expected AS gap FROM ({RECONCILE_SUMMARY_SQL}) WHERE verdict = 'FALLA'),
a AS MATERIALIZED (SELECT * FROM ({sql_rules.conformed_activity()}) WHERE period IS NOT NULL), d AS (SELECT DISTINCT * FROM a),
s AS (SELECT period, cod_cliente, coalesce(sum(m2), 0) AS area, max(ingresos) AS ingresos FROM a GROUP BY 1, 2),
o AS (SELECT period, cod_cliente, coalesce(sum(m2), 0) AS once FROM d GROUP BY 1, 2),
c AS (SELECT period, 'Sigma m2' AS metric, 'repeated' AS cause, cod_cliente, area - once AS amount
      FROM s JOIN o USING (period, cod_cliente)
      UNION ALL SELECT period, 'Sigma m2', 'no_customer', NULL, -once FROM o WHERE cod_cliente IS NULL
      UNION ALL SELECT period, 'Sigma ingresos', 'no_area', cod_cliente, -ingresos FROM s WHERE cod_cliente IS NOT NULL AND area <= 0)
SELECT period, metric, gap, cause, cod_cliente, CAST(amount AS DECIMAL(28,4)) AS amount FROM c JOIN k USING (period, metric) WHERE amount <> 0"""
_TEXT = "nullif(trim(regexp_replace(upper({}), '[\\s\\x1c-\\x1f\\x{{85}}\\x{{a0}}]+', ' ', 'g')), '')"
ORPHAN_ITEM_MATCHES_SQL = f"""
WITH n AS (SELECT m.articulo, min(descripcion) AS descripcion FROM ({ITEM_MARGIN_SQL}) m
           WHERE m.articulo IN (SELECT articulo FROM ({ORPHAN_ITEMS_SQL})) GROUP BY 1),
o AS (SELECT *, {_TEXT.format('descripcion')} AS t FROM n),
k AS (SELECT articulo AS match_articulo, descripcion AS match_descripcion, {_TEXT.format('descripcion')} AS u FROM ({ITEM_MASTER_DEDUP_SQL})),
p AS (SELECT o.articulo, match_articulo, match_descripcion, levenshtein(t, u) AS distance
      FROM o JOIN k ON abs(length(t) - length(u)) <= 3),
b AS (SELECT *, min(distance) OVER (PARTITION BY articulo) AS least FROM p WHERE distance <= 3)
SELECT o.articulo, o.descripcion, match_articulo, match_descripcion, distance
FROM o LEFT JOIN (SELECT * FROM b WHERE distance = least) b USING (articulo)"""
