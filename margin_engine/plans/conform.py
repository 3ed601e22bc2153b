"""Bring the activity export, cost pools and item master to common keys.

Month labels become a ``period`` (first day of the month), item codes become
six-character keys, summary rows are dropped, and re-exported pool months
are added together so that they cannot multiply rows in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.functions.months import is_period_label, month_number, parse_period, period_sql
from margin_engine.functions.text import item_key_sql
from margin_engine.functions.text import item_key
from margin_engine.operators.cleaning import drop_total_rows
from margin_engine.plans import sql_rules
from margin_engine.session import stored
from margin_engine.sources.tables import read_table

ACTIVITY_COLUMNS = ["period", "mes", "articulo", "descripcion", "cod_cliente", "cliente", "m2", "ingresos", "cv_mod"]


def conform_activity(activity: DataFrame, keep_raw: bool = False, dated_only: bool = False) -> DataFrame:
    """Activity rows with ``period``, month number ``mes`` and item key ``articulo``.

    Summary rows are dropped; rows with an unreadable month keep a NULL
    period, or are dropped with ``dated_only``. That filter tests the label
    with one regex pass before the projection, instead of a pushed-down
    ``period IS NOT NULL`` that would re-evaluate the whole parse in the scan.
    ``keep_raw`` adds the original ``mes_text`` and ``articulo_text``.
    """
    df = drop_total_rows(activity)
    if dated_only:
        df = df.filter(is_period_label("mes"))
    cols = [
        f"{period_sql('mes')} AS period",
        f"CAST(month({period_sql('mes')}) AS INT) AS mes",
        f"{item_key_sql('articulo')} AS articulo",
        "descripcion", "cod_cliente", "cliente", "m2", "ingresos", "cv_mod",
    ]
    if keep_raw:
        cols += ["mes AS mes_text", "articulo AS articulo_text"]
    return df.selectExpr(*cols)


def conform_cost_pools(pools: DataFrame) -> DataFrame:
    """One row per period: paint and chemical pools, re-exported months added together."""
    return (
        pools.selectExpr(f"{period_sql('mes')} AS period", "total_pintura", "total_quimicos")
        .filter("period IS NOT NULL")
        .groupBy("period")
        .agg(
            F.expr("CAST(sum(total_pintura) AS DECIMAL(28,2)) AS cv_pintura_mes"),
            F.expr("CAST(sum(total_quimicos) AS DECIMAL(28,2)) AS cv_quimicos_mes"),
        )
        .selectExpr("period", "CAST(month(period) AS INT) AS mes", "cv_pintura_mes", "cv_quimicos_mes")
    )


def conform_item_master(master: DataFrame) -> DataFrame:
    """Distinct non-null item keys of the master, flagged ``in_master``."""
    return (
        master.select(item_key("articulo").alias("articulo"))
        .filter(F.col("articulo").isNotNull())
        .distinct()
        .withColumn("in_master", F.lit(True))
    )


def item_master_dedup(master: DataFrame) -> DataFrame:
    """One row per item key with a representative entry and a conflict flag.

    The representative is the first row by cod_cliente, m2, velocidad_linea,
    cliente, descripcion (ascending, NULLs last). ``conflicting`` is true when
    the item has more than one (cod_cliente, m2, velocidad_linea)
    combination, a NULL counting as a value. Both come from min/max of
    structs, which aggregate partially before the shuffle.
    """
    order = ["cod_cliente", "m2", "velocidad_linea", "cliente", "descripcion"]
    sort_key = F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(c))])
    combo = F.struct("cod_cliente", "m2", "velocidad_linea")
    return (
        master.withColumn("key", item_key("articulo"))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min(sort_key).alias("rep"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min(combo).alias("lo"),
            F.max(combo).alias("hi"),
        )
        .select(
            F.col("key").alias("articulo"),
            F.col("rep.descripcion").alias("descripcion"),
            F.col("rep.cod_cliente").alias("cod_cliente"),
            F.col("rep.cliente").alias("cliente"),
            F.col("rep.m2").alias("m2"),
            F.col("rep.velocidad_linea").alias("velocidad_linea"),
            "n_rows",
            (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"),
        )
    )


def enrich_from_master(activity_conf: DataFrame, master_dedup: DataFrame) -> DataFrame:
    """Add the master's customer, area per piece and line speed to every activity row.

    A left join on the item key against one row per key: the row count never
    changes and nothing in the activity is overwritten. The master is
    stored first, so that Spark chooses the join by its size in bytes.
    """
    m = master_dedup.selectExpr(
        "articulo AS _key", "cod_cliente AS master_cod_cliente", "cliente AS master_cliente",
        "m2 AS master_m2", "velocidad_linea",
    )
    m = stored(m, "item-master")
    return (
        activity_conf.join(m, activity_conf["articulo"] == m["_key"], "left")
        .withColumn("in_master", F.col("_key").isNotNull())
        .drop("_key")
    )


def coverage_flag(activity_conf: DataFrame, master_keys: DataFrame) -> DataFrame:
    """period, articulo, cod_cliente and whether the master covers the item."""
    k = stored(master_keys.selectExpr("articulo AS _key", "in_master"), "item-keys")
    return (
        activity_conf.select("period", "articulo", "cod_cliente")
        .join(k, F.col("articulo") == F.col("_key"), "left")
        .select("period", "articulo", "cod_cliente", F.coalesce("in_master", F.lit(False)).alias("in_master"))
    )


def pad_item_keys(*texts: DataFrame) -> DataFrame:
    """Distinct item texts (NULL included) of several sources with their keys."""
    cols = [t.select(F.col("articulo").alias("articulo_text")) for t in texts]
    u = cols[0]
    for c in cols[1:]:
        u = u.unionByName(c)
    return u.distinct().select("articulo_text", item_key("articulo_text").alias("articulo"))


def parse_month_text(*labels: DataFrame) -> DataFrame:
    """Distinct month labels of several sources with month number and period."""
    u = labels[0].select(F.col("mes").alias("mes_text"))
    for x in labels[1:]:
        u = u.unionByName(x.select(F.col("mes").alias("mes_text")))
    return u.distinct().select(
        "mes_text", month_number("mes_text").alias("mes_num"), parse_period("mes_text").alias("period")
    )


def activity_duplicate_items(activity: DataFrame) -> DataFrame:
    """Keys (period, item, customer) held by more than one activity row.

    Exact repeats are first collapsed with their count, so a key repeated
    many times shuffles one row per task before the final grouping.
    """
    conf = conform_activity(activity, keep_raw=True, dated_only=True)
    raw_cols = ["mes_text", "articulo_text", "descripcion", "cod_cliente", "cliente", "m2", "ingresos", "cv_mod"]
    exact = conf.groupBy("period", "articulo", *raw_cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        exact.groupBy("period", "articulo", "cod_cliente")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("mes_text").alias("n_mes_labels"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .filter(F.col("n_rows") > 1)
        .select("period", "articulo", "cod_cliente", "n_rows", "n_mes_labels", "n_distinct")
    )


def quarantine(activity: DataFrame) -> DataFrame:
    """Activity rows that never reach the margin, with the first reason that applies."""
    from margin_engine.operators.cleaning import is_total_row

    reason = (
        F.when(is_total_row("articulo"), F.lit("summary_row"))
        .when(~is_period_label("mes"), F.lit("bad_month"))
        .when(F.col("cod_cliente").isNull(), F.lit("no_customer"))
    )
    return activity.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def labour_pool_by_period(activity_conf: DataFrame) -> DataFrame:
    """The month's labour pool, repeated on every row, as one value per period."""
    return (
        activity_conf.groupBy("period")
        .agg(
            F.max("cv_mod").alias("labour"),
            F.min("cv_mod").alias("min_labour"),
            F.count_distinct("cv_mod").alias("n_values"),
        )
    )


def pool_coverage(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """Months whose pools are missing, delivered twice, or have no activity."""
    a = activity_conf.groupBy("period").agg(F.count(F.lit(1)).alias("n_activity_rows"))
    p = (
        pools.select(parse_period("mes").alias("period"))
        .filter(F.col("period").isNotNull())
        .groupBy("period").agg(F.count(F.lit(1)).alias("n_pool_rows"))
    )
    j = a.join(p, "period", "full")
    npool = F.coalesce("n_pool_rows", F.lit(0)).cast("bigint")
    nact = F.coalesce("n_activity_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(npool == 0, F.lit("missing_pool"))
        .when(npool > 1, F.lit("duplicate_pool"))
        .when(nact == 0, F.lit("no_activity"))
        .otherwise(F.lit("ok"))
    )
    return j.select("period", npool.alias("n_pool_rows"), nact.alias("n_activity_rows"), status.alias("status"))


# Runners over a folder of raw tables.

def run_conform_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_activity(read_table(spark, data_dir, "activity_rows"))


def run_conform_cost_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_cost_pools(read_table(spark, data_dir, "cost_pools"))


def run_conform_item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_item_master(read_table(spark, data_dir, "item_master_raw"))


def run_item_master_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_master_dedup(read_table(spark, data_dir, "item_master_raw"))


def run_enrich_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_from_master(run_conform_activity(spark, data_dir), run_item_master_dedup(spark, data_dir))


def run_master_coverage_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_flag(run_conform_activity(spark, data_dir), run_conform_item_master(spark, data_dir))


def run_master_customer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    e = run_enrich_from_master(spark, data_dir)
    return (
        e.filter(F.col("cod_cliente").isNotNull() & F.col("master_cod_cliente").isNotNull()
                 & (F.col("cod_cliente") != F.col("master_cod_cliente")))
        .groupBy("articulo", "cod_cliente", "master_cod_cliente")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("period").alias("n_periods"))
    )


def run_pad_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return pad_item_keys(read_table(spark, data_dir, "activity_rows"), read_table(spark, data_dir, "item_master_raw"))


def run_parse_month_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_month_text(*[read_table(spark, data_dir, t) for t in ("activity_rows", "cost_pools", "kpi_targets")])


def run_drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_total_rows(read_table(spark, data_dir, "activity_rows"))


def run_activity_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_duplicate_items(read_table(spark, data_dir, "activity_rows"))


def run_activity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(read_table(spark, data_dir, "activity_rows"))


def run_labour_pool_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour_pool_by_period(conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True))


def run_pool_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pool_coverage(
        conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True),
        read_table(spark, data_dir, "cost_pools"),
    )


# Independent DuckDB statements of the results, used by the tests.
R = sql_rules
CONFORM_ACTIVITY_SQL = R.conformed_activity()
CONFORM_COST_POOLS_SQL = R.conformed_pools()
CONFORM_ITEM_MASTER_SQL = (
    f"SELECT DISTINCT {R.item_key('articulo')} AS articulo, true AS in_master FROM item_master_raw "
    f"WHERE {R.item_key('articulo')} IS NOT NULL"
)
ITEM_MASTER_DEDUP_SQL = f"""
WITH m AS (SELECT {R.item_key('articulo')} AS k, * EXCLUDE (articulo) FROM item_master_raw WHERE articulo IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY cod_cliente ASC NULLS LAST, m2 ASC NULLS LAST,
        velocidad_linea ASC NULLS LAST, cliente COLLATE "C" ASC NULLS LAST, descripcion COLLATE "C" ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY k) AS n_rows FROM m),
c AS (SELECT k, count(*) > 1 AS conflicting FROM (SELECT DISTINCT k, cod_cliente, m2, velocidad_linea FROM m) GROUP BY k)
SELECT o.k AS articulo, descripcion, cod_cliente, cliente, m2, velocidad_linea, n_rows, conflicting
FROM o JOIN c USING (k) WHERE rn = 1"""
ENRICH_FROM_MASTER_SQL = f"""
WITH a AS ({R.conformed_activity()}), d AS ({ITEM_MASTER_DEDUP_SQL})
SELECT a.*, d.cod_cliente AS master_cod_cliente, d.cliente AS master_cliente, d.m2 AS master_m2, d.velocidad_linea,
       d.articulo IS NOT NULL AS in_master
FROM a LEFT JOIN d ON a.articulo = d.articulo"""
MASTER_COVERAGE_FLAG_SQL = f"""
WITH a AS ({R.conformed_activity()}), k AS ({CONFORM_ITEM_MASTER_SQL})
SELECT a.period, a.articulo, a.cod_cliente, k.articulo IS NOT NULL AS in_master FROM a LEFT JOIN k ON a.articulo = k.articulo"""
MASTER_CUSTOMER_MISMATCH_SQL = f"""
SELECT articulo, cod_cliente, master_cod_cliente, count(*) AS n_rows, count(DISTINCT period) AS n_periods
FROM ({ENRICH_FROM_MASTER_SQL}) WHERE cod_cliente IS NOT NULL AND master_cod_cliente IS NOT NULL AND cod_cliente <> master_cod_cliente
GROUP BY 1, 2, 3"""
PAD_ITEM_KEYS_SQL = (
    f"SELECT articulo_text, {R.item_key('articulo_text')} AS articulo FROM "
    f"(SELECT articulo AS articulo_text FROM activity_rows UNION SELECT articulo FROM item_master_raw)"
)
PARSE_MONTH_TEXT_SQL = (
    f"SELECT mes_text, {R.month_num('mes_text')} AS mes_num, {R.period('mes_text')} AS period FROM "
    f"(SELECT mes AS mes_text FROM activity_rows UNION SELECT mes FROM cost_pools UNION SELECT mes FROM kpi_targets)"
)
DROP_TOTAL_ROWS_SQL = f"SELECT * FROM activity_rows WHERE NOT {R.is_total('articulo')}"
ACTIVITY_DUPLICATE_ITEMS_SQL = f"""
WITH a AS (SELECT {R.period('mes')} AS period, {R.item_key('articulo')} AS k, * FROM activity_rows WHERE NOT {R.is_total('articulo')})
SELECT period, k AS articulo, cod_cliente, count(*) AS n_rows, count(DISTINCT mes) AS n_mes_labels,
       count(DISTINCT (mes, articulo, descripcion, cod_cliente, cliente, m2, ingresos, cv_mod)) AS n_distinct
FROM a WHERE period IS NOT NULL GROUP BY period, k, cod_cliente HAVING count(*) > 1"""
ACTIVITY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {R.is_total('articulo')} THEN 'summary_row' WHEN {R.period('mes')} IS NULL THEN 'bad_month'
                 WHEN cod_cliente IS NULL THEN 'no_customer' END AS reason FROM activity_rows)
WHERE reason IS NOT NULL"""
LABOUR_POOL_BY_PERIOD_SQL = (
    f"SELECT period, max(cv_mod) AS labour, min(cv_mod) AS min_labour, count(DISTINCT cv_mod) AS n_values "
    f"FROM ({R.conformed_activity()}) WHERE period IS NOT NULL GROUP BY period"
)
POOL_COVERAGE_SQL = f"""
WITH a AS (SELECT period, count(*) AS n FROM ({R.conformed_activity()}) WHERE period IS NOT NULL GROUP BY period),
p AS (SELECT {R.period('mes')} AS period, count(*) AS n FROM cost_pools WHERE {R.period('mes')} IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(a.period, p.period) AS period, coalesce(p.n, 0) AS np, coalesce(a.n, 0) AS na
      FROM a FULL JOIN p ON a.period = p.period)
SELECT period, np AS n_pool_rows, na AS n_activity_rows,
       CASE WHEN np = 0 THEN 'missing_pool' WHEN np > 1 THEN 'duplicate_pool' WHEN na = 0 THEN 'no_activity' ELSE 'ok' END AS status
FROM j"""
