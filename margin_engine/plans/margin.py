"""The item margin: revenue and cost pools allocated to items by painted area.

For every activity row with a period and a customer:

    ingresos    = customer's monthly revenue * m2 / C
    cv_pintura  = paint pool P      * m2 / M
    cv_quimicos = chemical pool Q   * m2 / M
    cv_mod      = labour pool L     * m2 / M
    cmg         = ingresos - cv_pintura - cv_quimicos - cv_mod
    cmg_por_m2  = cmg / m2, NULL unless m2 > 0

M is the month's area over all rows (rows without a customer included, so
part of each pool stays unallocated), C the customer's area in the month.
The item master only flags coverage and never changes the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.operators.allocation import allocate, shares, with_totals
from margin_engine.operators.cleaning import filter_period
from margin_engine.plans import sql_rules
from margin_engine.plans.conform import conform_activity, conform_cost_pools, conform_item_master
from margin_engine.session import stored
from margin_engine.sources.tables import read_table

MARGIN_COLUMNS = [
    "cliente", "cod_cliente", "period", "mes", "articulo", "descripcion", "m2",
    "ingresos", "cv_pintura", "cv_quimicos", "cv_mod", "cmg", "cmg_por_m2",
]
REPORT_ORDER = ["period", "cliente", "articulo"]


def item_margin(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """Margin rows from conformed activity and monthly pools.

    ``pools`` holds one row per period with ``cv_pintura_mes`` and
    ``cv_quimicos_mes``; a month without a row gets NULL costs.
    """
    return item_margin_with_totals(activity_conf, pools).selectExpr(*MARGIN_COLUMNS)


def item_margin_with_totals(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """The margin rows plus the month area ``M`` and customer-month area ``C`` behind them."""
    p = pools.selectExpr("period", "cv_pintura_mes AS P", "cv_quimicos_mes AS Q")
    df = allocate(
        shares(with_totals(activity_conf, p)),
        {"cv_pintura": "P", "cv_quimicos": "Q", "cv_mod": "L"},
    )
    cmg = "ingresos - cv_pintura - cv_quimicos - cv_mod"
    return df.selectExpr(
        *[c for c in MARGIN_COLUMNS if c not in ("cmg", "cmg_por_m2")],
        f"{cmg} AS cmg",
        f"CASE WHEN m2 > 0 THEN ({cmg}) / CAST(m2 AS DOUBLE) END AS cmg_por_m2",
        "M", "C",
    ).selectExpr(*MARGIN_COLUMNS, "M", "C")


# Columns that break ties after the report order: they make the export order
# deterministic and let the range partitioner split rows sharing the three keys.
TIEBREAK = ["cod_cliente", "descripcion", "m2", "ingresos", "cmg"]


def sort_report(margin: DataFrame) -> DataFrame:
    """Export order: period, customer name, item, each ascending with NULLs last."""
    return margin.orderBy(*[F.col(c).asc_nulls_last() for c in REPORT_ORDER + TIEBREAK])


def orphan_items(margin: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Items of the margin missing from the master: a coverage warning only."""
    return (
        margin.filter(F.col("articulo").isNotNull())
        .join(stored(master_keys.select("articulo"), "item-keys"), "articulo", "left_anti")
        .groupBy("articulo")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("period").alias("n_periods"))
    )


def zero_area_counts(activity_conf: DataFrame) -> DataFrame:
    """One row: how many margin rows have a month or customer-month area of zero, or below it.

    Those are rows whose shares fall to NULL. Rows whose total is NULL count in none.
    """
    return zero_area_report(with_totals(activity_conf))


def zero_area_report(rows_with_totals: DataFrame) -> DataFrame:
    """The zero-area counts of rows that carry their ``M`` and ``C``."""
    return rows_with_totals.agg(
        F.count_if(F.col("M") == 0).alias("rows_zero_period"),
        F.count_if(F.col("C") == 0).alias("rows_zero_customer"),
        F.count_if(F.col("M") < 0).alias("rows_negative_period"),
        F.count_if(F.col("C") < 0).alias("rows_negative_customer"),
    )


def allocation_balance(activity_conf: DataFrame, pools: DataFrame) -> DataFrame:
    """Per period, each pool against the amount that reached items."""
    rows = activity_conf
    per_period = rows.groupBy("period").agg(F.sum("m2").alias("m2_total"), F.max("cv_mod").alias("labour_pool"))
    margin = item_margin(activity_conf, pools)
    reached = margin.groupBy("period").agg(
        F.sum("m2").alias("m2_allocated"),
        F.sum("cv_pintura").alias("paint_allocated"),
        F.sum("cv_quimicos").alias("chem_allocated"),
        F.sum("cv_mod").alias("labour_allocated"),
    )
    p = pools.select(
        "period",
        F.col("cv_pintura_mes").cast("decimal(28,2)").alias("paint_pool"),
        F.col("cv_quimicos_mes").cast("decimal(28,2)").alias("chem_pool"),
    )
    return (
        reached.join(F.broadcast(per_period), "period", "left")
        .join(F.broadcast(p), "period", "left")
        .select(
            "period",
            F.col("m2_total").cast("decimal(28,4)").alias("m2_total"),
            F.col("m2_allocated").cast("decimal(28,4)").alias("m2_allocated"),
            "paint_pool", "paint_allocated", "chem_pool", "chem_allocated",
            "labour_pool", "labour_allocated",
        )
    )


def spend_pools(monthly_spend: DataFrame) -> DataFrame:
    """Pools taken from the supplier-spend table: MES 'YYYY-MM' to a period."""
    return monthly_spend.filter(F.col("MES").isNotNull()).select(
        F.to_date(F.concat(F.col("MES"), F.lit("-01"))).alias("period"),
        F.col("TOTAL_PINTURA").alias("cv_pintura_mes"),
        F.col("TOTAL_QUIMICOS").alias("cv_quimicos_mes"),
    )


def ledger_chemical_pools(pools_conf: DataFrame, ledger_cost: DataFrame) -> DataFrame:
    """Paint pool from the monthly pools and chemical pool from the purchases ledger.

    Both sides hold one row per month, so the outer join is bounded by the
    number of months.
    """
    return pools_conf.select("period", "cv_pintura_mes").join(
        ledger_cost.select("period", F.col("cv_quimicos_compras").alias("cv_quimicos_mes")), "period", "full"
    )


# Runners over a folder of raw tables.

def _inputs(spark: SparkSession, data_dir: str):
    return (
        conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True),
        conform_cost_pools(read_table(spark, data_dir, "cost_pools")),
    )


def run_item_margin(spark: SparkSession, data_dir: str, period: str | None = None) -> DataFrame:
    """The item margin of all months, or of one month ('YYYY-MM-01') without totalling the others."""
    activity, pools = _inputs(spark, data_dir)
    return item_margin(activity if period is None else filter_period(activity, period), pools)


def run_sort_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_report(run_item_margin(spark, data_dir))


def run_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_items(
        run_item_margin(spark, data_dir), conform_item_master(read_table(spark, data_dir, "item_master_raw"))
    )


def run_zero_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_area_counts(conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True))


def run_allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_balance(*_inputs(spark, data_dir))


def run_spend_to_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    from margin_engine.plans.spend import monthly_spend

    spend = monthly_spend(read_table(spark, data_dir, "supplier_doc_lines"))
    activity = conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True)
    return item_margin(activity, spend_pools(spend))


def run_margin_with_ledger_chemicals(spark: SparkSession, data_dir: str) -> DataFrame:
    from margin_engine.plans.ledger import monthly_cost, purchase_ledger

    activity, pools = _inputs(spark, data_dir)
    cost = monthly_cost(purchase_ledger(read_table(spark, data_dir, "purchase_entries")))
    return item_margin(activity, ledger_chemical_pools(pools, cost))


def run_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from margin_engine.operators.allocation import area_totals

    return area_totals(conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True))


def run_area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    from margin_engine.operators.allocation import area_shares

    return area_shares(conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True))


def run_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = shares(with_totals(conform_activity(read_table(spark, data_dir, "activity_rows"), dated_only=True)))
    return df.select(
        "period", "cod_cliente", "articulo", "m2", "ingresos",
        (F.col("ingresos").cast("double") * F.col("share_customer")).alias("ingresos_item"),
    )


def run_pool_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    activity, pools = _inputs(spark, data_dir)
    p = pools.selectExpr("period", "cv_pintura_mes AS P", "cv_quimicos_mes AS Q")
    df = allocate(shares(with_totals(activity, p)), {"cv_pintura": "P", "cv_quimicos": "Q", "cv_mod": "L"})
    return df.select("period", "cod_cliente", "articulo", "m2", "cv_pintura", "cv_quimicos", "cv_mod")


def run_attach_period_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    from margin_engine.operators.allocation import attach_period_costs

    return attach_period_costs(*_inputs(spark, data_dir))



# Independent DuckDB statements of the results, used by the tests.
R = sql_rules
ITEM_MARGIN_SQL = R.margin_rows()
SORT_MARGIN_REPORT_SQL = f'SELECT * FROM ({ITEM_MARGIN_SQL}) ORDER BY period ASC NULLS LAST, cliente COLLATE "C" ASC NULLS LAST, articulo COLLATE "C" ASC NULLS LAST'
ORPHAN_ITEMS_SQL = f"""
SELECT articulo, count(*) AS n_rows, count(DISTINCT period) AS n_periods FROM ({ITEM_MARGIN_SQL}) m
WHERE articulo IS NOT NULL AND articulo NOT IN (SELECT {R.item_key('articulo')} FROM item_master_raw WHERE articulo IS NOT NULL)
GROUP BY articulo"""
_SHARES = f"""
WITH a AS ({R.conformed_activity()}), r AS (SELECT * FROM a WHERE period IS NOT NULL),
pm AS (SELECT period, sum(m2) AS M, max(cv_mod) AS L FROM r GROUP BY period),
pc AS (SELECT period, cod_cliente, sum(m2) AS C FROM r WHERE cod_cliente IS NOT NULL GROUP BY 1, 2),
sh AS (SELECT r.*, pm.L,
        CASE WHEN pm.M > 0 THEN CAST(r.m2 AS DOUBLE) / CAST(pm.M AS DOUBLE) END AS share_period,
        CASE WHEN pc.C > 0 THEN CAST(r.m2 AS DOUBLE) / CAST(pc.C AS DOUBLE) END AS share_customer
       FROM r JOIN pm USING (period) JOIN pc USING (period, cod_cliente))"""
AREA_SHARES_SQL = _SHARES + " SELECT period, cod_cliente, articulo, m2, share_period, share_customer FROM sh"
REVENUE_ALLOCATION_SQL = (
    _SHARES + " SELECT period, cod_cliente, articulo, m2, ingresos, CAST(ingresos AS DOUBLE) * share_customer AS ingresos_item FROM sh"
)
POOL_ALLOCATION_SQL = _SHARES + f""", pools AS ({R.conformed_pools()})
SELECT period, cod_cliente, articulo, m2, CAST(cv_pintura_mes AS DOUBLE) * share_period AS cv_pintura,
       CAST(cv_quimicos_mes AS DOUBLE) * share_period AS cv_quimicos, CAST(L AS DOUBLE) * share_period AS cv_mod
FROM sh LEFT JOIN pools USING (period)"""
AREA_TOTALS_SQL = f"""
WITH r AS (SELECT * FROM ({R.conformed_activity()}) WHERE period IS NOT NULL)
SELECT 'period' AS level, period, CAST(NULL AS BIGINT) AS cod_cliente, sum(m2) AS m2_total, count(*) AS n_rows FROM r GROUP BY period
UNION ALL
SELECT 'customer', period, cod_cliente, sum(m2), count(*) FROM r WHERE cod_cliente IS NOT NULL GROUP BY period, cod_cliente"""
ATTACH_PERIOD_COSTS_SQL = f"""
SELECT a.period, a.articulo, a.cod_cliente, a.m2, p.cv_pintura_mes, p.cv_quimicos_mes
FROM ({R.conformed_activity()}) a LEFT JOIN ({R.conformed_pools()}) p ON a.period = p.period WHERE a.period IS NOT NULL"""
ALLOCATION_BALANCE_SQL = f"""
WITH a AS ({R.conformed_activity()}), pm AS (SELECT period, sum(m2) AS m2_total, max(cv_mod) AS labour_pool FROM a
  WHERE period IS NOT NULL GROUP BY period),
m AS (SELECT period, sum(m2) AS m2_allocated, sum(cv_pintura) AS paint_allocated, sum(cv_quimicos) AS chem_allocated,
      sum(cv_mod) AS labour_allocated FROM ({ITEM_MARGIN_SQL}) GROUP BY period),
p AS ({R.conformed_pools()})
SELECT m.period, CAST(pm.m2_total AS DECIMAL(28,4)) AS m2_total, CAST(m.m2_allocated AS DECIMAL(28,4)) AS m2_allocated,
       p.cv_pintura_mes AS paint_pool, m.paint_allocated, p.cv_quimicos_mes AS chem_pool, m.chem_allocated,
       pm.labour_pool, m.labour_allocated
FROM m JOIN pm USING (period) LEFT JOIN p USING (period)"""
_SPEND_POOLS = (
    "SELECT CAST(MES || '-01' AS DATE) AS period, TOTAL_PINTURA AS cv_pintura_mes, TOTAL_QUIMICOS AS cv_quimicos_mes "
    "FROM ({}) WHERE MES IS NOT NULL"
)
_LEDGER_POOLS = (
    "SELECT coalesce(p.period, l.period) AS period, p.cv_pintura_mes, l.cv_quimicos_compras AS cv_quimicos_mes "
    "FROM ({}) p FULL JOIN ({}) l ON p.period = l.period"
)


def _late_sql():
    from margin_engine.plans.ledger import LEDGER_MONTHLY_COST_SQL
    from margin_engine.plans.spend import MONTHLY_SPEND_SQL

    return (
        R.margin_rows(_SPEND_POOLS.format(MONTHLY_SPEND_SQL)),
        R.margin_rows(_LEDGER_POOLS.format(R.conformed_pools(), LEDGER_MONTHLY_COST_SQL)),
    )


SPEND_TO_MARGIN_SQL, MARGIN_WITH_LEDGER_CHEMICALS_SQL = _late_sql()
ZERO_AREA_COUNTS_SQL = _SHARES.replace(
    "sh AS (SELECT r.*, pm.L,", "sh AS (SELECT r.*, pm.L, pm.M, pc.C,"
) + """
SELECT count(*) FILTER (WHERE M = 0) AS rows_zero_period, count(*) FILTER (WHERE C = 0) AS rows_zero_customer,
       count(*) FILTER (WHERE M < 0) AS rows_negative_period, count(*) FILTER (WHERE C < 0) AS rows_negative_customer
FROM sh"""
