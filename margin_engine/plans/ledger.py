"""Purchases ledger: the clean list of distinct purchase invoices and its profiles.

Cleaning keeps invoices ('FC'), drops payments ('PA'), removes the supplier
that the supplier-spend job already covers (code 30002), projects the five
output columns and collapses repeats. Repeats are collapsed with a hash
aggregate whose partial step runs before the shuffle, so a document exported
many times costs one row per task, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.plans import sql_rules
from margin_engine.functions.months import period_label
from margin_engine.functions.text import lenient_number, parse_date, strip_ws, supplier_code
from margin_engine.operators.cleaning import (
    exclude_party,
    keep_prefixes,
    normalize_headers,
    select_rename,
    starts_with_any,
    union_batches,
)
from margin_engine.sources.tables import read_table

INVOICE_PREFIXES = ("FC",)
PAYMENT_PREFIXES = ("PA",)
EXCLUDED_SUPPLIER = 30002
LEDGER_COLUMNS = ["fecha", "contacto", "concepto", "neto", "mes"]
ORDER_COLUMNS = ["fecha", "contacto", "concepto", "neto"]


def _invoices(raw: DataFrame, excluded: int | None) -> DataFrame:
    cpte = F.col("cpte")
    df = raw.filter(starts_with_any(cpte, INVOICE_PREFIXES) & ~starts_with_any(cpte, PAYMENT_PREFIXES))
    if excluded is not None:
        df = exclude_party(df, "contacto", code=excluded)
    return df


def _all_null(cols: list[str]):
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNull()
    return cond


def _project(df: DataFrame, keep_document: bool = False) -> DataFrame:
    """Project to the output values and drop rows whose five values are all NULL."""
    cols = (["cpte"] if keep_document else []) + ["fecha", "contacto", "concepto", "neto"]
    out = df.select(*cols).withColumn("mes", F.month("fecha"))
    return out.filter(~_all_null(LEDGER_COLUMNS))


def purchase_ledger(raw: DataFrame, excluded: int | None = EXCLUDED_SUPPLIER) -> DataFrame:
    """Distinct clean invoices: fecha, contacto, concepto, neto, mes (month 1-12).

    Text is kept exactly; two invoices equal in all five values collapse,
    as in the exported ledger.
    """
    return _project(_invoices(raw, excluded)).distinct()


def ledger_by_document(raw: DataFrame, excluded: int | None = EXCLUDED_SUPPLIER) -> DataFrame:
    """Like ``purchase_ledger`` but keeping the document number, so recurring
    invoices with equal fields and different numbers both stay."""
    return _project(_invoices(raw, excluded), keep_document=True).distinct()


def exclude_supplier(raw: DataFrame, code: int = EXCLUDED_SUPPLIER) -> DataFrame:
    """Raw ledger rows without the given supplier code; rows without a code stay."""
    return exclude_party(raw, "contacto", code=code)


# Normalised header names of the ledger export that the clean ledger needs.
EXPORT_COLUMNS = {"cpte.": "cpte", "fecha": "fecha", "contacto": "contacto", "concepto": "concepto", "neto": "neto"}


def ledger_from_exports(exports: list[DataFrame]) -> DataFrame:
    """The clean ledger of raw exports, matched by normalised header names and typed from their text."""
    raw = select_rename(union_batches(*[normalize_headers(e) for e in exports]), EXPORT_COLUMNS)
    return purchase_ledger(raw.withColumns({"fecha": parse_date("fecha"), "neto": F.col("neto").cast("decimal(18,2)")}))


def supplier_handover(raw: DataFrame, lines: DataFrame, code: int = EXCLUDED_SUPPLIER) -> DataFrame:
    """Per month, the supplier's invoices in the ledger against the invoice lines of the spend job.

    The ledger leaves this supplier to the spend job, so a difference is cost
    that one side lacks. Rows without a date form one group on both sides.
    """
    left = _project(_invoices(raw, None).filter(supplier_code("contacto") == code), keep_document=True).distinct()
    zero = F.lit(0)
    left = left.select(period_label(F.col("fecha")).alias("mes"), (-F.col("neto")).alias("ledger"), zero.alias("spend"), F.lit(1).alias("invoice"))
    right = keep_prefixes(lines, "cpte", ("FC-",)).select(
        period_label(F.col("fecha")).alias("mes"), zero.alias("ledger"), lenient_number("total").alias("spend"), zero.alias("invoice")
    )
    net = lambda name: F.bround(F.coalesce(F.sum(name), zero), 2).cast("decimal(28,2)")
    months = left.unionByName(right).groupBy("mes").agg(
        net("ledger").alias("ledger_net"),
        net("spend").alias("spend_net"),
        F.count_if(F.col("invoice") == 1).alias("n_invoices"),
        F.count_if(F.col("invoice") == 0).alias("n_lines"),
    )
    difference = (F.col("ledger_net") - F.col("spend_net")).cast("decimal(28,2)")
    return months.select("mes", "ledger_net", "spend_net", difference.alias("difference"), "n_invoices", "n_lines")


def delivery_dates(raw: DataFrame) -> DataFrame:
    """Every distinct delivery-date text with its date, telling malformed text from blank."""
    texts = raw.select(F.col("fec_entrega").alias("text")).distinct().withColumn("fecha", parse_date("text"))
    malformed = F.coalesce(strip_ws("text") != "", F.lit(False)) & F.col("fecha").isNull()
    return texts.withColumn("malformed", malformed)


def drop_reasons(raw: DataFrame, excluded: int = EXCLUDED_SUPPLIER) -> DataFrame:
    """Account for every raw row: the first reason it is dropped, or 'kept'.

    'duplicate' counts the copies beyond the first of each distinct output row,
    so 'kept' equals the ledger's row count and all counts add up to the input.
    """
    cpte = F.col("cpte")
    reason = (
        F.when(cpte.isNull(), F.lit("null_document"))
        .when(~starts_with_any(cpte, INVOICE_PREFIXES) | starts_with_any(cpte, PAYMENT_PREFIXES), F.lit("not_invoice"))
        .when(F.coalesce(supplier_code("contacto") == F.lit(excluded), F.lit(False)), F.lit("excluded_supplier"))
    )
    projected = raw.select(
        reason.alias("reason"), "fecha", "contacto", "concepto", "neto", F.month("fecha").alias("mes")
    )
    blank = _all_null(LEDGER_COLUMNS)
    projected = projected.withColumn("reason", F.coalesce(F.col("reason"), F.when(blank, F.lit("blank"))))
    dropped = projected.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    copies = (
        projected.filter(F.col("reason").isNull())
        .groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)).alias("kept"), F.sum(F.col("n") - 1).alias("duplicate"))
    )
    survivors = copies.select(
        F.explode(F.array(
            F.struct(F.lit("kept").alias("reason"), F.col("kept").cast("bigint").alias("n_rows")),
            F.struct(F.lit("duplicate").alias("reason"), F.coalesce(F.col("duplicate"), F.lit(0)).cast("bigint").alias("n_rows")),
        )).alias("r")
    ).select("r.reason", "r.n_rows").filter(F.col("n_rows") > 0)
    return dropped.unionByName(survivors)


def monthly_cost(ledger: DataFrame, keyword: str = "QUIMIC") -> DataFrame:
    """Monthly purchase cost of the clean ledger, total and chemicals.

    Invoices carry negative ``neto``, so costs are minus the sums. The
    chemical part counts rows whose upper-cased ``concepto`` contains
    ``keyword`` and is 0 in months without such rows.
    """
    is_chem = F.coalesce(F.upper("concepto").contains(keyword), F.lit(False))
    return (
        ledger.filter(F.col("fecha").isNotNull())
        .groupBy(F.trunc("fecha", "month").alias("period"))
        .agg(
            F.sum(F.when(is_chem, F.col("neto"))).alias("chem"),
            F.sum("neto").alias("all"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            "period",
            F.month("period").alias("mes"),
            F.coalesce(-F.col("chem"), F.lit(0)).cast("decimal(28,2)").alias("cv_quimicos_compras"),
            (-F.col("all")).cast("decimal(28,2)").alias("cv_total_compras"),
            "n_rows",
        )
    )


def preview(ledger: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` clean invoices by date, supplier, concept and amount, nulls last."""
    return ledger.orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]).limit(n)


def profile(ledger: DataFrame) -> DataFrame:
    """One-row size and coverage of the clean ledger."""
    return ledger.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("contacto").alias("n_suppliers"),
        F.count_distinct("fecha").alias("n_dates"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.sum("neto").cast("decimal(28,2)").alias("total_neto"),
        F.count_if(F.col("contacto").isNull()).alias("n_null_contacto"),
    )


# Runners over a folder of raw tables.

def run_parse_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_dates(read_table(spark, data_dir, "purchase_entries"))


def run_supplier_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_handover(read_table(spark, data_dir, "purchase_entries"), read_table(spark, data_dir, "supplier_doc_lines"))


def run_purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_ledger(read_table(spark, data_dir, "purchase_entries"))


def run_ledger_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_by_document(read_table(spark, data_dir, "purchase_entries"))


def run_exclude_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return exclude_supplier(read_table(spark, data_dir, "purchase_entries"))


def run_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_reasons(read_table(spark, data_dir, "purchase_entries"))


def run_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cost(run_purchase_ledger(spark, data_dir))


def run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(run_purchase_ledger(spark, data_dir))


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(run_purchase_ledger(spark, data_dir))


# Independent DuckDB statements of the results, used by the tests.
PURCHASE_LEDGER_SQL = sql_rules.ledger_rows()
LEDGER_BY_DOCUMENT_SQL = sql_rules.ledger_rows(keep_document=True)
EXCLUDE_SUPPLIER_SQL = (
    f"SELECT * FROM purchase_entries WHERE NOT coalesce({sql_rules.supplier_code('contacto')} = 30002, false)"
)
LEDGER_MONTHLY_COST_SQL = f"""
SELECT date_trunc('month', fecha)::DATE AS period, CAST(month(fecha) AS INT) AS mes,
       CAST(coalesce(-sum(CASE WHEN contains(upper(concepto), 'QUIMIC') THEN neto END), 0) AS DECIMAL(28,2)) AS cv_quimicos_compras,
       CAST(-sum(neto) AS DECIMAL(28,2)) AS cv_total_compras, count(*) AS n_rows
FROM ({sql_rules.ledger_rows()}) WHERE fecha IS NOT NULL GROUP BY 1, 2"""
LEDGER_PREVIEW_SQL = f"""
SELECT * FROM ({sql_rules.ledger_rows()})
ORDER BY fecha ASC NULLS LAST, contacto COLLATE "C" ASC NULLS LAST, concepto COLLATE "C" ASC NULLS LAST, neto ASC NULLS LAST LIMIT 5"""
LEDGER_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT contacto) AS n_suppliers, count(DISTINCT fecha) AS n_dates,
       min(fecha) AS first_fecha, max(fecha) AS last_fecha, CAST(sum(neto) AS DECIMAL(28,2)) AS total_neto,
       count(*) FILTER (WHERE contacto IS NULL) AS n_null_contacto
FROM ({sql_rules.ledger_rows()})"""
SUPPLIER_HANDOVER_SQL = f"""
WITH l AS (
  SELECT strftime(fecha, '%Y-%m') AS mes, -neto AS ledger, NULL AS spend
  FROM (SELECT DISTINCT cpte, fecha, contacto, concepto, neto FROM purchase_entries
        WHERE starts_with(cpte, 'FC') AND {sql_rules.supplier_code('contacto')} = 30002)),
s AS (
  SELECT strftime(fecha, '%Y-%m') AS mes, NULL AS ledger, {sql_rules.lenient('total')} AS spend
  FROM supplier_doc_lines WHERE starts_with(cpte, 'FC-')),
a AS (SELECT mes, sum(ledger) AS v, count(*) AS n FROM l GROUP BY mes),
b AS (SELECT mes, round_even(sum(spend), 2) AS v, count(*) AS n FROM s GROUP BY mes)
SELECT coalesce(a.mes, b.mes) AS mes, CAST(coalesce(a.v, 0) AS DECIMAL(28,2)) AS ledger_net,
       CAST(coalesce(b.v, 0) AS DECIMAL(28,2)) AS spend_net,
       CAST(CAST(coalesce(a.v, 0) AS DECIMAL(28,2)) - CAST(coalesce(b.v, 0) AS DECIMAL(28,2)) AS DECIMAL(28,2)) AS difference,
       coalesce(a.n, 0) AS n_invoices, coalesce(b.n, 0) AS n_lines
FROM a FULL JOIN b ON a.mes IS NOT DISTINCT FROM b.mes"""
LEDGER_DROP_REASONS_SQL = f"""
WITH x AS (
  SELECT CASE WHEN cpte IS NULL THEN 'null_document'
              WHEN NOT starts_with(cpte, 'FC') OR starts_with(cpte, 'PA') THEN 'not_invoice'
              WHEN coalesce({sql_rules.supplier_code('contacto')} = 30002, false) THEN 'excluded_supplier'
              WHEN fecha IS NULL AND contacto IS NULL AND concepto IS NULL AND neto IS NULL THEN 'blank' END AS reason,
         fecha, contacto, concepto, neto
  FROM purchase_entries),
g AS (SELECT count(*) AS n FROM x WHERE reason IS NULL GROUP BY fecha, contacto, concepto, neto)
SELECT reason, count(*) AS n_rows FROM x WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'kept', count(*) FROM g HAVING count(*) > 0
UNION ALL SELECT 'duplicate', CAST(sum(n - 1) AS BIGINT) FROM g HAVING sum(n - 1) > 0"""
