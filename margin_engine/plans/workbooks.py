"""Monthly plant workbooks to item-month activity.

Each workbook has a surface sheet (one row per painted item with its area)
and an income-statement sheet (revenue per customer in two amount columns
under a floating header, and a labour row labelled MOD). Consolidation
joins the two per file: every surface row gets its customer's statement
revenue and the file's labour pool, and its month comes from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margin_engine.functions.text import (
    EXACT_TYPE,
    blank_to_null,
    code_text,
    customer_code,
    integer_text,
    plain_number,
    strip_ws,
    sum_columns,
)
from margin_engine.operators.cells import (
    LABOUR_LABEL,
    STATEMENT_COLUMNS,
    STATEMENT_SHEET,
    SURFACE_COLUMNS,
    SURFACE_SHEET,
    header_row,
    named_rows,
    scan_workbook_files,
    surface_table,
    workbook_catalog,
    workbook_files,
)
from margin_engine.operators.joins import lookup_with_default
from margin_engine.plans import sql_rules
from margin_engine.session import stored
from margin_engine.sources.tables import read_table
from margin_engine.sources.workbooks import decode_workbooks

ACTIVITY_COLUMNS = ["mes", "articulo", "descripcion", "cod_cliente", "cliente", "m2", "ingresos", "cv_mod"]


def catalog(cells: DataFrame) -> DataFrame:
    """The per-file catalog of the listed workbooks, computed once and stored.

    It is one row per workbook, so every later step joins it instead of
    recomputing the file checks.
    """
    return stored(workbook_catalog(cells), "workbook-catalog")


def workbook_status(cells: DataFrame, cat: DataFrame | None = None) -> DataFrame:
    """Listed workbooks with whether each can be consolidated and why not."""
    cat = catalog(cells) if cat is None else cat
    return cat.select("file", "ok", "reason", "message")


def ok_catalog(cat: DataFrame) -> DataFrame:
    """Catalog rows of the workbooks that can be consolidated."""
    return cat.filter("ok")


def statement_header_row(cells: DataFrame) -> DataFrame:
    """Per file with a statement sheet, the row of its header."""
    return header_row(cells)


def surface_rows(cells: DataFrame, ok: DataFrame) -> DataFrame:
    """Surface sheet rows below the header as named text columns."""
    return named_rows(cells, ok, SURFACE_SHEET, SURFACE_COLUMNS).filter("below_header = 1").drop("below_header")


def statement_rows(cells: DataFrame, ok: DataFrame) -> DataFrame:
    """Every statement row: named columns below the header, and columns 0, 2, 3 by position."""
    return named_rows(cells, ok, STATEMENT_SHEET, STATEMENT_COLUMNS, positions=[0, 2, 3])


def surface_item_keys(surface: DataFrame) -> DataFrame:
    """Item text truncated to an integer ('0' when not numeric) and customer codes."""
    return surface.select(
        "file", "row",
        integer_text("ARTICULO").alias("articulo"),
        code_text("CLIENTE").alias("cod_text"),
        customer_code("CLIENTE").alias("cod_cliente"),
    )


def statement_figures(statement: DataFrame) -> DataFrame:
    """Per file and customer code of the statement rows: revenue, labour rows, and the first labour row.

    One aggregate holds all that consolidation takes from a statement; rows
    without a customer have a NULL code. It is stored, since revenue and labour
    are then joined separately.
    """
    amount = sum_columns(plain_number("MALBEC", EXACT_TYPE), plain_number("NETO", EXACT_TYPE))
    is_labour = F.upper(strip_ws("c0")) == LABOUR_LABEL
    figures = statement.groupBy("file", F.when(strip_ws("CLIENTE") != "", code_text("CLIENTE")).alias("code")).agg(
        F.sum(amount).alias("revenue"),
        F.count_if(is_labour).alias("mod_rows"),
        F.min(F.when(is_labour, F.struct("row", "c2", "c3"))).alias("labour_row"),
    )
    return stored(figures, "statement-figures")


def statement_revenue(figures: DataFrame) -> DataFrame:
    """Revenue per file and customer code: MALBEC plus NETO over the statement rows."""
    return figures.filter("code IS NOT NULL").select("file", "code", F.bround("revenue", 2).cast("decimal(28,2)").alias("revenue"))


def labour_rows(figures: DataFrame, ok: DataFrame) -> DataFrame:
    """Per file the labour pool: columns 2 plus 3 of the first statement row labelled MOD."""
    first = figures.filter("mod_rows > 0").groupBy("file").agg(F.min("labour_row").alias("first"), F.sum("mod_rows").alias("mod_rows"))
    amount = sum_columns(plain_number("first.c2", EXACT_TYPE), plain_number("first.c3", EXACT_TYPE))
    return ok.select("file").join(first, "file", "left").select(
        "file",
        F.bround(F.coalesce(amount, F.lit(0)), 2).cast("decimal(28,2)").alias("labour"),
        F.coalesce(F.col("mod_rows"), F.lit(0)).cast("bigint").alias("mod_rows"),
    )


def surface_revenue_lookup(cells: DataFrame, ok: DataFrame) -> DataFrame:
    """Each surface row with its customer's statement revenue from the same file, 0 when absent.

    A blank customer has no code and never matches.
    """
    code = F.when(strip_ws("CLIENTE") != "", code_text("CLIENTE"))
    rows = surface_rows(cells, ok).select("file", "row", code.alias("code"))
    return lookup_with_default(rows, statement_revenue(statement_figures(statement_rows(cells, ok))), ["file", "code"], "revenue").select(
        "file", "row", "code", F.col("revenue").cast("decimal(28,2)").alias("ingresos")
    )


def consolidate_activity(cells: DataFrame, cat: DataFrame | None = None) -> DataFrame:
    """Item-month activity rows from every workbook that can be consolidated."""
    cat = catalog(cells) if cat is None else cat
    ok = ok_catalog(cat)
    surface = surface_rows(cells, ok)
    figures = statement_figures(statement_rows(cells, ok))
    rows = surface.select(
        "file", "row",
        integer_text("ARTICULO").alias("articulo"),
        blank_to_null("DESCRIPCIÓN").alias("descripcion"),
        code_text("CLIENTE").alias("cod_text"),
        customer_code("CLIENTE").alias("cod_cliente"),
        blank_to_null("NOMBRE").alias("cliente"),
        plain_number("TOTAL SUP.", EXACT_TYPE).cast("decimal(18,4)").alias("m2"),
    )
    rev = statement_revenue(figures).withColumnRenamed("code", "cod_text")
    labour = labour_rows(figures, ok)
    return (
        lookup_with_default(rows, rev, ["file", "cod_text"], "revenue")
        .join(labour, "file", "left")
        .join(ok.select("file", "mes"), "file", "left")
        .select(
            "file", "row", "mes", "articulo", "descripcion", "cod_cliente", "cliente", "m2",
            F.col("revenue").cast("decimal(18,2)").alias("ingresos"),
            F.coalesce(F.col("labour"), F.lit(0)).cast("decimal(18,2)").alias("cv_mod"),
        )
    )


def surface_total_check(cells: DataFrame) -> DataFrame:
    """Per consolidated file, the declared surface total against the sum of the other rows.

    ``declared`` adds up the numeric areas of the TOTAL rows and is NULL without
    any; ``n_unreadable`` counts the other rows whose area is absent or no number.
    """
    ok = catalog(cells).filter("ok")
    is_total = F.coalesce(F.upper(strip_ws("ARTICULO")) == "TOTAL", F.lit(False))
    rows = surface_rows(cells, ok).select("file", is_total.alias("is_total"), plain_number("TOTAL SUP.").alias("area"))
    sums = rows.groupBy("file").agg(
        F.sum(F.when(F.col("is_total"), F.col("area"))).cast("decimal(28,4)").alias("declared"),
        F.coalesce(F.sum(F.when(~F.col("is_total"), F.col("area"))), F.lit(0)).cast("decimal(28,4)").alias("computed"),
        F.count_if(~F.col("is_total") & F.col("area").isNull()).alias("n_unreadable"),
    )
    return sums.select(
        "file", "declared", "computed", (F.col("computed") - F.col("declared")).cast("decimal(28,4)").alias("difference"), "n_unreadable"
    )


def unattributed_revenue(cells: DataFrame) -> DataFrame:
    """Per consolidated file, the statement revenue of customers with and without painted area.

    Only revenue of painted customers can reach items. Labels among the codes,
    such as TOTAL, are no customers.
    """
    ok = catalog(cells).filter("ok")
    code = F.when(strip_ws("CLIENTE") != "", code_text("CLIENTE"))
    area = surface_rows(cells, ok).groupBy("file", code.alias("code")).agg(F.sum(plain_number("TOTAL SUP.")).alias("area"))
    customers = statement_revenue(statement_figures(statement_rows(cells, ok))).filter(F.col("code").rlike("^[0-9]+$"))
    customers = customers.join(area, ["file", "code"], "left").withColumn("painted", F.coalesce(F.col("area") > 0, F.lit(False)))
    total = lambda kept: F.sum(F.when(kept, F.col("revenue")))
    sums = customers.groupBy("file").agg(
        total(F.lit(True)).alias("revenue_total"),
        total(F.col("painted")).alias("revenue_painted"),
        total(~F.col("painted")).alias("revenue_unpainted"),
        F.count("*").alias("n_customers"),
        F.count_if(~F.col("painted")).alias("n_unpainted"),
    )
    filled = [F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c) for c in sums.columns[1:4]]
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in sums.columns[4:]]
    return ok.select("file").join(sums, "file", "left").select("file", *filled, *counts)


# Runners over a folder of raw tables.

def run_decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table of the raw workbook files, whatever format each was saved in."""
    return decode_workbooks(read_table(spark, data_dir, "workbook_files").withColumnRenamed("file", "path"))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_cells")


def run_scan_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_workbook_files(_cells(spark, data_dir))


def run_period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbook_files(_cells(spark, data_dir))


def run_statement_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return statement_header_row(_cells(spark, data_dir))


def run_workbook_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbook_status(_cells(spark, data_dir))


def run_surface_sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_table(_cells(spark, data_dir)).toDF(
        "file", "row", "articulo", "descripcion", "cliente", "nombre", "total_sup"
    )


def run_surface_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_item_keys(surface_table(_cells(spark, data_dir)))


def run_statement_revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    return statement_revenue(statement_figures(statement_rows(cells, ok_catalog(catalog(cells)))))


def run_labour_row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    ok = ok_catalog(catalog(cells))
    return labour_rows(statement_figures(statement_rows(cells, ok)), ok)


def run_surface_revenue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(spark, data_dir)
    return surface_revenue_lookup(cells, ok_catalog(catalog(cells)))


def run_consolidate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate_activity(_cells(spark, data_dir))


def run_surface_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_total_check(_cells(spark, data_dir))


def run_unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return unattributed_revenue(_cells(spark, data_dir))


def run_summary(cells: DataFrame, activity_conf: DataFrame, margin: DataFrame) -> DataFrame:
    """One-line size report of a margin run.

    Each count is a one-row aggregate; they are stacked as (name, value)
    rows and folded into one row, so no cross join is needed.
    """
    status = workbook_status(cells)
    parts = [
        status.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_files").alias("k"), "v"),
        status.agg(F.count_if("ok").alias("v")).select(F.lit("n_files_ok").alias("k"), "v"),
        activity_conf.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_activity_rows").alias("k"), "v"),
        margin.agg(
            F.count(F.lit(1)).alias("a"), F.count_distinct("cod_cliente").alias("b"), F.count_distinct("period").alias("c")
        ).select(F.explode(F.array(
            F.struct(F.lit("n_margin_rows").alias("k"), F.col("a").alias("v")),
            F.struct(F.lit("n_customers").alias("k"), F.col("b").alias("v")),
            F.struct(F.lit("n_periods").alias("k"), F.col("c").alias("v")),
        )).alias("x")).select("x.k", "x.v"),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    names = ["n_files", "n_files_ok", "n_activity_rows", "n_margin_rows", "n_customers", "n_periods"]
    return u.agg(*[F.coalesce(F.max(F.when(F.col("k") == n, F.col("v"))), F.lit(0)).cast("bigint").alias(n) for n in names])


def run_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from margin_engine.plans.conform import conform_activity
    from margin_engine.plans.margin import run_item_margin

    return run_summary(
        _cells(spark, data_dir),
        conform_activity(read_table(spark, data_dir, "activity_rows")),
        run_item_margin(spark, data_dir),
    )


# Independent DuckDB statements of the results, used by the tests.
_W = f"WITH {sql_rules.WORKBOOK_CTES}"
SCAN_WORKBOOK_FILES_SQL = f"{_W} SELECT file, base_name, mes FROM files"
STATEMENT_HEADER_ROW_SQL = f"{_W} SELECT file, header_row FROM hdr"
STATEMENT_REVENUE_BY_CUSTOMER_SQL = f"{_W} SELECT file, code, revenue FROM rev"
LABOUR_ROW_TOTAL_SQL = f"{_W} SELECT file, labour, mod_rows FROM lab"
SURFACE_ITEM_KEYS_SQL = f"""{_W}
SELECT file, row, {sql_rules.integer_text('articulo')} AS articulo, {sql_rules.code_text('cliente')} AS cod_text,
       {sql_rules.code_long(sql_rules.code_text('cliente'))} AS cod_cliente FROM all_srows"""
CONSOLIDATE_ACTIVITY_SQL = f"""{_W}
SELECT s.file, s.row, ok.mes, {sql_rules.integer_text('s.articulo')} AS articulo,
       {sql_rules.blank_null('s.descripcion')} AS descripcion,
       {sql_rules.code_long(sql_rules.code_text('s.cliente'))} AS cod_cliente,
       {sql_rules.blank_null('s.nombre')} AS cliente,
       CAST({sql_rules.plain_number('s.total_sup')} AS DECIMAL(18,4)) AS m2,
       CAST(coalesce(rev.revenue, 0) AS DECIMAL(18,2)) AS ingresos,
       CAST(coalesce(lab.labour, 0) AS DECIMAL(18,2)) AS cv_mod
FROM srows s JOIN ok USING (file)
LEFT JOIN rev ON rev.file = s.file AND rev.code = {sql_rules.code_text('s.cliente')}
LEFT JOIN lab ON lab.file = s.file"""
SURFACE_SHEET_TABLE_SQL = f"""{_W}
SELECT file, row, articulo, descripcion, cliente, nombre, total_sup FROM all_srows"""
SURFACE_REVENUE_LOOKUP_SQL = f"""{_W},
s AS (SELECT file, row, CASE WHEN {sql_rules.strip('cliente')} <> '' THEN {sql_rules.code_text('cliente')} END AS code FROM srows)
SELECT s.file, s.row, s.code, coalesce(rev.revenue, 0) AS ingresos FROM s LEFT JOIN rev ON rev.file = s.file AND rev.code = s.code"""
SURFACE_TOTAL_CHECK_SQL = f"""{_W},
t AS (SELECT file, coalesce(upper({sql_rules.strip('articulo')}) = 'TOTAL', false) AS is_total,
             {sql_rules.plain_number('total_sup')} AS area FROM srows),
p AS (SELECT file, CAST(sum(area) FILTER (WHERE is_total) AS DECIMAL(28,4)) AS declared,
             CAST(coalesce(sum(area) FILTER (WHERE NOT is_total), 0) AS DECIMAL(28,4)) AS computed,
             count(*) FILTER (WHERE NOT is_total AND area IS NULL) AS n_unreadable
      FROM t GROUP BY file)
SELECT file, declared, computed, CAST(computed - declared AS DECIMAL(28,4)) AS difference, n_unreadable FROM p"""
WORKBOOK_FILE_STATUS_SQL = f"""{_W}
SELECT file, reason IS NULL AS ok, reason, CASE WHEN reason = 'unreadable' THEN message END AS message FROM reasons"""
