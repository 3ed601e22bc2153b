"""File-to-file jobs: read raw inputs from a folder, write finished tables to another.

Every writer replaces its earlier output, so a rerun with the same inputs
gives the same files instead of adding to them. Diagnostic reports are
written beside the main output and never block it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from margin_engine.operators import quality
from margin_engine.plans.conform import conform_activity, conform_cost_pools, conform_item_master, quarantine
from margin_engine.plans.ledger import ledger_from_exports, purchase_ledger
from margin_engine.plans.margin import (
    MARGIN_COLUMNS,
    item_margin,
    item_margin_with_totals,
    orphan_items,
    sort_report,
    spend_pools,
    zero_area_report,
)
from margin_engine.plans.spend import monthly_spend
from margin_engine.plans.workbooks import ACTIVITY_COLUMNS, catalog, consolidate_activity, workbook_status
from margin_engine.session import path_exists, run_dir, stored
from margin_engine.sources.csv import read_csv, read_exports, read_regional_csv, write_csv, write_regional_csv
from margin_engine.sources.tables import ACTIVITY_ROWS, ITEM_MASTER_RAW, read_table, write_table
from margin_engine.sources.workbooks import decode_workbooks, read_workbook_cells

JANUARY = "2025-01-01"


def run_concurrently(actions: list, max_workers: int = 8) -> None:
    """Run independent Spark actions as concurrent jobs and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()


def export_margin(activity_raw: DataFrame, pools: DataFrame, master: DataFrame, output_dir: str) -> DataFrame:
    """Build the item margin of raw activity rows and write it with its reports.

    Writes under ``output_dir``: ``margin`` (comma CSV with BOM, ordered by
    period, customer name and item, NULLs last), ``reconcile_january``,
    ``customers``, ``orphan_items``, ``zero_area_counts``,
    ``activity_quarantine``, and in ``margin_table`` the typed margin with the
    areas ``M`` and ``C`` behind its shares. The other outputs read that table,
    so the margin is computed once and nothing is cached. Returns the margin.
    """
    spark = activity_raw.sparkSession
    table = os.path.join(output_dir, "margin_table")
    rows = item_margin_with_totals(conform_activity(activity_raw, dated_only=True), pools)
    write_table(rows, table)
    with_totals = spark.read.schema(rows.schema).parquet(table)
    margin = with_totals.select(*MARGIN_COLUMNS)
    check = quality.reconcile_period(margin, quality.january_targets(spark), JANUARY)
    run_concurrently([
        lambda: write_csv(sort_report(margin), os.path.join(output_dir, "margin")),
        lambda: write_csv(check, os.path.join(output_dir, "reconcile_january")),
        lambda: write_csv(quality.customer_count(margin), os.path.join(output_dir, "customers")),
        lambda: write_csv(orphan_items(margin, master), os.path.join(output_dir, "orphan_items")),
        lambda: write_csv(zero_area_report(with_totals), os.path.join(output_dir, "zero_area_counts")),
        lambda: write_table(quarantine(activity_raw), os.path.join(output_dir, "activity_quarantine")),
    ])
    return margin


def margin_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load activity, pools and master from a folder of tables and write the margin and its reports."""
    return export_margin(
        read_table(spark, input_dir, "activity_rows"),
        conform_cost_pools(read_table(spark, input_dir, "cost_pools")),
        conform_item_master(read_table(spark, input_dir, "item_master_raw")),
        output_dir,
    )


def run_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin_job(spark, data_dir, run_dir(spark, "margin_job"))


def ledger_job(spark: SparkSession, exports_dir: str, output_dir: str) -> DataFrame:
    """Clean a folder of raw ledger exports (CSV with the export's own headers) as one ledger.

    Exports may differ in their columns and column order. The clean ledger is
    written as comma CSV with BOM, ``mes`` last.
    """
    ledger = stored(ledger_from_exports(read_exports(spark, exports_dir)), "ledger-from-exports")
    write_csv(ledger, os.path.join(output_dir, "purchase_ledger"))
    return ledger


def spend_job(lines: DataFrame, output_dir: str) -> DataFrame:
    """Build the monthly supplier spend and save it as a table for the margin."""
    spend, path = monthly_spend(lines), os.path.join(output_dir, "monthly_spend")
    write_table(spend, path)
    return lines.sparkSession.read.schema(spend.schema).parquet(path)


def consolidate_job(cells: DataFrame, output_dir: str) -> DataFrame:
    """Consolidate workbook cells; write the file status and the activity as regional CSV."""
    cat = catalog(cells)
    activity = stored(consolidate_activity(cells, cat), "workbook-activity")
    write_table(workbook_status(cells, cat), os.path.join(output_dir, "workbook_status"))
    write_regional_csv(activity.select(*ACTIVITY_COLUMNS), os.path.join(output_dir, "activity"))
    return activity


def workbook_files_job(
    spark: SparkSession, workbook_dir: str, output_dir: str, glob: str = "ER_*-*_SUPERFICIE.XLS*"
) -> DataFrame:
    """A folder of monthly workbooks, picked by (case-sensitive) name pattern, to activity with file status.

    The decoded cells are written once, so that no workbook is decoded twice.
    """
    return consolidate_job(stored(read_workbook_cells(spark, workbook_dir, glob), "workbook-cells"), output_dir)


def landed_files_job(files: DataFrame, lines: DataFrame, master_raw: DataFrame, output_dir: str) -> DataFrame:
    """The monthly run from raw files to the margin, each stage reading what the one before wrote.

    ``files`` holds (path, content) of the plants' workbooks in either format,
    ``lines`` the paint supplier's document lines, which give the paint and
    chemical pools. Files that cannot be decoded or consolidated only show in
    the status table.
    """
    consolidate_job(stored(decode_workbooks(files), "workbook-cells"), output_dir)
    activity = read_regional_csv(lines.sparkSession, os.path.join(output_dir, "activity"), ACTIVITY_ROWS)
    pools = spend_pools(spend_job(lines, output_dir))
    return export_margin(activity, pools, conform_item_master(master_raw), output_dir)


def run_landed_files_to_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "workbook_files").withColumnRenamed("file", "path")
    lines, master = read_table(spark, data_dir, "supplier_doc_lines"), read_table(spark, data_dir, "item_master_raw")
    return landed_files_job(files, lines, master, run_dir(spark, "landed-files"))


def workbooks_to_margin_job(cells: DataFrame, pools: DataFrame, output_dir: str) -> DataFrame:
    """Workbook cells to item margin.

    Beside the returned margin it writes the file status, the activity as
    regional CSV for the plants, and the January check.
    """
    spark, cat = cells.sparkSession, catalog(cells)
    activity = stored(consolidate_activity(cells, cat).select(*ACTIVITY_COLUMNS), "workbook-activity")
    margin = stored(item_margin(conform_activity(activity, dated_only=True), pools), "workbook-margin")
    check = quality.reconcile_period(margin, quality.january_targets(spark), JANUARY)
    run_concurrently([
        lambda: write_table(workbook_status(cells, cat), os.path.join(output_dir, "workbook_status")),
        lambda: write_regional_csv(activity, os.path.join(output_dir, "activity")),
        lambda: write_csv(check, os.path.join(output_dir, "reconcile_january")),
    ])
    return margin


def run_workbooks_to_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    pools = conform_cost_pools(read_table(spark, data_dir, "cost_pools"))
    return workbooks_to_margin_job(read_table(spark, data_dir, "workbook_cells"), pools, run_dir(spark, "workbooks-to-margin"))


def regional_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity written as regional CSV and read back with its declared schema."""
    path = run_dir(spark, "activity_regional_csv")
    write_regional_csv(read_table(spark, data_dir, "activity_rows"), path)
    return read_regional_csv(spark, path, ACTIVITY_ROWS)


def plain_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item master written as comma CSV with BOM and read back with its declared schema."""
    path = run_dir(spark, "item_master_csv")
    write_csv(read_table(spark, data_dir, "item_master_raw"), path)
    return read_csv(spark, path, ITEM_MASTER_RAW)


# Refresh of a stored margin table, partitioned by period.

MARGIN_SCHEMA = T.StructType([
    T.StructField("cliente", T.StringType()),
    T.StructField("cod_cliente", T.LongType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("articulo", T.StringType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("m2", T.DecimalType(18, 4)),
    T.StructField("ingresos", T.DoubleType()),
    T.StructField("cv_pintura", T.DoubleType()),
    T.StructField("cv_quimicos", T.DoubleType()),
    T.StructField("cv_mod", T.DoubleType()),
    T.StructField("cmg", T.DoubleType()),
    T.StructField("cmg_por_m2", T.DoubleType()),
    T.StructField("period", T.DateType()),
])


def _margin_from(spark: SparkSession, input_dir: str, periods: list[str] | None = None) -> DataFrame:
    activity = conform_activity(read_table(spark, input_dir, "activity_rows"), dated_only=True)
    if periods is not None:  # before the totals, so that only these periods are added up
        activity = activity.filter(F.col("period").isin([date.fromisoformat(p) for p in periods]))
    return item_margin(activity, conform_cost_pools(read_table(spark, input_dir, "cost_pools")))


def write_margin_table(spark: SparkSession, input_dir: str, table_path: str) -> None:
    """Full build of the margin table, one partition folder per period."""
    _margin_from(spark, input_dir).write.mode("overwrite").partitionBy("period").parquet(table_path)


def refresh_periods(spark: SparkSession, input_dir: str, table_path: str, periods: list[str]) -> None:
    """Recompute the given periods and replace exactly their partitions.

    The margin of a period depends only on that period's activity, pools and
    the master, so the activity is filtered before its totals are taken.
    Each period's folder is overwritten, also with no rows when the period no
    longer has any; other periods are left as stored.
    """
    replace_periods(stored(_margin_from(spark, input_dir, periods), "refreshed-periods"), table_path, periods)


def replace_periods(margin: DataFrame, table_path: str, periods: list[str]) -> None:
    """Write the rows of the given periods over their folders in the stored table.

    One write replaces every period that has rows; ``margin`` is read once for it,
    however many periods there are. The others are left with an empty folder.
    """
    rows = margin.filter(F.col("period").isin([date.fromisoformat(p) for p in periods]))
    filled = {r["period"].isoformat() for r in rows.select("period").distinct().collect()}  # at most one per month
    if filled:
        w = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        w.partitionBy("period").parquet(table_path)
    for p in sorted(set(periods) - filled):
        rows.drop("period").limit(0).write.mode("overwrite").parquet(f"{table_path}/period={p}")


def read_margin_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored margin table with its columns in report order."""
    df = spark.read.schema(MARGIN_SCHEMA).option("basePath", table_path).parquet(table_path)
    return df.select(*MARGIN_COLUMNS)


def margin_monthly_refresh(spark: SparkSession, data_dir: str, periods: tuple[str, ...] = ("2025-01-01", "2025-02-01")) -> DataFrame:
    """Full build of the stored table, a refresh of two periods, and the table read back."""
    path = run_dir(spark, "margin_by_period")
    write_margin_table(spark, data_dir, path)
    refresh_periods(spark, data_dir, path, list(periods))
    return read_margin_table(spark, path)


# Incremental merge of ledger batches into a stored clean ledger.

LEDGER_KEY = ["fecha", "contacto", "concepto", "neto", "mes"]
LEDGER_PARTITION = "fecha_month"
LEDGER_SCHEMA = f"fecha date, contacto string, concepto string, neto decimal(18,2), mes int, {LEDGER_PARTITION} date"


def merge_ledger_batch(spark: SparkSession, raw_batch: DataFrame, table_path: str) -> int:
    """Clean a batch of raw ledger entries and append the rows not stored yet.

    The stored ledger is partitioned by month of ``fecha``; rows equal in all
    five columns share their date, so only the partitions of the months the
    batch touches are read for the NULL-safe anti-join, whatever the size of
    the history. Reruns and overlapping batches add nothing. Returns the
    number of rows appended.
    """
    clean = purchase_ledger(raw_batch).withColumn(LEDGER_PARTITION, F.trunc("fecha", "month"))
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    if path_exists(spark, table_path):
        # The months of one batch: at most one value per calendar month.
        months = [r[0] for r in clean.select(LEDGER_PARTITION).distinct().collect()]
        history = read_ledger_table(spark, table_path, keep_partition=True)
        dated = [m for m in months if m is not None]
        keep = F.col(LEDGER_PARTITION).isin(dated) if dated else F.lit(False)
        if None in months:
            keep = keep | F.col(LEDGER_PARTITION).isNull()
        history = history.filter(keep)
        cond = [clean[c].eqNullSafe(history[c]) for c in LEDGER_KEY]
        new = clean.join(history, cond, "left_anti")
    else:
        new = clean
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    n = new.count()
    new.write.mode("append").partitionBy(LEDGER_PARTITION).parquet(table_path)
    new.unpersist()
    clean.unpersist()
    return n


def read_ledger_table(spark: SparkSession, table_path: str, keep_partition: bool = False) -> DataFrame:
    """The stored clean ledger (its month partition column only on request)."""
    # Declared, since a table that got only batches without clean invoices has no data files.
    df = spark.read.schema(LEDGER_SCHEMA).parquet(table_path)
    return df if keep_partition else df.select(*LEDGER_KEY)
