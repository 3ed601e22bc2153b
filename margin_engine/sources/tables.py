"""Declared schemas of the raw inputs and a reader that applies them.

Every input is read with its declared schema instead of inferring one, so a
stray file cannot change a column type and the Parquet scan only decodes the
columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPLIER_DOC_LINES = T.StructType([
    T.StructField("cpte", T.StringType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("cant", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("unnamed_5", T.StringType()),
    T.StructField("unnamed_9", T.StringType()),
])

PURCHASE_ENTRIES = T.StructType([
    T.StructField("cpte", T.StringType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("mon", T.StringType()),
    T.StructField("cot", T.DecimalType(18, 4)),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("saldo", T.DecimalType(18, 2)),
    T.StructField("iva", T.DecimalType(18, 2)),
    T.StructField("neto", T.DecimalType(18, 2)),
    T.StructField("contacto", T.StringType()),
    T.StructField("concepto_caja", T.StringType()),
    T.StructField("concepto", T.StringType()),
    T.StructField("observaciones", T.StringType()),
    T.StructField("usuario", T.StringType()),
    T.StructField("viajante", T.StringType()),
    T.StructField("fec_entrega", T.StringType()),
    T.StructField("cond_pago", T.StringType()),
])

WORKBOOK_CELLS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

ACTIVITY_ROWS = T.StructType([
    T.StructField("mes", T.StringType()),
    T.StructField("articulo", T.StringType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("cod_cliente", T.LongType()),
    T.StructField("cliente", T.StringType()),
    T.StructField("m2", T.DecimalType(18, 4)),
    T.StructField("ingresos", T.DecimalType(18, 2)),
    T.StructField("cv_mod", T.DecimalType(18, 2)),
])

ITEM_MASTER_RAW = T.StructType([
    T.StructField("articulo", T.StringType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("cod_cliente", T.LongType()),
    T.StructField("cliente", T.StringType()),
    T.StructField("m2", T.DecimalType(18, 4)),
    T.StructField("velocidad_linea", T.DecimalType(18, 2)),
])

COST_POOLS = T.StructType([
    T.StructField("mes", T.StringType()),
    T.StructField("cant_pintura", T.DecimalType(18, 2)),
    T.StructField("total_pintura", T.DecimalType(18, 2)),
    T.StructField("cant_quimicos", T.DecimalType(18, 2)),
    T.StructField("total_quimicos", T.DecimalType(18, 2)),
    T.StructField("gastos_en_equipos", T.DecimalType(18, 2)),
])

KPI_TARGETS = T.StructType([
    T.StructField("mes", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "supplier_doc_lines": SUPPLIER_DOC_LINES,
    "purchase_entries": PURCHASE_ENTRIES,
    "workbook_cells": WORKBOOK_CELLS,
    "workbook_files": WORKBOOK_FILES,
    "activity_rows": ACTIVITY_ROWS,
    "item_master_raw": ITEM_MASTER_RAW,
    "cost_pools": COST_POOLS,
    "kpi_targets": KPI_TARGETS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Save a stage result as Parquet for the next stage, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
