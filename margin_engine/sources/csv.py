"""CSV dialects of the shop's exports.

Regional CSV: ';' separator, decimal comma, fixed decimals, header. Plain
CSV: ',' separator, decimal point, UTF-8 with a byte-order mark, header.
Text round-trips exactly: no trimming on write or read, embedded quotes,
separators and line breaks are quoted, NULL is written as nothing and an
empty text as "" so the two stay apart.

Numbers are read as text and converted with native expressions instead of
a locale, so a point is never taken for a thousands separator.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field is NULL and a quoted one ("") is empty text: the
    # parser returns the null marker for the former, so it must differ from "".
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def _writer(df: DataFrame, sep: str):
    return df.write.mode("overwrite").options(**TEXT_OPTIONS).option("sep", sep).option("header", "true")


def write_regional_csv(df: DataFrame, path: str, scale: int = 2) -> None:
    """Write ';'-separated CSV with decimal comma and ``scale`` fixed decimals.

    Decimal and floating columns are rounded half-even to ``scale`` places.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
            fixed = F.bround(c.cast("decimal(38,10)") if not isinstance(f.dataType, T.DecimalType) else c, scale)
            c = F.translate(fixed.cast(f"decimal(38,{scale})").cast("string"), ".", ",")
        cols.append(c.alias(f.name))
    _writer(df.select(*cols), ";").csv(path)


def _reader(spark: SparkSession, sep: str, multi_line: bool):
    """Text that may hold line breaks needs ``multi_line``, which reads each file in one task."""
    return spark.read.options(**_READ_OPTIONS).options(sep=sep, header="true", multiLine=str(multi_line).lower())


def read_regional_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read ';'-separated CSV with decimal comma into the declared types."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _reader(spark, ";", multi_line).schema(text).csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DecimalType, T.DoubleType, T.FloatType)):
            c = F.translate(c, ",", ".").cast(f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out)


def write_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write comma-separated UTF-8 CSV with header and decimal point, optionally with a BOM.

    The BOM is written as the first character of the header, which is where
    a reader expects it.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    _writer(out, ",").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read comma-separated CSV with a header using the declared schema (a BOM is skipped)."""
    return _reader(spark, ",", multi_line).schema(schema).csv(path)


def read_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names of a CSV export as written in its header row."""
    return _reader(spark, sep, False).csv(path).columns


def read_exports(spark: SparkSession, directory: str, sep: str = ",") -> list[DataFrame]:
    """Every CSV export under ``directory`` as text columns, one DataFrame per distinct header.

    One job finds the first line of every export and the exports that share it.
    Those are then scanned together, so jobs and plans grow with the number of
    layouts and not with the number of files. Empty exports are left out.
    """
    lines = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.[cC][sS][vV]").text(directory)
    # Within a task, rows are numbered in the order of the file.
    placed = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = placed.groupBy(F.col("file_path").alias("path")).agg(
        F.min_by("value", F.struct("file_block_start", "at")).alias("header")
    )
    layouts = [sorted(map(unquote, row["paths"])) for row in first.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()]
    text = lambda names: T.StructType([T.StructField(name, T.StringType()) for name in names])
    return [_reader(spark, sep, True).schema(text(read_header(spark, files[0], sep))).csv(files) for files in sorted(layouts)]
