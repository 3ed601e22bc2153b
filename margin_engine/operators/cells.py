"""Operators over the long cell table of decoded workbooks.

A workbook is a positional grid, so it is held as one row per non-empty
cell: (file, sheet, sheet_index, row, col, value, kind), positions 0-based.
A file that cannot be decoded has one row of kind 'error' with a NULL sheet
and the message in ``value``.

Header detection, column lookup by header text, per-customer sums and the
labelled-row lookup are all aggregates and equi-joins over this table, so
many workbooks are processed in parallel and a large workbook is spread
over many tasks by (file, row) instead of being handled whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margin_engine.functions.months import base_name, month_from_filename
from margin_engine.functions.text import strip_ws

SURFACE_SHEET = "SUP_PINTADA"
STATEMENT_SHEET = "ESTADO_DE_RESULTADO"
SURFACE_COLUMNS = ["ARTICULO", "DESCRIPCIÓN", "CLIENTE", "NOMBRE", "TOTAL SUP."]
STATEMENT_COLUMNS = ["CLIENTE", "MALBEC", "NETO"]
HEADER_MARKER = "MALBEC"
LABOUR_LABEL = "MOD"
# Base names of the monthly surface workbooks: ER_*-*_SUPERFICIE.XLS* as a whole, case-sensitive.
WORKBOOK_NAME_PATTERN = r"(?s)^ER_.*-.*_SUPERFICIE\.XLS.*$"


def workbook_files(cells: DataFrame) -> DataFrame:
    """Every distinct file with its base name and the month text of its name."""
    files = cells.select("file").distinct()
    return files.select("file", base_name(F.col("file")).alias("base_name")).withColumn(
        "mes", month_from_filename(F.col("base_name"))
    )


def scan_workbook_files(cells: DataFrame, pattern: str = WORKBOOK_NAME_PATTERN) -> DataFrame:
    """Files whose base name matches the monthly workbook pattern."""
    return workbook_files(cells).filter(F.col("base_name").rlike(pattern))


def header_row(cells: DataFrame, sheet: str = STATEMENT_SHEET, marker: str = HEADER_MARKER) -> DataFrame:
    """Per file with the sheet: the first row having a cell that contains ``marker``
    in any letter case, else 0."""
    s = cells.filter(F.col("sheet") == sheet)
    hit = F.upper(F.col("value")).contains(marker.upper())
    return s.groupBy("file").agg(
        F.coalesce(F.min(F.when(hit, F.col("row"))), F.lit(0)).cast("int").alias("header_row")
    )


def header_positions(cells: DataFrame, sheet: str, names: list[str], header_rows: DataFrame | None = None) -> DataFrame:
    """(file, name, col): first column whose header text, trimmed, equals ``name``.

    The header row is row 0 unless ``header_rows`` gives one per file.
    """
    s = cells.filter(F.col("sheet") == sheet)
    if header_rows is None:
        h = s.filter(F.col("row") == 0)
    else:
        h = s.join(header_rows, "file").filter(F.col("row") == F.col("header_row"))
    return (
        h.select("file", strip_ws("value").alias("name"), "col")
        .filter(F.col("name").isin(names))
        .groupBy("file", "name")
        .agg(F.min("col").alias("col"))
    )


def sheet_table(cells: DataFrame, sheet: str, names: list[str], header_rows: DataFrame | None = None) -> DataFrame:
    """Rows under a sheet's header as named text columns, whatever each file's column order.

    One row per (file, row) below the header that holds any cell; a named
    column absent from a file, or an empty cell, is NULL.
    """
    pos = header_positions(cells, sheet, names, header_rows)
    body = cells.filter(F.col("sheet") == sheet)
    if header_rows is None:
        body = body.filter(F.col("row") > 0)
    else:
        body = body.join(header_rows, "file").filter(F.col("row") > F.col("header_row")).drop("header_row")
    named = body.select("file", "row", "col", "value").join(pos, ["file", "col"], "left")
    return named.groupBy("file", "row").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]
    )


def surface_table(cells: DataFrame) -> DataFrame:
    """The surface sheet's rows of every file whose surface header is complete.

    Unlike consolidation this asks nothing of the file's name or other sheets.
    """
    found = header_positions(cells, SURFACE_SHEET, SURFACE_COLUMNS).groupBy("file").count()
    complete = found.filter(F.col("count") == len(SURFACE_COLUMNS))
    return sheet_table(cells.join(complete, "file", "left_semi"), SURFACE_SHEET, SURFACE_COLUMNS)


def _names_map(pairs_col: str):
    """map<col, name> from a collected list of (name, col) structs, first column per name."""
    return F.map_from_entries(F.transform(F.col(pairs_col), lambda x: F.struct(x["col"], x["name"])))


def workbook_catalog(cells: DataFrame, pattern: str = WORKBOOK_NAME_PATTERN) -> DataFrame:
    """One row per listed file (base name matching ``pattern``): whether it can be
    consolidated, why not, the statement header row, and for each sheet a map
    from column position to required header name.

    Two passes over the cells: one aggregate per file for the decode error,
    the sheets present and the statement header row; and one over the cells
    that look like a required header, joined to those header rows. The name
    filter is applied in the scans, so unlisted files cost nothing more.

    ``reason`` is the first that applies: ``unreadable`` (the file has a row
    without a sheet, whose value is the ``message``), ``missing_sheet``, or
    ``missing_column`` (surface headers in row 0, statement headers in the row
    found by the marker text). A failure skips only that file.
    """
    listed = cells.filter(base_name(F.col("file")).rlike(pattern))
    statement = F.col("sheet") == STATEMENT_SHEET
    marker = F.when(statement, F.upper(F.col("value")).contains(HEADER_MARKER))
    flags = listed.groupBy("file").agg(
        F.max(F.col("sheet").isNull()).alias("unreadable"),
        F.coalesce(
            F.max(F.when(F.col("sheet").isNull() & (F.col("kind") == "error"), F.col("value"))),
            F.max(F.when(F.col("sheet").isNull(), F.col("value"))),
        ).alias("message"),
        F.max((F.col("sheet") == SURFACE_SHEET).cast("int")).alias("has_surface"),
        F.max(statement.cast("int")).alias("has_statement"),
        F.coalesce(F.min(F.when(marker, F.col("row"))), F.lit(0)).cast("int").alias("header_row"),
    )
    files = flags.select("file", base_name(F.col("file")).alias("base_name")).withColumn(
        "mes", month_from_filename(F.col("base_name"))
    )
    names = sorted(set(SURFACE_COLUMNS) | set(STATEMENT_COLUMNS))
    header_like = (
        listed.filter(F.col("sheet").isin(SURFACE_SHEET, STATEMENT_SHEET))
        .select("file", "sheet", "row", "col", strip_ws("value").alias("name"))
        .filter(F.col("name").isin(names))
    )
    in_header = F.when(F.col("sheet") == SURFACE_SHEET, F.col("row") == 0).otherwise(F.col("row") == F.col("header_row"))
    found = (
        header_like.join(flags.select("file", "header_row"), "file")
        .filter(in_header)
        .filter(F.when(F.col("sheet") == SURFACE_SHEET, F.col("name").isin(SURFACE_COLUMNS))
                .otherwise(F.col("name").isin(STATEMENT_COLUMNS)))
        .groupBy("file", "sheet", "name").agg(F.min("col").alias("col"))
        .groupBy("file").agg(
            F.collect_list(F.when(F.col("sheet") == SURFACE_SHEET, F.struct("name", "col"))).alias("surface_pairs"),
            F.collect_list(F.when(F.col("sheet") == STATEMENT_SHEET, F.struct("name", "col"))).alias("statement_pairs"),
        )
    )
    j = files.join(flags, "file").join(found, "file", "left")
    empty = F.array().cast("array<struct<name:string,col:int>>")
    j = j.withColumns({"surface_pairs": F.coalesce("surface_pairs", empty),
                       "statement_pairs": F.coalesce("statement_pairs", empty)})

    has_both = F.coalesce(F.col("has_surface") + F.col("has_statement"), F.lit(0)) == 2
    all_names = (F.size("surface_pairs") == len(SURFACE_COLUMNS)) & (F.size("statement_pairs") == len(STATEMENT_COLUMNS))
    reason = F.when(F.col("unreadable"), "unreadable").when(~has_both, "missing_sheet").when(~all_names, "missing_column")
    return j.select(
        "file", "base_name", "mes",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        F.when(F.col("unreadable"), F.col("message")).alias("message"),
        F.coalesce("header_row", F.lit(0)).alias("header_row"),
        _names_map("surface_pairs").alias("surface_names"),
        _names_map("statement_pairs").alias("statement_names"),
    )


def named_rows(cells: DataFrame, catalog: DataFrame, sheet: str, names: list[str], positions: list[int] = ()) -> DataFrame:
    """Rows of one sheet of the catalogued files as named text columns.

    Each cell gets its column's header name from the file's map; cells at or
    above the header row get none. Besides the named columns, ``positions``
    adds the raw value at those column positions (``c<N>``). One row per
    (file, row) holding any cell of the sheet.
    """
    names_col = "surface_names" if sheet == SURFACE_SHEET else "statement_names"
    hdr = F.lit(0) if sheet == SURFACE_SHEET else F.col("header_row")
    c = cells.filter(F.col("sheet") == sheet).select("file", "row", "col", "value").join(
        catalog.select("file", "header_row", names_col), "file"
    )
    c = c.withColumn("name", F.when(F.col("row") > hdr, F.element_at(F.col(names_col), F.col("col"))))
    return c.groupBy("file", "row").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names],
        *[F.max(F.when(F.col("col") == p, F.col("value"))).alias(f"c{p}") for p in positions],
        F.max((F.col("row") > hdr).cast("int")).alias("below_header"),
    )
