"""Workbook outputs against results worked out by hand, on cells made up for the test."""

from datetime import date
from decimal import Decimal

import pytest

from margin_engine.plans import workbooks
from margin_engine.plans.conform import conform_cost_pools
from margin_engine.plans.jobs import LEDGER_KEY, merge_ledger_batch, read_ledger_table, workbooks_to_margin_job
from margin_engine.plans.ledger import delivery_dates, run_purchase_ledger
from margin_engine.sources.csv import read_regional_csv
from margin_engine.sources.tables import ACTIVITY_ROWS, read_table

SURFACE = ["ARTICULO", "DESCRIPCIÓN", "CLIENTE", "NOMBRE", "TOTAL SUP."]
STATEMENT = ["CLIENTE", "NOMBRE", "MALBEC", "NETO"]
GOOD = "/in/ER_01-2025_SUPERFICIE.XLSX"


def sheet(file, name, rows):
    return [
        (file, name, 0, r, c, value, "text") for r, row in enumerate(rows) for c, value in enumerate(row) if value is not None
    ]


def workbook(file, surface=SURFACE, statement=STATEMENT, sheets=("SUP_PINTADA", "ESTADO_DE_RESULTADO")):
    items = [
        ["371.0", "door", "10.0", "A", "2.5"],
        ["A-1", "gate", " ", "B", "s/d"],
        ["5", "bar", None, "C", "1"],
        [" total ", None, None, None, "3"],
        ["TOTAL", None, None, None, "1.5"],
    ]
    return sheet(file, sheets[0], [surface, *items]) + sheet(file, sheets[1], [statement, ["10", "A", "7", "0.25"], [" ", "B", "9", "9"]])


@pytest.fixture(scope="module")
def cells(spark):
    name = "/in/ER_{}-2025_SUPERFICIE.XLSX".format
    rows = workbook(GOOD) + workbook("/in/other name.xlsx")
    rows += workbook(name("02")) + [(name("02"), None, None, None, None, "cut off", "error")]
    rows += workbook(name("03"), sheets=("SUP_PINTADA", "ESTADO"), surface=["x"] * 5)
    rows += workbook(name("04"), statement=["CLIENTE", "NOMBRE", "Malbec", "NETO"])
    rows += workbook(name("05"), surface=SURFACE[:4] + ["TOTAL"])
    return spark.createDataFrame(rows, "file string, sheet string, sheet_index int, row int, col int, value string, kind string")


def test_file_status(cells):
    found = {r.file.removeprefix("/in/ER_")[:2]: (r.ok, r.reason, r.message) for r in workbooks.workbook_status(cells).collect()}
    assert found == {
        "01": (True, None, None),
        "02": (False, "unreadable", "cut off"),
        "03": (False, "missing_sheet", None),
        "04": (False, "missing_column", None),
        "05": (False, "missing_column", None),
    }


def test_surface_rows_come_from_every_complete_sheet(cells):
    found = workbooks.surface_table(cells).groupBy("file").count().collect()
    assert {r.file.split("/")[-1][:5]: r["count"] for r in found} == {"ER_01": 5, "other": 5, "ER_02": 5, "ER_04": 5}


def test_revenue_lookup_and_total_check(cells):
    ok = workbooks.catalog(cells).filter("ok")
    found = {r.row: (r.code, r.ingresos) for r in workbooks.surface_revenue_lookup(cells, ok).collect()}
    none = (None, Decimal("0.00"))
    assert found == {1: ("10", Decimal("7.25")), 2: none, 3: none, 4: none, 5: none}
    check = workbooks.surface_total_check(cells).collect()
    assert [tuple(r) for r in check] == [(GOOD, Decimal("4.5"), Decimal("3.5"), Decimal("-1.0"), 1)]


def test_unattributed_revenue(cells):
    found = [tuple(r) for r in workbooks.unattributed_revenue(cells).collect()]
    assert found == [(GOOD, Decimal("7.25"), Decimal("7.25"), Decimal("0.00"), 1, 0)]


def test_delivery_dates(spark):
    dates = {
        "03/02/2025": date(2025, 2, 3), " 2024-02-29\t": date(2024, 2, 29), "29/02/2024": date(2024, 2, 29),
        "29/02/2025": None, "3/2/2025": None, "02/13/2025": None, "2025-02": None, "0000-01-01": None, "x": None, " ": None, None: None,
    }
    raw = spark.createDataFrame([(text,) for text in [*dates, "x"]], "fec_entrega string")
    found = {r.text: (r.fecha, r.malformed) for r in delivery_dates(raw).collect()}
    assert found == {t: (d, d is None and bool((t or "").strip())) for t, d in dates.items()}


def test_merge_starts_from_a_batch_without_invoices(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "purchase_entries")
    path = str(tmp_path / "ledger")
    assert merge_ledger_batch(spark, raw.filter("cpte LIKE 'PA%'"), path) == 0
    merge_ledger_batch(spark, raw, path)
    assert merge_ledger_batch(spark, raw, path) == 0
    found, expected = read_ledger_table(spark, path).select(*LEDGER_KEY), run_purchase_ledger(spark, sf001).select(*LEDGER_KEY)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_workbooks_to_margin_writes_its_side_outputs(spark, sf001, tmp_path):
    cells, pools = read_table(spark, sf001, "workbook_cells"), conform_cost_pools(read_table(spark, sf001, "cost_pools"))
    margin = workbooks_to_margin_job(cells, pools, str(tmp_path))
    activity = workbooks.consolidate_activity(cells)
    assert 0 < margin.count() <= activity.count()
    assert spark.read.parquet(str(tmp_path / "workbook_status")).count() == workbooks.workbook_status(cells).count()
    assert read_regional_csv(spark, str(tmp_path / "activity"), ACTIVITY_ROWS).count() == activity.count()
    assert any((tmp_path / "reconcile_january").glob("*.csv"))
