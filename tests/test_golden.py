"""Golden cases: small hand-made inputs with results worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from margin_engine.operators import quality
from margin_engine.plans.conform import conform_activity, conform_cost_pools
from margin_engine.plans.ledger import purchase_ledger
from margin_engine.plans.margin import item_margin
from margin_engine.plans.workbooks import consolidate_activity, labour_rows, ok_catalog, catalog, statement_figures, statement_rows, statement_revenue
from margin_engine.sources.tables import ACTIVITY_ROWS, COST_POOLS, PURCHASE_ENTRIES, WORKBOOK_CELLS


def _ledger_row(cpte, fecha, contacto, concepto, neto):
    return (cpte, fecha, "$", D("1"), neto, D("0"), D("0"), neto, contacto, None, concepto, None, "u", None, None, None)


def test_purchase_ledger(spark):
    d = dt.date
    rows = [
        _ledger_row("FC-A-1-1", d(2025, 1, 2), "(30001) ALFA SA", None, D("-100.00")),
        _ledger_row("FC-A-1-2", d(2025, 1, 2), "(30001) ALFA SA", None, D("-100.00")),
        _ledger_row("PA-A-1-1", d(2025, 1, 3), "(30001) ALFA SA", None, D("100.00")),
        _ledger_row("FC-A-1-3", d(2025, 2, 10), "(30002) EMPRENDIMIENTOS", "POLVO", D("-500.00")),
        _ledger_row("FC-A-1-4", d(2025, 3, 1), None, "FLETE", D("-20.00")),
        _ledger_row("FC-A-1-5", None, None, None, None),
        _ledger_row(None, d(2025, 3, 1), "(30003) X", None, D("-1.00")),
        _ledger_row(" FC-A-1-6", d(2025, 3, 1), "(30003) X", None, D("-1.00")),
    ]
    got = sorted(purchase_ledger(spark.createDataFrame(rows, PURCHASE_ENTRIES)).collect(), key=lambda r: r.fecha)
    assert [tuple(r) for r in got] == [
        (d(2025, 1, 2), "(30001) ALFA SA", None, D("-100.00"), 1),
        (d(2025, 3, 1), None, "FLETE", D("-20.00"), 3),
    ]


FILE = "/plant/ER_01-2025_SUPERFICIE.XLSX"


def _cells():
    out = []
    surface = [
        ["ARTICULO", "DESCRIPCIÓN", "CLIENTE", "NOMBRE", "TOTAL SUP."],
        ["371", "PANEL", "10.0", "ALFA", "60"],
        ["372", "MARCO", "10.0", "ALFA", "20"],
        ["500", "REJA", "20.0", "BETA", "20"],
        ["800", "TUBO", "50.0", "EPSILON", "5"],
        ["TOTAL", None, None, None, "105"],
    ]
    statement = [
        ["ESTADO DE RESULTADO", None, None, None],
        ["CLIENTE", "NOMBRE", "MALBEC", "NETO"],
        ["10", "ALFA", "400", "500"],
        ["10", "ALFA", None, "100"],
        ["20", "BETA", "s/d", "150"],
        ["40", "DELTA", "0", "70"],
        [" mod ", None, "50", "150"],
        ["MOD", None, "1", "1"],
    ]
    for sheet, idx, grid in (("SUP_PINTADA", 0, surface), ("ESTADO_DE_RESULTADO", 1, statement)):
        for r, values in enumerate(grid):
            for c, v in enumerate(values):
                if v is not None:
                    out.append((FILE, sheet, idx, r, c, v, "text"))
    out.append(("/plant/ER_02-2025_SUPERFICIE.XLSX", None, None, None, None, "File is not a zip archive", "error"))
    out.append(("/plant/ER_03-2025_SUPERFICIE.XLSX", "SUP_PINTADA", 0, 0, 0, "ARTICULO", "text"))
    return out


def test_consolidate_workbook(spark):
    cells = spark.createDataFrame(_cells(), WORKBOOK_CELLS)
    got = sorted(tuple(r)[2:] for r in consolidate_activity(cells).collect())
    assert got == sorted([
        ("01-2025", "371", "PANEL", 10, "ALFA", D("60.0000"), D("1000.00"), D("200.00")),
        ("01-2025", "372", "MARCO", 10, "ALFA", D("20.0000"), D("1000.00"), D("200.00")),
        ("01-2025", "500", "REJA", 20, "BETA", D("20.0000"), D("150.00"), D("200.00")),
        ("01-2025", "800", "TUBO", 50, "EPSILON", D("5.0000"), D("0.00"), D("200.00")),
        ("01-2025", "0", None, None, None, D("105.0000"), D("0.00"), D("200.00")),
    ])
    ok = ok_catalog(catalog(cells))
    rev = {(r.code): r.revenue for r in statement_revenue(statement_figures(statement_rows(cells, ok))).collect()}
    assert rev == {"10": D("1000.00"), "20": D("150.00"), "40": D("70.00"), " mod ": D("200.00"), "MOD": D("2.00")}
    assert [tuple(r)[1:] for r in labour_rows(statement_figures(statement_rows(cells, ok)), ok).collect()] == [(D("200.00"), 2)]


def _activity(spark):
    rows = [
        ("ene-25", "371", "PANEL", 10, "ALFA", "60", "1000", "200"),
        ("ene-25", "372", "MARCO", 10, "ALFA", "20", "1000", "200"),
        ("ene-25", "500", "REJA", 20, "BETA", "20", "150", "200"),
        ("ene-25", "501", "TAPA", 20, "BETA", "0", "150", "200"),
        ("ene-25", "600", "SOPORTE", 30, "GAMMA", "0", "90", "200"),
        ("ene-25", "0", "TOTAL", None, None, "100", "0", "200"),
        ("feb-25", "371", "PANEL", 10, "ALFA", "30", "600", "80"),
        ("feb-25", "700", "SUELTO", None, None, "10", "0", "80"),
        ("mar-25", "371", "PANEL", 10, "ALFA", "50", "500", "100"),
        ("abr-25", "371", "PANEL", 10, "ALFA", "0", "70", "40"),
    ]
    typed = [r[:5] + tuple(D(x) for x in r[5:]) for r in rows]
    pools = [("2025-01", None, D("300"), None, D("100"), None), ("2025-02", None, D("120"), None, D("40"), None),
             ("2025-04", None, D("10"), None, D("5"), None)]
    return (conform_activity(spark.createDataFrame(typed, ACTIVITY_ROWS), dated_only=True),
            conform_cost_pools(spark.createDataFrame(pools, COST_POOLS)))


def test_item_margin(spark):
    margin = item_margin(*_activity(spark))
    got = {(r.articulo, r.mes): (r.ingresos, r.cv_pintura, r.cv_quimicos, r.cv_mod, r.cmg, r.cmg_por_m2)
           for r in margin.collect()}
    expected = {
        ("000371", 1): (750, 180, 60, 120, 390, 6.5),
        ("000372", 1): (250, 60, 20, 40, 130, 6.5),
        ("000500", 1): (150, 60, 20, 40, 30, 1.5),
        ("000501", 1): (0, 0, 0, 0, 0, None),
        ("000600", 1): (None, 0, 0, 0, None, None),
        ("000371", 2): (600, 90, 30, 60, 420, 14),
        ("000371", 3): (500, None, None, 100, None, None),
        ("000371", 4): (None, None, None, None, None, None),
    }
    assert set(got) == set(expected)
    for k, want in expected.items():
        for g, w in zip(got[k], want):
            assert (g is None and w is None) or g == pytest.approx(w), (k, got[k], want)


def test_reconcile_january(spark):
    margin = item_margin(*_activity(spark))
    targets = spark.createDataFrame(
        [("Sigma ingresos", 1200.0, 0.05, "DURO"), ("Sigma m2", 101.0, 0.001, "DURO"),
         ("Sigma CV", 500.0, None, "INFO"), ("Sigma cmg", 0.0, None, "INFO")], quality.TARGET_SCHEMA)
    got = {r.metric: (r.actual, r.deviation_pct, r.verdict)
           for r in quality.reconcile_period(margin, targets, "2025-01-01").collect()}
    assert got["Sigma ingresos"][0] == pytest.approx(1150) and got["Sigma ingresos"][2] == "OK"
    assert got["Sigma ingresos"][1] == pytest.approx(-4.1666666)
    assert got["Sigma m2"][0] == pytest.approx(100) and got["Sigma m2"][2] == "FALLA"
    assert got["Sigma CV"][0] == pytest.approx(600) and got["Sigma CV"][1] == pytest.approx(20) and got["Sigma CV"][2] == "--"
    assert got["Sigma cmg"][0] == pytest.approx(550) and got["Sigma cmg"][1] == 0 and got["Sigma cmg"][2] == "--"
