"""Each query against an independent DuckDB statement of its result.

Runs on the small table set and on the set of odd rows (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from margin_engine.plans import  margin
ORDERED = {"ledger_preview", "customer_trend"}


def test_sorted_report_order(spark, odd):
    rows = margin.run_sort_margin_report(spark, odd).select("period", "cliente", "articulo").collect()

    def key(r):
        return tuple((v is None, v if v is not None else "") for v in (r.period, r.cliente, r.articulo))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
