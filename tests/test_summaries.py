"""Size reports against brute-force counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from margin_engine.plans import conform, margin, reports, workbooks
from margin_engine.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_counts_within_five_percent(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    got = reports.run_approx_run_summary(spark, d).first()
    exact = {
        "customers": read_table(spark, d, "activity_rows").select("cod_cliente").dropna().distinct().count(),
        "items": conform.run_conform_activity(spark, d).select("articulo").dropna().distinct().count(),
        "products": read_table(spark, d, "supplier_doc_lines").select("descripcion").dropna().distinct().count(),
    }
    for k, v in exact.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_run_summary_counts(spark, odd):
    got = workbooks.run_run_summary(spark, odd).first()
    m = margin.run_item_margin(spark, odd)
    status = workbooks.run_workbook_file_status(spark, odd)
    assert got.n_files == status.count()
    assert got.n_files_ok == status.filter("ok").count()
    assert got.n_activity_rows == conform.run_conform_activity(spark, odd).count()
    assert got.n_margin_rows == m.count()
    assert got.n_customers == m.select("cod_cliente").dropna().distinct().count()
    assert got.n_periods == m.select("period").distinct().count()


def test_quarantine_and_margin_partition_the_activity(spark, odd):
    a = read_table(spark, odd, "activity_rows")
    q = conform.run_activity_quarantine(spark, odd)
    assert q.count() + margin.run_item_margin(spark, odd).count() == a.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"summary_row", "bad_month", "no_customer"}
    assert q.filter(F.col("reason").isNull()).count() == 0
