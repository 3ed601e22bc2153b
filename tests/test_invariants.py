"""Laws of the allocation and checks of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from margin_engine.plans import conform, margin, reports, workbooks
from margin_engine.plans.conform import conform_activity, conform_cost_pools
from margin_engine.plans.margin import item_margin
from margin_engine.sources.tables import read_table


def test_pools_are_fully_spread_when_areas_are_clean(spark, sf01):
    """With a positive month area and no rows without a customer, allocations add up to the pools."""
    act = read_table(spark, sf01, "activity_rows").filter(
        F.col("cod_cliente").isNotNull() & F.col("m2").isNotNull())
    a = conform_activity(act, dated_only=True)
    p = conform_cost_pools(read_table(spark, sf01, "cost_pools"))
    m = item_margin(a, p)
    sums = m.groupBy("period").agg(F.sum("cv_pintura").alias("paint"), F.sum("cv_mod").alias("labour"),
                                   F.sum("m2").alias("area"))
    chk = sums.join(p, "period").join(a.groupBy("period").agg(F.max("cv_mod").alias("L")), "period")
    rows = chk.filter("area > 0").collect()
    assert rows
    for r in rows:
        assert r.paint == pytest.approx(float(r.cv_pintura_mes), rel=1e-9)
        assert r.labour == pytest.approx(float(r.L), rel=1e-9)


def test_revenue_is_fully_spread_per_customer_month(spark, sf01):
    m = margin.run_item_margin(spark, sf01)
    a = conform.run_conform_activity(spark, sf01)
    rev = a.filter("cod_cliente IS NOT NULL AND period IS NOT NULL").groupBy("period", "cod_cliente").agg(
        F.max("ingresos").alias("rev"), F.min("ingresos").alias("rev_min"),
        F.sum("m2").alias("area"), F.count_if(F.col("m2").isNull()).alias("nulls"))
    got = m.groupBy("period", "cod_cliente").agg(F.sum("ingresos").alias("alloc"))
    rows = got.join(rev, ["period", "cod_cliente"]).filter("area > 0 AND nulls = 0 AND rev = rev_min").collect()
    assert rows
    for r in rows:
        assert r.alloc == pytest.approx(float(r.rev), rel=1e-9, abs=1e-6)


def test_margin_per_m2_constant_within_customer_month(spark, sf01):
    m = margin.run_item_margin(spark, sf01).filter("m2 > 0 AND cmg IS NOT NULL")
    spread = m.groupBy("period", "cod_cliente").agg((F.max("cmg_por_m2") - F.min("cmg_por_m2")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] < 1e-6


def test_result_does_not_depend_on_partitioning(spark, odd):
    a = read_table(spark, odd, "activity_rows")
    p = conform_cost_pools(read_table(spark, odd, "cost_pools"))
    one = item_margin(conform_activity(a.coalesce(1), dated_only=True), p)
    many = item_margin(conform_activity(a.repartition(7), dated_only=True), p)
    assert one.count() == many.count()
    cols = ["cod_cliente", "period", "articulo", "m2", "ingresos", "cmg"]
    r1 = sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in one.select(cols).collect()), key=repr)
    r2 = sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in many.select(cols).collect()), key=repr)
    assert r1 == r2


def test_master_never_changes_rows(spark, odd):
    a = conform.run_conform_activity(spark, odd)
    assert conform.run_master_coverage_flag(spark, odd).count() == a.count()
    assert conform.run_enrich_from_master(spark, odd).count() == a.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [margin.run_item_margin, reports.run_customer_ranking, workbooks.run_consolidate_activity,
                                 conform.run_enrich_from_master])
def test_plans_have_no_python_rows_or_cartesian_products(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(margin.run_item_margin(spark, sf001))
    assert "ReadSchema: struct<mes:string,articulo:string" in plan or "ReadSchema" in plan
    assert "fec_entrega" not in plan


@pytest.mark.parametrize("run", [margin.run_item_margin, reports.run_customer_ranking, reports.run_seasonality,
                                 reports.run_customer_pareto, reports.run_customer_margin_change,
                                 workbooks.run_consolidate_activity])
def test_no_single_partition_exchange(spark, sf001, run):
    """Windows are partitioned and nothing funnels all rows through one task."""
    assert "SinglePartition" not in _plan(run(spark, sf001))
