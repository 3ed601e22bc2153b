"""Streaming jobs: rows landing in several files and rounds, with a restart in between,
end with exactly the batch result."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from margin_engine.plans.conform import conform_activity, conform_cost_pools
from margin_engine.plans.jobs import read_margin_table
from margin_engine.plans.ledger import purchase_ledger
from margin_engine.plans.margin import item_margin, run_item_margin
from margin_engine.plans.workbooks import run_consolidate_activity, run_workbook_file_status
from margin_engine.sources.tables import SCHEMAS, read_table
from margin_engine.streaming.common import run_to_end
from margin_engine.streaming.ledger import run_ledger_stream_dedupe, start_ledger_dedupe
from margin_engine.streaming.margin import run_activity_stream_margin, start_margin_stream
from margin_engine.streaming.spend import run_spend_stream_monthly
from margin_engine.streaming.workbooks import new_cells, read_ingested_activity, read_ingested_status, start_workbook_ingest


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ledger_stream_with_restart(spark, odd, tmp_path):
    raw = read_table(spark, odd, "purchase_entries")
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    late = F.coalesce(F.year("fecha") >= 2025, F.lit(True))
    # Second round repeats some rows of the first, as a re-export would.
    raw.filter(~late).repartition(3).write.parquet(f"{landing}/round=1")
    run_to_end(start_ledger_dedupe(spark, landing, table, ck, max_files_per_trigger=1))
    raw.filter(late).unionByName(raw.filter(~late).limit(50)).repartition(3).write.parquet(f"{landing}/round=2")
    run_to_end(start_ledger_dedupe(spark, landing, table, ck, max_files_per_trigger=1))
    _same(spark.read.parquet(table).select("fecha", "contacto", "concepto", "neto", "mes"), purchase_ledger(raw))


def test_margin_stream_refreshes_months_of_late_rows(spark, odd, tmp_path):
    rows, pools = read_table(spark, odd, "activity_rows"), conform_cost_pools(read_table(spark, odd, "cost_pools"))
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    for number, part in enumerate(rows.randomSplit([1.0, 1.0], seed=3)):
        part.repartition(2).write.parquet(f"{landing}/round={number}")
        run_to_end(start_margin_stream(spark, landing, pools, table, ck, max_files_per_trigger=1))
    found, expected = read_margin_table(spark, f"{table}/margin"), run_item_margin(spark, odd)
    # Sums of parts may differ in the last bits of a double.
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])
    _same(rounded(found), rounded(expected))


def test_workbook_ingest_ignores_a_path_that_lands_again(spark, sf001, tmp_path):
    cells = read_table(spark, sf001, "workbook_cells")
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    # The second landing repeats every workbook with other areas.
    changed = cells.withColumn("value", F.when(F.col("kind") == "number", "1").otherwise(F.col("value")))
    for number, part in enumerate([cells, changed]):
        part.repartition(2, "file").write.parquet(f"{landing}/round={number}")
        run_to_end(start_workbook_ingest(spark, landing, table, ck, max_files_per_trigger=1))
    _same(read_ingested_activity(spark, table), run_consolidate_activity(spark, sf001))


def test_workbook_cells_may_land_in_several_files(spark, odd, tmp_path):
    cells = read_table(spark, odd, "workbook_cells")
    landing, table, ck = (str(tmp_path / x) for x in ("landing", "table", "ck"))
    # Every workbook's cells are spread over both rounds and all files, with a restart in between.
    for number, part in enumerate(cells.randomSplit([1.0, 1.0], seed=5)):
        part.repartition(3).write.parquet(f"{landing}/round={number}")
        run_to_end(start_workbook_ingest(spark, landing, table, ck, max_files_per_trigger=2))
    _same(read_ingested_activity(spark, table), run_consolidate_activity(spark, odd))
    status = read_ingested_status(spark, table).drop("batch_id")
    _same(status, run_workbook_file_status(spark, odd))


def _store_in_files(spark, target, name, rows):
    """Store made-up rows as a table that is a folder of several files; columns not given are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(full, schema).repartition(3).write.parquet(f"{target}/{name}.parquet")


def test_margin_stream_reads_a_table_of_several_files(spark, tmp_path):
    activity = [
        {"mes": f"2025-0{i % 3 + 1}", "articulo": str(i), "cod_cliente": i % 2 + 1, "m2": D(i), "ingresos": D(100), "cv_mod": D(7)}
        for i in range(1, 13)
    ]
    _store_in_files(spark, tmp_path, "activity_rows", activity)
    _store_in_files(spark, tmp_path, "cost_pools", [{"mes": "2025-01", "total_pintura": D(50), "total_quimicos": D(20)}])
    found = run_activity_stream_margin(spark, str(tmp_path))
    pools = conform_cost_pools(read_table(spark, str(tmp_path), "cost_pools"))
    assert found.count() == 12
    _same(found, item_margin(conform_activity(read_table(spark, str(tmp_path), "activity_rows"), dated_only=True), pools))


def test_ledger_stream_reads_a_table_of_several_files(spark, tmp_path):
    rows = [{"cpte": f"FCA {i}", "fecha": date(2025, 1, i), "contacto": "(7) Acme", "neto": D(i)} for i in range(1, 10)]
    _store_in_files(spark, tmp_path, "purchase_entries", rows)
    found = run_ledger_stream_dedupe(spark, str(tmp_path))
    assert found.count() == 9
    _same(found, purchase_ledger(read_table(spark, str(tmp_path), "purchase_entries")))


def test_landed_cells_are_shuffled_once_to_find_the_new_ones(spark):
    cells = spark.createDataFrame([("a", "S", 0, i, 0, "x", "text") for i in [0, 1, 2, 3, 3, None]], SCHEMAS["workbook_cells"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = new_cells(cells, cells.filter("row < 3"))
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # the landed and the known cells, once each
    assert sorted(str(r.row) for r in new.collect()) == ["3", "None"]
