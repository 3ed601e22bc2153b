"""Clean the purchases ledger as entries stream in.

Rows are filtered and projected as in the batch ledger, then de-duplicated
on the five output values with streaming state: a repeat that arrives in a
later micro-batch, or after a restart, adds nothing. The file sink commits
each micro-batch exactly once, so the stored table holds each distinct
clean invoice once whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from margin_engine.plans.ledger import EXCLUDED_SUPPLIER, LEDGER_COLUMNS, _invoices, _project
from margin_engine.session import run_dir
from margin_engine.sources.tables import PURCHASE_ENTRIES
from margin_engine.streaming.common import read_stream, run_to_end, table_source, use_rocksdb_state


def clean_ledger_stream(raw: DataFrame, excluded: int | None = EXCLUDED_SUPPLIER) -> DataFrame:
    """Distinct clean invoices of a stream of raw ledger entries."""
    return _project(_invoices(raw, excluded)).dropDuplicates(LEDGER_COLUMNS)


def start_ledger_dedupe(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming clean-up; the table at ``table_path`` is appended to."""
    use_rocksdb_state(spark)
    raw = read_stream(spark, source_dir, PURCHASE_ENTRIES, file_glob, max_files_per_trigger)
    w = (
        clean_ledger_stream(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(table_path)


def run_ledger_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw ledger table through the clean-up and return the stored table."""
    base = run_dir(spark, "ledger_stream")
    run_to_end(start_ledger_dedupe(spark, table_source(data_dir, "purchase_entries"), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select(*LEDGER_COLUMNS)
