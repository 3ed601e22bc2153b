"""Keep the monthly supplier spend current as document lines stream in.

Lines are classified and parsed as in the batch job and summed per month
in streaming state (one row per month, so the state stays small). Each
micro-batch emits only the months it changed and replaces just those
months' partitions of the stored table, so late lines of earlier months
update their month, nothing is dropped, and the other months are never
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from margin_engine.plans.spend import SPEND_COLUMNS, finish_monthly, spend_lines, spend_sums
from margin_engine.session import run_dir
from margin_engine.sources.tables import SUPPLIER_DOC_LINES
from margin_engine.streaming.common import read_stream, run_to_end, table_source, use_rocksdb_state


def monthly_spend_stream(lines: DataFrame) -> DataFrame:
    """Running exact sums per month and category column (unrounded)."""
    return spend_lines(lines).groupBy("MES").agg(*spend_sums())


def start_spend_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running monthly spend; changed months of ``table_path`` are replaced each batch."""
    use_rocksdb_state(spark)
    lines = read_stream(spark, source_dir, SUPPLIER_DOC_LINES, file_glob, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        (
            finish_monthly(batch).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("MES")
            .parquet(table_path)
        )

    w = (
        monthly_spend_stream(lines)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_spend_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the supplier lines table through the running spend and return the stored table."""
    base = run_dir(spark, "spend_stream")
    run_to_end(start_spend_stream(spark, table_source(data_dir, "supplier_doc_lines"), f"{base}/table", f"{base}/checkpoint"))
    return read_spend_table(spark, f"{base}/table")


def read_spend_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored monthly spend, MES first."""
    schema = T.StructType(
        [T.StructField(name, T.DecimalType(28, 2)) for name, _, _ in SPEND_COLUMNS] + [T.StructField("MES", T.StringType())]
    )
    df = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
    return df.select("MES", *[name for name, _, _ in SPEND_COLUMNS])
