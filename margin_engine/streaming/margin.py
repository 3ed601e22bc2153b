"""Keep the stored item margin current while the plants' activity streams in.

A new row changes its month's area total and so the margin of every row of
that month. Each micro-batch is therefore added to a stored copy of the
activity, partitioned by period, and the months that received rows are
computed again from that copy and replaced. Other months stay as stored, and
no row is too late. A batch that is replayed after a failure replaces its own
earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from margin_engine.plans.conform import ACTIVITY_COLUMNS, conform_activity, conform_cost_pools
from margin_engine.plans.jobs import read_margin_table
from margin_engine.plans.margin import item_margin
from margin_engine.session import run_dir
from margin_engine.sources.tables import ACTIVITY_ROWS, read_table
from margin_engine.streaming.common import read_stream, run_to_end, table_source


def start_margin_stream(
    spark: SparkSession,
    source_dir: str,
    pools: DataFrame,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh of ``table_path``: ``activity`` by batch and period, ``margin`` by period.

    ``pools`` are the conformed monthly cost pools.
    """
    activity_path = f"{table_path}/activity"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows, mine = conform_activity(batch, dated_only=True), f"{activity_path}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy("period").parquet(mine)
        # One value per calendar month of the batch, read from the folder names' column alone.
        written = spark.read.schema(rows.schema).parquet(mine)
        periods = [r.period for r in written.select("period").distinct().collect()]
        if not periods:
            return
        history = spark.read.schema(rows.schema).option("basePath", activity_path).parquet(f"{activity_path}/batch_id=*")
        touched = history.filter(F.col("period").isin(periods)).select(*ACTIVITY_COLUMNS)
        margin = item_margin(touched, pools).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        margin.partitionBy("period").parquet(f"{table_path}/margin")

    stream = read_stream(spark, source_dir, ACTIVITY_ROWS, file_glob, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_activity_stream_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the activity table into the stored margin and return the margin."""
    base, pools = run_dir(spark, "margin-stream"), conform_cost_pools(read_table(spark, data_dir, "cost_pools"))
    run_to_end(start_margin_stream(spark, table_source(data_dir, "activity_rows"), pools, f"{base}/table", f"{base}/checkpoint"))
    return read_margin_table(spark, f"{base}/table/margin")
