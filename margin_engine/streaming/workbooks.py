"""Consolidate plant workbooks continuously as their cells land.

The landing folder receives Parquet files of the cell table. A workbook's cells
may come in several of them, at any time: every micro-batch stores the cells
that are new, and consolidates the workbooks that got some from all their cells
so far. What a later batch finds for a workbook replaces what earlier ones found.

Each batch writes under its own batch folder and replaces that folder if it is
replayed after a failure, so a restart never duplicates rows. The first value of
a cell counts: a path that lands again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from margin_engine.functions.months import base_name, month_from_filename
from margin_engine.plans.workbooks import catalog, consolidate_activity, workbook_status
from margin_engine.session import path_exists, stored
from margin_engine.sources.tables import WORKBOOK_CELLS
from margin_engine.streaming.common import read_stream

ACTIVITY_OUT = ["file", "row", "mes", "articulo", "descripcion", "cod_cliente", "cliente", "m2", "ingresos", "cv_mod"]
STATUS_SCHEMA = "file string, ok boolean, reason string, message string, batch_id bigint"
CELL = ["file", "sheet_index", "row", "col"]
MONTHLY_CELLS = T.StructType([*WORKBOOK_CELLS, T.StructField("month", T.StringType())])


def earlier_cells(spark: SparkSession, path: str, batch_id: int, months: list[str]) -> DataFrame:
    """Cells that earlier batches stored for workbooks of some months; a replayed batch does not see its first attempt."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], WORKBOOK_CELLS)
    stored_schema = T.StructType([*MONTHLY_CELLS, T.StructField("batch_id", T.LongType())])
    known = spark.read.schema(stored_schema).parquet(path).filter((F.col("batch_id") < batch_id) & F.col("month").isin(months))
    return known.drop("batch_id", "month")


def new_cells(landed: DataFrame, known: DataFrame) -> DataFrame:
    """The landed cells at places that hold none yet, each place once.

    Repeats are dropped by the same key that the join uses, so the landed cells are shuffled and sorted once for both.
    """
    place = F.struct(*CELL)
    once = landed.withColumn("place", place).dropDuplicates(["place"])
    return once.join(known.select(place.alias("seen")), F.col("place") == F.col("seen"), "left_anti").drop("place")


def start_workbook_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental consolidation into ``table_path``."""
    cells = read_stream(spark, landing_dir, WORKBOOK_CELLS, None, max_files_per_trigger)
    month = month_from_filename(base_name(F.col("file"))).alias("month")

    def consolidate(batch: DataFrame, batch_id: int) -> None:
        # Cells are stored by the month in the workbook's name, so that old months are not read again.
        landed = stored(batch.select(*WORKBOOK_CELLS.names, month), "landed-cells")
        months = [row["month"] for row in landed.select("month").distinct().collect()]
        path = f"{table_path}/cells"
        mine, known = f"{path}/batch_id={batch_id}", earlier_cells(spark, path, batch_id, months)
        new_cells(landed, known).write.mode("overwrite").partitionBy("month").parquet(mine)
        new = spark.read.schema(MONTHLY_CELLS).parquet(mine).drop("month")
        workbooks = stored(known.join(new.select("file").distinct(), "file", "left_semi").unionByName(new), "workbook-cells")
        cat = catalog(workbooks)
        consolidate_activity(workbooks, cat).write.mode("overwrite").parquet(f"{table_path}/activity/batch_id={batch_id}")
        workbook_status(workbooks, cat).write.mode("overwrite").parquet(f"{table_path}/status/batch_id={batch_id}")

    w = cells.writeStream.foreachBatch(consolidate).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested_status(spark: SparkSession, table_path: str) -> DataFrame:
    """(file, ok, reason, message, batch_id): every landed workbook as the last batch that brought cells of it found it."""
    found = spark.read.schema(STATUS_SCHEMA).parquet(f"{table_path}/status")
    last = found.groupBy("file").agg(F.max_by(F.struct("ok", "reason", "message", "batch_id"), "batch_id").alias("last"))
    return last.select("file", "last.*")


def read_ingested_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """The consolidated activity of every workbook that has landed."""
    last = read_ingested_status(spark, table_path).filter("ok").select("file", "batch_id")
    return spark.read.parquet(f"{table_path}/activity").join(last, ["file", "batch_id"], "left_semi").select(*ACTIVITY_OUT)
