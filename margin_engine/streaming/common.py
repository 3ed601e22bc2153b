"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from margin_engine.sources.tables import table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and checkpointed
    incrementally) unless the session already chose a state store."""
    if spark.conf.get(_PROVIDER_KEY, None) in (None, ""):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir``."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def table_source(data_dir: str, name: str) -> str:
    """The source of a stream over a stored table, be it one file or a folder of files.

    It is a pattern that only the table matches, because a plain path has to be a folder.
    """
    return table_path(data_dir, f"{{{name}}}")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
