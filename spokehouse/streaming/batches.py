"""Streaming file sources and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.schemas import SOURCE_TABLES
from spokehouse.warehouse import Warehouse

# By default Spark skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a stream of the Parquet files arriving under ``input_dir``."""
    reader = spark.readStream.schema(SOURCE_TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True).parquet(
        str(input_dir)
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a batch name that is stable across replays.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes the available data and terminates. In both cases it resumes from its checkpoint.
    """

    def process_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint can't reuse old batch names.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id[:8]}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_named_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )
