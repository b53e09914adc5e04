"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside.scratch import removed_afterwards
from courtside.sources.schemas import get_declared_schema
from courtside.sources.warehouse import Database


def read_feed(
    spark: SparkSession, input_dir: str, source: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, oldest first, using the declared schema of ``source``."""
    reader = spark.readStream.schema(get_declared_schema(source))
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    ).parquet(input_dir)


def start(
    stream: DataFrame,
    database: Database,
    job_name: str,
    batch_handler: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, batch_id)`` for each micro-batch.

    ``every`` is the trigger interval. If it is ``None``, the query processes all available data and stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with removed_afterwards(database.spark):
            batch_handler(batch_df, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.queryName(f"{job_name} in {database.location}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{database.location}/_checkpoints/{job_name}")
        .foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger)
        .start()
    )
