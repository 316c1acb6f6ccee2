"""Helpers for creating streaming sources and running streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgercast.sources.filesystem import Location

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function that returns its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def upserting(
        cls,
        changes: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame], None],
        read: Callable[[], DataFrame],
    ) -> "StreamJob":
        """Build a ``foreachBatch`` job. ``process_batch`` must be idempotent: Spark replays the last batch after a crash."""
        writer = changes.writeStream.outputMode("update").option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        return cls(
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)), read
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self.writer.trigger(processingTime=interval).start()


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``."""
    # By default Spark ignores files that are a week older than the newest it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def replay(df: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches, to backfill a stream from historical data.

    A file source cannot split a file across batches, so the rows are first staged as multiple files in ``folder``.
    """
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        folder
    )
    return replay_files(df.sparkSession, folder, df.schema, n_batches)


def replay_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the existing Parquet files in ``folder`` in about ``n_batches`` micro-batches."""
    return watch_folder(
        spark,
        folder,
        schema,
        math.ceil(Location(spark, folder).count("*.parquet") / n_batches),
    )
