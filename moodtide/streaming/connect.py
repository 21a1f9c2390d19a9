"""Source and sink helpers shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from moodtide.session import SHUFFLE_PARTITIONS_KEY
from moodtide.sources.tables import BatchId


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger, rate limit and parallelism settings for a file stream.

    The query stops after processing all available data, unless ``follow`` is set. Each micro-batch reads
    all new files, or the oldest ``max_files``, so that a large backlog is committed incrementally.

    Each shuffle and state partition adds overhead to every batch, so ``partitions`` defaults to one per
    core. Spark fixes that number on a stream's first run.
    """

    follow: bool = False
    max_files: int | None = None
    partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Stream Parquet files from ``path`` and its subdirectories."""
        return self.reader(spark).schema(schema).parquet(path)

    def run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        # A query copies the session config on start, so the original value can be restored right afterwards.
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            self.partitions or spark.sparkContext.defaultParallelism,
        )
        try:
            query = (
                writer if self.follow else writer.trigger(availableNow=True)
            ).start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
        query.awaitTermination()


def build_foreach_batch_writer(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch`` with a ``BatchId``, so tables can skip replays after a restart."""
    source = checkpoint_dir.rsplit("/", 1)[1]
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(
        lambda batch_df, batch_no: process_batch(batch_df, BatchId(source, batch_no))
    )
