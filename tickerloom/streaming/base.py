"""Base class and stream reader shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sinks.batches import BatchTable, TableSpec
from tickerloom.sources.landed import SCHEMAS
from tickerloom.workspace import Folder


def read_stream(
    spark: SparkSession, input_path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `input_path`, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(input_path)


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint in `folder`. Reusing the folder resumes from the checkpoint."""

    # The landed tables that `start` takes as input streams, and the job's output table.
    sources: tuple[str, ...]
    result: BatchTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the stream returned by `prepare`."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations, which Spark plans together with the scan."""
        return streams[0]

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. `trigger` is forwarded to Spark, for example `processingTime="1 minute"`."""
        checkpoint = f"{self.folder}/checkpoint"
        if self.result.batches() and not Folder(self.spark, checkpoint).exists():
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would be taken for replays of old ones"
            )
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", checkpoint)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def open(self, name: str, spec: TableSpec) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", spec)
