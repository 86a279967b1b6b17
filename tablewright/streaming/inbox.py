"""A streaming source that reads Parquet files from a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Inbox:
    """Input directory and trigger settings for a file stream.

    `poll_every` is the trigger interval, such as '30 seconds'. If it is unset, the job processes
    the available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def process(
        self,
        spark: SparkSession,
        schema: str,
        process_batch: Callable[[DataFrame, int], None],
        output: str,
    ) -> None:
        """Call `process_batch` with each micro-batch and its batch ID.

        The checkpoint is stored in `<output>/progress`, so a rerun with the same output resumes
        where the previous run stopped.
        """
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            reader.parquet(self.folder)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.option(
            "checkpointLocation", f"{output}/progress"
        ).start().awaitTermination()
