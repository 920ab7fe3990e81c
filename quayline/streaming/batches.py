"""Shared micro-batch utilities for the streaming jobs.

Spark replays an interrupted micro-batch, so every step must be safe to retry. Most are naturally
idempotent, and those that add rows commit the batch id along with them. A job that keeps state in
a table writes its output first and its state last, so a replayed batch still sees its original
state unless its output has already been committed.

No job sets a watermark, so corrections are applied however late they arrive. History is stored in
partitioned tables on shared storage, where it survives executor loss, and each batch reads only the
partitions for its own keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayline.operators.upkeep import compact_fragmented_partitions
from quayline.sources.datasets import SCHEMAS
from quayline.sources.tables import Table


@dataclass(frozen=True)
class Progress:
    """A streaming job's work directory and trigger interval, such as ``"1 hour"``.

    The directory holds the checkpoint and the state tables, which must be kept together. Without
    an interval, the job processes all available input and then stops.
    """

    folder: str
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    stream_id: str
    number: int

    @property
    def note(self) -> dict[str, int]:
        """The commit metadata that marks this batch as applied to a table."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        return table.notes.get(self.stream_id, -1) >= self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.append(df, notes=self.note)
            compact_fragmented_partitions(table)


def read_dataset_stream(
    spark: SparkSession,
    path: str,
    dataset: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a raw dataset as they arrive anywhere under ``path``."""
    reader = spark.readStream.schema(SCHEMAS[dataset]).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame, apply: Callable[[MicroBatch], None], progress: Progress
) -> StreamingQuery:
    """Start a streaming query that calls ``apply`` on each micro-batch of new or updated rows."""
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it changes exactly when batch ids are reset.
        apply(
            MicroBatch(
                batch_df,
                f"stream {sc.getLocalProperty('sql.streaming.queryId')}",
                batch_id,
            )
        )

    trigger = (
        {"processingTime": progress.interval}
        if progress.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{progress.folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
