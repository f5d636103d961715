"""Helpers for starting, triggering and supervising streaming queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.session import stream_defaults
from rollcall.stores.batch_table import IdempotentStore
from rollcall.stores.folders import Folder
from rollcall.stores.scratch import new_scratch_path

_POLL_SECONDS = 0.2


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch ID.

    ``every`` is a trigger interval such as ``"20 seconds"``. If omitted, the query processes all
    available data and stops. After a failure, the last batch is replayed with the same batch ID.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
    with stream_defaults(stream.sparkSession):
        return writer.start(outputMode=output_mode, checkpointLocation=checkpoint)


def validate_store_ownership(
    spark: SparkSession, checkpoint: str, sinks: Iterable[object]
) -> None:
    """Raise ``ValueError`` if a new query would write to a store populated by another query.

    A new query's batch IDs start at 0, so the store would treat its batches as replays.
    """
    if Folder(spark, checkpoint).names("offsets"):
        return
    if any(
        isinstance(sink, IdempotentStore) and sink.next_batch_id() > 0 for sink in sinks
    ):
        raise ValueError(
            f"an output already holds batches that {checkpoint} does not know of"
        )


def supervise(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to end. If one fails, or fails to start, stop the others and raise."""
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains.

    The checkpoint and the tables share one directory because neither is valid without the other.
    Given the directory of a previous run, the job resumes where that run stopped. Starting raises
    if the checkpoint is missing but a table among the job's attributes already contains batches.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, type(self).__name__)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query; see ``start_foreach_batch`` for ``every``."""
        checkpoint = f"{self.folder}/checkpoint"
        validate_store_ownership(self.spark, checkpoint, vars(self).values())
        return start_foreach_batch(
            self.transform(stream),
            self.write_batch,
            checkpoint,
            every,
            self.output_mode,
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data from each stream in turn and return the result."""
        for stream in streams:
            supervise([self.start(stream, every=None)])
        return self.result()
