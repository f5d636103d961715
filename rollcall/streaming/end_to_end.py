"""End-to-end pipeline: feed, topic, archive, count log and reports under one directory."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.utc import SLOT_MS, period_index
from rollcall.operators.messages import validate_lines
from rollcall.schema import FEED_LINE
from rollcall.sources.tables import read_table, stream_table
from rollcall.sources.topic import FolderTopic
from rollcall.stores.batch_table import BatchTable
from rollcall.streaming.application import FolderOutputs, start_application
from rollcall.streaming.dashboard import Dashboard
from rollcall.streaming.producer import start_producer
from rollcall.streaming.runner import supervise


class Deployment:
    """Runs the producer, application and dashboard on file-backed stores instead of servers."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.stores = FolderOutputs(spark, folder)
        self.folder = self.stores.folder
        self.topic = FolderTopic(spark, f"{self.folder}/topic")
        self.quarantine = BatchTable(spark, f"{self.folder}/quarantine", FEED_LINE)
        self.dashboard = Dashboard(spark, f"{self.folder}/reports")

    def start(self, lines: DataFrame) -> Iterator[StreamingQuery]:
        """Start each stage on its own trigger interval and yield the queries for ``supervise``."""
        yield self._start_producer(lines)
        yield from self._start_application(self.topic.subscribe())
        yield self.dashboard.start(self.stores.count_log.stream())

    def ingest(self, lines: DataFrame, as_one_batch: bool = False) -> None:
        """Ingest all currently available lines into the archive and the count log.

        Batch size is capped in bytes, unless ``as_one_batch`` requests a single log batch.
        """
        supervise([self._start_producer(lines, every=None)])
        records = (
            self.topic.subscribe_whole() if as_one_batch else self.topic.subscribe()
        )
        supervise(self._start_application(records, every=None))

    def refresh(self) -> DataFrame:
        """Bring the reports up to date with the count log and return them."""
        return self.dashboard.catch_up(self.stores.count_log.stream())

    def _start_producer(
        self, lines: DataFrame, **trigger_kwargs: None
    ) -> StreamingQuery:
        checkpoint = f"{self.stores.checkpoint}/producer"
        return start_producer(
            lines, self.topic, self.quarantine, checkpoint, **trigger_kwargs
        )

    def _start_application(
        self, records: DataFrame, **trigger_kwargs: None
    ) -> Iterator[StreamingQuery]:
        archive = self.stores.archive
        count_log = self.stores.count_log
        return start_application(
            records, archive, [count_log], self.stores.checkpoint, **trigger_kwargs
        )


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the reports as of the end of the stored feed.

    The reports rank only the keys in the latest batch, so the last 20-second slot containing an
    accepted line is replayed as a separate batch after all earlier lines.
    """
    feed_lines = read_table(spark, data_dir, "feed_lines")
    in_final_batch = _received_since_slot(_last_accepted_slot(feed_lines))
    deployment = Deployment(spark, out_dir)
    final_batch_table = BatchTable(
        spark, f"{deployment.folder}/closing_lines", FEED_LINE
    )
    earlier_lines = stream_table(spark, data_dir, "feed_lines").filter(
        ~in_final_batch.eqNullSafe(True)
    )
    lines = earlier_lines.unionByName(final_batch_table.stream())

    deployment.ingest(lines)
    final_batch_table.append(feed_lines.filter(in_final_batch), 0)
    deployment.ingest(lines, as_one_batch=True)
    return deployment.refresh().drop("batch_id", "refreshed_at")


def _received_since_slot(slot: int) -> Column:
    return F.col("received_at") >= F.timestamp_millis(F.lit(slot * SLOT_MS))


def _last_accepted_slot(lines: DataFrame) -> int:
    """Return the last slot containing an accepted line.

    Searches backwards in exponentially growing ranges, so usually only the last slot is validated.
    """
    slot = period_index("received_at", SLOT_MS)
    first_slot, end_slot = lines.agg(
        F.zeroifnull(F.min(slot)), F.zeroifnull(F.max(slot) + 1)
    ).first()
    lookback = 1
    while end_slot > first_slot:
        candidates = lines.filter(
            _received_since_slot(max(end_slot - lookback, first_slot))
            & ~_received_since_slot(end_slot)
        )
        accepted_slot = (
            validate_lines(candidates).filter("accepted").agg(F.max(slot)).first()[0]
        )
        if accepted_slot is not None:
            return accepted_slot
        end_slot = end_slot - lookback
        lookback = 8 * lookback
    return first_slot
