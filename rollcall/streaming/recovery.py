"""Recover counts on restart from the checkpoint, or from the count log if the checkpoint is lost."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.counts import (
    get_current_totals,
    get_max_batch_id,
    with_batch_id,
)
from rollcall.operators.joins import join_null_safe
from rollcall.schema import COUNT_KEYS, COUNT_LOG
from rollcall.sources.tables import read_table, stream_in_batches, stream_table
from rollcall.stores.batch_table import (
    INITIAL_LOAD_BATCH_ID,
    BatchSink,
    BatchStore,
    BatchTable,
)
from rollcall.stores.merge_table import MergeTable
from rollcall.streaming.application import (
    FolderOutputs,
    start_application,
    start_counts,
)
from rollcall.streaming.runner import supervise


class PlannedStop(Exception):
    """Injected failure that stops a query after a batch is written but before it is committed."""


@dataclass(frozen=True)
class StopAfter:
    """A fault-injection sink that writes batches up to ``last_batch_id``, then fails its query."""

    sink: BatchSink
    last_batch_id: int

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the batch, then raise ``PlannedStop`` if its ID is ``last_batch_id``."""
        self.sink.append(rows, batch_id)
        if batch_id == self.last_batch_id:
            raise PlannedStop(f"stopping after batch {batch_id} for the restart drill")


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stop_after_batch: int = 1
) -> DataFrame:
    """Simulate a worst-case failure and restart of the application, and summarise its output.

    Both queries fail with a batch written but uncommitted, and with records still unprocessed.
    After the restart, every record must be archived exactly once and no log row may be duplicated.
    Raises ``RuntimeError`` if there are enough records to trigger the failure but it does not occur.
    """
    stores = FolderOutputs(spark)
    records = stream_in_batches(spark, data_dir, "topic_records", stop_after_batch + 2)

    def start_queries(archive: BatchSink, count_log: BatchSink):
        return start_application(
            records, archive, [count_log], stores.checkpoint, every=None
        )

    failing_sinks = [
        StopAfter(sink, stop_after_batch) for sink in (stores.archive, stores.count_log)
    ]
    stopped = [
        _terminates_as_expected(query) for query in list(start_queries(*failing_sinks))
    ]
    if (
        not all(stopped)
        and read_table(spark, data_dir, "topic_records").count() > stop_after_batch
    ):
        raise RuntimeError(
            f"the drill was not stopped after batch {stop_after_batch} as planned"
        )
    supervise(start_queries(stores.archive, stores.count_log))
    return stores.summary()


def _terminates_as_expected(query: StreamingQuery) -> bool:
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise
        return True
    return False


class ResumedCountLog:
    """A sink that resumes an existing count log after its query's checkpoint was lost.

    The new query counts from zero. Its batch IDs are offset to follow the log's highest ID, and
    each key's last logged total is added, so existing keys never need to be loaded into its state.
    These baseline totals are snapshotted once to ``folder``, which must be kept with the new
    checkpoint.
    """

    def __init__(self, spark: SparkSession, log: BatchStore, folder: str):
        self.log = log
        self._starting = MergeTable(spark, folder, COUNT_LOG.toDDL(), COUNT_KEYS)
        if self._starting.is_new():
            self._starting.load(get_current_totals(log.read()))
        first_batch_table = BatchTable(spark, f"{folder}/first_batch", "id bigint")
        if not first_batch_table.has(INITIAL_LOAD_BATCH_ID):
            first_batch_table.append(
                spark.range(log.next_batch_id(), log.next_batch_id() + 1),
                INITIAL_LOAD_BATCH_ID,
            )
        self.first_batch_id = first_batch_table.read().first().id

    def next_batch_id(self) -> int:
        """Return the next batch ID in the new query's numbering."""
        return self.log.next_batch_id() - self.first_batch_id

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the baseline totals to a batch's counts and append the result to the log."""
        matched_totals = self._starting.read(matching=rows.select(*COUNT_KEYS))
        baseline = matched_totals.selectExpr(*COUNT_KEYS, "response_count AS start")
        cumulative_totals = join_null_safe(
            rows, baseline, COUNT_KEYS, "left"
        ).withColumn("response_count", F.col("response_count") + F.zeroifnull("start"))
        log_batch_id = self.first_batch_id + batch_id
        self.log.append(with_batch_id(cumulative_totals, log_batch_id), log_batch_id)

    def summary(self) -> DataFrame:
        """Return the baseline count, the count added since and the current total for each key."""
        entry = F.struct("batch_id", "response_count")
        earlier_entry = F.when(F.col("batch_id") < self.first_batch_id, entry)
        baseline = F.zeroifnull(F.max(earlier_entry)["response_count"])
        total = F.max(entry)["response_count"]
        return (
            self.log.read()
            .groupBy(*COUNT_KEYS)
            .agg(
                baseline.alias("starting_count"),
                (total - baseline).alias("new_count"),
                total.alias("response_count"),
            )
        )


def counts_resume_from_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume counting from a copy of the stored count log, using the stored topic records."""
    stores = FolderOutputs(spark, out_dir)
    if stores.count_log.is_empty():
        existing_log = read_table(spark, data_dir, "count_log")
        stores.count_log.append(
            existing_log, get_max_batch_id(existing_log).fillna(-1).first()[0]
        )
    resumed_log = ResumedCountLog(
        spark, stores.count_log, f"{stores.folder}/starting_totals"
    )
    records = stream_table(spark, data_dir, "topic_records")
    supervise([start_counts(records, [resumed_log], stores.checkpoint, every=None)])
    return resumed_log.summary()
