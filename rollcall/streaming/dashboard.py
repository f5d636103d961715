"""Incremental refresh of the dashboard's two reports from the count log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.reports import (
    REPORT_ROWS,
    report_candidates,
    split_yes_no,
    stamp_refresh,
    table_report,
)
from rollcall.schema import COUNT_LOG
from rollcall.sources.tables import stream_table
from rollcall.stores.batch_table import BatchTable
from rollcall.stores.scratch import cached
from rollcall.stores.sql_table import SqlTable
from rollcall.streaming.runner import StreamJob, start_foreach_batch

REFRESH_INTERVAL = "10 seconds"

_RETAINED_VERSIONS = 6


class Dashboard(StreamJob):
    """Maintains the table and chart reports for a count log, rewriting both on each refresh.

    The table report is the only state: a log row outside the top ``k`` of the latest batch can
    never appear in a later report. A refresh therefore reads only new rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, k: int = REPORT_ROWS
    ):
        super().__init__(spark, folder)
        self.k = k
        self._tables = BatchTable(
            spark,
            f"{self.folder}/table_report",
            f"rank_no int, {COUNT_LOG.toDDL()}, refreshed_at string",
        )
        self._charts = BatchTable(
            spark,
            f"{self.folder}/chart_report",
            "rank_no int, group_name string, yes_response_count bigint, "
            "no_response_count bigint, refreshed_at string",
        )

    def start(
        self, stream: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Consume a stream of log rows, which may arrive out of order.

        Each trigger updates the refresh timestamp even if no rows have arrived, so an idle feed
        can be distinguished from a stopped dashboard.
        """
        heartbeats = self._ticks().filter("value < 0").select()
        return super().start(
            stream.unionByName(heartbeats, allowMissingColumns=True), every
        )

    def poll(
        self, count_log: SqlTable, every: str = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Poll a SQL count log for the top rows of its latest batch on each refresh."""
        checkpoint = f"{self.folder}/checkpoint"
        return start_foreach_batch(
            self._ticks(), lambda *_: self.refresh_from(count_log), checkpoint, every
        )

    def refresh_from(self, count_log: SqlTable) -> None:
        """Refresh the reports once from a SQL count log."""
        self.publish(count_log.read_leaders(self.k), self._tables.next_batch_id())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_report = self._tables.read_newest(before=batch_id).select(
            *COUNT_LOG.names
        )
        self.publish(previous_report.unionByName(batch), batch_id)

    def publish(self, count_log: DataFrame, version: int) -> None:
        """Write a new version of both reports in a single pass over ``count_log``."""
        with cached(report_candidates(count_log, self.k)) as candidates:
            self._tables.append(
                stamp_refresh(table_report(candidates, self.k)), version
            )
        self._charts.append(split_yes_no(self._tables.read([version])), version)
        for report_store in (self._charts, self._tables):
            report_store.discard_own_batches(before=version + 1 - _RETAINED_VERSIONS)

    def reports(self) -> tuple[DataFrame, DataFrame]:
        """Return the table and chart of the last completed refresh. The chart is written last."""
        version = self._charts.batch_ids()[-1:]
        return self._tables.read(version), self._charts.read(version)

    def result(self) -> DataFrame:
        """Return both reports joined on rank."""
        table, chart = self.reports()
        return table.drop("refreshed_at").join(chart.drop("group_name"), "rank_no")

    def _ticks(self) -> DataFrame:
        reader = self.spark.readStream.format("rate-micro-batch")
        return reader.load(rowsPerBatch=1, numPartitions=1)


def report_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the reports until they cover the whole stored count log."""
    return Dashboard(spark, out_dir).catch_up(
        stream_table(spark, data_dir, "count_log")
    )
