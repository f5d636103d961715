"""Date-partitioned tables that support reloading individual dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.stores.batch_table import BatchTable


class DatePartitionedTable:
    """A table that reads each date partition from the latest load containing it.

    A load is atomic and replaces only the dates it contains. Superseded files are retained, so a
    failed or incorrect load cannot cause data loss.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        self.date_column = date_column
        self._loads = BatchTable(spark, path, schema)

    def load(self, rows: DataFrame) -> None:
        """Replace the date partitions present in ``rows``."""
        rebalanced_df = rows.hint("rebalance", self.date_column)
        self._loads.append(
            rebalanced_df, self._loads.next_batch_id(), partition_by=self.date_column
        )

    def dates(self) -> list[str]:
        """Return the loaded dates as ISO strings in ascending order."""
        return sorted(self._current_partitions())

    def read(self) -> DataFrame:
        """Read the table. Filters on the date column use partition pruning."""
        return self._loads.read_subfolders(list(self._current_partitions().values()))

    def _current_partitions(self) -> dict[str, str]:
        prefix = f"{self.date_column}="
        return {
            name.removeprefix(prefix): f"{batch_dir}/{name}"
            for batch_dir in map(self._loads.batch_name, self._loads.batch_ids())
            for name in self._loads.folder.names(batch_dir)
            if name.startswith(prefix)
        }
