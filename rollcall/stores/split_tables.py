"""A sink that routes the rows of each batch to multiple batch tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import unless_set
from rollcall.stores.batch_table import BatchTable, empty_dataframe
from rollcall.stores.folders import Folder
from rollcall.stores.scratch import consume

DESTINATION = "destination"


class SplitTables:
    """Tables that share a schema and parent directory and are written in one pass over a batch.

    The ``destination`` column names each row's target table. The batch is staged once, partitioned
    by that column, and each partition is then moved into its table. After a partial failure,
    replaying the batch moves the remaining partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, names: Sequence[str]
    ):
        self.tables = {
            name: BatchTable(spark, f"{path}/{name}", schema) for name in names
        }
        self._folder = Folder(spark, path)
        self._staged = BatchTable(
            spark, f"{path}/staged", f"{schema}, {DESTINATION} string"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to every table that does not already contain it."""
        pending_tables = [
            name for name, table in self.tables.items() if not table.has(batch_id)
        ]
        if not pending_tables:
            consume(df)
            return
        # Allow more concurrent writers than output partitions, or Spark sorts rows before writing.
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": len(self.tables) + 1}
        with unless_set(df.sparkSession, writer_conf):
            self._staged.append(df, batch_id, partition_by=DESTINATION)
        for name in pending_tables:
            self._publish(name, batch_id)
        self._staged.discard_own_batches(before=batch_id + 1)

    def _publish(self, name: str, batch_id: int) -> None:
        table = self.tables[name]
        batch_dir = BatchTable.batch_name(batch_id)
        partition_dir = f"staged/{batch_dir}/{DESTINATION}={name}"
        if self._folder.has(partition_dir):
            self._folder.file_system.mkdirs(self._folder.locate(name))
            self._folder.rename(partition_dir, f"{name}/{batch_dir}")
        else:
            table.append(empty_dataframe(table.spark, table.schema), batch_id)
