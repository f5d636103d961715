"""A sink that prints a preview of each batch to standard output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

CONSOLE_ROWS = 20


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first ``rows_shown`` rows of each batch untruncated, and the omitted row count."""

    rows_shown: int = CONSOLE_ROWS

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Print one batch, with the batch ID in the header rather than in a column."""
        print(f"Batch: {batch_id}")
        df.drop("batch_id").show(self.rows_shown, truncate=False)
        if (omitted_count := df.count() - self.rows_shown) > 0:
            print(f"{omitted_count} more rows are not shown")
