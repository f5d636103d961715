"""Helpers for building small tables and comparing results."""

import contextlib
import datetime as dt
import io
import json
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.sources.tables import TABLES

UTC = dt.timezone.utc

# Force large-table query plans on small inputs: no automatic broadcasts, multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def add_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table directory, to be streamed after the existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))
    existing_mtimes = [path.stat().st_mtime for path in table_dir.iterdir()]
    path = table_dir / f"part-{len(existing_mtimes):03}.parquet"
    pq.write_table(arrow_table, path)
    if existing_mtimes:
        os.utime(path, (max(existing_mtimes) + 1,) * 2)


def add_records(
    data_dir: Path, payloads: Iterable[Mapping | bytes], first_offset: int = 0
) -> None:
    """Append the payloads as topic records with consecutive offsets in a single partition."""
    rows = [
        {
            "record_offset": offset,
            "partition_id": 0,
            "topic": "rsvps",
            "value": (
                payload if isinstance(payload, bytes) else json.dumps(payload).encode()
            ),
            "timestamp": at(offset),
            "timestamp_type": 0,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    add_file(data_dir, "topic_records", rows)


def at(seconds: float) -> dt.datetime:
    """Convert epoch seconds to a naive UTC datetime, matching the output of ``records``."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return a result's rows as dictionaries, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return a result's rows as tuples in ascending order, nulls last."""
    rows = (tuple(row.values()) for row in records(result))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and with float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    actual_rows, expected_rows = (
        sorted(records(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right
