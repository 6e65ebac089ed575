"""Helpers for writing small raw inputs and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from showledger.plain_sql import standalone_sql
from showledger.sources.raw import SCHEMAS, source_path
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

LIVE_ACCOUNT = {"account_id": 1, "line_code": 1}


def to_arrow_schema(spark_schema: str) -> pa.Schema:
    columns = spark_schema.replace("timestamp_ntz", "timestamp").replace(
        "array<string>", "string[]"
    )
    columns = columns.replace("array<struct<", "struct(").replace(">>", ")[]")
    with duckdb.connect() as connection:
        return (
            connection.sql(f"CREATE TABLE t ({columns}); SELECT * FROM t")
            .to_arrow_table()
            .schema
        )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw inputs to a directory. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.pop(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, source_path(str(folder), name))
    assert not tables, f"unknown inputs: {list(tables)}"
    return str(folder)


def land_files(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Corrupt all existing raw files, then add a new Parquet file to the directory of each given input.

    Corrupted files keep their size and mtime, so a job fails if and only if it rereads one of them.
    """
    for path in folder.glob("*.parquet/*"):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    for name, schema in SCHEMAS.items():
        source_dir = Path(source_path(str(folder), name))
        source_dir.mkdir(parents=True, exist_ok=True)
        if name in tables:
            arrow_table = pa.Table.from_pylist(
                list(tables[name]), to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table,
                source_dir / f"part [{len(list(source_dir.iterdir()))}].parquet",
            )
    return str(folder)


@contextmanager
def power_cut(table: str, commits: int = 1) -> Iterator[None]:
    """Simulate a crash right after the given number of data commits to a table, and expect the block to raise."""
    original_save = StoredTable._save
    countdown = iter(range(commits - 1, -1, -1))

    def save_and_crash(self, state):
        has_new_rows = state["paths"] != self.paths
        original_save(self, state)
        if (
            has_new_rows
            and "folder" not in state
            and self.folder.path.endswith(f"/{table}")
            and next(countdown, 1) == 0
        ):
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(StoredTable, "_save", save_and_crash)
        yield


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from tuples."""
    pa_schema = to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        ),
        schema,
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_epoch_millis(local_time: str | datetime) -> int:
    """Convert a local (UTC+8) time to epoch milliseconds."""
    timestamp = at(local_time) if isinstance(local_time, str) else local_time
    return (timestamp - datetime(1970, 1, 1, 8)) // timedelta(milliseconds=1)


def poll(
    arrival_no: int,
    oid: int | None,
    created: str,
    updated: str,
    status: int = 30,
    income: int = 1000,
) -> dict:
    """Build a polled record for a synthetic 100-yuan order on the live account, fetched at its update time."""
    return {
        "arrival_no": arrival_no,
        "oid": oid,
        "fetched_at": at(updated),
        "distributor_id": LIVE_ACCOUNT["account_id"],
        "cps_order_status": status,
        "order_trade_amount": 10000,
        "order_create_time": to_epoch_millis(created),
        "update_time": to_epoch_millis(updated),
        "product_view": [
            {
                "item_id": "tea",
                "item_title": "Tea",
                "commission_rate": 100,
                "estimated_income": income,
            }
        ],
    }


def fee(order: dict, units: int = 150000) -> dict:
    """Build the leader feed record for a polled order, with a default fee of 1.5 yuan."""
    return {**order, "regimental_promotion_amount": units, "product_view": None}


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_sheet_rows(store: Store, name: str, tab: str | None = None) -> list[list[str]]:
    """Read the rows of a published sheet, including the header, without Spark."""
    rows = []
    for path in sorted(
        Path(store.sheet(name).path, f"tab={tab}" if tab else "").glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return rows


def read_sheet_records(
    store: Store, name: str, tab: str | None = None
) -> list[dict[str, str]]:
    header, *rows = read_sheet_rows(store, name, tab)
    return [dict(zip(header, row, strict=True)) for row in rows]


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, nulls first."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(
    name: str, data_dir: str, query: str | None = None
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a plain SQL query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    with duckdb.connect() as connection:
        for source in SCHEMAS:
            connection.read_parquet(source_path(data_dir, source)).create_view(source)
        result = connection.sql(query or standalone_sql(name))
        types = [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    df: DataFrame, name: str, data_dir: str, query: str | None = None
) -> None:
    expected_dtypes, expected_rows = run_sql(name, data_dir, query)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)
