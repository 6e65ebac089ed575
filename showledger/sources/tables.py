"""Parquet tables with atomic overwrite, append and merge operations."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull
from pyspark.sql.types import StructType

from showledger.files import Journal, Location
from showledger.functions.times import month_text
from showledger.functions.values import literal
from showledger.operators.sizing import repartition_for_write
from showledger.operators.versions import upserted, semi_join_by_keys
from showledger.sources.formats import PARQUET

# Maximum rows per key range, which limits how much data a single changed key rewrites.
RANGE_ROWS = 2**20
# When this column is present, its maximum is recorded per key range for data skipping.
CREATE_TIME_COLUMN = "order_create_time"

CommitMetadata = Mapping[str, object]


class StoredTable:
    """A directory of Parquet writes with a journal whose latest entry lists the table's current paths.

    Each change writes new files, then commits one journal entry. A failed write therefore leaves the previous version
    readable, and readers get snapshot isolation. `notes` hold run state, such as the deliveries already loaded; they
    are committed with the rows they describe and carried over to later commits. Concurrent writers are not supported.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._journal = Journal(folder / "_journal")
        self._state = self._journal.latest() or {"paths": [], "notes": {}}
        self._rows: DataFrame | None = None

    @property
    def exists(self) -> bool:
        return len(self._journal) > 0

    @property
    def notes(self) -> dict:
        return self._state["notes"]

    @property
    def paths(self) -> list[str]:
        """The current version's data directories, relative to the table root."""
        return self._state["paths"]

    def history(self) -> list[dict]:
        """Return the commit metadata of every version, oldest first."""
        return [entry["notes"] for entry in self._journal.entries()]

    def superseded_writes(self) -> list[str]:
        """List directories the current version no longer references, for the storage retention policy to expire."""
        active_writes = {path.split("/")[0] for path in self.paths}
        return [
            (self.folder / name).path
            for name in self.folder.children()
            if name not in active_writes
        ]

    def read(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        if self._rows is None:
            self._rows = self._read(self.paths)
        return self._rows

    def read_near(self, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read all rows from the directories that contain a key in `changes_df`."""
        return self._read(self._paths_with(changes_df, keys))

    def read_created_since(self, start_time: datetime) -> DataFrame:
        """Read orders created at or after `start_time`, skipping key ranges that contain only older orders."""
        max_create_times = self._state.get("latest", {})
        recent_paths = [
            path
            for path in self.paths
            if path not in max_create_times
            or max_create_times[path] >= start_time.isoformat()
        ]
        return self._read(recent_paths).filter(
            f"{CREATE_TIME_COLUMN} >= {literal(start_time)}"
        )

    def read_last_days(self) -> DataFrame:
        """Read the rows from the latest date partition overwrite, without listing the retained partitions."""
        return self._read(self.paths[-1:])

    def unshared_rows(
        self, snapshot: StoredTable, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Read `columns` from the directories added since `snapshot` and from the directories they replaced."""
        added_df = self._read(
            [path for path in self.paths if path not in snapshot.paths]
        )
        removed_df = snapshot._read(
            [path for path in snapshot.paths if path not in self.paths]
        )
        return added_df.select(*columns), removed_df.select(*columns)

    def freeze_as(self, snapshot: StoredTable) -> None:
        """Shallow-clone the current version into `snapshot` for reading. Files are immutable, so none are copied."""
        snapshot._save({**self._state, "folder": self._files.path})

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit(schema, [])

    def note(self, notes: CommitMetadata) -> None:
        """Record run state in a metadata-only commit."""
        self._commit(self._schema(), self.paths, notes)

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`. A table used as a merge target needs `keys` for range partitioning."""
        self._extend([], df, keys, notes)

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Append `df`, range-partitioned by `keys` if given, without rewriting existing data."""
        self._extend(self.paths, df, keys, notes)

    def replace_days(
        self, df: DataFrame, date_col: str, start_date: date | None = None
    ) -> None:
        """Write `df` partitioned by month and `date_col`, overwriting from `start_date` on, or everything if omitted.

        Overwritten partitions with no new rows are dropped. Earlier partitions are neither read nor rewritten.
        """
        retained_paths = []
        if start_date is not None:
            df = df.filter(f"{date_col} >= {literal(start_date)}")
            retained_paths = [
                path
                for path, period in self._periods(self.paths, [start_date])
                if period < start_date.isoformat()
            ]
        self._add_days(retained_paths, df, date_col)

    def replace_listed_days(
        self, df: DataFrame, date_col: str, dates: Collection[date]
    ) -> None:
        """Like `replace_days`, but overwrite only the partitions for `dates`."""
        iso_dates = set(map(date.isoformat, dates))
        retained_paths = [
            path
            for path, period in self._periods(self.paths, dates)
            if period not in iso_dates
        ]
        self._add_days(retained_paths, df.filter(col(date_col).isin(*dates)), date_col)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Insert or replace rows by key."""
        self.merge(
            changes_df,
            keys,
            lambda existing_df: upserted(existing_df, changes_df, keys),
            notes,
        )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite the key ranges that contain the keys in `changes_df`.

        `merge_fn` takes the existing rows of those ranges and returns their replacement, including the changes.
        New orders have new ids, so most ranges soon stop being rewritten.
        """
        affected_paths = self._paths_with(changes_df, keys)
        existing_df = (
            self._read(affected_paths)
            if affected_paths
            else (self._read([]) if self.exists else changes_df).filter("false")
        )
        self._extend(
            [path for path in self.paths if path not in affected_paths],
            merge_fn(existing_df),
            keys,
            notes,
        )

    @property
    def _files(self) -> Location:
        return Location(self.folder.spark, self._state.get("folder", self.folder.path))

    def _paths_with(self, changes_df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Return the paths that contain at least one changed key.

        Only key columns are read, and Parquet statistics prune files entirely below the minimum changed key.
        """
        if not self.paths:
            return []
        min_key = changes_df.agg(F.min(keys[0])).scalar()
        candidates_df = (
            self.read()
            .filter(isnull(keys[0]) | (col(keys[0]) >= min_key))
            .select(*keys, _file_path_column())
        )
        matched_df = semi_join_by_keys(
            candidates_df, changes_df.select(*keys).distinct()
        )
        return sorted(
            set(map(_get_relative_dir, matched_df.agg(collect_set("_file")).first()[0]))
        )

    def _extend(
        self,
        retained_paths: list[str],
        df: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None,
    ) -> None:
        new_paths = self._write_ranges(df, keys) if keys else [self._write(df)]
        max_create_times = {}
        if (
            keys
            and new_paths
            and dict(df.dtypes).get(CREATE_TIME_COLUMN) == "timestamp_ntz"
        ):
            file_stats_df = (
                self._read(new_paths, df.schema)
                .select(_file_path_column(), CREATE_TIME_COLUMN)
                .groupBy("_file")
                .agg(F.max(CREATE_TIME_COLUMN))
            )
            for file, max_time in file_stats_df.collect():
                path = _get_relative_dir(file)
                max_create_times[path] = max(
                    max_create_times.get(path, ""),
                    (max_time or datetime.min).isoformat(),
                )
        self._commit(df.schema, [*retained_paths, *new_paths], notes, max_create_times)

    def _write_ranges(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        range_id = expr(f"monotonically_increasing_id() div {RANGE_ROWS}")
        ranged_df = sorted_df.withColumn("range", range_id).sortWithinPartitions(
            "range", *keys
        )
        write_dir = self._write(ranged_df, ["range"])
        return [
            f"{write_dir}/{range_dir}"
            for range_dir in (self.folder / write_dir).children()
        ]

    def _add_days(
        self, retained_paths: list[str], df: DataFrame, date_col: str
    ) -> None:
        partitioned_df = repartition_for_write(df, [date_col]).withColumn(
            "month", month_text(date_col)
        )
        self._commit(
            df.schema,
            [*retained_paths, self._write(partitioned_df, ["month", date_col])],
        )

    def _periods(
        self, paths: Iterable[str], dates: Collection[date]
    ) -> Iterator[tuple[str, str]]:
        """Yield (path, value) for each month partition, expanding the months of `dates` into day partitions."""
        months = {day.isoformat()[:7] for day in dates}
        for path in paths:
            is_write_dir = "/" not in path
            period = path.rsplit("=", 1)[1]
            if is_write_dir or period in months:
                yield from self._periods(
                    (f"{path}/{name}" for name in (self.folder / path).children()),
                    dates,
                )
            else:
                yield path, period

    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _read(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema()
        root = self._files
        # Dates come from directory names and need partition discovery; key range ids are not part of the data.
        is_range_partitioned = any("/range=" in path for path in paths)
        options = (
            {"recursiveFileLookup": "true"}
            if is_range_partitioned
            else {"basePath": root.path}
        )
        df = PARQUET.read(
            root.spark, schema, [(root / path).path for path in paths], **options
        )
        return df.selectExpr(*schema.names)

    def _write(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> str:
        write_dir = f"write=v{len(self._journal) + 1:08d}-{uuid.uuid4().hex[:8]}"
        PARQUET.write(df, (self.folder / write_dir).path, partition_cols)
        return write_dir

    def _commit(
        self,
        schema: StructType,
        paths: list[str],
        notes: CommitMetadata | None = None,
        max_create_times: Mapping[str, str] | None = None,
    ) -> None:
        max_create_times = {**self._state.get("latest", {}), **(max_create_times or {})}
        self._save(
            {
                "schema": schema.jsonValue(),
                "paths": paths,
                "latest": {
                    path: max_create_times[path]
                    for path in paths
                    if path in max_create_times
                },
                "notes": {**self.notes, **(notes or {})},
            }
        )

    def _save(self, state: dict) -> None:
        self._journal.append(state)
        self._state, self._rows = state, None


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("_file")


def _get_relative_dir(file: str) -> str:
    """Return a file's directory relative to the table root. Parsing once per file is much cheaper than per row."""
    match = re.search(r"(write=[^/]+(/range=\d+)?)/[^/]+$", file)
    return match[1] if match else ""
