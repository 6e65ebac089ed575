"""Track the raw files a job has loaded, so each run processes only new files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from posixpath import dirname
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from showledger.files import without_globs
from showledger.operators.totals import union_by_name
from showledger.sources.formats import PARQUET
from showledger.sources.raw import SCHEMAS, source_columns, source_path
from showledger.sources.tables import StoredTable

Step = TypeVar("Step")


def list_files(spark: SparkSession, source_dirs: Mapping[str, str]) -> DataFrame:
    """Recursively list each file's `source`, `path`, `size` and `modified` time without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    metadata_cols = (
        "path",
        expr("length as size"),
        expr("unix_millis(modificationTime) as modified"),
    )
    return union_by_name(
        *(
            reader.load(path).select(lit(name).alias("source"), *metadata_cols)
            for name, path in source_dirs.items()
        )
    )


class Manifest:
    """One row per loaded file: its `source`, `path`, `size`, `modified` time and the `run_no` that loaded it.

    Any file missing from the manifest is new, regardless of the dates in its name or rows, so backfills are picked
    up. Rewritten files also count as new, so loads must be idempotent.
    """

    def __init__(self, table: StoredTable):
        self.table = table

    @property
    def finished_runs(self) -> int:
        return self.table.notes.get("run_no", 0)

    def unloaded(self, source_dirs: Mapping[str, str]) -> NewFiles:
        """Recursively find new files in each source directory. Spark lists the files without opening them."""
        files_df = list_files(self.table.folder.spark, source_dirs)
        if self.table.exists:
            files_df = files_df.join(self.table.read(), files_df.columns, "left_anti")
        return NewFiles(self, self.finished_runs + 1, source_dirs, files_df.toArrow())

    def unloaded_sources(self, data_dir: str, sources: Iterable[str]) -> NewFiles:
        """Find new files for the given raw sources."""
        return self.unloaded(
            {source: source_path(data_dir, source) for source in sources}
        )

    def restart_from(self, files_df: DataFrame) -> None:
        """Reset the manifest to exactly these files, after the job's tables have been rebuilt from them."""
        self.table.replace(
            files_df.coalesce(1).withColumn("run_no", lit(self.finished_runs))
        )


@dataclass(frozen=True)
class NewFiles:
    """The files to load in one run. Files that arrive after the listing are picked up by the next run."""

    manifest: Manifest
    run_no: int
    folders: Mapping[str, str]
    listing: pa.Table

    @property
    def sources(self) -> list[str]:
        """The sources with at least one new file."""
        return [source for source in self.folders if self.paths(source)]

    def paths(self, source: str) -> list[str]:
        return self.listing.filter(pc.field("source") == source)["path"].to_pylist()

    def listed(self, source: str) -> DataFrame:
        """Return the listing of a source's new files, including empty files, as a DataFrame for joins."""
        return self.manifest.table.folder.spark.createDataFrame(self.listing).filter(
            col("source") == source
        )

    def rows(self, source: str) -> DataFrame:
        """Read a raw source's new files with its declared schema."""
        paths = map(without_globs, self.paths(source))
        base_path = dirname(self.folders[source])
        df = PARQUET.read(
            self.manifest.table.folder.spark, SCHEMAS[source], paths, basePath=base_path
        )
        return df.select(*source_columns(source))

    def enter(self) -> None:
        """Commit the run to the manifest. Call this last: an uncommitted run is retried with the same run number."""
        table = self.manifest.table
        notes = {"run_no": self.run_no}
        if len(self.listing) or not table.exists:
            files_df = table.folder.spark.createDataFrame(self.listing).coalesce(1)
            table.append(files_df.withColumn("run_no", lit(self.run_no)), notes)
        else:
            table.note(notes)

    def entered_after(self, steps: Iterable[Step]) -> Iterator[Step]:
        """Yield each step of a multi-step load, then commit the run."""
        yield from steps
        self.enter()
