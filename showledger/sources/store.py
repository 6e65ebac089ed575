"""The layout of a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from showledger.files import Location
from showledger.scratch import create_temp_dir
from showledger.sources.formats import FileFormat
from showledger.sources.inbox import Inbox
from showledger.sources.manifest import Manifest
from showledger.sources.sheets import Sheet
from showledger.sources.tables import StoredTable


class Store:
    """An output directory containing `tables/`, `sheets/`, `inbox/` and `manifests/`.

    Without `output_dir`, it uses a temporary directory in shared scratch space that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            Location(spark, output_dir) if output_dir else create_temp_dir(spark)
        )

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / "tables" / name)

    def table_names(self) -> list[str]:
        return (self.folder / "tables").children()

    def sheet(self, name: str) -> Sheet:
        return Sheet(self.folder / "sheets" / name)

    def inbox(self, name: str, file_format: FileFormat) -> Inbox:
        return Inbox(self.folder / "inbox" / name, file_format)

    def manifest(self, job_name: str) -> Manifest:
        return Manifest(StoredTable(self.folder / "manifests" / job_name))

    def save(self, name: str, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Overwrite a table, range-partitioned by `keys` if given, and read it back."""
        table = self.table(name)
        table.replace(rows, keys=keys)
        return table.read()
