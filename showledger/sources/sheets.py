"""Report sheets: human-readable CSV files with a header row and nulls written as empty cells."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from showledger.files import Journal, Location
from showledger.sources.formats import SHEET_CSV

SortOrder = Sequence[str | Column]


class Sheet:
    """A named report. Each write creates a new version, which replaces the previous one once complete.

    A small sheet is a single file. A larger one spans several files, each with a header, whose names sort in row order.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._journal = Journal(folder / "_journal")

    @property
    def exists(self) -> bool:
        return len(self._journal) > 0

    @property
    def path(self) -> str:
        """The directory of the current version."""
        if not self.exists:
            raise FileNotFoundError(f"no sheet has been written to {self.folder.path}")
        return (self.folder / self._journal.latest()["edition"]).path

    def replace(
        self,
        df: DataFrame,
        order_by: SortOrder = (),
        headers: Mapping[str, str] | None = None,
        tabs: str | None = None,
    ) -> None:
        """Publish `df` sorted by `order_by` with display `headers`, partitioned by the SQL expression `tabs` if given."""
        partition_cols = ["tab"] if tabs else []
        if tabs:
            df = df.withColumn("tab", expr(tabs))
        if partition_cols or order_by:
            df = df.orderBy(*partition_cols, *order_by)
        version_name = f"edition-{len(self._journal) + 1:06d}-{uuid.uuid4().hex[:8]}"
        SHEET_CSV.write(
            df.withColumnsRenamed(dict(headers or {})),
            (self.folder / version_name).path,
            partition_cols,
        )
        self._journal.append({"edition": version_name})

    def append_days(
        self,
        df: DataFrame,
        date_col: str,
        order_by: SortOrder,
        headers: Mapping[str, str] | None = None,
    ) -> None:
        """Append rows dated after the sheet's latest date, without repeating the header."""
        if self.exists:
            published_df = SHEET_CSV.read(self.folder.spark, df.schema, [self.path])
            max_date = published_df.agg(F.max(date_col)).scalar()
            df = published_df.unionByName(
                df.filter(coalesce(col(date_col) > max_date, lit(True)))
            )
        self.replace(df, order_by, headers)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. Without a schema, columns are strings named after the CSV header."""
        return SHEET_CSV.read(
            self.folder.spark, schema, [self.path], recursiveFileLookup="true"
        )
