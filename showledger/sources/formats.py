"""File formats for landing and exporting data, with options that let any string round-trip unchanged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, path: str, partition_cols: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame to a new directory, partitioned by `partition_cols`."""
        df.write.save(
            path, self.name, partitionBy=list(partition_cols) or None, **self.options
        )

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        paths: Sequence[str],
        **options: str
    ) -> DataFrame:
        """Read files or directories with an explicit schema, without schema inference."""
        return spark.read.load(
            list(paths), self.name, schema, **{**self.options, **options}
        )


# Compressed JSON and multiline CSV are not splittable, so limit the number of records per file.
_LANDING_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "250000",
}
_STANDARD_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    # If unset, a NUL character next to a quote would be treated as this escape character and dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
JSON = FileFormat("json", {**_LANDING_OPTIONS, "compression": "snappy"})
# Fail if a file's header does not match the schema, instead of reading its columns by position.
CSV = FileFormat(
    "csv",
    {
        **_STANDARD_CSV_OPTIONS,
        **_LANDING_OPTIONS,
        "quoteAll": "true",
        "enforceSchema": "false",
    },
)
SHEET_CSV = FileFormat(
    "csv", {**_STANDARD_CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
)
# Externally produced files, read by column position. Malformed records are preserved in full in `raw_text`.
EXTERNAL_CSV = FileFormat(
    "csv",
    {
        **{
            name: value
            for name, value in _STANDARD_CSV_OPTIONS.items()
            if name != "lineSep"
        },
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "raw_text",
        "columnPruning": "false",
    },
)
