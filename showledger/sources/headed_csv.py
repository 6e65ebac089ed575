"""Read CSV files with differing column layouts, using each file's own header."""

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from showledger.files import without_globs
from showledger.operators.totals import union_by_name
from showledger.sources.formats import EXTERNAL_CSV

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_by_headers(
    spark: SparkSession, paths: Sequence[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read CSV files into string columns, mapping header names to column names with `column_mapping`.

    Columns missing from a file are null. Values under an unmapped header, or under a duplicate header for the same
    column, are kept in `extras` with their header name. A row with more or fewer fields than its header keeps the
    fields that fit and has `raw_text` set, which is otherwise null. `file` is the source path as shown in a listing.

    Files with the same header are read together, so the query plan grows with the number of layouts, not files.
    """
    files_by_header = _group_files_by_header(spark, paths) or {("",): []}
    return union_by_name(
        *(
            _read_files_with_header(spark, files, header, column_mapping)
            for header, files in files_by_header.items()
        )
    )


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by their parsed header.

    With a single-column schema, Spark treats any wider record as corrupt and returns it whole, including line breaks.
    """
    records_df = EXTERNAL_CSV.read(
        spark, "cell string, raw_text string", map(without_globs, paths), header="false"
    ).select(
        _decoded_file_path(),
        coalesce("raw_text", "cell", lit("")).alias("text"),
        monotonically_increasing_id().alias("position"),
    )
    headers_df = records_df.groupBy("file").agg(
        min_by("text", "position").alias("text")
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for header_text, files in (
        headers_df.groupBy("text").agg(collect_list("file")).collect()
    ):
        names = next(
            csv.reader(
                io.StringIO(header_text.removeprefix(_BYTE_ORDER_MARK), newline="")
            ),
            None,
        ) or [""]
        files_by_header.setdefault(tuple(name.strip() for name in names), []).extend(
            files
        )
    return files_by_header


def _read_files_with_header(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    header_by_field = {f"cell_{index}": name for index, name in enumerate(header)}
    field_by_column = {
        column_mapping[name]: field
        for field, name in reversed(header_by_field.items())
        if name in column_mapping
    }
    extras = [
        struct(lit(header_by_field[field]), col(field).alias("cell"))
        for field in header_by_field
        if field not in field_by_column.values()
    ]
    schema = ", ".join(f"{name} string" for name in (*header_by_field, "raw_text"))
    return EXTERNAL_CSV.read(spark, schema, map(without_globs, paths)).select(
        *(
            expr(f"string({field_by_column.get(column, 'null')}) as {column}")
            for column in dict.fromkeys(column_mapping.values())
        ),
        array(*extras).cast("array<struct<name string, cell string>>").alias("extras"),
        "raw_text",
        _decoded_file_path(),
    )


def _decoded_file_path() -> Column:
    """Decode the file URI that Spark reports for each row. Plus signs are literal, unlike in a URL query string."""
    return expr("url_decode(replace(_metadata.file_path, '+', '%2B')) as file")
