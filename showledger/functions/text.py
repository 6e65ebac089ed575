"""Column functions for cleaning strings and splitting delimited text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

from showledger.functions.values import literal


def blank_to_null(text: str) -> Column:
    """Replace the empty-cell placeholders used in exports, '' and '-', with null. Whitespace is not trimmed."""
    return expr(f"case when {text} not in ('', '-') then {text} end")


def split_first(text: str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is no separator."""
    return substring_index(text, separator, 1)


def split_last(text: str, separator: str) -> Column:
    """Return the substring after the last separator, or the whole string if there is no separator."""
    return substring_index(text, separator, -1)


def path_level(path: str, level: int, separator: str = ">") -> Column:
    """Return the segment at a 1-based `level` of a path such as 'a>b>c', or the last one if the path is shorter."""
    return expr(
        f"substring_index(substring_index({path}, {literal(separator)}, {level}), {literal(separator)}, -1)"
    )


def format_list(items: str) -> Column:
    """Join array elements with commas, preserving order. Return '' for an empty or null array."""
    return expr(f"coalesce(array_join({items}, ','), '')")
