"""Expression helpers for SQL literals, code mappings and range checks."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Datetimes use `timestamp_ntz`, so the session time zone has no effect."""
    if value is None:
        return "null"
    if isinstance(value, datetime):
        return f"timestamp_ntz'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"date'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def in_list_sql(value: str, constants: Iterable[object]) -> str:
    """Build a SQL `IN` predicate for `value` and `constants`, for use within a larger condition."""
    return f"({value} in ({', '.join(map(literal, constants))}))"


def is_between(value: str, lower_bound: object, upper_bound: object) -> Column:
    """Check whether `value` is between two constants, inclusive."""
    return expr(
        f"({value}) >= {literal(lower_bound)} and ({value}) <= {literal(upper_bound)}"
    )


def decode(
    code: str, labels: Mapping[object, object], default: object = None
) -> Column:
    """Map a code to its label, returning `default` for unmapped or null codes."""
    when_clauses = " ".join(
        f"when {literal(key)} then {literal(label)}" for key, label in labels.items()
    )
    return expr(f"case {code} {when_clauses} else {literal(default)} end")
