"""Monetary conversions, sums and ratios. Amounts stay exact decimals; only ratios use floating point."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

YUAN = "decimal(18,2)"
FEE = "decimal(18,5)"
RATE = "decimal(10,4)"
AMOUNT_PATTERN = r"^-?\d{1,12}(\.\d{1,2})?\z"


def rescale(value: str, unit: str, decimal_type: str) -> Column:
    """Convert an integer in multiples of `unit`, such as '0.01', to an exact decimal."""
    return expr(f"try_cast({value} * {unit} as {decimal_type})")


def from_cents(cents: str) -> Column:
    """Convert cents to yuan."""
    return rescale(cents, "0.01", YUAN)


def from_fee_units(units: str) -> Column:
    """Convert service fees, reported in units of 0.00001 yuan, to yuan."""
    return rescale(units, "0.00001", FEE)


def from_per_mille(per_mille: str) -> Column:
    """Convert a per-mille rate to a fraction."""
    return rescale(per_mille, "0.001", RATE)


def from_amount_text(text: str) -> Column:
    """Parse a yuan amount with up to two decimal places. Return null for currency symbols, separators or words."""
    return expr(
        f"case when {text} rlike r'{AMOUNT_PATTERN}' then try_cast({text} as {YUAN}) end"
    )


def total(value: str, result_type: str, condition: str | None = None) -> Column:
    """Sum `value` over the rows matching the optional `condition`. Return 0 if there are no non-null values."""
    value_expr = f"case when {condition} then {value} end" if condition else value
    return expr(f"cast(coalesce(sum({value_expr}), 0) as {result_type})")


def count_where(condition: str) -> Column:
    """Count the rows matching `condition`."""
    return expr(f"count(case when {condition} then 1 end)")


def ratio(numerator: str, denominator: str, on_zero: float | None = None) -> Column:
    """Return the quotient as a double, or `on_zero` if the denominator is 0."""
    fallback = "null" if on_zero is None else on_zero
    return expr(
        f"if(({denominator}) = 0, double({fallback}), try_divide(double({numerator}), double({denominator})))"
    )


def loss_rate(retained: str, gross: str) -> Column:
    """Compute the fraction of `gross` not retained, such as a return rate. Return null if `gross` is 0."""
    return ratio(f"{gross} - {retained}", gross)


def rounded_rate(dividend: str, divisor: str) -> Column:
    """Divide two counts as exact decimals, rounding half up to four places. Return null if the divisor is 0."""
    return expr(
        f"cast(try_divide(cast({dividend} as decimal(19,0)), cast({divisor} as decimal(19,0))) as {RATE})"
    )
