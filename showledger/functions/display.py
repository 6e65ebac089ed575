"""Display formatting for reports. Values are rounded half away from zero using exact decimals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def format_amount(yuan: str) -> Column:
    """Format an amount to one decimal place: '1.3万' for 10,000 yuan or more, otherwise '950.0元'."""
    return expr(
        f"if({yuan} >= 10000, concat(round({yuan} * 0.0001, 1), '万'), concat(round({yuan}, 1), '元'))"
    )


def format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio as a percentage, such as '87.50%'. Return null if the denominator is 0."""
    return expr(f"concat(round(try_divide({numerator} * 100, {denominator}), 2), '%')")


def rate_band(rate: str) -> Column:
    """Map a shipping rate to its warning colour."""
    return expr(f"""case when {rate} >= 0.9 then 'green'
                 when {rate} >= 0.6 then 'yellow'
                 when {rate} >= 0.3 then 'orange'
                 when {rate} < 0.3 then 'red' end""")
