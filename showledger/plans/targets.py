"""Monthly sales targets compared with actual sales."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from showledger.functions.money import YUAN
from showledger.functions.times import month_text
from showledger.operators.totals import sum_by
from showledger.plans.labels import SLICES
from showledger.plans.people import get_anchor_attributes
from showledger.run_dates import yesterday

MONTH_AND_ANCHOR = ["month_text", "anchor_name"]


def live_targets(targets: DataFrame) -> DataFrame:
    """Return anchor targets, excluding the slice business target."""
    return targets.filter(f"anchor_name != '{SLICES}'")


def current_month_targets(targets: DataFrame, run_time: datetime) -> DataFrame:
    """Return targets for the reporting month, which contains the day before `run_time`."""
    return targets.filter(f"month_text = '{yesterday(run_time):%Y-%m}'")


def monthly_by_anchor(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate daily sales by month and anchor."""
    return sum_by(
        sales, [month_text("order_date").alias("month_text"), "anchor_name"], measures
    )


def monthly_slices(slices: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate daily slice sales by month, using `SLICES` as a placeholder anchor name."""
    return monthly_by_anchor(slices.withColumn("anchor_name", lit(SLICES)), measures)


def sale_targets(
    targets: DataFrame, sales: DataFrame, slices: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each target to its actual GMV. Former and unknown anchors are assigned to the 'ended' team."""
    gmv_cols = ["origin_gmv", "final_gmv"]
    slice_gmv = monthly_slices(slices, gmv_cols).withColumnsRenamed(
        {name: f"slice_{name}" for name in gmv_cols}
    )
    teams = get_anchor_attributes(
        accounts, "group_leader", "line", "anchor_status"
    ).filter("not anchor_status <=> 'ended'")
    return (
        targets.join(monthly_by_anchor(sales, gmv_cols), MONTH_AND_ANCHOR, "left")
        .join(slice_gmv, MONTH_AND_ANCHOR, "left")
        .join(teams, "anchor_name", "left")
        .withColumn("month_no", expr("int(right(month_text, 2))"))
        .selectExpr(
            *MONTH_AND_ANCHOR,
            "int(left(month_text, 4)) as year_no",
            "month_no",
            "int(ceil(month_no / 3)) as quarter_no",
            "coalesce(group_leader, 'ended') as group_leader",
            "coalesce(line, '') as line",
            "origin_target",
            f"cast(coalesce(origin_gmv, slice_origin_gmv, 0) as {YUAN}) as origin_finish",
            "final_target",
            f"cast(coalesce(final_gmv, slice_final_gmv, 0) as {YUAN}) as final_finish",
        )
    )
