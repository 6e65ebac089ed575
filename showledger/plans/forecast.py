"""Forecast of the current month's commission, net of returns.

Matured orders show how expected commission declines with order age. The ratio of final commission to the commission
still expected at a given age is applied to the day of the current month that is now that age.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, min_by, when

from showledger.functions.money import ratio, total
from showledger.functions.values import literal, is_between
from showledger.operators.sizing import broadcast_if_small
from showledger.operators.totals import union_by_name, sum_aggregates
from showledger.plans.labels import UNASSIGNED
from showledger.plans.people import LIVE_OR_UNSET_LINE, get_anchor_attributes
from showledger.plans.sales import SALE_VALUES
from showledger.run_dates import days_before, month_to_date

# Age range, in days, of orders old enough to have settled and recent enough to be representative.
MATURE_AGE, OLDEST_AGE = 15, 180
# The share of the nominal commission that is expected to be paid out.
PAYOUT_SHARE = "0.9"

_INCOME_TYPE = "decimal(24,6)"


def invalidation_curve(
    direct_orders: DataFrame,
    excluded: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Compute invalidated, remaining expected and final commission per anchor, order day and last update day."""
    anchors_df = accounts.filter(
        f"{LIVE_OR_UNSET_LINE} and anchor_name is not null"
    ).select("account_id", "anchor_name")
    is_mature = is_between(
        "date(order_create_time)",
        days_before(run_time, OLDEST_AGE),
        days_before(run_time, MATURE_AGE),
    )
    expected_income = (
        f"amount * (commission_rate + coalesce(service_rate, 0)) * {PAYOUT_SHARE}"
    )
    daily_income_df = (
        direct_orders.filter(is_mature)
        .filter("biz_type != 'plan'")
        .join(excluded, "oid", "left_anti")
        .join(broadcast_if_small(anchors_df), "account_id")
        .groupBy(
            "anchor_name",
            expr("date(order_create_time) order_day"),
            expr("date(update_time) update_day"),
        )
        .agg(
            total(expected_income, _INCOME_TYPE).alias("expected"),
            total(expected_income, _INCOME_TYPE, "order_status = 'invalid'").alias(
                "invalid_income"
            ),
            total("estimated_income + coalesce(service_income, 0)", _INCOME_TYPE).alias(
                "earned"
            ),
        )
    )
    cohort_window = Window.partitionBy("anchor_name", "order_day").orderBy("update_day")
    running_window = cohort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = cohort_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_income_df.select(
        "anchor_name",
        "order_day",
        "update_day",
        datediff("update_day", "order_day").alias("age_days"),
        "invalid_income",
        (
            F.sum("expected").over(full_window)
            - F.sum("invalid_income").over(running_window)
        )
        .cast(_INCOME_TYPE)
        .alias("valid_income"),
        F.sum("earned").over(full_window).cast(_INCOME_TYPE).alias("actual_income"),
    )


def anchor_days(
    sales: DataFrame,
    curve: DataFrame,
    accounts: DataFrame,
    special_rates: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Compute sales, forecast commission and the agency's share per anchor and day of the month to date.

    Each day is keyed by its age, so sales and the curve are summed in a single aggregation. An anchor with no history
    at a given age falls back to the rate across all anchors at that age. Sales without an anchor get no forecast.
    """
    age_days = expr(f"datediff({literal(run_time.date())}, order_date)")
    month_sales_df = sales.filter(
        is_between("order_date", *month_to_date(run_time))
    ).withColumn("age_days", age_days)
    combined_df = union_by_name(month_sales_df, curve)
    totals_by_age_df = combined_df.groupBy("anchor_name", "age_days").agg(
        F.max("order_date").alias("order_date"),
        *sum_aggregates(combined_df, [*SALE_VALUES, "actual_income", "valid_income"]),
    )
    age_window = "over (partition by age_days)"
    profit_rate = coalesce(
        ratio("actual_income", "valid_income"),
        ratio(f"sum(actual_income) {age_window}", f"sum(valid_income) {age_window}"),
    )
    default_rates_df = get_anchor_attributes(
        accounts.filter(LIVE_OR_UNSET_LINE), "organization_rate"
    )
    override_rates_df = (
        special_rates.join(
            broadcast_if_small(accounts.select("account_id", "anchor_name")),
            "account_id",
        )
        .groupBy("order_date", "anchor_name")
        .agg(min_by("special_rate", "row_id").alias("special_rate"))
    )
    return (
        totals_by_age_df.withColumn(
            "profit_rate", when(col("anchor_name") != UNASSIGNED, profit_rate)
        )
        .filter("order_date is not null")
        .join(default_rates_df, "anchor_name", "left")
        .join(override_rates_df, ["order_date", "anchor_name"], "left")
        .selectExpr(
            "order_date",
            "anchor_name",
            "origin_gmv",
            "final_gmv",
            "age_days",
            "commission as current_income",
            "profit_rate",
            "commission * profit_rate as predict_income",
            "commission * profit_rate * coalesce(special_rate, organization_rate) as agency_income",
        )
    )


def income_forecast(days: DataFrame) -> DataFrame:
    """Return the forecast from `anchor_days`, dropping unassigned sales and the GMV columns."""
    return days.filter(f"anchor_name != '{UNASSIGNED}'").drop("origin_gmv", "final_gmv")
