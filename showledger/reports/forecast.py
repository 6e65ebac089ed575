"""Income forecast reports for management, and a backtest of last month's forecast."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from showledger.functions.money import FEE, count_where, ratio, total
from showledger.functions.values import literal, is_between
from showledger.operators.totals import sum_by, with_share_of_total
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, at_hour, month_before, month_to_date
from showledger.sources.store import Store

# The nightly forecast runs at 01:00.
FORECAST_HOUR = 1


def forecast_by_anchor(forecast: DataFrame) -> DataFrame:
    """Aggregate the month's forecast by anchor. `unforecast_days` counts days not forecast due to a null profit rate."""
    anchor_totals = forecast.groupBy("anchor_name").agg(
        total("current_income", FEE).alias("current_income"),
        F.sum("predict_income").alias("predict_income"),
        F.sum("agency_income").alias("agency_income"),
        count_where("profit_rate is null").alias("unforecast_days"),
    )
    return with_share_of_total(anchor_totals, "agency_income", "agency_share").select(
        "anchor_name",
        "current_income",
        "predict_income",
        "agency_income",
        "agency_share",
        "unforecast_days",
    )


def forecast_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the month's income forecast by day and by anchor, with each anchor's share of the agency's income."""
    [forecast] = Warehouse(spark, data_dir, run_time).pinned("ads_income_forecast")
    summary = forecast_by_anchor(forecast)
    store = Store(spark, output_dir)
    store.sheet("forecast_daily").replace(forecast, ["order_date", "anchor_name"])
    store.sheet("forecast_summary").replace(
        summary, [desc("agency_income"), "anchor_name"]
    )
    return summary


def slice_income_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report month-to-date slice sales and income per day. The livestream forecast excludes these sales."""
    slices = Warehouse(spark, data_dir, run_time)["dws_slices"]
    mtd_sales = slices.filter(is_between("order_date", *month_to_date(run_time)))
    daily_totals = sum_by(
        mtd_sales,
        ["order_date"],
        ["origin_gmv", "final_gmv", "estimated_income", "service_income"],
    )
    return daily_totals.withColumn(
        "total_income", expr(f"cast(estimated_income + service_income as {FEE})")
    )


def forecast_errors(forecast: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare a historical forecast with the commission realized so far, per order date and anchor."""
    actuals = sales.groupBy("order_date", "anchor_name").agg(
        F.sum("commission").alias("realized")
    )
    return forecast.join(actuals, ["order_date", "anchor_name"], "left").select(
        "order_date",
        "anchor_name",
        "age_days",
        "current_income",
        expr(f"cast(coalesce(realized, 0) as {FEE}) as realized_income"),
        "predict_income",
        ratio("predict_income", "realized").alias("predict_ratio"),
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Recompute the forecast as of one month ago from the order records fetched by then, and compare it with actuals."""
    as_of_time = at_hour(month_before(run_time.date()), FORECAST_HOUR)
    current_warehouse = Warehouse(spark, data_dir, run_time)
    as_of_filter = f"fetched_at <= {literal(as_of_time)}"
    as_of_feeds = {
        feed: current_warehouse[feed].filter(as_of_filter)
        for feed in ("cps_orders", "leader_orders")
    }
    forecast = (
        Warehouse(spark, data_dir, as_of_time)
        .given(**as_of_feeds)
        .build("ads_income_forecast")
    )
    return forecast_errors(
        forecast,
        current_warehouse["dws_sales_daily"].filter(
            is_between("order_date", *month_to_date(as_of_time))
        ),
    )
