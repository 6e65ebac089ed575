"""Sales performance and target attainment reports for anchors and their teams."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, when

from showledger.functions.money import YUAN, ratio
from showledger.functions.values import literal, is_between
from showledger.operators.totals import (
    expand_to_day_and_month,
    union_by_name,
    sum_by,
    sum_with_totals,
)
from showledger.plans.people import get_anchor_attributes, mentorships
from showledger.plans.sales import SALE_VALUES
from showledger.plans.targets import (
    MONTH_AND_ANCHOR,
    live_targets,
    monthly_by_anchor,
    current_month_targets,
)
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, month_to_date
from showledger.session import run_in_parallel
from showledger.sources.store import Store

GRAINS = ("day", "month", "day_item", "month_item")

_SALE_METRICS = (*SALE_VALUES, "origin_orders", "final_orders")
_MORNING_METRICS = (
    *(f"yesterday_{name}" for name in _SALE_METRICS),
    *_SALE_METRICS,
    "final_target",
)


def _returns_and_rates() -> list[Column]:
    return [
        expr("origin_orders - final_orders as return_orders"),
        ratio("final_gmv", "origin_gmv").alias("final_rate"),
        ratio("commission", "final_gmv").alias("commission_rate"),
        ratio("origin_orders - final_orders", "origin_orders").alias("return_rate"),
    ]


def _publish_by_grain(
    store: Store, name: str, metrics_df: DataFrame, primary_sort_col: str
) -> DataFrame:
    report_df = store.save(name, metrics_df)
    sort_cols = [primary_sort_col, "anchor_name", desc("origin_gmv"), "item_id"]

    def publish_sheet(grain: str) -> None:
        store.sheet(f"{name}_{grain}").replace(
            report_df.filter(col("grain") == grain), sort_cols
        )

    run_in_parallel(store.spark, publish_sheet, GRAINS)
    return report_df


def anchor_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate daily and monthly sales metrics per anchor, both in total and by account and item."""
    anchor_keys = ["grain", "period_start", "anchor_name"]
    item_keys = ["account_id", "item_id", "item_title"]
    period_sales = expand_to_day_and_month(sales, "order_date")
    return sum_with_totals(
        period_sales, [*anchor_keys, *item_keys], _SALE_METRICS, totals=[anchor_keys]
    ).select(
        expr("if(is_total, grain, grain || '_item') as grain"),
        "period_start",
        "anchor_name",
        *item_keys,
        *SALE_VALUES,
        *_returns_and_rates(),
        ratio("final_gmv", "final_orders").alias("avg_price"),
    )


def anchor_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each anchor's sales, commission and returns in four sheets: by day and month, per item and in total."""
    report_df = anchor_metrics(Warehouse(spark, data_dir)["dws_sales_daily"])
    return _publish_by_grain(
        Store(spark, output_dir), "anchor_performance", report_df, "period_start"
    )


def anchor_target_attainment(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute final GMV, commission and target attainment for each month and anchor that has sales or a target."""
    sales_and_targets = union_by_name(
        monthly_by_anchor(sales, SALE_VALUES), live_targets(targets)
    )
    monthly_totals = sum_by(
        sales_and_targets, MONTH_AND_ANCHOR, ["final_gmv", "commission", "final_target"]
    )
    return monthly_totals.withColumn(
        "attainment", ratio("final_gmv", "final_target", on_zero=0)
    )


def anchor_target_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each anchor's monthly target attainment and commission, which are used to calculate staff pay."""
    return anchor_target_attainment(
        *Warehouse(spark, data_dir).tables("dws_sales_daily", "ods_targets")
    )


def _join_teams(
    df: DataFrame, accounts: DataFrame, anchor_merges: DataFrame
) -> DataFrame:
    """Add `group_leader`, dropping anchors without one. Anchors reported under another name keep their own team."""
    teams = get_anchor_attributes(accounts, "group_leader").filter(
        "group_leader is not null"
    )
    members = df.join(teams, "anchor_name").join(anchor_merges, "anchor_name", "left")
    return members.withColumn("anchor_name", coalesce("reported_as", "anchor_name"))


def team_metrics(
    sales: DataFrame, targets: DataFrame, accounts: DataFrame, anchor_merges: DataFrame
) -> DataFrame:
    """Compare monthly sales to target per group leader and anchor. Team subtotal rows have a null `anchor_name`."""
    members = _join_teams(
        union_by_name(monthly_by_anchor(sales, SALE_VALUES), targets),
        accounts,
        anchor_merges,
    )
    team_keys = ["month_text", "group_leader"]
    report_df = sum_with_totals(
        members,
        [*team_keys, "anchor_name"],
        [*SALE_VALUES, "final_target"],
        totals=[team_keys],
    )
    return report_df.drop("is_total").withColumns(
        {
            "final_rate": ratio("final_gmv", "origin_gmv"),
            "attainment": ratio("final_gmv", "final_target", on_zero=0),
        }
    )


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales against target for each group leader's anchors."""
    inputs = Warehouse(spark, data_dir).tables(
        "dws_sales_daily", "ods_targets", "dim_accounts", "anchor_merges"
    )
    return team_metrics(*inputs)


def month_so_far(sales: DataFrame, targets: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate yesterday's sales, month-to-date sales and the monthly target per anchor."""
    first_day, last_day = month_to_date(run_time)
    is_yesterday = expr(f"order_date = {literal(last_day)}")
    mtd_sales = sales.filter(is_between("order_date", first_day, last_day)).withColumns(
        {f"yesterday_{name}": when(is_yesterday, col(name)) for name in _SALE_METRICS}
    )
    sales_and_targets = union_by_name(
        mtd_sales, current_month_targets(live_targets(targets), run_time)
    )
    return sum_by(sales_and_targets, ["anchor_name"], _MORNING_METRICS)


def morning_summary(mtd_metrics: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add rates and a subtotal row per group to the output of `month_so_far`.

    Subtotal rows have a null `anchor_name`. If `group_keys` is empty, a grand total row is added instead.
    """
    rate_cols = {
        "yesterday_final_rate": ratio("yesterday_final_gmv", "yesterday_origin_gmv"),
        "final_rate": ratio("final_gmv", "origin_gmv"),
        "attainment": ratio("final_gmv", "final_target"),
    }
    aggregated_df = sum_with_totals(
        mtd_metrics, [*group_keys, "anchor_name"], _MORNING_METRICS, totals=[group_keys]
    )
    return aggregated_df.drop("is_total").withColumns(rate_cols)


def _load_anchor_month_to_date(warehouse: Warehouse) -> DataFrame:
    return month_so_far(
        *warehouse.tables("dws_sales_daily", "ods_targets"), warehouse.run_time
    )


def anchor_month_to_date(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the morning summary of yesterday's sales, month-to-date sales and target, per anchor and in total."""
    return morning_summary(
        _load_anchor_month_to_date(Warehouse(spark, data_dir, run_time)), []
    )


def team_month_to_date(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the morning summary per group leader and anchor, with team subtotals."""
    warehouse = Warehouse(spark, data_dir, run_time)
    members = _join_teams(
        _load_anchor_month_to_date(warehouse),
        *warehouse.tables("dim_accounts", "anchor_merges"),
    )
    return morning_summary(members, ["group_leader"])


def apprentice_month_to_date(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the morning summary per mentor and apprentice, with mentor subtotals."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return morning_summary(
        _load_anchor_month_to_date(warehouse).join(
            mentorships(warehouse["dim_accounts"]), "anchor_name"
        ),
        ["mentor"],
    )


def apprentice_metrics(
    sales: DataFrame, accounts: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate sales, income and returns per mentor and apprentice.

    Covers yesterday and the month to date, both in total and per item.
    """
    first_day, last_day = month_to_date(run_time)
    periods_expr = f"stack(2, 'day', {literal(last_day)}, 'month', {literal(first_day)}) as (grain, period_start)"
    period_sales = (
        sales.filter(is_between("order_date", first_day, last_day))
        .join(mentorships(accounts), "anchor_name")
        .selectExpr("*", periods_expr)
        .filter("order_date >= period_start")
    )
    apprentice_keys = ["mentor", "grain", "period_start", "anchor_name"]
    item_keys = ["account_id", "item_id", "item_title"]
    amount_cols = [
        "origin_gmv",
        "final_gmv",
        "estimated_income",
        "service_income",
        "commission",
    ]
    return sum_with_totals(
        period_sales,
        [*apprentice_keys, *item_keys],
        [*amount_cols, "origin_orders", "final_orders"],
        totals=[apprentice_keys],
    ).select(
        "mentor",
        expr("if(is_total, grain, grain || '_item') as grain"),
        "period_start",
        "anchor_name",
        *item_keys,
        *amount_cols,
        expr(f"cast(origin_gmv - final_gmv as {YUAN}) as return_gmv"),
        *_returns_and_rates(),
        when(col("is_total"), ratio("final_gmv", "final_orders")).alias("avg_price"),
    )


def apprentice_team_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the mentors' team workbook in four sheets: yesterday and month to date, per item and per apprentice."""
    inputs = Warehouse(spark, data_dir, run_time).tables(
        "dws_sales_daily", "dim_accounts"
    )
    report_df = apprentice_metrics(*inputs, run_time)
    return _publish_by_grain(
        Store(spark, output_dir), "apprentice_team", report_df, "mentor"
    )
