"""Company-wide summary reports covering the live and slice businesses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from showledger.functions.display import format_amount, format_percent
from showledger.functions.money import YUAN, ratio, total
from showledger.functions.values import literal, is_between
from showledger.operators.totals import union_by_name, sum_by, sum_with_totals
from showledger.plans.labels import SLICES
from showledger.plans.people import get_anchor_attributes, mentorships
from showledger.plans.targets import (
    MONTH_AND_ANCHOR,
    monthly_by_anchor,
    monthly_slices,
    current_month_targets,
)
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, month_to_date, yesterday
from showledger.sources.store import Store

BOARD_HEADERS = {
    "order_date": "Date",
    "line_no": "No.",
    "anchor_name": "Anchor",
    "origin_gmv": "Paid GMV (yuan)",
    "final_gmv": "Final GMV (yuan)",
    "origin_text": "Paid GMV",
    "final_text": "Final GMV",
    "rate_text": "Kept after returns",
}


def _project_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = sum_by(df, keys, ["origin_gmv", "final_gmv", "income"])
    final_rate = ratio("final_gmv", "origin_gmv").alias("final_rate")
    return totals.select(*keys, "origin_gmv", "final_gmv", final_rate, "income")


def daily_project_metrics(
    anchor_days: DataFrame, slices: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate the current month's GMV and agency income by day and project (an anchor or the slice business).

    Anchor income is forecast. Slice income belongs entirely to the agency and is used without adjustment.
    """
    common_cols = ["order_date", "origin_gmv", "final_gmv"]
    anchor_sales = anchor_days.selectExpr(
        *common_cols,
        "false as is_slice",
        "anchor_name as project",
        "agency_income as income",
    )
    slice_sales = slices.filter(
        is_between("order_date", *month_to_date(run_time))
    ).selectExpr(
        *common_cols,
        "true as is_slice",
        f"'{SLICES}' as project",
        "double(estimated_income + service_income) as income",
    )
    return _project_sums(
        anchor_sales.unionByName(slice_sales), ["order_date", "is_slice", "project"]
    )


def _load_daily_project_metrics(warehouse: Warehouse) -> DataFrame:
    return daily_project_metrics(
        *warehouse.with_orders_pinned().tables("anchor_days", "dws_slices"),
        warehouse.run_time,
    )


def company_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report the current month's sales and agency income by day and project, and publish month-to-date totals."""
    store = Store(spark, output_dir)
    report = store.save(
        "company_daily",
        _load_daily_project_metrics(Warehouse(spark, data_dir, run_time)),
    )
    mtd_totals = _project_sums(report, ["is_slice", "project"])
    store.sheet("company_projects").replace(
        mtd_totals, [desc("is_slice"), desc("origin_gmv"), "project"]
    )
    return report


def _month_and_yesterday_measures(run_time: datetime) -> list[Column]:
    """Build month-to-date and previous-day GMV and income aggregations over `daily_project_metrics`."""
    measure_types = {"origin_gmv": YUAN, "final_gmv": YUAN, "income": "double"}
    is_yesterday = f"order_date = {literal(yesterday(run_time))}"
    return [
        *(total(name, dtype).alias(name) for name, dtype in measure_types.items()),
        *(
            total(name, dtype, is_yesterday).alias(f"yesterday_{name}")
            for name, dtype in measure_types.items()
        ),
    ]


def headline_metrics(
    daily_metrics: DataFrame, targets: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate `daily_project_metrics` into one row of month-to-date and previous-day totals and target attainment."""
    totals = union_by_name(daily_metrics, current_month_targets(targets, run_time)).agg(
        *_month_and_yesterday_measures(run_time),
        total("final_target", YUAN).alias("final_target"),
    )
    return totals.withColumns(
        {
            "final_rate": ratio("final_gmv", "origin_gmv"),
            "attainment": ratio("final_gmv", "final_target"),
        }
    )


def company_month_to_date(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report company-wide previous-day and month-to-date sales and income, with monthly target attainment."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return headline_metrics(
        _load_daily_project_metrics(warehouse), warehouse["ods_targets"], run_time
    )


def segment_metrics(
    daily_metrics: DataFrame, accounts: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate `daily_project_metrics` by segment: each mentor, each mentor's apprentices, other anchors, and slices.

    Each project is counted once: an apprentice who is also a mentor is reported as a mentor.
    """
    apprentices = mentorships(accounts).toDF("project", "taught_by")
    mentors = apprentices.selectExpr(
        "taught_by as project", "true as is_mentor"
    ).distinct()
    segment_expr = """case when is_slice then 'slices'
                      when is_mentor then 'mentor'
                      when taught_by is not null then 'apprentices'
                      else 'others' end as segment"""
    mentor_expr = "case when is_slice then null when is_mentor then project else taught_by end as mentor"
    return (
        daily_metrics.join(apprentices, "project", "left")
        .join(mentors, "project", "left")
        .groupBy(expr(segment_expr), expr(mentor_expr))
        .agg(*_month_and_yesterday_measures(run_time))
        .withColumn("final_rate", ratio("final_gmv", "origin_gmv"))
    )


def company_segments(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the company's headline metrics by segment: mentors, their apprentices, other anchors, and slices."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return segment_metrics(
        _load_daily_project_metrics(warehouse), warehouse["dim_accounts"], run_time
    )


def segment_targets(
    daily_metrics: DataFrame,
    targets: DataFrame,
    accounts: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Compare month-to-date sales with targets for each mentor, each mentor's team, other anchors, and slices.

    Includes only anchors with an account in a live business line, each in one segment. Segments with no sales are kept.
    """
    live_accounts = accounts.filter(
        "line in ('special', 'ecommerce', 'other') and anchor_name is not null"
    )
    apprentices = mentorships(live_accounts)
    mentors = apprentices.selectExpr(
        "mentor as anchor_name", "true as is_mentor"
    ).distinct()
    anchors = (
        live_accounts.select("anchor_name")
        .distinct()
        .join(apprentices, "anchor_name", "left")
    )
    anchor_segments = anchors.join(mentors, "anchor_name", "left").selectExpr(
        "anchor_name",
        "false as is_slice",
        "case when is_mentor then 'mentor' when mentor is not null then 'team' else 'others' end as segment_kind",
        "if(is_mentor, anchor_name, mentor) as segment_name",
    )
    slice_segment = daily_metrics.sparkSession.sql(
        f"select '{SLICES}' as anchor_name, true as is_slice, 'slices' as segment_kind"
    )
    actuals = sum_by(
        daily_metrics,
        [expr("project as anchor_name"), "is_slice"],
        ["final_gmv", "income"],
    )
    month_targets = sum_by(
        current_month_targets(targets, run_time), ["anchor_name"], ["final_target"]
    )
    project_sales = union_by_name(anchor_segments, slice_segment).join(
        actuals, ["anchor_name", "is_slice"], "left"
    )
    keys = ["segment_kind", "segment_name"]
    attainment = ratio("final_gmv", "final_target").alias("attainment")
    totals = sum_by(
        project_sales.join(month_targets, "anchor_name", "left"),
        keys,
        ["final_gmv", "final_target", "income"],
    )
    return totals.select(*keys, "final_gmv", "final_target", attainment, "income")


def company_segment_targets(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report month-to-date final GMV, income and target attainment for mentors, teams, other anchors, and slices."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return segment_targets(
        _load_daily_project_metrics(warehouse),
        *warehouse.tables("ods_targets", "dim_accounts"),
        run_time,
    )


def project_ranking(
    sales: DataFrame, slices: DataFrame, targets: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Rank projects that have sales or a target by final GMV within each month. The slice business always ranks first."""
    combined = union_by_name(
        monthly_by_anchor(sales, ["final_gmv"]),
        monthly_slices(slices, ["final_gmv"]),
        targets,
    )
    # Each month partition has one row per anchor, so ranking it in a single task is safe at any order volume.
    rank_window = Window.partitionBy("month_text").orderBy(
        col("anchor_name") != SLICES,
        desc("final_gmv"),
        desc("final_target"),
        "anchor_name",
    )
    return (
        sum_by(combined, MONTH_AND_ANCHOR, ["final_gmv", "final_target"])
        .filter("final_gmv != 0 or final_target != 0")
        .join(get_anchor_attributes(accounts, "mentor"), "anchor_name", "left")
        .select(
            "month_text",
            expr("anchor_name as project"),
            row_number().over(rank_window).alias("rank_no"),
            "final_gmv",
            "final_target",
            ratio("final_gmv", "final_target", on_zero=0).alias("attainment"),
            "mentor",
        )
    )


def target_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the anchors and the slice business each month by final GMV, with target attainment."""
    inputs = Warehouse(spark, data_dir).tables(
        "dws_sales_daily", "dws_slices", "ods_targets", "dim_accounts"
    )
    return project_ranking(*inputs)


def gmv_board(sales: DataFrame, contest_sales: DataFrame) -> DataFrame:
    """Rank each day's anchors by descending paid GMV, with a trailing total row and formatted display columns."""
    keys = ["order_date", "anchor_name"]
    gmv_cols = ["origin_gmv", "final_gmv"]
    rank_window = Window.partitionBy("order_date").orderBy(
        "is_total", desc("origin_gmv"), "anchor_name"
    )
    return sum_with_totals(
        union_by_name(sales, contest_sales), keys, gmv_cols, totals=[["order_date"]]
    ).select(
        "order_date",
        row_number().over(rank_window).alias("line_no"),
        "anchor_name",
        *gmv_cols,
        format_amount("origin_gmv").alias("origin_text"),
        format_amount("final_gmv").alias("final_text"),
        format_percent("final_gmv", "origin_gmv").alias("rate_text"),
    )


def guild_gmv_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Publish the daily GMV leaderboard, including contest sales.

    Overwrites the sheet by default. With `append`, published days are left unchanged and only later days are added.
    """
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    leaderboard = store.save(
        "guild_gmv", gmv_board(*warehouse.tables("dws_sales_daily", "contest_sales"))
    )
    sheet = store.sheet("guild_gmv")
    sort_cols = ["order_date", "line_no"]
    if append:
        sheet.append_days(leaderboard, "order_date", sort_cols, BOARD_HEADERS)
    else:
        sheet.replace(leaderboard, sort_cols, BOARD_HEADERS)
    return leaderboard
