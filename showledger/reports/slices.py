"""Slice (video clip) sales reports by seller, account owner and item."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from showledger.functions.money import FEE, loss_rate, total
from showledger.functions.values import literal, is_between
from showledger.operators.sequences import ordered_groups
from showledger.operators.totals import (
    expand_to_day_and_month,
    union_by_name,
    sum_by,
    sum_with_totals,
)
from showledger.plans.labels import UNASSIGNED
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, month_to_date
from showledger.scratch import materialize

_MEASURES = ("origin_gmv", "final_gmv", "origin_orders", "total_income")
_TOTAL_INCOME = f"cast(estimated_income + service_income as {FEE})"


def sales_by_seller(slices: DataFrame) -> DataFrame:
    """Aggregate daily and monthly slice sales by channel and seller, with channel subtotals and grand totals.

    Internal sellers are listed individually; external sellers are grouped by `port`.
    """
    seller_expr = "if(port = 'A', if(channel = 'recreation', partner_id, string(account_id)), port)"
    labelled_df = slices.withColumns(
        {
            "seller_label": expr(
                f"concat(channel, '(', coalesce({seller_expr}, '-'), ')')"
            ),
            "total_income": expr(_TOTAL_INCOME),
        }
    )
    period_sales = expand_to_day_and_month(
        sum_by(labelled_df, ["order_date", "channel", "seller_label"], _MEASURES),
        "order_date",
    )
    period_keys = ["grain", "period_start"]
    grouping_sets = [[*period_keys, "channel"], period_keys]
    return sum_with_totals(
        period_sales,
        [*period_keys, "channel", "seller_label"],
        _MEASURES,
        grouping_sets,
    ).drop("is_total")


def slice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and monthly slice sales by channel and seller."""
    return sales_by_seller(Warehouse(spark, data_dir)["dws_slices"])


def sales_by_owner(
    slices: DataFrame, accounts: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate yesterday's and month-to-date slice sales per account owner, for the MCN channel, and in total."""
    first_day, last_day = month_to_date(run_time)
    mtd_sales = slices.filter(is_between("order_date", first_day, last_day))
    periods_expr = f"explode(if(order_date = {literal(last_day)}, array('month', 'yesterday'), array('month'))) as period"
    group_keys = ["order_date", "channel", "account_id"]
    period_sales = (
        sum_by(
            mtd_sales.withColumn("total_income", expr(_TOTAL_INCOME)),
            group_keys,
            _MEASURES,
        )
        .join(accounts.select("account_id", "anchor_name"), "account_id", "left")
        .selectExpr(
            periods_expr,
            "if(channel = 'mcn', 'mcn', 'owner') as row_kind",
            f"if(channel = 'mcn', null, coalesce(anchor_name, '{UNASSIGNED}')) as owner_name",
            *_MEASURES,
        )
    )
    # Add a placeholder row (null `row_kind`) per period so that periods without sales still get a total.
    padded_df = union_by_name(
        period_sales,
        slices.sparkSession.sql(
            "select explode(array('month', 'yesterday')) as period"
        ),
    )
    aggregated_df = sum_with_totals(
        padded_df, ["period", "row_kind", "owner_name"], _MEASURES, totals=[["period"]]
    )
    labelled_df = aggregated_df.withColumn(
        "row_kind", expr("if(is_total, 'total', row_kind)")
    ).drop("is_total")
    return labelled_df.filter("row_kind is not null")


def slice_owner_sales(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report yesterday's and month-to-date slice sales by account owner, listing MCN (agency) sales separately."""
    return sales_by_owner(
        *Warehouse(spark, data_dir, run_time).tables("dws_slices", "dim_accounts"),
        run_time,
    )


def _rank_items(items: DataFrame, order_count_col: str, rank_col: str) -> DataFrame:
    """Rank items within each channel by descending order count. One channel may contain the entire catalogue."""
    items_with_sort_key = items.withColumn("_fewer_orders", -col(order_count_col))
    return (
        ordered_groups(items_with_sort_key, ["channel"], ["_fewer_orders", "item_id"])
        .numbered(rank_col)
        .rows()
        .drop("_fewer_orders")
    )


def item_ranking(slices: DataFrame, run_time: datetime) -> DataFrame:
    """Rank items per channel, with order counts and return rates for the month to date, yesterday and all time.

    Each item is labelled with its latest title.
    """
    first_day, last_day = map(literal, month_to_date(run_time))
    period_filters = {
        "month": f"order_date >= {first_day} and order_date <= {last_day}",
        "yesterday": f"order_date = {last_day}",
        "total": "true",
    }
    order_counts = (
        slices.filter("item_id is not null")
        .groupBy("channel", "item_id")
        .agg(
            expr("max((order_date, item_title)) as last_sale"),
            *(
                total("origin_orders", "bigint", condition).alias(f"{period}_orders")
                for period, condition in period_filters.items()
            ),
            *(
                total("final_orders", "bigint", condition).alias(f"{period}_kept")
                for period, condition in period_filters.items()
            ),
        )
    )
    latest_title = F.max("last_sale").over(Window.partitionBy("item_id"))["item_title"]
    items = materialize(
        order_counts.withColumn("item_title", latest_title).drop("last_sale")
    )
    return _rank_items(
        _rank_items(items, "month_orders", "month_rank"),
        "yesterday_orders",
        "yesterday_rank",
    ).select(
        "channel",
        "item_id",
        "item_title",
        "month_rank",
        expr("if(yesterday_orders > 0, yesterday_rank, null) as yesterday_rank"),
        *(f"{period}_orders" for period in period_filters),
        *(
            loss_rate(f"{period}_kept", f"{period}_orders").alias(
                f"{period}_return_rate"
            )
            for period in period_filters
        ),
    )


def slice_item_ranks(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank the items of each slice channel by month-to-date and yesterday's orders, with their return rates."""
    return item_ranking(Warehouse(spark, data_dir, run_time)["dws_slices"], run_time)
