"""The core sales table of the livestream business: one row per business day, account, item and title."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from showledger.functions.money import FEE, YUAN, count_where, total
from showledger.functions.times import business_day
from showledger.functions.values import is_between
from showledger.operators.intervals import IntervalColumns, join_day_periods
from showledger.operators.sizing import broadcast_if_small
from showledger.operators.totals import union_by_name
from showledger.plans.labels import UNASSIGNED
from showledger.plans.orders import HAS_CREATE_TIME, IS_SENT, IS_SETTLED, IS_VALID
from showledger.plans.people import LIVE_OR_UNSET_LINE
from showledger.run_dates import BUSINESS_DAY_HOUR, last_shift

SALE_KEYS = ("order_date", "account_id", "item_id", "item_title")
SALE_VALUES = ("origin_gmv", "final_gmv", "commission")
OWNERSHIP_INTERVAL = IntervalColumns("item_id", "start_date", "end_date")


def gmv_measures() -> list[Column]:
    """Return GMV and order count aggregates for all paid orders (origin) and those still valid (final)."""
    return [
        total("amount", YUAN).alias("origin_gmv"),
        total("amount", YUAN, IS_VALID).alias("final_gmv"),
        expr("count(*) as origin_orders"),
        count_where(IS_VALID).alias("final_orders"),
    ]


def shipping_measures(run_time: datetime, shift_hour: int) -> list[Column]:
    """Return aggregates that count valid orders shipped to date and all orders shipped in the last shift."""
    return [
        count_where(f"{IS_VALID} and {IS_SENT}").alias("sent_orders"),
        count_if(is_between("send_time", *last_shift(run_time, shift_hour))).alias(
            "sent_yesterday"
        ),
    ]


def daily_sales(
    direct_orders: DataFrame,
    accounts: DataFrame,
    special_rates: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Aggregate daily GMV, shipping, settlement and agency income from the direct orders of livestream accounts."""
    account_cols = ["account_id", "anchor_name", "organization_rate"]
    aggregated = (
        direct_orders.filter(HAS_CREATE_TIME)
        .join(
            broadcast_if_small(
                accounts.filter(LIVE_OR_UNSET_LINE).selectExpr(*account_cols)
            ),
            "account_id",
        )
        .groupBy(
            business_day("order_create_time").alias("order_date"),
            *account_cols,
            "item_id",
            "item_title",
        )
        .agg(
            F.min("order_create_time").alias("first_sell_at"),
            *gmv_measures(),
            *shipping_measures(run_time, BUSINESS_DAY_HOUR),
            total("item_num", "bigint").alias("origin_units"),
            total("item_num", "bigint", IS_VALID).alias("final_units"),
            total("estimated_income", YUAN).alias("estimated_income"),
            total("service_income", FEE).alias("service_income"),
            total("amount", YUAN, IS_SETTLED).alias("settled_gmv"),
            count_where(IS_SETTLED).alias("settled_orders"),
            total("settlement_amount", YUAN, IS_SETTLED).alias("settled_income"),
            total("leader_settlement", YUAN, IS_SETTLED).alias("settled_service"),
        )
    )
    return aggregated.join(
        special_rates, ["order_date", "account_id"], "left"
    ).selectExpr(
        *SALE_KEYS,
        f"coalesce(anchor_name, '{UNASSIGNED}') as anchor_name",
        "first_sell_at",
        "origin_gmv",
        "origin_orders",
        "origin_units",
        "final_gmv",
        "final_orders",
        "final_units",
        "sent_orders",
        "sent_yesterday",
        "estimated_income",
        "service_income",
        f"cast(estimated_income + service_income as {FEE}) as commission",
        "settled_gmv",
        "settled_orders",
        "settled_income",
        "settled_service",
        "double(estimated_income + service_income) * coalesce(special_rate, organization_rate) as income",
    )


def sales_dimension_rows(accounts: DataFrame, special_rates: DataFrame) -> DataFrame:
    """Union the data that `daily_sales` reads from its two dimensions. Each row belongs to one account."""
    live_accounts = accounts.filter(LIVE_OR_UNSET_LINE).select(
        "account_id", "anchor_name", "organization_rate"
    )
    return union_by_name(
        live_accounts, special_rates.select("account_id", "order_date", "special_rate")
    )


def owned_sales(sales: DataFrame, item_periods: DataFrame) -> DataFrame:
    """Join daily sales to the product and BD as of the order date. Overlapping owners each get full credit."""
    return join_day_periods(
        sales, "order_date", item_periods, OWNERSHIP_INTERVAL, "left"
    ).selectExpr(
        *SALE_KEYS,
        "anchor_name",
        "start_date",
        "end_date",
        "product_id",
        "product_name",
        "item_category",
        "bd_name",
        "product_submit_at",
        "origin_gmv",
        "final_gmv",
        "origin_orders",
        "final_orders",
        "sent_orders",
        "sent_yesterday",
        "commission",
    )
