"""Finance reports: settled income, monthly sales and item settlement terms."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from showledger.functions.money import FEE, RATE, YUAN, ratio, total
from showledger.functions.times import business_day, month_text
from showledger.functions.values import decode
from showledger.operators.lookups import join_lookup
from showledger.operators.sizing import broadcast_if_small
from showledger.operators.totals import (
    expand_to_day_and_month,
    union_by_name,
    sum_by,
    sum_with_totals,
)
from showledger.operators.versions import latest_per_key
from showledger.plans import labels, slices
from showledger.plans.orders import COMMISSION, HAS_CREATE_TIME, IS_SETTLED, IS_VALID
from showledger.plans.people import LIVE_LINES
from showledger.plans.sales import gmv_measures
from showledger.plans.warehouse import Warehouse
from showledger.sources.store import Store

# Settlement attribution differs from the sales tables in two ways: all sales from MCN accounts are attributed to the
# MCN channel under a single port, and in-house MCN accounts are also attributed to the slicer channel.
SETTLEMENT_CHANNELS = (
    replace(
        slices.MCN,
        port="case when anchor_type = 'mcn' then 'MCN' end",
        estimated_income="0",
    ),
    slices.RECREATION,
    replace(
        slices.SLICER,
        port="case when own_account and recreated_clip is null then 'A' end",
    ),
)

_LINE_KEYS = (
    "order_date",
    "account_id",
    "anchor_name",
    "item_id",
    "item_title",
    "commission_rate",
    "service_rate",
)
_LINE_SUMS = (
    "origin_gmv",
    "final_gmv",
    "origin_orders",
    "final_orders",
    "commission",
    "settled_gmv",
    "settled_income",
)


def _live_anchor_lookup(accounts: DataFrame) -> DataFrame:
    return broadcast_if_small(
        accounts.filter(LIVE_LINES).select("account_id", "anchor_name")
    )


def payouts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum commission and service fees by calendar settlement date and livestream account, including clip orders."""
    measures = ["settlement_amount", "leader_settlement"]
    settled_orders = orders.filter("settlement_success_time is not null")
    daily_totals = sum_by(
        settled_orders,
        [expr("date(settlement_success_time) as settle_date"), "account_id"],
        measures,
    )
    enriched_totals = daily_totals.join(_live_anchor_lookup(accounts), "account_id")
    return enriched_totals.select("settle_date", "account_id", "anchor_name", *measures)


def settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payouts per settlement date and account."""
    return payouts(*Warehouse(spark, data_dir).tables("dwd_orders", "dim_accounts"))


def slice_payouts(traced_orders: DataFrame, outside_orders: DataFrame) -> DataFrame:
    """Aggregate slice order counts and income by settlement period (daily and monthly), channel and port."""
    settled_filter = f"{IS_SETTLED} and settlement_success_time is not null"
    daily_totals = (
        slices.slice_orders(traced_orders, outside_orders, SETTLEMENT_CHANNELS)
        .filter(settled_filter)
        .groupBy(
            expr("date(settlement_success_time) as settle_date"), "channel", "port"
        )
        .agg(
            count("*").alias("order_count"),
            total("estimated_income", YUAN).alias("estimated_income"),
            total("service_income", FEE).alias("service_income"),
            total(COMMISSION, FEE).alias("total_income"),
        )
    )
    measures = ["order_count", "estimated_income", "service_income", "total_income"]
    return sum_by(
        expand_to_day_and_month(daily_totals, "settle_date"),
        ["grain", "period_start", "channel", "port"],
        measures,
    )


def slice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settled slice income per day and per month, by channel and port."""
    return slice_payouts(
        *Warehouse(spark, data_dir).tables("traced_orders", "outside_orders")
    )


def finance_lines(direct_orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate sales and income by business day, account, item, commission rate and service rate.

    Invalid orders are excluded from commission.
    """
    return (
        direct_orders.filter(HAS_CREATE_TIME)
        .join(_live_anchor_lookup(accounts), "account_id")
        .groupBy(
            business_day("order_create_time").alias("order_date"),
            "account_id",
            "anchor_name",
            "item_id",
            "item_title",
            "commission_rate",
            expr(f"cast(coalesce(service_rate, 0) as {RATE}) as service_rate"),
        )
        .agg(
            F.min("amount").alias("item_price"),
            *gmv_measures(),
            total(COMMISSION, FEE, IS_VALID).alias("commission"),
            total("amount", YUAN, IS_SETTLED).alias("settled_gmv"),
            total(
                "nvl(settlement_amount, 0) + nvl(leader_settlement, 0)",
                YUAN,
                IS_SETTLED,
            ).alias("settled_income"),
        )
        .select(
            month_text("order_date").alias("month_text"),
            expr("false as is_total"),
            *_LINE_KEYS,
            "item_price",
            *_LINE_SUMS,
        )
    )


def finance_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the finance sheet with one tab per month, each ending in a total row."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    line_items = store.save(
        "finance_lines",
        finance_lines(*warehouse.tables("direct_orders", "dim_accounts")),
    )
    report = union_by_name(
        line_items,
        sum_by(line_items, ["month_text"], _LINE_SUMS).withColumn(
            "is_total", lit(True)
        ),
    )
    store.sheet("finance_detail").replace(
        report, ["is_total", *_LINE_KEYS], tabs="month_text"
    )
    return report


def finance_roll_up(line_items: DataFrame) -> DataFrame:
    """Roll up line items by month and anchor, estimating commission on paid GMV at the effective commission rate."""
    keys = ["month_text", "anchor_name"]
    measures = ["origin_gmv", "final_gmv", "commission"]
    anchor_totals = sum_by(
        line_items.filter("anchor_name is not null"), keys, measures
    ).withColumn(
        "origin_commission", ratio("origin_gmv * commission", "final_gmv", on_zero=0)
    )
    report = sum_with_totals(
        anchor_totals, keys, [*measures, "origin_commission"], totals=[["month_text"]]
    )
    return report.select(
        "month_text", "is_total", "anchor_name", *measures, "origin_commission"
    )


def finance_by_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report finance totals per month and anchor, including estimated commission before returns."""
    warehouse = Warehouse(spark, data_dir)
    return finance_roll_up(
        finance_lines(*warehouse.tables("direct_orders", "dim_accounts"))
    )


def settlement_terms(
    owned_sales: DataFrame, item_links: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the agreed rate and settlement method per month, sold item and BD.

    The settlement method is resolved from the item's latest approved link.
    """
    sold_items = (
        owned_sales.filter("product_id is not null")
        .select(
            month_text("order_date").alias("month_text"),
            "item_id",
            "product_id",
            "bd_name",
        )
        .distinct()
    )
    terms = products.selectExpr(
        "product_id",
        "settle_way",
        f"try_cast(com_ratio * 0.01 as {RATE}) as agreed_rate",
    )
    latest_links = latest_per_key(
        item_links.filter("status_code = 1"), ["item_id"], ["created_at", "link_id"]
    )
    product_method = decode("settle_way", labels.PRODUCT_SETTLE_WAY)
    selection_method = decode("selected_settle", labels.SELECTION_SETTLE_WAY)
    settlement_methods = join_lookup(latest_links, terms, ["product_id"]).select(
        "item_id",
        when(col("by_anchor") == 1, product_method)
        .otherwise(selection_method)
        .alias("settle_way"),
    )
    enriched_items = join_lookup(
        sold_items.join(settlement_methods, "item_id", "left"),
        terms.drop("settle_way"),
        ["product_id"],
    )
    return enriched_items.select(
        "month_text", "item_id", "product_id", "bd_name", "settle_way", "agreed_rate"
    )


def item_settlement_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sold item's settlement method and agreed commission rate."""
    return settlement_terms(
        *Warehouse(spark, data_dir).tables(
            "dws_sales_owned", "item_links", "ods_products"
        )
    )
