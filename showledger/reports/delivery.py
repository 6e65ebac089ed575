"""Shipping reports: fulfillment progress, order backlog and supplier performance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from showledger.functions.display import rate_band
from showledger.functions.money import count_where, ratio, rounded_rate, total
from showledger.functions.times import business_day, minutes_between, week_start_monday
from showledger.functions.values import literal
from showledger.operators.lookups import join_lookup
from showledger.operators.totals import sum_by
from showledger.plans.catalogue import get_latest_links
from showledger.plans.orders import HAS_CREATE_TIME, IS_SENT, IS_VALID
from showledger.plans.sales import SALE_KEYS
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, days_before, yesterday
from showledger.sources.store import Store

# Lookback window for shipping follow-up, in days.
FOLLOW_UP_DAYS = 21
# Daily order count thresholds for including an item's sales in the shipping reports.
LARGE_SALE_ORDERS = 50
LARGE_SLICE_SALE_ORDERS = 10
# Shipping rate thresholds below which a sale is classified as lagging or urgent.
LAGGING_RATE = "0.95"
URGENT_RATE = "0.6"
# An order is late if it is not shipped within 72 hours.
LATE_MINUTES = 72 * 60

_SHIPPING_METRICS = (
    "origin_gmv",
    "final_gmv",
    "origin_orders",
    "final_orders",
    "sent_orders",
    "sent_yesterday",
)


def lagging_sales(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Add `send_rate` to recent high-volume sales and return those below the lagging threshold."""
    return (
        sales.filter(f"order_date > {literal(days_before(run_time, FOLLOW_UP_DAYS))}")
        .filter(f"origin_orders > {LARGE_SALE_ORDERS} and final_orders > sent_orders")
        .withColumn("send_rate", rounded_rate("sent_orders", "final_orders"))
        .filter(f"send_rate < {LAGGING_RATE}")
    )


def follow_up_list(owned_sales: DataFrame, run_time: datetime) -> DataFrame:
    """Return lagging sales with their order counts, warning colour band and responsible BD."""
    return lagging_sales(owned_sales, run_time).select(
        "order_date",
        "account_id",
        "anchor_name",
        "item_id",
        "item_title",
        "bd_name",
        "origin_orders",
        "final_orders",
        "sent_orders",
        expr("final_orders - sent_orders as unsent_orders"),
        expr("origin_orders - final_orders as lost_orders"),
        "sent_yesterday",
        "send_rate",
        rounded_rate("final_orders", "origin_orders").alias("final_rate"),
        rate_band("send_rate").alias("band"),
    )


def delivery_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the last three weeks' high-volume sales with shipping delays, plus a separate sheet of urgent ones."""
    warehouse = Warehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    report = store.save(
        "delivery_progress", follow_up_list(warehouse["dws_sales_owned"], run_time)
    )
    sort_order = [desc("anchor_name"), desc("order_date"), "account_id", "item_id"]
    store.sheet("delivery_progress").replace(report, sort_order)
    store.sheet("delivery_urgent").replace(
        report.filter(f"send_rate < {URGENT_RATE}"), sort_order
    )
    return report


def lag_buckets(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Count lagging sales per anchor by shipping rate bucket: up to 30%, over 30% up to 60%, and over 60%."""
    return (
        lagging_sales(sales, run_time)
        .groupBy("anchor_name")
        .agg(
            count_where("send_rate <= 0.3").alias("low_count"),
            count_where("send_rate > 0.3 and send_rate <= 0.6").alias("middle_count"),
            count_where("send_rate > 0.6").alias("high_count"),
        )
    )


def delivery_rate_buckets(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count each anchor's lagging sales from the last three weeks by shipping rate bucket."""
    return lag_buckets(
        Warehouse(spark, data_dir, run_time)["dws_sales_daily"], run_time
    )


def _filter_overdue(sales: DataFrame, run_time: datetime) -> DataFrame:
    """Return sales from before yesterday that have valid orders and are not fully shipped."""
    earlier_sales = sales.filter(f"order_date < {literal(yesterday(run_time))}")
    return earlier_sales.filter(rounded_rate("sent_orders", "final_orders") != 1)


def _with_backlog(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "waiting_orders": expr("final_orders - sent_orders"),
            "send_rate": rounded_rate("sent_orders", "final_orders"),
            "invalid_rate": rounded_rate(
                "origin_orders - final_orders", "origin_orders"
            ),
        }
    )


def unshipped_sales(owned_sales: DataFrame, run_time: datetime) -> DataFrame:
    """Return all high-volume sales from before yesterday that have unshipped orders, with the responsible BD."""
    large_sales = _filter_overdue(owned_sales, run_time).filter(
        f"origin_orders >= {LARGE_SALE_ORDERS}"
    )
    return _with_backlog(
        large_sales.select(*SALE_KEYS, "anchor_name", "bd_name", *_SHIPPING_METRICS)
    )


def delivery_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the full shipping backlog, one tab per account, sorted by unshipped order count descending."""
    warehouse = Warehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    report = store.save(
        "delivery_backlog", unshipped_sales(warehouse["dws_sales_owned"], run_time)
    )
    store.sheet("delivery_backlog").replace(
        report, [desc("waiting_orders"), "order_date"], tabs="account_id"
    )
    return report


def unshipped_slices(slices: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate high-volume slice sales with overdue shipments by day and item."""
    large_sales = _filter_overdue(slices, run_time).filter(
        f"origin_orders > {LARGE_SLICE_SALE_ORDERS}"
    )
    return _with_backlog(
        sum_by(large_sales, ["order_date", "item_id", "item_title"], _SHIPPING_METRICS)
    )


def slice_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report unshipped slice orders per day and item across all channels, and publish urgent totals by item title."""
    store = Store(spark, output_dir)
    slices = Warehouse(spark, data_dir, run_time)["dws_slices"]
    report = store.save("slice_delivery", unshipped_slices(slices, run_time))
    count_cols = ["final_orders", "sent_orders", "waiting_orders"]
    urgent_items = sum_by(
        report.filter(f"send_rate < {URGENT_RATE}"), ["item_title"], count_cols
    )
    store.sheet("slice_delivery_urgent").replace(
        urgent_items, [desc("waiting_orders"), "item_title"]
    )
    return report


def shipping_scores(
    orders: DataFrame,
    links: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Compute average time to ship, late orders and post-shipment return rate per week, supplier and manufacturer.

    Unshipped orders are measured up to `run_time`. Orders are pre-aggregated by week and item before any join.
    """
    wait_minutes = minutes_between(
        "order_create_time", f"coalesce(send_time, {literal(run_time)})"
    )
    aggregations = {
        "minutes": total("wait", "bigint", IS_VALID),
        "valid_orders": count_where(IS_VALID),
        "overtime_orders": count_where(f"{IS_VALID} and wait > {LATE_MINUTES}"),
        "sent_orders": count_where(IS_SENT),
        "returned_orders": count_where(f"{IS_SENT} and not {IS_VALID}"),
    }
    item_metrics = (
        orders.filter(HAS_CREATE_TIME)
        .withColumn("wait", wait_minutes)
        .groupBy(
            week_start_monday(business_day("order_create_time")).alias("week_start"),
            "item_id",
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregations.items()))
    )
    product_suppliers = (
        products.filter("sourcing = 'bd'")
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
        .select("product_id", "supplier_name", "mfr_name")
    )
    bd_links = get_latest_links(
        links.filter("link_status = 'passed' and by_anchor = 0")
    ).select("item_id", "product_id")
    keys = ["week_start", "supplier_name", "mfr_name"]
    scores = sum_by(
        item_metrics.join(
            join_lookup(bd_links, product_suppliers, ["product_id"]), "item_id"
        ),
        keys,
        list(aggregations),
    ).select(
        *keys,
        ratio("minutes / 60", "valid_orders").alias("avg_hours"),
        "overtime_orders",
        ratio("overtime_orders", "valid_orders").alias("overtime_rate"),
        ratio("returned_orders", "sent_orders").alias("return_rate"),
    )
    return scores.filter("avg_hours is not null or return_rate is not null")


def supplier_shipping(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report weekly time to ship, 72-hour SLA breaches and post-shipment returns per supplier and manufacturer."""
    inputs = Warehouse(spark, data_dir, run_time).tables(
        "dwd_orders", "dwd_links", "dwd_products", "dwd_suppliers"
    )
    return shipping_scores(*inputs, run_time)
