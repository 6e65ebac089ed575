"""Jobs that refresh the daily summaries and the dashboard tables built on them.

Summaries are partitioned by business day. Each summary job takes `first_day`: partitions from that day onward are
recomputed and overwritten, and earlier ones are left unchanged. The default is a full refresh.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from showledger.plans.warehouse import TABLES, Warehouse
from showledger.run_dates import BUSINESS_DAY_HOUR, DEFAULT_RUN_TIME, at_hour
from showledger.sources.store import Store

ORDER_FACTS = ("dwd_orders", "dwd_leader_orders")


def _with_orders_since(warehouse: Warehouse, first_day: date | None) -> Warehouse:
    if first_day is None:
        return warehouse
    start_time = at_hour(first_day, BUSINESS_DAY_HOUR)
    return warehouse.given(
        **{fact: warehouse.created_since(fact, start_time) for fact in ORDER_FACTS}
    )


def rebuild_days(
    warehouse: Warehouse, store: Store, name: str, first_day: date | None = None
) -> DataFrame:
    """Overwrite a summary's daily partitions from `first_day` onward.

    Reads the same partitions of the upstream summary if it is stored, otherwise the orders created since that day began.
    """
    if not warehouse.is_stored(TABLES[name].inputs[0]):
        warehouse = _with_orders_since(warehouse, first_day)
    table = store.table(name)
    table.replace_days(warehouse.build(name), "order_date", first_day)
    return table.read()


def _rebuild_channel(
    warehouse: Warehouse, store: Store, name: str, first_day: date | None
) -> DataFrame:
    """Recompute a slice channel from the orders. Also refresh `dws_slices` if it is stored, since reports read it."""
    if store.table("dws_slices").exists:
        slices_df = rebuild_days(warehouse, store, "dws_slices", first_day)
    else:
        slices_df = _with_orders_since(warehouse, first_day).build("dws_slices")
    return rebuild_days(warehouse.given(dws_slices=slices_df), store, name, first_day)


def dws_sales_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date | None = None,
) -> DataFrame:
    """Refresh the core sales table: GMV, shipping, settlement and income per business day, account and item."""
    return rebuild_days(
        Warehouse(spark, data_dir, run_time),
        Store(spark, output_dir),
        "dws_sales_daily",
        first_day,
    )


def dws_sales_owned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date | None = None,
) -> DataFrame:
    """Refresh the sales table enriched with each item's product, category and BD as of the sale date."""
    return rebuild_days(
        Warehouse(spark, data_dir, run_time),
        Store(spark, output_dir),
        "dws_sales_owned",
        first_day,
    )


def dws_slices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date | None = None,
) -> DataFrame:
    """Refresh the daily sales of all three slice channels, which feed the per-channel tables and the reports."""
    return rebuild_days(
        Warehouse(spark, data_dir, run_time),
        Store(spark, output_dir),
        "dws_slices",
        first_day,
    )


def dws_slice_mcn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date | None = None,
) -> DataFrame:
    """Refresh the daily slice sales of the agency network's accounts: in-house (port A) and external (port B)."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return _rebuild_channel(
        warehouse, Store(spark, output_dir), "dws_slice_mcn", first_day
    )


def dws_slice_recreation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date | None = None,
) -> DataFrame:
    """Refresh daily sales from re-created clips: in-house authors (port A), unshared clips (B), external authors (C)."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return _rebuild_channel(
        warehouse, Store(spark, output_dir), "dws_slice_recreation", first_day
    )


def dws_slice_slicer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_day: date | None = None,
) -> DataFrame:
    """Refresh the daily sales of clip sellers: in-house accounts (port A) and slice campaign promoters (B and C)."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return _rebuild_channel(
        warehouse, Store(spark, output_dir), "dws_slice_slicer", first_day
    )


def ads_invalidation_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the curve showing how each day's expected commission declined as its orders were invalidated."""
    return Warehouse(spark, data_dir, run_time).rebuild(
        "ads_invalidation_curve", output_dir
    )


def ads_income_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the forecast of this month's commission net of returns, and of the agency's share."""
    return (
        Warehouse(spark, data_dir, run_time)
        .with_orders_pinned()
        .rebuild("ads_income_forecast", output_dir)
    )


def ads_sale_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of each anchor's monthly GMV targets against actual sales, with quarter, team and line."""
    return Warehouse(spark, data_dir).rebuild("ads_sale_targets", output_dir)


def ads_bd_product_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review history of BD-sourced products, numbered per reviewer role."""
    return Warehouse(spark, data_dir).rebuild("ads_bd_product_reviews", output_dir)


def ads_anchor_product_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review history of anchor-sourced products, with submitter and anchor."""
    return Warehouse(spark, data_dir).rebuild("ads_anchor_product_reviews", output_dir)


def ads_supplier_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review history of suppliers, with each supplier's business categories."""
    return Warehouse(spark, data_dir).rebuild("ads_supplier_reviews", output_dir)
