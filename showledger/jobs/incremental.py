"""Incrementally update the sales table between full refreshes.

Orders can change for weeks after creation, so a poll can affect any past day. Only days from the earliest affected
day onward are recomputed. Table updates are handled by `showledger.jobs.intraday`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lag

from showledger.functions.money import total
from showledger.functions.times import business_day
from showledger.functions.values import literal, in_list_sql
from showledger.jobs.dimensions import load_new_dimension_files
from showledger.jobs.intraday import (
    SOURCES,
    apply_delivery,
    is_before_run_day,
    bootstrap_store,
    filter_unloaded_rows,
)
from showledger.jobs.progress import ORDER_FILES, FeedCheckpoint
from showledger.operators.lookups import with_keys_of
from showledger.operators.totals import sum_aggregates
from showledger.plans.feeds import ORDERS
from showledger.plans.warehouse import LandingWarehouse, Warehouse
from showledger.run_dates import (
    DEEP_LOOK_BACK_HOURS,
    DEFAULT_RUN_TIME,
    POLL_EVERY_HOURS,
)
from showledger.sources.store import Store

# Each order poll has a four-hour lookback. Twice a day, a deep poll picks up late-arriving updates.
LOOK_BACK_HOURS = 4
DEEP_POLL_HOURS = (8, 22)


def _count_by_slot(versions_df: DataFrame) -> DataFrame:
    """Aggregate version count, order count and earliest creation time by time slot and the order's previous slot.

    All timestamps strictly between two polls fall in the same extract windows, so they are bucketed into one slot, an
    hour after the earlier poll. An order has at most one row per slot, so the number of slots bounds the size of its
    window partition.
    """
    minute_of_day_sql = "hour(update_time) * 60 + minute(update_time)"
    poll_interval_minutes = POLL_EVERY_HOURS * 60
    poll_offset_sql = f"make_dt_interval(0, 0, pmod({minute_of_day_sql}, {poll_interval_minutes}), extract(second from update_time))"
    within_look_back_sql = f"slot - previous <= interval {DEEP_LOOK_BACK_HOURS} hours"
    min_create_time = F.min("order_create_time").alias("order_create_time")
    return (
        versions_df.filter("update_time is not null")
        .groupBy("oid", "update_time")
        .agg(min_create_time)
        .withColumn("poll", expr(f"update_time - {poll_offset_sql}"))
        .groupBy(
            "oid", expr("if(poll = update_time, poll, poll + interval 1 hour) as slot")
        )
        .agg(count("*").alias("versions"), min_create_time)
        .withColumn(
            "previous", lag("slot").over(Window.partitionBy("oid").orderBy("slot"))
        )
        .groupBy(
            "slot", expr(f"if({within_look_back_sql}, previous, null) as previous")
        )
        .agg(
            F.sum("versions").alias("versions"),
            count("*").alias("orders"),
            min_create_time,
        )
    )


def summarize_extract_windows(versions_df: DataFrame) -> DataFrame:
    """Return version count, order count, and earliest creation time and business day for each poll's extract window.

    Windows overlap, so only pre-aggregated slot counts are exploded across them. Each order is counted once per
    window, at its first slot.
    """
    last_poll_sql = f"slot - make_dt_interval(0, pmod(hour(slot), {POLL_EVERY_HOURS}))"
    poll_times_sql = f"sequence({last_poll_sql}, slot + interval {DEEP_LOOK_BACK_HOURS} hours, interval {POLL_EVERY_HOURS} hours)"
    look_back_sql = f"if({in_list_sql('hour(window_end)', DEEP_POLL_HOURS)}, {DEEP_LOOK_BACK_HOURS}, {LOOK_BACK_HOURS})"
    return (
        _count_by_slot(versions_df)
        .withColumn("window_end", explode(expr(poll_times_sql)))
        .withColumn(
            "window_begin", expr(f"window_end - make_dt_interval(0, {look_back_sql})")
        )
        .filter("window_begin <= slot and slot <= window_end")
        .groupBy("window_end", "window_begin")
        .agg(
            F.sum("versions").alias("version_count"),
            total(
                "orders", "bigint", "previous is null or previous < window_begin"
            ).alias("order_count"),
            F.min("order_create_time").alias("earliest_create"),
        )
        .withColumn("rebuild_from", business_day("earliest_create"))
    )


def order_extract_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each poll's extract window and earliest affected business day, used to scope recomputation and backfills."""
    versions_df = ORDERS.versions(Warehouse(spark, data_dir)["cps_orders"])
    return Store(spark, output_dir).save(
        "order_extract_windows", summarize_extract_windows(versions_df)
    )


def find_first_affected_day(
    delivery_df: DataFrame, history_df: DataFrame
) -> date | None:
    """Return the earliest business day across all versions of the orders in a delivery.

    Older versions are included because correcting a creation time also requires rebuilding the order's previous day.
    """
    affected_versions_df = with_keys_of(ORDERS.versions(history_df), delivery_df, "oid")
    return affected_versions_df.agg(business_day("min(order_create_time)")).first()[0]


def dws_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the latest polls to the stored sales table and return daily control totals, flagging the rebuilt days.

    The delivery consists of all rows in new raw files that are missing from the stored feeds, regardless of age.
    Changed dimensions and all other order fact and summary tables in the output directory are also updated. For a new
    directory, the sales table is first bootstrapped from the polls before the run day.
    """
    warehouse = LandingWarehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    new_files = store.manifest(ORDER_FILES).unloaded_sources(data_dir, SOURCES)
    polled_df = new_files.rows("cps_orders")
    if FeedCheckpoint(store).has_begun:
        load_new_dimension_files(warehouse, store)
        delivery = {
            source: filter_unloaded_rows(store, source, new_files.rows(source))
            for source in new_files.sources
        }
    else:
        is_historical = is_before_run_day("cps_orders", run_time)
        bootstrap_store(
            warehouse.given(cps_orders=polled_df.filter(is_historical)),
            store,
            ["dws_sales_daily"],
        )
        delivery = {"cps_orders": polled_df.filter(~is_historical)}
    first_affected_day = find_first_affected_day(
        delivery.get("cps_orders", polled_df), polled_df
    )
    first_rebuilt_day = apply_delivery(warehouse, store, delivery, first_affected_day)
    new_files.enter()
    return _compute_daily_totals(
        store.table("dws_sales_daily").read(), first_rebuilt_day
    )


def _compute_daily_totals(
    sales_df: DataFrame, first_rebuilt_day: date | None
) -> DataFrame:
    return (
        sales_df.groupBy("order_date")
        .agg(
            count("*").alias("row_count"),
            *sum_aggregates(
                sales_df, ["origin_gmv", "final_gmv", "origin_orders", "commission"]
            ),
        )
        .withColumn(
            "rebuilt", expr(f"(order_date >= {literal(first_rebuilt_day)}) is true")
        )
    )
