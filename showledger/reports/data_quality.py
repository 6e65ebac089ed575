"""Data quality checks: feed reconciliation, missing crawl data, and double-counted sales."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, lit

from showledger.functions.money import YUAN, total
from showledger.functions.times import business_day
from showledger.functions.values import literal, is_between
from showledger.operators.intervals import join_day_periods, find_period_overlaps
from showledger.operators.totals import union_by_name, sum_by
from showledger.plans.sales import OWNERSHIP_INTERVAL
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, HISTORY_START
from showledger.scratch import materialize

# Maps each crawled feed to its table and event time column.
CRAWLED_FEEDS = {
    "commission_income": ("ods_commission_income", "order_create_time"),
    "recreation": ("ods_recreation", "order_create_time"),
    "mcn_order": ("ods_mcn_orders", "order_create_time"),
    "live_record": ("ods_live_records", "start_time"),
}


def reconcile_order_feeds(affiliate: DataFrame, leader: DataFrame) -> DataFrame:
    """Count each order from either feed once, grouped by business day and the first discrepancy found, if any."""

    def pack_order_fields(orders: DataFrame, alias: str) -> DataFrame:
        fields = "order_trade_amount as cents, cps_order_status as status, order_create_time as created"
        return orders.selectExpr("oid", f"struct({fields}) as {alias}")

    finding_expr = """case when leader is null then 'affiliate_only'
                      when affiliate is null then 'leader_only'
                      when affiliate.cents is distinct from leader.cents then 'amount_differs'
                      when affiliate.status is distinct from leader.status then 'status_differs'
                      else 'agree' end as finding"""
    return (
        pack_order_fields(affiliate, "affiliate")
        .join(pack_order_fields(leader, "leader"), "oid", "full")
        .groupBy(
            business_day("coalesce(affiliate.created, leader.created)").alias(
                "order_date"
            ),
            expr(finding_expr),
        )
        .agg(
            count("*").alias("order_count"),
            total("affiliate.cents", "bigint").alias("affiliate_cents"),
            total("leader.cents", "bigint").alias("leader_cents"),
        )
    )


def order_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the affiliate and service-fee feeds, reporting missing orders and amount or status mismatches."""
    return reconcile_order_feeds(
        *Warehouse(spark, data_dir).tables("ods_orders", "ods_leader_orders")
    )


def measure_double_counting(item_periods: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarize ownership overlaps per item: overlapping pairs, date range, and double-counted sales rows and GMV."""
    overlaps = materialize(find_period_overlaps(item_periods, OWNERSHIP_INTERVAL))
    duplicate_sales = join_day_periods(
        sales, "order_date", overlaps, OWNERSHIP_INTERVAL
    ).selectExpr(
        "item_id", "depth - 1 as extra_rows", "(depth - 1) * origin_gmv as extra_gmv"
    )
    return (
        union_by_name(overlaps, duplicate_sales)
        .groupBy("item_id")
        .agg(
            F.sum("new_pairs").alias("overlap_pairs"),
            F.min("start_date").alias("first_day"),
            F.max("end_date").alias("last_day"),
            total("extra_rows", "bigint").alias("extra_rows"),
            total("extra_gmv", YUAN).alias("extra_gmv"),
        )
    )


def owner_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with overlapping ownership periods and the resulting double-counted GMV in BD reports."""
    return measure_double_counting(
        *Warehouse(spark, data_dir).tables("dwd_item_periods", "dws_sales_daily")
    )


def daily_feed_counts(
    feed_timestamps: Mapping[str, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Compute gap-filled daily and reverse cumulative row counts per feed. Each input has a single timestamp column."""
    arrivals = union_by_name(
        *(
            df.toDF("time").selectExpr(
                f"{literal(feed)} as feed", "date(time) as crawl_day", "1L as row_count"
            )
            for feed, df in feed_timestamps.items()
        )
    )
    date_spine = (
        arrivals.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(feed_timestamps))).alias("feed"))
        .selectExpr(
            "feed",
            f"explode(sequence({literal(start_date)}, {literal(end_date)})) as crawl_day",
        )
    )
    reverse_window = Window.partitionBy("feed").orderBy(desc("crawl_day"))
    return (
        sum_by(
            union_by_name(arrivals, date_spine), ["feed", "crawl_day"], ["row_count"]
        )
        .withColumn("rows_since", F.sum("row_count").over(reverse_window))
        .filter(is_between("crawl_day", start_date, end_date))
        .selectExpr(
            "feed",
            "crawl_day",
            "cast(crawl_day as timestamp_ntz) as window_start",
            "cast(date_add(crawl_day, 1) as timestamp_ntz) as window_end",
            "row_count",
            "rows_since",
            "row_count = 0 as is_gap",
        )
    )


def crawl_arrival_calendar(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report row counts for the four crawled feeds on every calendar day. Days with no rows must be recrawled."""
    warehouse = Warehouse(spark, data_dir, run_time)
    feed_timestamps = {
        feed: warehouse[table].select(time_col)
        for feed, (table, time_col) in CRAWLED_FEEDS.items()
    }
    return daily_feed_counts(feed_timestamps, HISTORY_START, run_time.date())
