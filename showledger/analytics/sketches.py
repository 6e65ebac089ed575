"""Approximate distinct counts and quantiles using fixed-size sketches, to avoid shuffling individual values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from showledger.functions.money import count_where
from showledger.functions.times import business_day, minutes_between, month_text
from showledger.operators.sizing import broadcast_if_small
from showledger.plans.labels import UNASSIGNED
from showledger.plans.orders import HAS_CREATE_TIME, IS_VALID
from showledger.plans.warehouse import Warehouse
from showledger.reports.delivery import LATE_MINUTES
from showledger.sources.store import Store

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8 percent.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 0.1 percent.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values. Hash them first, as the sketch would skip empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def build_reach_sketches(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate valid orders by month and anchor into a count and mergeable buyer and item sketches."""
    month = month_text(business_day("order_create_time")).alias("month_text")
    return (
        orders.filter(f"{HAS_CREATE_TIME} and {IS_VALID}")
        .join(
            broadcast_if_small(accounts.select("account_id", "anchor_name")),
            "account_id",
            "left",
        )
        .groupBy(month, expr(f"coalesce(anchor_name, '{UNASSIGNED}') as anchor_name"))
        .agg(
            count("*").alias("order_count"),
            _hll_sketch("buyer_open_id").alias("buyers"),
            _hll_sketch("item_id").alias("items"),
        )
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates by month and anchor, by month, by anchor and overall, without rescanning orders."""
    return sketches.cube("month_text", "anchor_name").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_count"),
        hll_sketch_estimate(hll_union_agg("items")).alias("item_count"),
    )


def approx_sales_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers and items per anchor and month, with roll-ups, from stored sketches."""
    warehouse = Warehouse(spark, data_dir)
    sketches = build_reach_sketches(*warehouse.tables("dwd_orders", "dim_accounts"))
    return roll_up_reach(
        Store(spark, output_dir).save("sales_reach_summaries", sketches)
    )


def estimate_shipping_quantiles(orders: DataFrame) -> DataFrame:
    """Count shipped and late valid orders and estimate quantiles of minutes to ship, per seller and overall."""
    shipping_stats = (
        orders.filter(
            f"{IS_VALID} and seller_id is not null and send_time >= order_create_time"
        )
        .withColumn("wait", minutes_between("order_create_time", "send_time"))
        .rollup("seller_id")
        .agg(
            count("*").alias("order_count"),
            count_where(f"wait > {LATE_MINUTES}").alias("overtime_orders"),
            percentile_approx(
                "wait", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return shipping_stats.withColumns(quantile_cols).drop("quantiles")


def approx_shipping_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 shipping times and count 72-hour SLA breaches, per seller and overall."""
    return estimate_shipping_quantiles(Warehouse(spark, data_dir)["dwd_orders"])
