"""Sales reports used to calculate staff pay: live shows, off-air sales, events and paid traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from showledger.functions.money import FEE, YUAN, ratio, total
from showledger.functions.scores import roi_score, share_score, traffic_kpi
from showledger.functions.times import month_text
from showledger.operators.intervals import join_intervals
from showledger.operators.lookups import with_name_lists
from showledger.operators.totals import sum_by
from showledger.plans.feeds import SHOW_INTERVAL
from showledger.plans.orders import COMMISSION, HAS_CREATE_TIME, IS_VALID
from showledger.plans.people import user_names
from showledger.plans.targets import live_targets
from showledger.plans.warehouse import Warehouse

CREW = {
    "anchor_names": "live_anchor",
    "staff_names": "live_staff",
    "operator_names": "live_operate",
}


def show_sales(
    orders: DataFrame, sessions: DataFrame, owned_sales: DataFrame, staff: DataFrame
) -> DataFrame:
    """Aggregate valid orders for reviewed items placed during each aired show, and add the crew names.

    An order within overlapping shows counts toward each of them. Orders are pre-aggregated by show and item before
    filtering to reviewed items.
    """
    shows = sessions.filter("feed = 'plan' and status_code = 1")
    show_intervals = shows.select("session_id", "account_id", "start_time", "end_time")
    item_totals = (
        join_intervals(
            orders.filter(IS_VALID), "order_create_time", show_intervals, SHOW_INTERVAL
        )
        .groupBy("session_id", "item_id")
        .agg(
            count("*").alias("order_count"),
            total("amount", YUAN).alias("final_gmv"),
            total(COMMISSION, FEE).alias("commission"),
        )
    )
    reviewed_items = (
        owned_sales.filter("bd_name is not null or product_id is not null")
        .select("item_id")
        .distinct()
    )
    measures = ["order_count", "final_gmv", "commission"]
    show_totals = sum_by(
        item_totals.join(reviewed_items, "item_id", "left_semi"),
        ["session_id"],
        measures,
    )
    return (
        with_name_lists(shows, "session_id", user_names(staff), CREW)
        .join(show_totals, "session_id")
        .select(
            "session_id",
            "account_id",
            "live_name",
            "start_time",
            "end_time",
            *CREW,
            *measures,
        )
    )


def live_session_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the sales made during each aired live show to that show and its crew."""
    inputs = Warehouse(spark, data_dir).tables(
        "dwd_orders", "live_sessions", "dws_sales_owned", "staff_users"
    )
    return show_sales(*inputs)


def off_air_sales(
    orders: DataFrame, live_records: DataFrame, recreation_orders: DataFrame
) -> DataFrame:
    """Aggregate orders placed outside the account's recorded shows by calendar month, account and item.

    Excludes accounts that never go live and orders from re-created clips.
    """
    candidate_orders = (
        orders.filter(HAS_CREATE_TIME)
        .join(recreation_orders.select("oid"), "oid", "left_anti")
        .join(live_records.select("account_id"), "account_id", "left_semi")
    )
    return (
        join_intervals(
            candidate_orders,
            "order_create_time",
            live_records,
            SHOW_INTERVAL,
            "left_anti",
        )
        .groupBy(
            month_text("order_create_time").alias("month_text"),
            "account_id",
            "item_id",
            "item_title",
        )
        .agg(
            count("*").alias("order_count"),
            total("amount", YUAN).alias("origin_gmv"),
            total("amount", YUAN, IS_VALID).alias("final_gmv"),
            total(COMMISSION, FEE).alias("commission"),
        )
    )


def private_domain_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly off-air sales for live-selling accounts, excluding clip sales."""
    return off_air_sales(
        *Warehouse(spark, data_dir).tables(
            "dwd_orders", "ods_live_records", "ods_recreation"
        )
    )


def traffic_scores(
    sales: DataFrame, ad_spend: DataFrame, ad_awards: DataFrame, targets: DataFrame
) -> DataFrame:
    """Score each advertising account per month on net-spend ROI, company target attainment and ad share of GMV."""
    join_keys = ["month_text", "account_id"]
    gmv_cols = ["origin_gmv", "final_gmv"]
    account_totals = sum_by(
        sales, [month_text("order_date").alias("month_text"), "account_id"], gmv_cols
    )
    company_targets = sum_by(live_targets(targets), ["month_text"], ["final_target"])
    return (
        account_totals.withColumn(
            "company_gmv", expr("sum(final_gmv) over (partition by month_text)")
        )
        .join(ad_spend, join_keys)
        .join(ad_awards, join_keys)
        .join(company_targets, "month_text", "left")
        .select(
            *join_keys,
            "spend",
            "award",
            "ad_gmv",
            "origin_gmv",
            roi_score("try_divide(ad_gmv, spend - award)").alias("roi_score"),
            ratio("company_gmv", "final_target").alias("target_score"),
            share_score("try_divide(ad_gmv, origin_gmv)").alias("share_score"),
        )
        .withColumn("kpi", traffic_kpi("roi_score", "target_score", "share_score"))
    )


def paid_traffic_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly paid traffic KPI for each account."""
    return traffic_scores(
        *Warehouse(spark, data_dir).tables(
            "dws_sales_daily", "ad_spend", "ad_awards", "ods_targets"
        )
    )


def event_sales(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each event to its account's sales for that business day. Measures are null if there were no sales."""
    measures = ["final_gmv", "commission"]
    daily_totals = sum_by(
        sales, ["account_id", expr("order_date as live_date")], measures
    )
    return events.join(daily_totals, ["account_id", "live_date"], "left").select(
        *events.columns, *measures
    )


def event_session_actuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of planned event shows from its source sheet and join each day's actual sales."""
    warehouse = Warehouse(spark, data_dir)
    return event_sales(
        warehouse.rebuild("event_days", output_dir), warehouse["dws_sales_daily"]
    )
