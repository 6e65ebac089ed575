"""Item-level reports: sales, return rates and product review compliance."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, struct

from showledger.functions.money import RATE, YUAN, loss_rate, ratio, total
from showledger.functions.text import path_level
from showledger.functions.times import business_day, week_start_monday
from showledger.functions.values import literal
from showledger.operators.lookups import join_lookup
from showledger.operators.totals import sum_by, sum_with_totals
from showledger.operators.versions import first_per_key
from showledger.plans.catalogue import get_latest_links
from showledger.plans.sales import SALE_KEYS, SALE_VALUES
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, HISTORY_START, yesterday
from showledger.sources.store import Store

# Daily GMV thresholds per account and item, in yuan, for inclusion in each report.
RETURN_LIST_GMV = 500
RATE_CHECK_GMV = 1_000
WATCH_LIST_GMV = 10_000
PROTECTION_GMV = 30_000

PROTECTION_DAYS = 3


def weekly_item_sales(owned_sales: DataFrame) -> DataFrame:
    """Aggregate sales by week, item, anchor and BD, with the share of GMV net of returns and the commission rate."""
    keys = [
        week_start_monday("order_date").alias("week_start"),
        "item_id",
        "item_title",
        "anchor_name",
        "bd_name",
    ]
    return sum_by(owned_sales, keys, SALE_VALUES).withColumns(
        {
            "final_rate": ratio("final_gmv", "origin_gmv"),
            "commission_rate": ratio("commission", "final_gmv", on_zero=0),
        }
    )


def best_sellers_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish weekly item sales, sorted by GMV descending within each week."""
    store = Store(spark, output_dir)
    report = store.save(
        "best_sellers_weekly",
        weekly_item_sales(Warehouse(spark, data_dir)["dws_sales_owned"]),
    )
    store.sheet("best_sellers_weekly").replace(
        report, ["week_start", desc("origin_gmv"), "item_id"]
    )
    return report


def team_returns(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute item-level and anchor-level return rates per day and team, with a total row for each level.

    A team is a mentor and their apprentices; an anchor without a mentor leads their own team.
    """
    gmv_cols = ["origin_gmv", "final_gmv"]
    team_sales = sales.join(
        accounts.select("account_id", "mentor"), "account_id", "left"
    ).selectExpr(
        *SALE_KEYS, "coalesce(mentor, anchor_name) as team", "anchor_name", *gmv_cols
    )
    keys = ["order_date", "team", "anchor_name", "account_id", "item_id", "item_title"]
    detail_rows = (
        sum_with_totals(
            team_sales, keys, gmv_cols, totals=[["order_date", "team", "anchor_name"]]
        )
        .filter(f"origin_gmv > {RETURN_LIST_GMV}")
        .selectExpr("if(is_total, 'anchor', 'item') as list_name", *keys, *gmv_cols)
    )
    return sum_with_totals(
        detail_rows,
        ["list_name", *keys],
        gmv_cols,
        totals=[["list_name", "order_date", "team"]],
    ).select(
        expr("if(is_total, list_name || '_total', list_name) as row_kind"),
        *keys,
        *gmv_cols,
        loss_rate("final_gmv", "origin_gmv").alias("return_rate"),
    )


def item_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily return rates of each mentor's team, per item and per anchor."""
    return team_returns(
        *Warehouse(spark, data_dir).tables("dws_sales_daily", "dim_accounts")
    )


def watched_sales(
    sales: DataFrame, report_starts: DataFrame, run_time: datetime
) -> DataFrame:
    """Return high-GMV sales for watchlist accounts, from each account's report start date through yesterday."""
    return (
        sales.filter(
            f"final_gmv > {WATCH_LIST_GMV} and order_date <= {literal(yesterday(run_time))}"
        )
        .join(report_starts, "account_id")
        .filter("order_date >= report_start")
    )


def watched_item_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish high-GMV item sales with their final GMV and commission rates, one tab per watchlist account."""
    warehouse = Warehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    large_sales = watched_sales(
        *warehouse.tables("dws_sales_daily", "report_starts"), run_time
    ).select(
        *SALE_KEYS,
        "anchor_name",
        *SALE_VALUES,
        ratio("final_gmv", "origin_gmv").alias("final_rate"),
        ratio("commission", "final_gmv").alias("commission_rate"),
    )
    report = store.save("watched_item_sales", large_sales)
    store.sheet("watched_item_sales").replace(
        report, ["order_date", desc("origin_gmv")], tabs="account_id"
    )
    return report


def sales_by_category(owned_sales: DataFrame) -> DataFrame:
    """Aggregate sales by the top three category levels, anchor, day and item."""
    levels = {"category_one": 1, "category_two": 2, "category_three": 3}
    category_cols = [
        path_level("item_category", level).alias(name) for name, level in levels.items()
    ]
    keys = [*category_cols, "anchor_name", "order_date", "item_id", "item_title"]
    return sum_by(owned_sales, keys, SALE_VALUES).withColumns(
        {
            "return_rate": loss_rate("final_gmv", "origin_gmv"),
            "commission_rate": ratio("commission", "final_gmv"),
        }
    )


def category_sales(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report high-GMV item sales for watchlist accounts by category."""
    warehouse = Warehouse(spark, data_dir, run_time)
    return sales_by_category(
        watched_sales(*warehouse.tables("dws_sales_owned", "report_starts"), run_time)
    )


def rate_checks(
    sales: DataFrame, orders: DataFrame, links: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join sales above the GMV threshold to each item's dominant daily rates, excluding anchors who left the agency.

    The dominant rates come from the (account, commission rate, service rate) group with the highest GMV for that
    item and day. They default to 0 for the item's other accounts.
    """
    rate_keys = ["account_id", "commission_rate", "service_rate"]
    gmv_by_rate = orders.groupBy(
        business_day("order_create_time").alias("order_date"), "item_id", *rate_keys
    ).agg(total("amount", YUAN).alias("volume"))
    dominant_rates = first_per_key(
        gmv_by_rate,
        ["order_date", "item_id"],
        [desc("volume"), *map(asc_nulls_last, rate_keys)],
    )
    ended_accounts = accounts.filter("anchor_status = 'ended'").select("account_id")
    eligible_sales = (
        sales.filter(f"final_gmv > {RATE_CHECK_GMV}")
        .join(ended_accounts, "account_id", "left_anti")
        .join(dominant_rates, ["order_date", "item_id", "account_id"], "left")
    )
    return join_lookup(eligible_sales, get_latest_links(links), ["item_id"]).selectExpr(
        *SALE_KEYS,
        "anchor_name",
        "final_gmv",
        f"cast(coalesce(commission_rate, 0) as {RATE}) as commission_rate",
        f"cast(coalesce(service_rate, 0) as {RATE}) as service_rate",
        "by_anchor",
        "link_status",
    )


def item_commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales above the GMV threshold with each item's dominant commission rates and latest link status."""
    return rate_checks(
        *Warehouse(spark, data_dir).tables(
            "dws_sales_daily", "dwd_orders", "dwd_links", "dim_accounts"
        )
    )


def protection_entries(sales: DataFrame) -> DataFrame:
    """Return sales that meet the item protection threshold, timestamped with the report time (noon the next day)."""
    report_time_expr = "cast(order_date as timestamp_ntz) + interval 36 hours"
    return sales.filter(f"origin_gmv >= {PROTECTION_GMV}").selectExpr(
        *SALE_KEYS,
        "anchor_name",
        "origin_gmv",
        f"{report_time_expr} as update_at",
        f"{report_time_expr} - interval {PROTECTION_DAYS} days as protection_until",
    )


def protected_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date | None = None,
) -> DataFrame:
    """Update the table of items with a daily GMV of at least 30,000 yuan on a single account.

    Overwrites rows from `start_date` onward, or runs a full refresh if it is None.
    """
    table = Store(spark, output_dir).table("protected_items")
    sales = Warehouse(spark, data_dir)["dws_sales_daily"]
    table.replace_days(protection_entries(sales), "order_date", start_date)
    return table.read()


def sold_without_product(
    owned_sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return items sold in the date range with no matching product, with sellers, GMV, title and first-ever sale date."""
    unreviewed_filter = f"product_id is null and order_date between {literal(start_date)} and {literal(end_date)}"
    history_filter = (
        f"order_date between {literal(HISTORY_START)} and {literal(end_date)}"
    )
    # The collect_set size is bounded by the number of agency anchors, regardless of sales volume.
    items = (
        owned_sales.filter("item_id is not null")
        .groupBy("item_id")
        .agg(
            F.max("item_title").alias("item_title"),
            expr(
                f"collect_set(anchor_name) filter (where {unreviewed_filter}) as sellers"
            ),
            total("origin_gmv", YUAN, unreviewed_filter).alias("origin_gmv"),
            expr(f"min(order_date) filter (where {history_filter}) as first_sell_date"),
        )
    )
    return items.filter("size(sellers) > 0").selectExpr(
        "item_id",
        "item_title",
        "array_join(sort_array(sellers), ', ') anchor_names",
        "origin_gmv",
        "first_sell_date",
    )


def unprocessed_items(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List items sold year to date without a reviewed product, so they can be reviewed retroactively."""
    end_date = yesterday(run_time)
    owned_sales = Warehouse(spark, data_dir, run_time)["dws_sales_owned"]
    return sold_without_product(owned_sales, end_date.replace(month=1, day=1), end_date)


def sale_timing(owned_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each sale's first order time and product submission time, flagging `sold_early` if the order came first."""
    join_key = struct(*SALE_KEYS).alias("sale")
    sales_with_timing = owned_sales.select("*", join_key).join(
        sales.select(join_key, "first_sell_at"), "sale"
    )
    return sales_with_timing.selectExpr(
        *SALE_KEYS,
        "anchor_name",
        "first_sell_at",
        "product_name",
        "bd_name",
        "product_submit_at",
        "(first_sell_at < product_submit_at) is true as sold_early",
        "origin_gmv",
        "final_gmv",
    )


def items_sold_yesterday(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish yesterday's item sales per anchor, flagging items sold before their product was submitted."""
    warehouse = Warehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    yesterday_filter = f"order_date = {literal(yesterday(run_time))}"
    sales_with_timing = sale_timing(
        warehouse["dws_sales_owned"].filter(yesterday_filter),
        warehouse["dws_sales_daily"].filter(yesterday_filter),
    )
    report = store.save("items_sold_yesterday", sales_with_timing)
    store.sheet("items_sold_yesterday").replace(
        report, ["anchor_name", desc("origin_gmv"), "item_id"]
    )
    return report
