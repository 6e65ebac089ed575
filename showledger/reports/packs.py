"""Daily report packs, partitioned by recipient so each anchor, mentor and BD receives only their own rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, desc, lit, struct

from showledger.functions.money import YUAN, count_where, ratio, total
from showledger.functions.values import literal, is_between
from showledger.operators.totals import union_by_name
from showledger.plans.warehouse import Warehouse
from showledger.reports.delivery import URGENT_RATE, unshipped_sales
from showledger.reports.items import sale_timing
from showledger.reports.merchandising import mentored_anchors
from showledger.reports.performance import apprentice_metrics
from showledger.run_dates import DEFAULT_RUN_TIME, month_to_date, yesterday
from showledger.session import run_in_parallel
from showledger.sources.sheets import SortOrder, Sheet
from showledger.sources.store import Store


@dataclass(frozen=True)
class PackSheet:
    """Specification of a report pack sheet: name, data, recipient column, sort order and control total column."""

    name: str
    rows: DataFrame
    recipient: str
    order: SortOrder
    controlled: str


def urgent_backlog(owned_sales: DataFrame, run_time: datetime) -> DataFrame:
    """Return high-volume sales from before yesterday with a shipping rate below 60%."""
    urgent_sales = unshipped_sales(owned_sales, run_time).filter(
        f"send_rate < {URGENT_RATE}"
    )
    sale_cols = [
        "anchor_name",
        "order_date",
        "account_id",
        "item_id",
        "item_title",
        "bd_name",
    ]
    return urgent_sales.selectExpr(
        *sale_cols, "final_orders", "waiting_orders as unsent_orders", "send_rate"
    )


def month_placements(owned_sales: DataFrame, run_time: datetime) -> DataFrame:
    """Count distinct products sold month to date per BD and anchor.

    No GMV threshold applies. Null product IDs count as a single product.
    """
    mtd_sales = owned_sales.filter(
        is_between("order_date", *month_to_date(run_time))
    ).filter("bd_name is not null")
    return mtd_sales.groupBy("bd_name", "anchor_name").agg(
        count_distinct(struct("product_id")).alias("product_count")
    )


def month_coverage(placements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the count and share of apprentices each BD has placed a product with."""
    apprentices = mentored_anchors(accounts)
    return (
        placements.join(
            apprentices.withColumn("is_apprentice", lit(True)), "anchor_name", "left"
        )
        .groupBy("bd_name")
        .agg(count_where("is_apprentice").alias("covered_count"))
        .withColumn("apprentice_count", apprentices.agg(count("*")).scalar())
        .withColumn("cover_rate", ratio("covered_count", "apprentice_count", on_zero=0))
    )


def pack_sheets(
    sales: DataFrame, owned_sales: DataFrame, accounts: DataFrame, run_time: datetime
) -> list[PackSheet]:
    yesterday_filter = f"order_date = {literal(yesterday(run_time))}"
    sold_items = sale_timing(
        owned_sales.filter(yesterday_filter), sales.filter(yesterday_filter)
    )
    team_metrics = apprentice_metrics(sales, accounts, run_time)
    urgent_sales = urgent_backlog(owned_sales, run_time)
    placements = month_placements(owned_sales, run_time)
    return [
        PackSheet(
            "items",
            sold_items,
            "anchor_name",
            [desc("origin_gmv"), "item_id"],
            "origin_gmv",
        ),
        PackSheet(
            "team",
            team_metrics,
            "mentor",
            ["grain", "anchor_name", desc("origin_gmv"), "item_id"],
            "origin_gmv",
        ),
        PackSheet(
            "urgent",
            urgent_sales,
            "anchor_name",
            [desc("unsent_orders"), "order_date", "item_id"],
            "unsent_orders",
        ),
        PackSheet(
            "placements",
            placements,
            "bd_name",
            [desc("product_count"), "anchor_name"],
            "product_count",
        ),
        PackSheet(
            "coverage",
            month_coverage(placements, accounts),
            "bd_name",
            [],
            "covered_count",
        ),
    ]


def pack_sheet(store: Store, run_time: datetime, name: str) -> Sheet:
    """Return the named report pack sheet for the run date. Its output has one subdirectory per recipient."""
    return store.sheet(f"packs/{run_time.date()}/{name}")


def daily_report_packs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the daily sheets for each anchor, mentor and BD from a consistent warehouse snapshot.

    Returns the row count and control total per sheet and recipient, computed by reading back the written files.
    """
    warehouse = Warehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    sales, accounts = warehouse.pinned("dws_sales_daily", "dim_accounts")
    if not warehouse.is_stored("dws_sales_owned"):
        warehouse = warehouse.given(dws_sales_daily=sales)
    [owned_sales] = warehouse.pinned("dws_sales_owned")

    def publish_sheet(spec: PackSheet) -> DataFrame:
        sheet = pack_sheet(store, run_time, spec.name)
        sheet.replace(spec.rows, spec.order, tabs=_safe_folder_name(spec.recipient))
        keys = lit(spec.name).alias("sheet_name"), coalesce(
            spec.recipient, lit("")
        ).alias("recipient")
        aggregations = count("*").alias("row_count"), total(
            spec.controlled, YUAN
        ).alias("control_total")
        return sheet.read(spec.rows.schema).groupBy(*keys).agg(*aggregations)

    return union_by_name(
        *run_in_parallel(
            spark, publish_sheet, pack_sheets(sales, owned_sales, accounts, run_time)
        )
    )


def _safe_folder_name(name_col: str) -> str:
    """Build a SQL expression for a filesystem-safe name: URL-encoded, or MD5-hashed if that is empty or too long."""
    return f"if(length(url_encode({name_col})) between 1 and 120, url_encode({name_col}), md5({name_col}))"
