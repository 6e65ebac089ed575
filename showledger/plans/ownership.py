"""BD ownership periods for suppliers and their items. These periods determine BD compensation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, lag, lead

from showledger.functions.values import literal
from showledger.operators.lookups import join_lookup, ensure_unique_key, with_names
from showledger.operators.totals import union_by_name
from showledger.operators.versions import first_per_key
from showledger.plans.people import user_names
from showledger.plans.sheets import code_list

# Sentinel dates for periods with no start or end date.
OPEN_START = literal(date(2000, 1, 1))
OPEN_END = literal(date(2099, 12, 31))
# Links without a product fall back to the BD in owner sheet entries dated on or after this day.
OWNER_SHEET_FROM = literal(date(2023, 11, 1))


def _handover_days(action_log: DataFrame) -> DataFrame:
    """Return the first and last owner per supplier and handover date, with the previous and next handover dates.

    Intermediate owners held the supplier for less than a day and are ignored. Aggregating first also limits each
    window partition to one row per day.
    """
    daily_handovers = (
        action_log.filter(
            "target_kind = 'handover' and target_id is not null and created_at is not null"
        )
        .groupBy(expr("target_id as supplier_id"), expr("date(created_at) as day"))
        .agg(
            expr("min_by(user_id, (created_at, log_id)) as giver"),
            expr("max_by(taker_id, (created_at, log_id)) as taker"),
        )
    )
    window = Window.partitionBy("supplier_id").orderBy("day")
    return daily_handovers.withColumns(
        {"previous_day": lag("day").over(window), "next_day": lead("day").over(window)}
    )


def supplier_periods(
    firms: DataFrame, action_log: DataFrame, staff: DataFrame
) -> DataFrame:
    """Build each supplier's ownership periods, with inclusive start and end dates.

    Each handover closes the outgoing owner's period. The current owner's period starts at the last handover if they
    were its recipient. Otherwise the start is unknown, so the period is unbounded and overlaps the past periods.
    """
    past_period = f"coalesce(previous_day, {OPEN_START}), date_sub(day, 1), giver"
    current_period = f"if(taker = commerce, day, {OPEN_START}), if(next_day is null, {OPEN_END}, null), commerce"
    periods = (
        firms.select("supplier_id", "commerce")
        .join(_handover_days(action_log), "supplier_id", "left")
        .selectExpr(
            "supplier_id",
            f"stack(2, {past_period}, {current_period}) as (start_date, end_date, bd_id)",
        )
        .filter("start_date <= end_date")
    )
    return with_names(periods, user_names(staff), {"bd_name": "bd_id"})


def item_periods(
    links: DataFrame,
    products: DataFrame,
    supplier_owners: DataFrame,
    item_owners: DataFrame,
    listings: DataFrame,
    code_lists: DataFrame,
) -> DataFrame:
    """Build each item's BD ownership periods, with its product and category.

    Items that were never linked appear only in the manually maintained owner sheet and get single-day periods.
    """
    sheet_owners = item_owners.filter("bd_name is not null")
    unlinked_periods = sheet_owners.join(
        links.select("item_id").distinct(), "item_id", "left_anti"
    ).selectExpr(
        "item_id", "order_date as start_date", "order_date as end_date", "bd_name"
    )
    periods = union_by_name(
        _linked_periods(links, products, supplier_owners, sheet_owners),
        unlinked_periods,
    )
    item_categories = listings.groupBy("item_id").agg(
        expr("max_by(item_category, (apply_time, activity_id)) item_category")
    )
    product_categories = code_list(code_lists, "category").toDF(
        "last_class", "product_category"
    )
    categorized = periods.join(
        ensure_unique_key(product_categories, "last_class"), "last_class", "left"
    )
    return categorized.join(item_categories, "item_id", "left").selectExpr(
        "item_id",
        "start_date",
        "end_date",
        "product_id",
        "product_name",
        "coalesce(item_category, product_category) as item_category",
        "bd_name",
        "product_submit_at",
    )


def _linked_periods(
    links: DataFrame,
    products: DataFrame,
    supplier_owners: DataFrame,
    sheet_owners: DataFrame,
) -> DataFrame:
    """Join each item's latest approved link to its supplier's ownership periods, preferring BD over anchor links."""
    approved = links.filter("link_status = 'passed' and item_id is not null")
    best_links = first_per_key(
        approved, ["item_id"], [asc("by_anchor"), desc("updated_at"), desc("link_id")]
    )
    product_details = products.selectExpr(
        "product_id",
        "supplier_id",
        "product_name",
        "last_class",
        "created_at as product_submit_at",
    )
    fallback_owners = (
        sheet_owners.filter(f"order_date >= {OWNER_SHEET_FROM}")
        .groupBy("item_id")
        .agg(F.max("bd_name").alias("noted_bd"))
    )
    with_products = join_lookup(
        best_links.select("item_id", "product_id"), product_details, ["product_id"]
    )
    return (
        join_lookup(with_products, supplier_owners, ["supplier_id"])
        .join(fallback_owners, "item_id", "left")
        .withColumns(
            {
                "start_date": expr(f"coalesce(start_date, {OPEN_START})"),
                "end_date": expr(f"coalesce(end_date, {OPEN_END})"),
                "bd_name": expr("if(product_id is null, noted_bd, bd_name)"),
            }
        )
    )
