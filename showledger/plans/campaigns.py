"""Campaigns and their item listings, parsed from repeatedly fetched JSON payloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from showledger.functions.money import from_cents, from_per_mille
from showledger.functions.text import split_first, split_last, format_list
from showledger.functions.times import from_epoch_millis, from_epoch_text
from showledger.functions.values import decode, literal
from showledger.plans import labels
from showledger.plans.feeds import Feed

# Timestamps are declared as strings because they arrive as both JSON numbers and digit strings.
ACTIVITY_SCHEMA = """
    activityId bigint, activityTitle string, activityType bigint, activityStatus bigint, activityBeginTime string,
    activityEndTime string, minItemCommissionRate bigint, promoterId array<string>, tips string,
    activityItemDataView struct<applyItemCount bigint, waitAuditItemCount bigint, auditPassItemCount bigint>"""
LISTING_SCHEMA = """
    activityId bigint, itemId bigint, itemTitle string, sellerId bigint, preActivityId bigint, itemPrice bigint,
    itemCommissionRate bigint, investmentPromotionRate bigint, itemAuditStatus bigint, itemStock bigint,
    itemCategoryName string, itemApplyTime string, contact array<string>"""


def _parse_json(json_expr: str, schema: str) -> str:
    """Build a strict `from_json` expression. Mistyped fields become null, as do all fields of malformed JSON."""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"from_json({json_expr}, {literal(schema)}, {strict_options})"


def _has_ids(*id_fields: str) -> str:
    """Build a SQL predicate checking that the payload is a single JSON object with the given integer fields.

    The parser stops at the end of the outermost value, so the payload is parsed twice: wrapped in an array and wrapped
    in an object. Trailing garbage can close only one of the two wrappers.
    """
    id_schema = ", ".join(f"{name} bigint" for name in id_fields)
    array_expr = _parse_json("concat('[', payload, ']')", f"array<struct<{id_schema}>>")
    object_expr = _parse_json(
        """concat('{"found":', payload, ',"is_closed":true}')""", "is_closed boolean"
    )
    ids_not_null = " and ".join(f"found.{name} is not null" for name in id_fields)
    return f"transform({array_expr}, found -> {ids_not_null}) <=> array(true) and {object_expr}.is_closed"


def _fields(payloads: DataFrame, schema: str) -> DataFrame:
    return payloads.selectExpr(
        f"inline(array({_parse_json('payload', schema)}))", "payload", "arrival_no"
    )


def _parse_timestamp(field: str) -> Column:
    """Parse an epoch timestamp given as digits or as a negative JSON number. Signed strings yield null."""
    millis_expr = f"{_parse_json('payload', f'{field} bigint')}.{field}"
    return when(col(field).startswith("-"), from_epoch_millis(millis_expr)).otherwise(
        from_epoch_text(field)
    )


def _parse_activities(payloads: DataFrame) -> DataFrame:
    return _fields(payloads, ACTIVITY_SCHEMA).select(
        expr("string(activityId) as activity_id"),
        expr("activityTitle as activity_title"),
        decode("activityType", labels.ACTIVITY_TYPE, "other").alias("activity_type"),
        decode("activityStatus", labels.ACTIVITY_STATUS, "other").alias(
            "activity_status"
        ),
        _parse_timestamp("activityBeginTime").alias("activity_begin_time"),
        _parse_timestamp("activityEndTime").alias("activity_end_time"),
        expr("activityItemDataView.applyItemCount as apply_item_count"),
        expr("activityItemDataView.waitAuditItemCount as wait_audit_item_count"),
        expr("activityItemDataView.auditPassItemCount as audit_pass_item_count"),
        expr("minItemCommissionRate as min_item_commission_rate"),
        format_list("promoterId").alias("promoter_ids"),
        "tips",
        expr("activityStatus as status_code"),
        "arrival_no",
    )


def _parse_listings(payloads: DataFrame) -> DataFrame:
    return _fields(payloads, LISTING_SCHEMA).select(
        expr("string(activityId) as activity_id"),
        expr("string(itemId) as item_id"),
        expr("itemTitle as item_title"),
        expr("string(sellerId) as seller_id"),
        expr("string(preActivityId) as pre_activity_id"),
        from_cents("itemPrice").alias("item_price"),
        from_per_mille("itemCommissionRate").alias("commission_rate"),
        from_per_mille("investmentPromotionRate").alias("service_rate"),
        expr("itemStock as item_stock"),
        decode("itemAuditStatus", labels.LISTING_STATUS).alias("audit_status"),
        expr("itemCategoryName as item_category"),
        split_first("itemCategoryName", ">").alias("category_first"),
        split_last("itemCategoryName", ">").alias("category_last"),
        _parse_timestamp("itemApplyTime").alias("apply_time"),
        format_list("contact").alias("contact"),
        expr("arrival_no as first_arrival_no"),
        "arrival_no",
    )


ACTIVITIES = Feed(
    "activity_payloads",
    extract=lambda raw_df: raw_df.filter("feed = 'activity'"),
    usable=_has_ids("activityId"),
    parse=_parse_activities,
    keys=("activity_id",),
    version=("arrival_no",),
)

# A listing keeps the title, seller and previous campaign it was first fetched with, even if the item is renamed.
LISTINGS = Feed(
    "activity_payloads",
    extract=lambda raw_df: raw_df.filter("feed = 'listing'"),
    usable=_has_ids("activityId", "itemId"),
    parse=_parse_listings,
    keys=("activity_id", "item_id"),
    version=("arrival_no",),
    frozen=("item_title", "seller_id", "pre_activity_id"),
)


def activity_dimension(activities: DataFrame, run_time: datetime) -> DataFrame:
    """Build the campaign dimension. A campaign's listings need refreshing until it has both expired and ended."""
    needs_refresh = f"status_code != {labels.EXPIRED_ACTIVITY_CODE} or date(activity_end_time) > {literal(run_time.date())}"
    return activities.withColumn(
        "needs_refresh", expr(f"({needs_refresh}) is true")
    ).drop("status_code", "arrival_no")
