"""Order fact tables: one row per order, with amounts in yuan and decoded statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from showledger.functions.money import (
    FEE,
    YUAN,
    from_cents,
    from_fee_units,
    from_per_mille,
    rescale,
)
from showledger.functions.values import decode
from showledger.operators.lookups import ensure_unique_key
from showledger.plans import labels

# SQL predicates and expressions on the order facts, shared by downstream tables.
IS_VALID = "order_status != 'invalid'"
IS_SETTLED = "order_status = 'settled'"
IS_SENT = "send_status = 'sent'"
HAS_CREATE_TIME = "order_create_time is not null"
COMMISSION = "coalesce(estimated_income, 0) + coalesce(service_income, 0)"


def _status_columns() -> list[Column]:
    return [
        decode("cps_order_status", labels.ORDER_STATUS, labels.UNKNOWN).alias(
            "order_status"
        ),
        decode("send_status", labels.SEND_STATUS, labels.UNKNOWN).alias("send_status"),
    ]


def fee_columns() -> list[Column]:
    """Return the campaign and service fee columns for an order version from the leader feed."""
    return [
        col("activity_id"),
        from_cents("settlement_amount").alias("leader_settlement"),
        from_fee_units("regimental_promotion_amount").alias("service_income"),
        from_per_mille("regimental_promotion_rate").alias("service_rate"),
    ]


def service_fees(leader_current: DataFrame) -> DataFrame:
    """Return the campaign and service fee for each order that earns a fee."""
    return ensure_unique_key(leader_current.select("oid", *fee_columns()), "oid")


def affiliate_orders(current: DataFrame, fees: DataFrame) -> DataFrame:
    """Build the main order fact table by left-joining current affiliate orders to their service fees."""
    return (
        current.filter("update_time is not null")
        .join(fees, "oid", "left")
        .select(*fact_columns())
    )


def fact_columns() -> list[Column | str]:
    """Return the main order fact columns, selected from an affiliate order version joined with its `fee_columns`."""
    return [
        "oid",
        "account_id",
        "buyer_open_id",
        "item_id",
        "item_title",
        "seller_id",
        "activity_id",
        *_status_columns(),
        decode("settlement_biz_type", labels.BIZ_TYPE, labels.UNKNOWN).alias(
            "biz_type"
        ),
        expr("num as item_num"),
        from_cents("order_trade_amount").alias("amount"),
        from_cents("estimated_income").alias("estimated_income"),
        from_cents("settlement_amount").alias("settlement_amount"),
        "leader_settlement",
        "service_income",
        from_per_mille("commission_rate").alias("commission_rate"),
        "service_rate",
        "order_create_time",
        "send_time",
        "settlement_success_time",
        "update_time",
    ]


def leader_orders(leader_current: DataFrame) -> DataFrame:
    """Build the service fee fact table, including external promoters' orders, which the affiliate feed lacks."""
    return leader_current.filter("update_time is not null").select(
        "oid",
        "promotion_id",
        "activity_id",
        "item_id",
        "item_title",
        decode("promotion_type", labels.PROMOTION_TYPE, labels.UNKNOWN).alias(
            "promotion_type"
        ),
        *_status_columns(),
        from_cents("order_trade_amount").alias("amount"),
        from_cents("settlement_amount").alias("settlement_amount"),
        rescale("expend_regimental_settle_amount", "0.001", "decimal(18,3)").alias(
            "expended_amount"
        ),
        from_fee_units("regimental_promotion_amount").alias("service_income"),
        from_per_mille("regimental_promotion_rate").alias("service_rate"),
        "order_create_time",
        "send_time",
        "settlement_success_time",
        "update_time",
    )


def marked_orders(
    orders: DataFrame,
    commission_income: DataFrame,
    recreation: DataFrame,
    network: DataFrame,
) -> DataFrame:
    """Enrich orders with flags and attributes from the three exports, ignoring export rows with no creation time."""
    enrichments = (
        (
            commission_income,
            [
                "true as shared_clip",
                "author_id",
                "author_name",
                "estimated_income as clip_income",
            ],
        ),
        (recreation, ["true as recreated_clip"]),
        (
            network,
            ["true as network_order", "mcn_id", "settlement_amount as network_income"],
        ),
    )
    for export, columns in enrichments:
        export_rows = export.filter(HAS_CREATE_TIME).selectExpr("oid", *columns)
        orders = orders.join(ensure_unique_key(export_rows, "oid"), "oid", "left")
    return orders


def commission_orders(marked: DataFrame) -> DataFrame:
    """Return clip orders shared through the leader, with income split by recipient."""
    return marked.filter("shared_clip").selectExpr(
        "oid",
        "account_id",
        "author_id",
        "author_name",
        "item_id",
        "item_title",
        "order_status",
        "send_status",
        "amount",
        f"cast(coalesce(estimated_income, 0) as {YUAN}) as anchor_keep_income",
        f"cast(0 as {YUAN}) as leader_share_income",
        f"cast(coalesce(clip_income, 0) as {YUAN}) as leader_keep_income",
        f"cast(coalesce(service_income, 0) as {FEE}) as leader_origin_income",
        "order_create_time",
        "send_time",
        "settlement_success_time",
    )


def recreation_orders(marked: DataFrame) -> DataFrame:
    """Return orders from re-created clips. The export only identifies them; all values come from the order fact."""
    return marked.filter("recreated_clip").selectExpr(
        "oid",
        "account_id",
        "item_id",
        "item_title",
        "activity_id",
        "order_status",
        "send_status",
        "amount",
        "estimated_income",
        "settlement_amount",
        "leader_settlement",
        "service_income",
        "order_create_time",
        "send_time",
        "settlement_success_time",
    )


def mcn_orders(marked: DataFrame) -> DataFrame:
    """Return agency network (MCN) orders, using the network's settlement amount as the service fee."""
    return marked.filter("network_order").selectExpr(
        "oid",
        "account_id",
        "mcn_id",
        "item_id",
        "item_title",
        "order_status",
        "send_status",
        "amount",
        "estimated_income",
        "settlement_amount",
        "network_income as service_income",
        "order_create_time",
        "settlement_success_time",
    )


def direct_orders(marked: DataFrame) -> DataFrame:
    """Return orders that did not come from a clip. Clip orders are reported in the slice tables instead."""
    return marked.filter("shared_clip is null and recreated_clip is null")
