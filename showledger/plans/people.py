"""Dimensions for staff, anchors and the shop accounts through which anchors sell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from showledger.functions.values import decode
from showledger.operators.lookups import with_names
from showledger.plans import labels

# Filters for accounts in the livestream business. Accounts with no business line yet are included, except by finance.
LIVE_LINES = "line in ('ecommerce', 'other')"
LIVE_OR_UNSET_LINE = f"({LIVE_LINES} or line is null)"


def users(staff: DataFrame) -> DataFrame:
    """Return all users with their status decoded."""
    status = decode("status_code", labels.USER_STATUS, labels.UNKNOWN).alias(
        "user_status"
    )
    return staff.select(
        "user_id",
        "user_name",
        "user_role",
        "mobile",
        status,
        "created_at",
        "updated_at",
    )


def user_names(staff: DataFrame) -> DataFrame:
    """Return the user name lookup table for `with_names`."""
    return staff.select("user_id", "user_name")


def exclude_admin_actions(actions: DataFrame, staff: DataFrame) -> DataFrame:
    """Filter out administrator actions, which do not count as review work."""
    return actions.join(
        staff.filter("user_role = 'admin'").select("user_id"), "user_id", "left_anti"
    )


def accounts(shop_accounts: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each shop account with its anchor, business line, commission rates and associated staff."""
    role_columns = {
        "anchor_name": "anchor_id",
        "leader_name": "group_leader",
        "bd_name": "specific_bd",
        "op_name": "specific_op",
        "mentor": "other_commission_belong",
    }
    return with_names(shop_accounts, user_names(staff), role_columns).select(
        "account_id",
        decode("status_code", labels.ACCOUNT_STATUS).alias("account_status"),
        "anchor_name",
        decode("anchor_status", labels.ANCHOR_STATUS).alias("anchor_status"),
        decode("line_code", labels.LINE).alias("line"),
        "anchor_type",
        expr("leader_name as group_leader"),
        expr("bd_name as specific_bd"),
        expr("op_name as specific_op"),
        "mentor",
        expr("anchor_commission_rate as anchor_rate"),
        expr("organization_commission_rate as organization_rate"),
        expr(
            "if(updated_at > anchor_updated_at, updated_at, anchor_updated_at) as update_at"
        ),
    )


def get_anchor_attributes(account_rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per anchor, taking `columns` from their lowest `account_id` to avoid join fan-out."""
    aggregations = [expr(f"min_by({name}, account_id) as {name}") for name in columns]
    return (
        account_rows.filter("anchor_name is not null")
        .groupBy("anchor_name")
        .agg(*aggregations)
    )


def mentorships(account_rows: DataFrame) -> DataFrame:
    """Map each apprentice's `anchor_name` to the `mentor` on their lowest `account_id`, excluding self-references."""
    return get_anchor_attributes(account_rows, "mentor").filter("mentor != anchor_name")


def mentor_links(shop_accounts: DataFrame) -> DataFrame:
    """Map each anchor ID (`member`) to the mentor ID (`parent`) on their lowest `account_id`."""
    anchor_accounts = shop_accounts.filter("anchor_id is not null")
    return anchor_accounts.groupBy(expr("anchor_id as member")).agg(
        min_by("other_commission_belong", "account_id").alias("parent")
    )
