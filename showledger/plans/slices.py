"""Sales from slices, which are livestream clips that others post and sell from.

There are three channels. Within each, port A is agency staff and ports B and C are external sellers. An order can be
attributed to several channels; all channels are computed in a single pass over the order fact table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from showledger.functions.money import FEE, YUAN, total
from showledger.functions.times import business_day
from showledger.operators.sizing import broadcast_if_small
from showledger.plans.orders import HAS_CREATE_TIME
from showledger.plans.sales import gmv_measures, shipping_measures
from showledger.plans.sheets import code_list

# The slice team's shipping day ends at 10:00.
SHIFT_HOUR = 10

_ORDER_FACTS = (
    "account_id",
    "item_id",
    "item_title",
    "order_status",
    "send_status",
    "amount",
    "order_create_time",
    "send_time",
    "settlement_success_time",
)


@dataclass(frozen=True)
class Channel:
    """A channel's attribution rules, as SQL expressions over `traced_orders`. A null port excludes the order."""

    name: str
    port: str
    partner_id: str = "null"
    estimated_income: str = "estimated_income"
    service_income: str = "service_income"


# Agency network (MCN) accounts. On external sellers' orders, the agency earns only the network's settlement.
MCN = Channel(
    "mcn",
    port="""case when not (anchor_type <=> 'mcn' and line <=> 'slice') then null
                 when own_account then 'A'
                 when own_account is null then 'B' end""",
    partner_id="coalesce(mcn_id, '-')",
    estimated_income="if(own_account, estimated_income, 0)",
    service_income="network_income",
)
# Re-created clips. Those shared through the leader have an author ID and also earn the leader's retained income.
RECREATION = Channel(
    "recreation",
    port="""case when shared_clip then case when own_author then 'A' when own_author is null then 'C' end
                 when recreated_clip then 'B' end""",
    partner_id="if(shared_clip, string(author_id), '-')",
    service_income="coalesce(service_income, 0) + coalesce(clip_income, 0)",
)
# The agency's own clip accounts outside the network.
SLICER = Channel(
    "slicer",
    port="case when own_account and recreated_clip is null and not anchor_type <=> 'mcn' then 'A' end",
)


def _is_staff(periods_col: str) -> Column:
    """Return whether the order was created in one of a person's staff periods, or null if they are not in the sheet."""
    return expr(
        f"exists({periods_col}, p -> (order_create_time between p.start_time and p.end_time) is true)"
    )


def traced_orders(
    marked_orders: DataFrame, accounts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return candidate orders for channel attribution, enriched with account attributes and staff flags."""
    account_types = broadcast_if_small(
        accounts.select("account_id", "anchor_type", "line")
    )
    # Collect periods into one row per person to avoid join fan-out. They are entered manually, so arrays stay small.
    staff = broadcast_if_small(
        periods.groupBy("account_id").agg(expr("collect_set((start_time, end_time))"))
    )
    return (
        marked_orders.join(account_types, "account_id", "left")
        .join(staff.toDF("account_id", "account_periods"), "account_id", "left")
        .filter(
            "shared_clip or recreated_clip or anchor_type = 'mcn' or account_periods is not null"
        )
        .join(staff.toDF("author_id", "author_periods"), "author_id", "left")
        .withColumns(
            {
                "own_account": _is_staff("account_periods"),
                "own_author": _is_staff("author_periods"),
            }
        )
        .drop("account_periods", "author_periods")
    )


def outside_orders(
    leader_orders: DataFrame, code_lists: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return external promoters' orders in slice campaigns.

    The campaign determines the port, and the service fee is the only income.
    """
    campaign_ports = code_list(code_lists, "slice_activity").toDF("activity_id", "port")
    return (
        leader_orders.withColumnRenamed("promotion_id", "account_id")
        .filter("account_id is not null")
        .join(campaign_ports, "activity_id")
        .join(periods.select("account_id"), "account_id", "left_anti")
        .selectExpr(
            *_ORDER_FACTS,
            f"'{SLICER.name}' as channel",
            "port",
            "string(null) as partner_id",
            f"cast(0 as {YUAN}) as estimated_income",
            "service_income",
        )
    )


def slice_orders(
    traced: DataFrame,
    outside: DataFrame,
    channels: Sequence[Channel] = (MCN, RECREATION, SLICER),
) -> DataFrame:
    """Return one row per order and attributed channel, with the port and income for that channel."""

    def build_case(rule: str, result_type: str) -> str:
        cases = " ".join(
            f"when '{channel.name}' then {getattr(channel, rule)}"
            for channel in channels
        )
        return f"cast(case channel {cases} end as {result_type}) as {rule}"

    ports = ", ".join(f"'{channel.name}', {channel.port}" for channel in channels)
    matched = traced.selectExpr(
        "*", f"stack({len(channels)}, {ports}) as (channel, port)"
    ).filter("port is not null")
    exprs = (
        build_case("partner_id", "string"),
        build_case("estimated_income", YUAN),
        build_case("service_income", FEE),
    )
    return matched.selectExpr(*_ORDER_FACTS, "channel", "port", *exprs).unionByName(
        outside
    )


def daily_slices(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate slice sales by business day, channel, port, account, partner and item."""
    # Income totals include invalid orders, except for the network's settlement.
    service_income_filter = f"channel != '{MCN.name}' or order_status != 'invalid'"
    order_date = business_day("order_create_time").alias("order_date")
    return (
        orders.filter(HAS_CREATE_TIME)
        .groupBy(
            order_date,
            "channel",
            "port",
            "account_id",
            "partner_id",
            "item_id",
            "item_title",
        )
        .agg(
            *gmv_measures(),
            *shipping_measures(run_time, SHIFT_HOUR),
            total("estimated_income", YUAN).alias("estimated_income"),
            total("service_income", FEE, service_income_filter).alias("service_income"),
        )
    )


def _filter_by_channel(slices: DataFrame, channel: Channel) -> DataFrame:
    return slices.filter(f"channel = '{channel.name}'").drop("channel")


def mcn_sales(slices: DataFrame) -> DataFrame:
    """Return daily slice sales for the agency network (MCN) channel."""
    return _filter_by_channel(slices, MCN).withColumnRenamed("partner_id", "mcn_id")


def recreation_sales(slices: DataFrame) -> DataFrame:
    """Return daily slice sales for the re-created clip channel."""
    return _filter_by_channel(slices, RECREATION).withColumnRenamed(
        "partner_id", "author_id"
    )


def slicer_sales(slices: DataFrame) -> DataFrame:
    """Return daily slice sales for the clip seller channel."""
    return _filter_by_channel(slices, SLICER).drop("partner_id")
