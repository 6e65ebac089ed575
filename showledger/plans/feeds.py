"""Feeds that deliver multiple versions of a record: polled orders, crawled exports and live-show records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date

from showledger.functions.money import from_amount_text
from showledger.functions.text import blank_to_null
from showledger.functions.times import from_clock_text, from_epoch_millis, month_text
from showledger.operators.intervals import IntervalColumns
from showledger.operators.versions import latest_with_frozen_columns, latest_per_key


@dataclass(frozen=True)
class Feed:
    """Rules for parsing a raw input and deduplicating it to one current row per key.

    `extract` selects the feed's rows from the raw input in their landing schema, `usable` is a SQL predicate that
    separates rows with a valid key from rejects, and `parse` converts them to typed columns. The row with the highest
    `version` is kept, except that `frozen` columns retain their first-seen values.
    """

    source: str
    extract: Callable[[DataFrame], DataFrame]
    usable: str
    parse: Callable[..., DataFrame]
    keys: tuple[str, ...]
    version: tuple[str, ...]
    frozen: tuple[str, ...] = ()

    @property
    def sequence(self) -> str:
        """The name of the arrival sequence number column."""
        return self.version[-1]

    def rejects(self, raw_df: DataFrame) -> DataFrame:
        """Return the feed's raw rows that have no valid key."""
        return self.extract(raw_df).filter(f"({self.usable}) is not true")

    def versions(self, landed_df: DataFrame, *carried: str) -> DataFrame:
        """Parse all valid landed rows. For polled feeds, `carried` lists extra columns to pass through."""
        return self.parse(landed_df.filter(self.usable), *carried)

    def reduce(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key. The input may be in any order and may include earlier results."""
        if self.frozen:
            return latest_with_frozen_columns(
                versions_df, self.keys, self.frozen, "first_arrival_no", *self.version
            )
        return latest_per_key(versions_df, self.keys, self.version)

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Compute the current row for each key from the full raw input."""
        return self.reduce(self.versions(self.extract(raw_df)))


def _timestamp_columns(*names: str) -> list[Column]:
    return [from_epoch_millis(name).alias(name) for name in names]


def _first_product_columns(*fields: str) -> list[Column]:
    return [expr(f"get(product_view.{field}, 0) as {field}") for field in fields]


def _parse_affiliate_orders(polled: DataFrame, *carried: str) -> DataFrame:
    return polled.select(
        "oid",
        expr("distributor_id as account_id"),
        "buyer_open_id",
        "cps_order_status",
        "send_status",
        "settlement_biz_type",
        "order_trade_amount",
        "settlement_amount",
        *_timestamp_columns(
            "order_create_time",
            "pay_time",
            "send_time",
            "recv_time",
            "settlement_success_time",
            "update_time",
        ),
        *_first_product_columns(
            "item_id",
            "item_title",
            "seller_id",
            "num",
            "commission_rate",
            "estimated_income",
        ),
        "arrival_no",
        *carried,
    )


def _parse_leader_orders(polled: DataFrame, *carried: str) -> DataFrame:
    return polled.select(
        "oid",
        "activity_id",
        "promotion_id",
        "promotion_type",
        "cps_order_status",
        "send_status",
        "regimental_promotion_rate",
        "regimental_promotion_amount",
        "order_trade_amount",
        "settlement_amount",
        "expend_regimental_settle_amount",
        *_timestamp_columns(
            "order_create_time", "send_time", "settlement_success_time", "update_time"
        ),
        *_first_product_columns("item_id", "item_title"),
        "arrival_no",
        *carried,
    )


def _with_fetch_day(polled: DataFrame) -> DataFrame:
    return polled.withColumns(
        {"fetch_month": month_text("fetched_at"), "fetch_day": to_date("fetched_at")}
    )


def _build_polled_feed(source: str, parse: Callable[[DataFrame], DataFrame]) -> Feed:
    """Build a feed versioned by update time, then arrival, as polls overlap and stale versions can arrive weeks late."""
    return Feed(
        source,
        extract=_with_fetch_day,
        usable="oid is not null",
        parse=parse,
        keys=("oid",),
        version=("update_time", "arrival_no"),
    )


ORDERS = _build_polled_feed("cps_orders", _parse_affiliate_orders)
LEADER_ORDERS = _build_polled_feed("leader_orders", _parse_leader_orders)

# Parsers for an export's string columns. Invalid values become null and the row is kept.
_EXPORT_COLUMN_PARSERS = {
    "author_name": blank_to_null,
    "mcn_id": blank_to_null,
    "order_status": blank_to_null,
    "item_title": blank_to_null,
    "order_create_time": from_clock_text,
    "order_trade_amount": from_amount_text,
    "estimated_income": from_amount_text,
    "settlement_amount": from_amount_text,
}


def typed_cells(lines: DataFrame) -> DataFrame:
    """Parse the known export columns that are present in `lines`."""
    return lines.withColumns(
        {
            name: parse(name)
            for name, parse in _EXPORT_COLUMN_PARSERS.items()
            if name in lines.columns
        }
    )


def _build_crawled_feed(feed_name: str, *columns: str) -> Feed:
    """Build a feed that keeps the last crawled row, including blank values, as exports have no update time."""
    return Feed(
        "crawled_orders",
        extract=lambda raw_df: raw_df.filter(f"feed = '{feed_name}'").selectExpr(
            "oid", *columns, "arrival_no"
        ),
        usable="oid is not null",
        parse=typed_cells,
        keys=("oid",),
        version=("arrival_no",),
    )


CLIP_COLUMNS = (
    "order_status",
    "item_title",
    "order_create_time",
    "order_trade_amount",
    "estimated_income",
)
# The account ID of a clip export is only available from its directory name.
_ACCOUNT_ID_FROM_PATH = r"try_cast(regexp_extract(file_path, r'^[^/]*/(\d+)(/|\z)') as bigint) as account_id"

COMMISSION_INCOME = _build_crawled_feed(
    "commission_income", "author_id", "author_name", *CLIP_COLUMNS
)
RECREATION = _build_crawled_feed("recreation", _ACCOUNT_ID_FROM_PATH, *CLIP_COLUMNS)
MCN_ORDERS = _build_crawled_feed(
    "mcn_order", "mcn_id", "order_create_time", "settlement_amount"
)

SHOW_INTERVAL = IntervalColumns("account_id", "start_time", "end_time")
LIVE_RECORDS = Feed(
    "live_sessions",
    extract=lambda raw_df: raw_df.filter("feed = 'record'"),
    usable="account_id is not null and start_time is not null",
    parse=lambda df: df.select("account_id", "start_time", "end_time", "session_id"),
    keys=("account_id", "start_time"),
    version=("session_id",),
)


def excluded_orders(crawled: DataFrame) -> DataFrame:
    """Return the distinct IDs of orders that staff have flagged as fake."""
    return (
        crawled.filter("feed = 'fake_order' and oid is not null")
        .select("oid")
        .distinct()
    )
