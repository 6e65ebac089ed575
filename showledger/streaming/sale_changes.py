"""Maintain the latest order and fee state, and publish each poll's effect on sales as a change feed.

An order's state is one row with a struct per source, called its join *sides*. Each struct sorts by version, so the
state after any poll is a running maximum, and stale or duplicate rows have no effect.
"""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, struct, when

from showledger.functions.values import literal
from showledger.operators import sequences
from showledger.operators.lookups import with_keys_of
from showledger.operators.totals import union_by_name
from showledger.plans.feeds import COMMISSION_INCOME, LEADER_ORDERS, ORDERS, RECREATION
from showledger.plans.orders import HAS_CREATE_TIME, fact_columns, fee_columns
from showledger.scratch import materialize, create_temp_dir
from showledger.sources.formats import PARQUET
from showledger.sources.store import Store
from showledger.streaming.batches import is_batch_committed, create_stateful_session

SOURCES = ("cps_orders", "leader_orders", "crawled_orders")
_SIDES = ("affiliate", "leader", "shared_clip", "recreated_clip")


def side_lines(
    affiliate_polls: DataFrame, leader_polls: DataFrame, crawled: DataFrame
) -> DataFrame:
    """Union all `SOURCES` into rows with one side set and a `line_no` that is unique across sources.

    Rows with a null order ID are kept because they show that a poll occurred. Export lines do not belong to a poll.
    """
    affiliate = ORDERS.parse(affiliate_polls, "fetched_at")
    payload_cols = affiliate.drop("oid", "fetched_at", *ORDERS.version).columns
    leader = LEADER_ORDERS.parse(leader_polls, "fetched_at")
    exports = (
        feed.versions(feed.extract(crawled)) for feed in (COMMISSION_INCOME, RECREATION)
    )
    sides = [
        (affiliate, struct(*ORDERS.version, *payload_cols)),
        (leader, struct(*LEADER_ORDERS.version, struct(*fee_columns()).alias("fee"))),
        *(
            (export_df, expr(f"struct(arrival_no, {HAS_CREATE_TIME} as counts)"))
            for export_df in exports
        ),
    ]
    side_dfs = (
        df.withColumns(
            {
                name: side,
                "line_no": expr(
                    f"cast(arrival_no as decimal(19)) * {len(_SIDES)} + {index}"
                ),
            }
        )
        for index, (name, (df, side)) in enumerate(zip(_SIDES, sides))
    )
    return union_by_name(*side_dfs).select("line_no", "oid", "fetched_at", *_SIDES)


def get_latest_sides(lines: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with the latest version of each side."""
    return lines.groupBy(*keys).agg(*(F.max(side).alias(side) for side in _SIDES))


def sale_changes(existing_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `before` and `after` order facts for each order and `posted_at` at which its sale changes.

    A fact is null while the order is not a direct sale: it is unknown, has no creation time, or appears in a clip
    export. All lines in a poll see the same state, so only the first can produce a change. Each order's lines are
    processed in one task, so pre-aggregate skewed input with `get_latest_sides` to one row per order and poll.
    """
    order_window = Window.partitionBy("oid").orderBy("posted_at")
    states = union_by_name(existing_df, lines).withColumns(
        {side: F.max(side).over(order_window) for side in _SIDES}
    )
    flattened_df = states.selectExpr(
        "oid",
        "posted_at",
        "affiliate.*",
        "leader.fee.*",
        "shared_clip.counts or recreated_clip.counts as is_clip",
    )
    is_sale = expr(
        f"update_time is not null and {HAS_CREATE_TIME} and is_clip is not true"
    )
    facts = flattened_df.select(
        "oid", "posted_at", when(is_sale, struct(*fact_columns())).alias("after")
    )
    changes = facts.withColumn("before", lag("after").over(order_window))
    return changes.filter("posted_at is not null and not (before <=> after)")


class SalePublisher:
    """Stores the sides of each order and publishes each batch's `sale_changes` to `outbox` as one delivery.

    Each delivery also includes a heartbeat (*tick*): a row with a null order ID and the latest poll time as `posted_at`.
    """

    def __init__(self, store: Store, lines: DataFrame):
        self._spark = store.spark
        self._sides = store.table("order_sides")
        self._sides.create(lines.select("oid", *_SIDES).schema)
        self.outbox = store.inbox("sale_changes", PARQUET)

    @property
    def last_poll(self) -> datetime | None:
        iso_timestamp = self._sides.notes.get("last_poll")
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)

    def published(self) -> DataFrame:
        """Return a stream of all existing and future changes and heartbeats."""
        existing_df = self._sides.read()
        schema = sale_changes(existing_df, self._tick(datetime.min)).schema
        return self.outbox.stream(schema, create_stateful_session(self._spark))

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Process a batch of complete polls from `side_lines`.

        Lines with no poll or from an old poll are posted immediately after the last poll. Changes are published before
        the sides are committed, so replaying a batch neither loses nor duplicates a change.
        """
        if is_batch_committed(self._sides, batch_id):
            return
        min_posted_at = self.last_poll and self.last_poll + timedelta(microseconds=1)
        lines = lines.selectExpr(
            "oid",
            f"greatest(fetched_at, {literal(min_posted_at)}) as posted_at",
            *_SIDES,
        )
        # Every scan of a batch reads all its columns, so compute the ID and timestamp statistics in a single pass.
        order_stats = lines.groupBy("oid").agg(
            F.max("posted_at").alias("posted_at"), count("oid").alias("line_count")
        )
        temp_dir = create_temp_dir(self._spark)
        orders = materialize(order_stats, temp_dir)
        last_poll, max_line_count = orders.agg(
            F.max("posted_at"), F.max("line_count")
        ).first()
        orders, lines = orders.filter(ORDERS.usable), lines.filter(ORDERS.usable)
        if last_poll:
            updates = (
                get_latest_sides(lines, "oid", "posted_at")
                if max_line_count > sequences.HOT_GROUP_ROWS
                else lines
            )
            changes = sale_changes(
                with_keys_of(self._sides.read(), orders, "oid"), updates
            )
            self.outbox.deliver(
                f"batch-{batch_id}", union_by_name(changes, self._tick(last_poll))
            )

        metadata = {
            "batch_id": batch_id,
            "last_poll": last_poll and last_poll.isoformat(),
        }
        self._sides.merge(
            orders,
            ["oid"],
            lambda existing_df: get_latest_sides(
                union_by_name(existing_df, lines), "oid"
            ),
            metadata,
        )
        temp_dir.discard()

    def tick_again(self) -> None:
        """Republish the last heartbeat to trigger a batch in a restarted consumer.

        Spark does not apply a watermark checkpointed before a crash until the next batch.
        """
        if self.last_poll:
            self.outbox.deliver(f"tick-{uuid.uuid4().hex}", self._tick(self.last_poll))

    def _tick(self, posted_at: datetime) -> DataFrame:
        return self._spark.sql(f"select {literal(posted_at)} as posted_at")
