"""Stream accepted order status changes as events, using keyed state in Spark's state store.

The state holds each order's last accepted version. Only the latest versions in each input chunk are shuffled to the
stateful operator, which emits the previous state. A splittable window then compares the versions in a micro-batch with
that state and with each other, so no task has to hold all versions of a hot order.
"""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, shiftright, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from showledger.functions.times import to_naive_micros, from_naive_micros
from showledger.operators.sequences import OrderedGroups, ordered_groups
from showledger.operators.totals import union_by_name
from showledger.plans.feeds import ORDERS
from showledger.sources.store import Store
from showledger.streaming.batches import (
    append_batch_idempotently,
    with_batch_materialization,
    run_stream,
)
from showledger.streaming.orders import create_polled_stream

# Orders created together have adjacent ids, so each bucket of 2^8 ids shares one state entry and one Python call.
_STATE_BUCKET_BITS = 8
# Replaces null in columns passed to Python, since pandas would cast an integer column with nulls to inexact floats.
_NULL_SENTINEL = -(2**63)
_VERSION_COLUMNS = ("update_time", "arrival_no", "status")
_HISTORY_WINDOW = ("oid",), ("is_new", "arrival_no")

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_with_last_accepted(polled_df: DataFrame) -> DataFrame:
    """Union each micro-batch of polled versions (`is_new`) with the previously accepted versions of its orders.

    The state holds four integers per order and never expires, because an order can change at any age.
    """
    versions_df = ORDERS.versions(polled_df, "fetched_at").select(
        "oid",
        coalesce(to_naive_micros("update_time"), lit(_NULL_SENTINEL)).alias(
            "update_time"
        ),
        "arrival_no",
        coalesce("cps_order_status", lit(_NULL_SENTINEL)).alias("status"),
        "fetched_at",
    )
    state_input_df = versions_df.select("oid", *_VERSION_COLUMNS)
    latest_df = state_input_df.mapInPandas(_get_latest_per_order, state_input_df.schema)
    buckets = latest_df.withColumn(
        "neighbours", shiftright("oid", _STATE_BUCKET_BITS)
    ).groupBy("neighbours")
    schema = ", ".join(f"{name} bigint" for name in state_input_df.columns)
    previous_df = buckets.applyInPandasWithState(
        _update_state,
        schema,
        "orders array<array<bigint>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return union_by_name(
        versions_df.withColumn("is_new", lit(True)),
        previous_df.withColumn("is_new", lit(False)),
    )


def status_changes(batch_df: DataFrame) -> DataFrame:
    """Return each order's first version and accepted status changes from a `union_with_last_accepted` micro-batch.

    A version is accepted if it would become current in `ods_orders`, so duplicates and stale versions emit nothing.
    """
    return _detect_status_changes(ordered_groups(batch_df.distinct(), *_HISTORY_WINDOW))


def stream_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain an append-only log of accepted order status changes, with their old and new values."""
    store = Store(spark, output_dir)
    polls = create_polled_stream(
        store, data_dir, "cps_orders", "status_changes", batches, stateful=True
    )
    versions_df = union_with_last_accepted(polls.rows)
    change_log = store.table("status_changes")
    change_log.create(
        _detect_status_changes(OrderedGroups(versions_df, *_HISTORY_WINDOW)).schema
    )

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(change_log, status_changes(batch_df), batch_id)

    run_stream(
        store,
        "status_changes",
        versions_df,
        with_batch_materialization(append_changes),
        polls.arrivals,
    )
    return change_log.read()


def _detect_status_changes(histories: OrderedGroups) -> DataFrame:
    """Detect status changes against each order's last accepted version, the maximum of its preceding versions."""
    version = struct(*_VERSION_COLUMNS)
    previous = col("old")
    is_change = previous.isNull() | (
        (version > previous) & (col("status") != previous["status"])
    )
    return (
        histories.with_greatest_before("old", version)
        .rows()
        .where(col("is_new") & is_change)
        .select(
            "oid",
            "arrival_no",
            "fetched_at",
            previous.isNull().alias("is_first"),
            nullif("old.status", lit(_NULL_SENTINEL)).cast("int").alias("old_status"),
            nullif("status", lit(_NULL_SENTINEL)).cast("int").alias("new_status"),
            col("old.update_time").alias("old_update_time"),
            "update_time",
        )
        .withColumns(
            {
                name: from_naive_micros(name)
                for name in ("old_update_time", "update_time")
            }
        )
    )


def _get_latest_per_order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.sort_values(list(_VERSION_COLUMNS)).drop_duplicates(
            "oid", keep="last"
        )


def _update_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the latest version of each order in a bucket, and yield the previous state of the orders in the batch."""
    previous = {oid: version for oid, *version in state.get[0]} if state.exists else {}
    latest = {}
    for frame in frames:
        for oid, *version in frame[["oid", *_VERSION_COLUMNS]].to_numpy().tolist():
            latest[oid] = max(version, latest.get(oid) or previous.get(oid, version))
    state.update(([[oid, *version] for oid, version in (previous | latest).items()],))
    previous_rows = [[oid, *previous[oid]] for oid in latest.keys() & previous.keys()]
    yield pd.DataFrame(previous_rows, columns=["oid", *_VERSION_COLUMNS], dtype="int64")
