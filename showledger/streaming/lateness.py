"""Count on-time, duplicate and late order versions to check whether the polls overlap enough.

A poll's *horizon* is its lateness cutoff: the latest update time in all earlier polls minus the allowed delay. Spark's
watermark advances only between batches, so it never passes the horizon. The watermark therefore controls state
eviction, while each row is classified against its own poll's horizon, making the report independent of batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, timestamp_millis
from pyspark.sql.types import StructType

from showledger.functions.money import count_where
from showledger.functions.times import to_naive_micros, event_time, from_epoch_millis
from showledger.operators.totals import union_by_name, sum_by, sum_aggregates
from showledger.run_dates import DEEP_LOOK_BACK_HOURS
from showledger.scratch import materialize
from showledger.sources.store import Store
from showledger.streaming.batches import (
    RawStream,
    append_batch_idempotently,
    with_batch_materialization,
    run_stream,
    is_batch_committed,
)

_VERSION_KEYS = ["oid", "updated_at"]
_IS_USABLE = "(oid is not null and updated_at <= fetched_at) is true"
_LATENESS_STATUS = f"case when not ({_IS_USABLE}) then 'unusable' when updated_at < horizon then 'late' else 'timely' end"
_COUNT_COLUMNS = (
    "row_count",
    "on_time_count",
    "repeat_count",
    "late_count",
    "unusable_count",
)


def union_with_first_seen_versions(polled_df: DataFrame, delay: timedelta) -> DataFrame:
    """Union the polled rows with one extra row, flagged `is_sighting`, for each version not seen in an earlier batch.

    A version stays in the deduplication state until it is more than `delay` behind the latest update time. After that
    it can only arrive late.
    """
    rows = polled_df.withColumn("updated_at", from_epoch_millis("update_time"))
    # The watermark starts at the epoch and drops rows equal to it, but a row exactly at the horizon is still on time.
    event_time_col = greatest(event_time("updated_at"), timestamp_millis(lit(1))).alias(
        "event_time"
    )
    watermark_delay = f"{delay // timedelta(milliseconds=1) + 1} milliseconds"
    first_seen_df = (
        rows.filter(_IS_USABLE)
        .select(*_VERSION_KEYS, event_time_col)
        .withWatermark("event_time", watermark_delay)
        .dropDuplicates()
    )
    return union_by_name(
        rows.selectExpr("*", "false as is_sighting"),
        first_seen_df.selectExpr(*_VERSION_KEYS, "true as is_sighting"),
    )


class LatenessReport:
    """Stores per-poll counts and quarantines late or unusable rows in full so that a backfill can load them."""

    def __init__(self, store: Store, polled_df: DataFrame, delay: timedelta):
        self._delay = delay
        self._columns = polled_df.columns
        self._polls = store.table("poll_lateness")
        self._set_aside = {
            status: store.table(f"{status}_order_versions")
            for status in ("late", "unusable")
        }
        timestamp_ddl = ", ".join(
            f"{name} timestamp_ntz" for name in ("fetched_at", "horizon", "newest")
        )
        self._polls.create(
            StructType.fromDDL(
                ", ".join(
                    [timestamp_ddl, *(f"{name} bigint" for name in _COUNT_COLUMNS)]
                )
            )
        )
        for table in self._set_aside.values():
            table.create(polled_df.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of complete polls from `union_with_first_seen_versions`.

        The counts are committed last because they advance the horizon.
        """
        if is_batch_committed(self._polls, batch_id):
            return
        polled_df = batch_df.filter("not is_sighting")
        horizons = materialize(self._horizons(polled_df))
        classified_df = polled_df.join(horizons, "fetched_at").withColumn(
            "verdict", expr(_LATENESS_STATUS)
        )
        for status, table in self._set_aside.items():
            append_batch_idempotently(
                table,
                classified_df.filter(col("verdict") == status).select(*self._columns),
                batch_id,
            )
        append_batch_idempotently(
            self._polls,
            horizons.join(
                _count_by_poll(classified_df, batch_df.filter("is_sighting")),
                "fetched_at",
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per poll. Rows backfilled into an old poll use the horizon in effect when they are loaded."""
        polls = self._polls.read()
        return polls.groupBy("fetched_at").agg(
            F.min("horizon").alias("horizon"), *sum_aggregates(polls, _COUNT_COLUMNS)
        )

    def _horizons(self, polled_df: DataFrame) -> DataFrame:
        """Compute each poll's horizon. The single-partition window is safe because it holds only one row per poll."""
        polls = polled_df.groupBy("fetched_at").agg(
            expr(f"max(if({_IS_USABLE}, updated_at, null)) as newest")
        )
        preceding_window = (
            Window.partitionBy(lit(0))
            .orderBy("fetched_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_update_time = greatest(
            F.max("newest").over(preceding_window),
            self._polls.read().agg(F.max("newest")).scalar(),
        )
        return polls.select(
            "fetched_at",
            (max_update_time - lit(self._delay)).alias("horizon"),
            "newest",
        )


def stream_late_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    delay_hours: int = DEEP_LOOK_BACK_HOURS,
) -> DataFrame:
    """Report on-time, duplicate and late order version counts per poll, and quarantine late versions for backfill.

    A row is unusable if its order ID is null, or if its update time is null or later than its poll time.
    """
    store = Store(spark, output_dir)
    delay = timedelta(hours=delay_hours)
    name = "poll_lateness"
    poll_time = to_naive_micros("fetched_at")
    polls = RawStream(
        store,
        name,
        data_dir,
        ["cps_orders"],
        lambda df: df,
        batches,
        by=poll_time,
        stateful=True,
    )
    report = LatenessReport(store, polls.rows, delay)
    run_stream(
        store,
        name,
        union_with_first_seen_versions(polls.rows, delay),
        with_batch_materialization(report.apply),
        polls.arrivals,
    )
    return report.read()


def _count_by_poll(classified_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Count each poll's rows by lateness status.

    A new version counts as on time once, in the first poll where it is timely. All other timely rows are duplicates.
    """

    def count_status(status: str, alias: str) -> Column:
        return count_where(f"verdict = '{status}'").alias(alias)

    poll_counts = classified_df.groupBy("fetched_at").agg(
        count("*").alias("row_count"),
        count_status("timely", "repeat_count"),
        count_status("late", "late_count"),
        count_status("unusable", "unusable_count"),
    )
    first_arrivals = (
        classified_df.filter("verdict = 'timely'")
        .groupBy(*_VERSION_KEYS)
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    new_versions = first_arrivals.join(first_seen_df, _VERSION_KEYS, "left_semi")
    on_time_deltas = new_versions.selectExpr(
        "fetched_at", "1L as on_time_count", "-1L as repeat_count"
    )
    return sum_by(
        union_by_name(poll_counts, on_time_deltas), ["fetched_at"], _COUNT_COLUMNS
    )
