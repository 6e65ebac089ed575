"""Close each business day once and post later changes as adjustments.

This stream consumes the change feed from `showledger.streaming.sale_changes`. It maintains the sales table and sums the
changes in event-time windows of one business day. Spark emits each window once, when the poll watermark passes its end.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, lit, struct, when, window

from showledger.functions.money import FEE, YUAN
from showledger.functions.times import business_day, to_naive_micros, event_time
from showledger.functions.values import literal
from showledger.jobs.restatement import restate_rows
from showledger.operators.totals import union_by_name, sum_by
from showledger.operators.versions import (
    symmetric_difference,
    latest_per_key,
    semi_join_by_keys,
    anti_join_by_keys,
)
from showledger.plans.orders import COMMISSION, IS_VALID
from showledger.plans.people import LIVE_OR_UNSET_LINE
from showledger.plans.sales import daily_sales, sales_dimension_rows
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import (
    BUSINESS_DAY_HOUR,
    DEEP_LOOK_BACK_HOURS,
    DEFAULT_RUN_TIME,
    at_hour,
)
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.store import Store
from showledger.streaming.batches import (
    RawStream,
    append_batch_idempotently,
    iter_incremental_runs,
    with_batch_materialization,
    run_stream,
)
from showledger.streaming.sale_changes import SOURCES, SalePublisher, side_lines

_DAILY_KEYS = ("order_date", "account_id")
# One order's contribution to each daily measure, as (SQL expression, data type).
_MEASURES = {
    "origin_orders": ("1", "bigint"),
    "origin_gmv": ("coalesce(amount, 0)", YUAN),
    "final_gmv": (f"if({IS_VALID}, coalesce(amount, 0), 0)", YUAN),
    "commission": (COMMISSION, FEE),
}
# Order fact fields used for the ledger's keys and measures, and the additional fields that the sales table needs.
_LEDGER_FIELDS = (
    "account_id",
    "order_create_time",
    "order_status",
    "amount",
    "estimated_income",
    "service_income",
)
_SALES_FIELDS = (
    "item_id",
    "item_title",
    "item_num",
    "send_status",
    "send_time",
    "settlement_amount",
    "leader_settlement",
)


def select_aggregation_fields(changes: DataFrame) -> DataFrame:
    """Prune the `before` and `after` structs to the fields needed by the sales and ledger aggregations."""
    after = _select_struct_fields("after", ["oid", *_LEDGER_FIELDS, *_SALES_FIELDS])
    return changes.withColumns(
        {"before": _select_struct_fields("before", _LEDGER_FIELDS), "after": after}
    )


def compute_ledger_deltas(changes: DataFrame) -> DataFrame:
    """Return signed deltas that retract each changed order from its old day and account and add it to the new ones."""
    facts = changes.withColumns(
        {
            fact: _select_struct_fields(fact, _LEDGER_FIELDS)
            for fact in ("before", "after")
        }
    )
    signed_df = facts.selectExpr(
        "posted_at", "stack(2, -1, before, 1, after) as (sign, fact)"
    ).filter("fact is not null")
    measures = (
        F.expr(f"cast(sign * ({expr}) as {data_type}) as {name}")
        for name, (expr, data_type) in _MEASURES.items()
    )
    order_date = business_day("order_create_time").alias("order_date")
    return signed_df.select("*", "fact.*").select(
        order_date, "account_id", "order_create_time", "posted_at", *measures
    )


class StreamedSales:
    """Maintains `dws_sales_daily` and its underlying order facts from a stream of sale changes."""

    def __init__(self, store: Store, warehouse: Warehouse, changes: DataFrame):
        self.accounts, self._rates = warehouse.pinned("dim_accounts", "special_rates")
        self._run_time = warehouse.run_time
        self._orders = store.table("streamed_sales_orders")
        self._terms = store.table("streamed_sales_terms")
        self.table = store.table("streamed_sales")
        self._orders.create(changes.select("after.*").schema)
        self.table.create(self._summed(self._orders.read()).schema)

    def follow_terms(self) -> None:
        """Restate accounts whose dimension rows changed since the last run, or all accounts on a new run date."""
        dimension_rows = sales_dimension_rows(self.accounts, self._rates).withColumn(
            "run_day", lit(self._run_time.date())
        )
        if self._terms.exists:
            changed_accounts = materialize(
                symmetric_difference(dimension_rows, self._terms.read())
                .select("account_id")
                .distinct()
            )
            if changed_accounts.isEmpty():
                return
            restate_rows(
                self.table,
                self._summed(semi_join_by_keys(self._orders.read(), changed_accounts)),
                changed_accounts,
            )
        self._terms.replace(dimension_rows)

    def apply(self, changes: DataFrame) -> None:
        """Merge the changes and overwrite only the affected days, both old and new. Replaying a batch is idempotent."""
        # Safe to collect: there is only one value per business day.
        affected_days = (
            compute_ledger_deltas(changes).agg(collect_set("order_date")).first()[0]
        )
        if not affected_days:
            return
        facts = (
            latest_per_key(changes, ["oid"], ["posted_at"])
            .filter("after is not null")
            .select("after.*")
        )
        self._orders.merge(
            changes,
            ["oid"],
            lambda existing_df: union_by_name(
                anti_join_by_keys(existing_df, changes, ["oid"]), facts
            ),
        )
        recent_orders = self._orders.read_created_since(
            at_hour(min(affected_days), BUSINESS_DAY_HOUR)
        )
        self.table.replace_listed_days(
            self._summed(recent_orders), "order_date", affected_days
        )

    def _summed(self, orders: DataFrame) -> DataFrame:
        return daily_sales(orders, self.accounts, self._rates, self._run_time)


class DayLedger:
    """An append-only ledger of daily closing totals and later adjustments. A day closes `wait_hours` after it ends."""

    def __init__(self, store: Store, changes: DataFrame, wait_hours: int):
        self.table = store.table("day_ledger")
        self._wait_hours = wait_hours
        self.table.create(self._adjustments(changes).schema)
        if "wait_hours" not in self.table.notes:
            self.table.note({"wait_hours": wait_hours})
        if self.table.notes["wait_hours"] != wait_hours:
            raise ValueError(
                f"this ledger closes its days after {self.table.notes['wait_hours']} hours"
            )

    def with_closed_days(self, changes: DataFrame) -> DataFrame:
        """Union the change stream with the 'close' entries emitted as each day closes.

        A future-dated order must not close any day, so heartbeats are watermarked twice: once with the orders and once
        alone. `create_stateful_session` configures Spark to use the minimum watermark, which is always the poll one.
        """
        heartbeats = changes.filter("oid is null").select(
            event_time("posted_at").alias("event_time")
        )
        on_time_deltas = compute_ledger_deltas(changes).filter(
            col("posted_at") <= self._closing_time()
        )
        combined_df = union_by_name(
            on_time_deltas.withColumn("event_time", event_time("order_create_time")),
            heartbeats,
        )
        events = union_by_name(
            *(
                df.withWatermark("event_time", f"{self._wait_hours} hours")
                for df in (combined_df, heartbeats)
            )
        )
        day_window = window(
            "event_time", "1 day", startTime=f"{BUSINESS_DAY_HOUR} hours"
        )
        closing_totals = sum_by(events, [day_window, *_DAILY_KEYS], _MEASURES).filter(
            "origin_orders > 0"
        )
        return union_by_name(
            changes,
            _build_ledger_entries(closing_totals, "close", self._closing_time()),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        adjustments = self._adjustments(batch_df)
        close_entries = batch_df.filter("entry_kind = 'close'").select(
            *adjustments.columns
        )
        if not (entries := materialize(close_entries.union(adjustments))).isEmpty():
            append_batch_idempotently(self.table, entries, batch_id)

    def read(self, sales: StreamedSales, last_poll: datetime | None) -> DataFrame:
        """Return the entries for accounts covered by the sales table, plus 'open' entries for days not yet closed."""
        open_sales = sales.table.read().filter(
            self._closing_time() > F.expr(literal(last_poll))
        )
        open_entries = _build_ledger_entries(
            sum_by(open_sales, _DAILY_KEYS, _MEASURES),
            "open",
            lit(None).cast("timestamp_ntz"),
        )
        live_accounts = sales.accounts.filter(LIVE_OR_UNSET_LINE).select("account_id")
        return semi_join_by_keys(self.table.read(), live_accounts).unionByName(
            open_entries
        )

    def _closing_time(self) -> Column:
        hours = 24 + BUSINESS_DAY_HOUR + self._wait_hours
        return F.expr(f"cast(order_date as timestamp_ntz) + interval {hours} hours")

    def _adjustments(self, changes: DataFrame) -> DataFrame:
        late_deltas = compute_ledger_deltas(changes).filter(
            col("posted_at") > self._closing_time()
        )
        net_deltas = sum_by(late_deltas, [*_DAILY_KEYS, "posted_at"], _MEASURES).filter(
            " or ".join(f"{name} != 0" for name in _MEASURES)
        )
        return _build_ledger_entries(net_deltas, "adjustment", col("posted_at"))


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    batches: int = 3,
    wait_hours: int = DEEP_LOOK_BACK_HOURS,
) -> DataFrame:
    """Update the sales table from order and fee changes, close each business day once, and post later adjustments.

    Returns the ledger, whose entries sum to the sales for each day and account. Export lines and backfilled polls
    found by a later run are posted immediately after the last poll.
    """
    store = Store(spark, output_dir)
    poll_time = to_naive_micros("fetched_at")
    polls = RawStream(
        store,
        "order_sides",
        data_dir,
        SOURCES,
        side_lines,
        batches,
        "line_no",
        poll_time,
    )
    publisher = SalePublisher(store, polls.rows)
    changes = select_aggregation_fields(publisher.published())
    sales = StreamedSales(store, Warehouse(spark, data_dir, run_time), changes)
    ledger = DayLedger(store, changes, wait_hours)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps = partial(sales.apply, batch_df.filter("oid is not null")), partial(
            ledger.apply, batch_df, batch_id
        )
        run_in_parallel(spark, lambda step: step(), steps)

    sales.follow_terms()
    publisher.tick_again()
    publisher_runs = iter_incremental_runs(
        store, "order_sides", polls.rows, publisher.apply, polls.arrivals
    )
    run_stream(
        store,
        "day_ledger",
        ledger.with_closed_days(changes),
        with_batch_materialization(apply_batch),
        publisher_runs,
    )
    return ledger.read(sales, publisher.last_poll)


def _select_struct_fields(struct_col: str, field_names: Sequence[str]) -> Column:
    return when(
        isnotnull(struct_col),
        struct(*(col(struct_col)[name].alias(name) for name in field_names)),
    )


def _build_ledger_entries(
    daily_totals: DataFrame, entry_kind: str, posted_at: Column
) -> DataFrame:
    return daily_totals.select(
        *_DAILY_KEYS,
        lit(entry_kind).alias("entry_kind"),
        posted_at.alias("posted_at"),
        *_MEASURES,
    )
