"""Incremental loads into stored tables, either by file delivery or by change-time window."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull
from pyspark.sql.types import StructType

from showledger.functions.money import count_where
from showledger.functions.values import literal, is_between
from showledger.jobs.run_log import RunLog
from showledger.plans.feeds import Feed
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.inbox import Inbox
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable


def load_deliveries(
    store: Store, name: str, feed: Feed, inbox: Inbox, schema: StructType
) -> StoredTable:
    """Merge every inbox delivery not yet logged as loaded into table `name`, and return that table.

    Each delivery is parsed once and logged only after its rows are written. This gives at-least-once processing: a
    crash can repeat a merge, which is idempotent, but never skip one. Rows without a key go to `<name>_rejects`.
    """
    table = store.table(name)
    delivery_log = get_delivery_log(store, name)
    loaded = set(delivery_log.done_steps())
    for delivery in (
        delivery for delivery in inbox.deliveries() if delivery not in loaded
    ):
        metrics = Observation()
        flagged_df = inbox.read(delivery, schema).withColumn(
            "_usable", expr(f"({feed.usable}) is true")
        )
        staged_df = materialize(
            flagged_df.observe(
                metrics,
                count_where("_usable").alias("rows"),
                count_where("not _usable").alias("set_aside"),
            )
        )
        valid_df, rejected_df = (
            staged_df.filter(condition).drop("_usable")
            for condition in ("_usable", "not _usable")
        )
        writes = {
            "rows": partial(merge_versions, table, feed, feed.parse(valid_df)),
            "set_aside": partial(
                store.table(f"{name}_rejects").upsert, rejected_df, [feed.sequence]
            ),
        }
        run_in_parallel(
            store.spark,
            lambda write: write(),
            [write for metric, write in writes.items() if metrics.get[metric]],
        )
        delivery_log.record(delivery, "done", **metrics.get)
    if not table.exists:
        table.create(
            feed.versions(inbox.file_format.read(store.spark, schema, [])).schema
        )
    return table


def merge_versions(
    table: StoredTable, feed: Feed, versions: DataFrame, notes: dict | None = None
) -> None:
    """Merge new versions into a feed's table of current rows."""
    table.merge(
        versions, feed.keys, lambda df: feed.reduce(df.unionByName(versions)), notes
    )


def get_delivery_log(store: Store, name: str) -> RunLog:
    """Return a table's delivery log, with counts of loaded (`rows`) and rejected (`set_aside`) rows per delivery."""
    return RunLog(store.folder / "runs" / f"load-{name}")


def window_bounds(
    start: datetime, end: datetime, num_windows: int
) -> Iterator[tuple[datetime, datetime]]:
    """Return the bounds of `num_windows` equal-length windows from `start` to `end`."""
    return pairwise(
        start + (end - start) * i // num_windows for i in range(num_windows + 1)
    )


def split_change_windows(
    df: DataFrame,
    changed_at: str,
    num_windows: int,
    since: datetime | None = None,
    undated: bool = False,
) -> Iterator[tuple[DataFrame, dict]]:
    """Split rows changed at or after `since` into consecutive windows, yielding each with its bounds as run state.

    Both bounds are inclusive, so a row on a boundary falls in two windows and loads must be upserts. If `undated` is
    set, rows with a null change time are included in the first window.
    """
    filtered_df = df.filter(f"{changed_at} >= {literal(since)}") if since else df
    min_time, max_time = filtered_df.agg(F.min(changed_at), F.max(changed_at)).first()
    if min_time is None:
        if undated:
            yield df.filter(isnull(changed_at)), {}
        return
    for i, (begin, end) in enumerate(window_bounds(min_time, max_time, num_windows)):
        in_window = is_between(changed_at, begin, end)
        window_df = df.filter(
            in_window | isnull(changed_at) if undated and i == 0 else in_window
        )
        yield window_df, {
            "window_begin": begin.isoformat(),
            "window_end": end.isoformat(),
        }


def load_windows(
    table: StoredTable,
    df: DataFrame,
    changed_at: str,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    since: datetime | None = None,
    num_windows: int = 1,
) -> DataFrame:
    """Transform and upsert the rows changed at or after `since` (all rows by default), and return the table.

    Each window is committed separately. A single window writes every row once; more make a long backfill resumable.
    """
    for window_df, bounds in split_change_windows(
        df, changed_at, num_windows, since, undated=True
    ):
        table.upsert(transform(window_df), keys, notes=bounds)
    return table.read()
