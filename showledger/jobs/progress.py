"""Checkpoints that track which feed and dimension changes have been applied to the stored facts and summaries."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from showledger.files import Journal
from showledger.operators.totals import union_by_name
from showledger.operators.versions import symmetric_difference
from showledger.sources.store import Store

EXPORT_FEEDS = ("ods_commission_income", "ods_recreation", "ods_mcn_orders")
ORDER_FEEDS = ("ods_orders", "ods_leader_orders", *EXPORT_FEEDS)
# Manifests of the raw files loaded into a stored warehouse by either a full refresh or an intraday update.
ORDER_FILES = "updates"
DIMENSION_FILES = "dimensions"


class FeedCheckpoint:
    """Snapshots of the feeds as of the last completed update, and a log of each update's first affected day.

    Any later feed change, whether from a load job or a failed update, still needs to be propagated downstream.
    """

    def __init__(self, store: Store):
        folder = store.folder / "runs" / "updates"
        self._store = store
        self._snapshots = Store(store.spark, folder.path)
        self._log = Journal(folder / "log")

    @property
    def has_begun(self) -> bool:
        return len(self._log) > 0

    @property
    def run_day(self) -> date:
        """The run day for which the summaries were last updated."""
        return date.fromisoformat(self._log.latest()["run_day"])

    @property
    def unfinished_from(self) -> date | None:
        """The first affected day of an unfinished update, if any."""
        entry = self._log.latest()
        return (
            date.fromisoformat(entry["rebuild_from"])
            if entry["rebuild_from"] and not entry["done"]
            else None
        )

    def history(self) -> list[dict]:
        return self._log.entries()

    def changed_feeds(self) -> set[str]:
        """Return the feeds that have been written since the last completed update."""
        return {
            name
            for name in ORDER_FEEDS
            if self._store.table(name).paths != self._snapshots.table(name).paths
        }

    def changed_orders(self) -> DataFrame:
        """Return the ids of orders inserted or updated in any feed since the last completed update."""
        columns = ["oid", "arrival_no"]
        diffs = (
            self._store.table(name).unshared_rows(self._snapshots.table(name), columns)
            for name in ORDER_FEEDS
        )
        return (
            union_by_name(*(new_df.subtract(old_df) for new_df, old_df in diffs))
            .select("oid")
            .distinct()
        )

    def begin(self, first_day: date | None) -> None:
        self._record(self.run_day, first_day, done=False)

    def finish(self, run_day: date, first_day: date | None = None) -> None:
        for name in ORDER_FEEDS:
            self._store.table(name).freeze_as(self._snapshots.table(name))
        self._record(run_day, first_day, done=True)

    def _record(self, run_day: date, first_day: date | None, done: bool) -> None:
        self._log.append(
            {
                "run_day": str(run_day),
                "rebuild_from": first_day and str(first_day),
                "done": done,
            }
        )


class DimensionBaseline:
    """Pre-update snapshots of the dimensions. The summaries reflect these until the update completes."""

    def __init__(self, store: Store):
        self.folder = store.folder / "runs" / "dimensions"
        self._store, self._snapshots = store, Store(store.spark, self.folder.path)
        self._log = Journal(self.folder / "log")

    @property
    def is_unfinished(self) -> bool:
        return len(self._log) > 0 and not self._log.latest()["done"]

    def history(self) -> list[dict]:
        return self._log.entries()

    def begin(self, names: Iterable[str]) -> None:
        for name in filter(self.has_changed, names):
            self._store.table(name).freeze_as(self._snapshots.table(name))
        self._log.append({"done": False})

    def has_changed(self, name: str) -> bool:
        table = self._store.table(name)
        snapshot = self._snapshots.table(name)
        return (table.exists, table.paths) != (snapshot.exists, snapshot.paths)

    def changed_rows(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Return the values of `columns` whose row count differs from the snapshot. Only rewritten ranges are read.

        For an unchanged table, the literal filter lets Spark infer an empty result and eliminate downstream joins.
        """
        diff_df = symmetric_difference(
            *self._store.table(name).unshared_rows(self._snapshots.table(name), columns)
        )
        return diff_df.filter(lit(self.has_changed(name)))

    def finish(self, replaced_days: Mapping[str, list[str]]) -> None:
        self._log.append({"done": True, "replaced_days": replaced_days})
