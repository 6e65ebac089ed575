"""Utilities for running streams with exactly-once micro-batch processing across restarts and failures."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from showledger.operators.totals import sum_by
from showledger.scratch import materialize, create_temp_dir
from showledger.session import clone_session
from showledger.sources.formats import PARQUET
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

ApplyBatch = Callable[[DataFrame, int], None]

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"
STATE_SETTINGS = {
    # State grows with the number of orders, so use RocksDB to keep it on executor disks instead of in memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session for a stateful query, whose first run permanently fixes the number of state partitions.

    Each partition commits its state stores in every batch, so local mode caps shuffle partitions at the core count.
    """
    sc = spark.sparkContext
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if sc.master.split("[")[0] == "local":
        num_partitions = min(num_partitions, sc.defaultParallelism)
    return clone_session(
        spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


class RawStream:
    """A stream of raw inputs: `rows` reads the inbox `name`, and iterating `arrivals` lands the pending deliveries.

    `transform` builds the rows to land from the new raw files of each source. The rows are split into `batches`
    deliveries in ascending order of `sequence_col`, or of `by` if given. A `stateful` stream runs in a session from
    `create_stateful_session`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        data_dir: str,
        sources: Sequence[str],
        transform: Callable[..., DataFrame],
        batches: int,
        sequence_col: str = "arrival_no",
        by: Column | None = None,
        stateful: bool = False,
    ):
        new_files = store.manifest(name).unloaded_sources(data_dir, sources)
        inbox = store.inbox(name, PARQUET)
        landing_df = transform(*map(new_files.rows, sources))
        self.rows = inbox.stream(
            landing_df.schema,
            create_stateful_session(store.spark) if stateful else None,
        )
        self.arrivals = new_files.entered_after(
            inbox.land_gradually(landing_df, sequence_col, batches, by=by)
        )


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query from its checkpoint, with `every` as the trigger interval or an available-now trigger if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = (store.folder / "progress" / name).path
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def iter_incremental_runs(
    store: Store,
    name: str,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    arrivals: Iterable[object],
) -> Iterator:
    """Run the query over all available data after each arrival, as a scheduler would after each poll.

    With no arrivals the query still runs once, to process files that an earlier run landed but did not finish. The
    iterator yields after each run, so it can be passed as the `arrivals` of a downstream query.
    """
    has_run = False
    for _ in arrivals:
        yield start(store, name, stream, apply_batch).awaitTermination()
        has_run = True
    if not has_run:
        yield start(store, name, stream, apply_batch).awaitTermination()


def run_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    arrivals: Iterable[object],
) -> None:
    """Process all arrivals by running `iter_incremental_runs` to completion."""
    list(iter_incremental_runs(store, name, stream, apply_batch, arrivals))


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is committed to the table. Spark replays a batch that failed before checkpointing."""
    return table.notes.get("batch_id", -1) >= batch_id


def append_batch_idempotently(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(df, {"batch_id": batch_id})


def with_batch_materialization(apply_batch: ApplyBatch) -> ApplyBatch:
    """Wrap the batch handler of a stateful query so that each batch is materialized first.

    Spark commits state only when a batch is fully evaluated, so every batch is computed exactly once, even if it is
    already committed to the tables. `apply_batch` is called only for non-empty batches.
    """

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        temp_dir = create_temp_dir(batch_df.sparkSession)
        if not (materialized_df := materialize(batch_df, temp_dir)).isEmpty():
            apply_batch(materialized_df, batch_id)
        temp_dir.discard()

    return materialize_and_apply


@dataclass(frozen=True)
class RunningTotals:
    """Sums over the latest version of each record, updated incrementally as new versions arrive.

    `contribution` derives each record's `groups` and `measures` columns and passes its other columns through. The first
    measure must be a record count; a group is deleted when its count reaches 0.
    """

    records: StoredTable
    totals: StoredTable
    keys: Sequence[str]
    version: Sequence[str]
    groups: Sequence[str]
    measures: Sequence[str]
    contribution: Callable[[DataFrame], DataFrame]

    def create(self, versions: DataFrame) -> None:
        """Create the records and totals tables if they do not exist, deriving their schemas from `versions`."""
        self.records.create(
            self._merged(self._candidates(versions, is_stored=False), batch_id=0).schema
        )
        self.totals.create(
            sum_by(self.contribution(versions), self.groups, self.measures).schema
        )

    def apply(self, versions: DataFrame, batch_id: int) -> None:
        """Upsert a batch and update the totals by aggregating only the changed records.

        Each changed record is stored with its batch ID and previous version, so the totals can still be updated after
        a crash between the two commits.
        """

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            existing_candidates = self._candidates(
                existing_df.selectExpr(*versions.columns), is_stored=True
            )
            return self._merged(
                existing_candidates.unionByName(
                    self._candidates(versions, is_stored=False)
                ),
                batch_id,
            )

        if not is_batch_committed(self.records, batch_id):
            self.records.merge(versions, self.keys, merge_batch, {"batch_id": batch_id})
        if not is_batch_committed(self.totals, batch_id):
            self._add_to_totals(batch_id)

    def _candidates(self, versions: DataFrame, is_stored: bool) -> DataFrame:
        """Pack the non-key columns of each row into a `record` struct that sorts by version."""
        fields = [
            *self.version,
            *(
                name
                for name in versions.columns
                if name not in (*self.keys, *self.version)
            ),
        ]
        return versions.selectExpr(
            *self.keys,
            f"struct({', '.join(fields)}) as record",
            f"{is_stored} as is_stored",
        )

    def _merged(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        latest_df = candidates.groupBy(*self.keys).agg(
            expr("max(record) as newest"),
            expr("max(if(is_stored, record, null)) as stored"),
        )
        return latest_df.selectExpr(
            *self.keys,
            "newest.*",
            f"if(newest <=> stored, null, {batch_id}L) as changed_in",
            "if(newest <=> stored, null, stored) as replaced",
        )

    def _add_to_totals(self, batch_id: int) -> None:
        changed_df = self.records.read().filter(f"changed_in = {batch_id}")
        latest_record_expr = (
            f"struct({', '.join(changed_df.schema['replaced'].dataType.names)})"
        )
        signed_df = changed_df.selectExpr(
            *self.keys,
            f"stack(2, 1, {latest_record_expr}, -1, replaced) as (_sign, record)",
        )
        versions = signed_df.filter("record is not null").selectExpr(
            *self.keys, "_sign", "record.*"
        )
        deltas = self.contribution(versions).selectExpr(
            *self.groups, *(f"_sign * {m} as {m}" for m in self.measures)
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            return sum_by(
                existing_df.unionByName(deltas), self.groups, self.measures
            ).filter(f"{self.measures[0]} != 0")

        self.totals.merge(deltas, self.groups, apply_deltas, {"batch_id": batch_id})
