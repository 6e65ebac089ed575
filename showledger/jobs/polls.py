"""Incrementally load order and fee poll files into bucketed tables that join without a shuffle.

Each run reads only files missing from its manifest, shuffles only their rows, and writes only new or updated orders.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_date
from pyspark.sql.types import StructType

from showledger.functions.money import count_where
from showledger.operators.lookups import from_lowest_key
from showledger.operators.totals import union_by_name, sum_by
from showledger.plans import orders
from showledger.plans.feeds import LEADER_ORDERS, ORDERS, Feed
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.bucketed import BucketedTable
from showledger.sources.store import Store

POLLED_FEEDS = {"cps": ORDERS, "leader": LEADER_ORDERS}
_COUNTS = (
    "line_count",
    "keyless_count",
    "inserted_count",
    "updated_count",
    "paired_count",
)
_REPORT_SCHEMA = "feed string, fetch_day date, run_no int, " + ", ".join(
    f"{count} bigint" for count in _COUNTS
)


@dataclass(frozen=True)
class StoredPolls:
    """Each feed's bucketed table after a run. Rows include their poll's `fetched_at` and a `was_new` insert flag."""

    tables: dict[str, BucketedTable]
    run_no: int

    def order_facts(self) -> DataFrame:
        """Build the main order fact by deduplicating and joining both feeds bucket by bucket."""
        fees_df = orders.service_fees(self.tables["leader"].current())
        return orders.affiliate_orders(self.tables["cps"].current(), fees_df)


def load_new_polls(
    store: Store, data_dir: str, buckets: int | None = None
) -> StoredPolls:
    """Merge the unloaded files of both order feeds, regardless of age, and record change counts per fetch day.

    The manifest is committed last. A run that fails before then is retried with the same run number against the
    pre-run table state, so it produces the same rows and counts. `buckets` applies only to the first run and defaults
    to the number of shuffle partitions; choose it for the tables' eventual size.
    """
    files = store.manifest("order_polls").unloaded_sources(
        data_dir, (feed.source for feed in POLLED_FEEDS.values())
    )
    raw_dfs = {name: files.rows(feed.source) for name, feed in POLLED_FEEDS.items()}
    report = store.table("order_poll_loads")
    report.create(StructType.fromDDL(_REPORT_SCHEMA))
    if "buckets" not in report.notes:
        report.note(
            {
                "buckets": buckets
                or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
            }
        )

    def merge_feed(name: str) -> BucketedTable:
        feed = POLLED_FEEDS[name]
        versions = feed.versions(raw_dfs[name], "fetched_at")
        schema = versions.withColumn("was_new", lit(True)).schema
        table = BucketedTable(
            store.folder / "bucketed" / name,
            schema,
            "oid",
            feed.version,
            report.notes["buckets"],
        )
        if files.paths(feed.source):
            table.add(
                files.run_no,
                _get_newer_versions(
                    feed, versions, table.current(before_run=files.run_no)
                ),
            )
        return table

    polls = StoredPolls(
        dict(zip(POLLED_FEEDS, run_in_parallel(store.spark, merge_feed, POLLED_FEEDS))),
        files.run_no,
    )
    if loaded_feeds := [
        name for name, feed in POLLED_FEEDS.items() if files.paths(feed.source)
    ]:
        report.upsert(
            materialize(
                union_by_name(
                    *(
                        _count_daily_changes(polls, name, raw_dfs[name])
                        for name in loaded_feeds
                    )
                )
            ),
            ["run_no"],
        )
    files.enter()
    return polls


def order_poll_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load new order and fee files, and return load metrics per feed, fetch day and run.

    Among orders whose latest version was fetched that day, `inserted_count` counts new orders, `updated_count` counts
    existing orders, and `paired_count` counts those present in both feeds after the run.
    """
    store = Store(spark, output_dir)
    load_new_polls(store, data_dir, buckets)
    return store.table("order_poll_loads").read()


def bucketed_order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load new order and fee files, compact both tables, and join them into the main order fact without a shuffle."""
    polls = load_new_polls(Store(spark, output_dir), data_dir, buckets)
    run_in_parallel(
        spark,
        lambda table: table.compact(before_run=polls.run_no + 1),
        polls.tables.values(),
    )
    return polls.order_facts()


def _get_newer_versions(
    feed: Feed, versions: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the latest version of each new or updated order. Only ids and versions are read from `stored_df`."""
    version = struct(*feed.version)
    stored_versions_df = from_lowest_key(stored_df, versions, "oid").select(
        "oid", version.alias("stored")
    )
    joined_df = (
        feed.reduce(versions)
        .join(stored_versions_df, "oid", "left")
        .withColumn("was_new", isnull("stored"))
    )
    return joined_df.filter(col("was_new") | (version > col("stored")))


def _count_daily_changes(polls: StoredPolls, name: str, raw_df: DataFrame) -> DataFrame:
    (other_table,) = (table for feed, table in polls.tables.items() if feed != name)
    fetch_day = to_date("fetched_at").alias("fetch_day")
    line_counts_df = raw_df.groupBy(fetch_day).agg(
        F.count("*").alias("line_count"),
        count_where("oid is null").alias("keyless_count"),
    )
    upserted_df = polls.tables[name].added_in(polls.run_no)
    other_ids_df = from_lowest_key(
        other_table.current(), upserted_df, "oid"
    ).selectExpr("oid", "true as is_paired")
    upserted_df = upserted_df.join(other_ids_df, "oid", "left")
    change_counts_df = upserted_df.groupBy(fetch_day).agg(
        count_where("was_new").alias("inserted_count"),
        count_where("not was_new").alias("updated_count"),
        count_where("is_paired").alias("paired_count"),
    )
    counts_df = sum_by(
        union_by_name(line_counts_df, change_counts_df), ["fetch_day"], _COUNTS
    )
    return counts_df.selectExpr(
        f"'{name}' as feed", "fetch_day", f"{polls.run_no} as run_no", *_COUNTS
    )
