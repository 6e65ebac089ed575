"""Ingestion jobs for landed feeds and manually maintained sheets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from showledger.jobs.loading import load_deliveries
from showledger.plans import campaigns, feeds
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.sources.formats import CSV, JSON, FileFormat
from showledger.sources.store import Store

FETCH_PARTITION_COLUMNS = ("fetch_month", "fetch_day")


def ingest(
    store: Store,
    data_dir: str,
    table_name: str,
    feed: feeds.Feed,
    file_format: FileFormat,
    deliveries: int = 1,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Land a feed's rows from new raw files, load all pending deliveries and return the feed's table."""
    new_files = store.manifest(table_name).unloaded_sources(data_dir, [feed.source])
    inbox = store.inbox(table_name, file_format)
    incoming_df = feed.extract(new_files.rows(feed.source))
    inbox.land(incoming_df, feed.sequence, deliveries, folders)
    new_files.enter()
    return load_deliveries(store, table_name, feed, inbox, incoming_df.schema).read()


def ods_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Load polled affiliate orders from JSON partitioned by fetch day, keeping the latest row per order.

    Versions are deduplicated by latest update time, so reprocessed files and late-arriving stale versions are safe.
    """
    store = Store(spark, output_dir)
    return ingest(
        store,
        data_dir,
        "ods_orders",
        feeds.ORDERS,
        JSON,
        deliveries,
        FETCH_PARTITION_COLUMNS,
    ).drop("arrival_no")


def ods_leader_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Load polled service-fee orders from JSON partitioned by fetch day, keeping the latest row per order."""
    store = Store(spark, output_dir)
    leader_orders_df = ingest(
        store,
        data_dir,
        "ods_leader_orders",
        feeds.LEADER_ORDERS,
        JSON,
        deliveries,
        FETCH_PARTITION_COLUMNS,
    )
    return leader_orders_df.drop("arrival_no")


def ods_commission_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports of clip orders shared through the leader into one typed row per order."""
    store = Store(spark, output_dir)
    return ingest(
        store, data_dir, "ods_commission_income", feeds.COMMISSION_INCOME, CSV
    ).drop("arrival_no")


def ods_recreation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports of re-created clips, partitioned by account, into one typed row per order."""
    store = Store(spark, output_dir)
    return ingest(
        store, data_dir, "ods_recreation", feeds.RECREATION, CSV, folders=["account_id"]
    ).drop("arrival_no")


def ods_mcn_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the agency network (MCN) JSON order files into one typed row per order."""
    return ingest(
        Store(spark, output_dir), data_dir, "ods_mcn_orders", feeds.MCN_ORDERS, JSON
    ).drop("arrival_no")


def ods_live_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the crawled JSON records of live shows, keeping the latest crawl of each show."""
    return ingest(
        Store(spark, output_dir), data_dir, "ods_live_records", feeds.LIVE_RECORDS, JSON
    )


def dim_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge campaign payloads into the campaign dimension and flag campaigns whose item lists need a refresh."""
    store = Store(spark, output_dir)
    activities_df = ingest(
        store, data_dir, "ods_activities", campaigns.ACTIVITIES, JSON
    )
    return store.save(
        "dim_activities", campaigns.activity_dimension(activities_df, run_time)
    )


def dwd_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Merge campaign item payloads, preserving the first-seen title, seller and previous campaign."""
    listings_df = ingest(
        Store(spark, output_dir),
        data_dir,
        "dwd_listings",
        campaigns.LISTINGS,
        JSON,
        deliveries,
    )
    return listings_df.drop("first_arrival_no", "arrival_no")


def ods_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly GMV targets per anchor from the source sheet."""
    return Warehouse(spark, data_dir).rebuild("ods_targets", output_dir)


def ods_item_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the manually maintained mapping of item and day to selling BD, with corrections applied."""
    return Warehouse(spark, data_dir).rebuild("ods_item_owners", output_dir)


def ods_slice_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the periods during which an account or clip author is classified as in-house."""
    return Warehouse(spark, data_dir).rebuild("ods_slice_periods", output_dir)


def ods_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the lookup lists for categories, supplier classes, rejection codes and slice campaigns."""
    return Warehouse(spark, data_dir).rebuild("ods_code_lists", output_dir)


def ods_excluded_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the list of orders that staff flagged as non-genuine sales, which forecast training must exclude."""
    return Warehouse(spark, data_dir).rebuild("ods_excluded_orders", output_dir)
