"""Store complete platform payloads to detect schema drift (new fields or changed types) without losing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, to_date

from showledger.operators.totals import union_by_name
from showledger.operators.versions import latest_per_key, upserted
from showledger.plans import payloads
from showledger.scratch import materialize
from showledger.session import run_in_parallel, clone_session
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

WHOLE = "ods_payloads"
UNREADABLE = "ods_payloads_rejects"
DETAILS = "dwd_listing_details"
REPORT = "payload_drift"


def ingest_payloads(
    store: Store,
    raw_df: DataFrame,
    declared_fields: payloads.DeclaredFields = payloads.DECLARED_FIELDS,
) -> None:
    """Store new payloads for the declared feeds and recompute the drift report for their fetch days from stored data.

    Valid payloads are stored as variants in `ods_payloads`, where undeclared fields can be queried with
    `variant_get(body, '$.anyField')`. Unparseable payloads are stored as text in `ods_payloads_rejects`. Payloads are
    deduplicated and every step is idempotent. Other days are neither read nor written unless `declared_fields` has
    changed since the last run. The session must be configured with `payloads.VARIANT_SETTINGS`.
    """
    incoming_df = raw_df.filter(col("feed").isin(*declared_fields)).dropDuplicates(
        ["arrival_no"]
    )
    parsed_df = materialize(
        payloads.with_parsed_body(
            incoming_df.withColumn("fetch_day", to_date("fetched_at"))
        )
    )
    dfs_by_table = {
        WHOLE: parsed_df.filter("body is not null").drop("payload"),
        UNREADABLE: parsed_df.filter("body is null").drop("body"),
    }
    # Safe to collect to the driver: there is at most one value per calendar day.
    fetch_days = parsed_df.agg(collect_set("fetch_day")).first()[0]

    def upsert_payloads(table_name: str) -> DataFrame:
        table = store.table(table_name)
        table.create(dfs_by_table[table_name].schema)
        if fetch_days:
            table.replace_listed_days(
                upserted(table.read(), dfs_by_table[table_name], ["arrival_no"]),
                "fetch_day",
                fetch_days,
            )
        return table.read()

    stored_df = union_by_name(
        *run_in_parallel(store.spark, upsert_payloads, dfs_by_table)
    ).filter(col("feed").isin(*declared_fields))
    _merge_details(
        store.table(DETAILS), payloads.extract_listing_details(dfs_by_table[WHOLE])
    )
    report_table = store.table(REPORT)
    if report_table.notes.get("declared") != declared_fields:
        report_table.replace_days(
            payloads.count_payload_fields(stored_df, declared_fields), "fetch_day"
        )
        report_table.note({"declared": declared_fields})
    elif fetch_days:
        field_counts_df = payloads.count_payload_fields(
            stored_df.filter(col("fetch_day").isin(*fetch_days)), declared_fields
        )
        report_table.replace_listed_days(field_counts_df, "fetch_day", fetch_days)


def payload_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store complete campaign and listing payloads; report undeclared fields, missing fields and type changes by day."""
    store = Store(spark, output_dir)
    variant_store = Store(
        clone_session(spark, payloads.VARIANT_SETTINGS), store.folder.path
    )
    new_files = variant_store.manifest("payloads").unloaded_sources(
        data_dir, ["activity_payloads"]
    )
    ingest_payloads(variant_store, new_files.rows("activity_payloads"))
    new_files.enter()
    return payloads.with_first_seen(store.table(REPORT).read())


def _merge_details(table: StoredTable, details_df: DataFrame) -> None:
    keys = payloads.LISTING_KEYS
    table.create(details_df.schema)
    if not (details_df := materialize(details_df)).isEmpty():
        table.merge(
            details_df,
            keys,
            lambda stored_df: latest_per_key(
                stored_df.unionByName(details_df), keys, ["arrival_no"]
            ),
        )
