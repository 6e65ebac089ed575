"""Propagate intraday changes to accounts, catalogue, sheets, campaigns and shows through a stored warehouse.

Each delivery is merged into the warehouse's source copies, and the dimension and detail tables downstream of a changed
copy are updated. Diffing those tables against their baseline identifies the affected accounts and items. Only their
sales are re-aggregated, and only days whose results changed are overwritten. Order fact tables are never written.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    get_json_object,
    lit,
    row_number,
    struct,
    when,
)

from showledger.functions.money import YUAN, total
from showledger.functions.times import business_day
from showledger.jobs.catalogue import (
    SCOPE_RESOLVERS,
    WarehouseChange,
    update_affected_keys,
)
from showledger.jobs.progress import DIMENSION_FILES, DimensionBaseline, FeedCheckpoint
from showledger.jobs.refresh import (
    COPIED_SOURCES,
    run_in_dependency_order,
    store_missing_tables,
    store_table,
)
from showledger.jobs.restatement import restate_rows
from showledger.operators.totals import union_by_name
from showledger.operators.versions import symmetric_difference, semi_join_by_keys
from showledger.plans.campaigns import LISTINGS, activity_dimension
from showledger.plans.people import LIVE_OR_UNSET_LINE
from showledger.plans.platform import PLATFORM_TABLES
from showledger.plans.sales import sales_dimension_rows
from showledger.plans.sheets import code_list
from showledger.plans.warehouse import FEEDS, TABLES, Warehouse, lineage
from showledger.run_dates import POLL_EVERY_HOURS, at_hour
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

SOURCES = (*COPIED_SOURCES, "activity_payloads")
CHANNEL_TABLES = ("dws_slice_mcn", "dws_slice_recreation", "dws_slice_slicer")
# Merge targets for deliveries, and tables derived solely from them. Dashboards are left to the nightly refresh.
MERGED_TABLES = (
    *COPIED_SOURCES,
    *(name for name, feed in FEEDS.items() if feed.source in SOURCES),
)
REBUILT_TABLES = tuple(
    name
    for name, table in TABLES.items()
    if lineage(name) - TABLES.keys() <= {*SOURCES}
    and not (
        table.view
        or name in MERGED_TABLES
        or name.startswith("ads_")
        or name.endswith("_rejects")
    )
)
# The polling window that starts at this hour also refreshes the item lists of all active campaigns.
ITEM_REFRESH_HOUR = 2

# Tables whose control totals are compared between updates.
CONTROL_TOTAL_TABLES = (
    "dim_accounts",
    "dim_activities",
    "dwd_suppliers",
    "dwd_products",
    "dwd_reviews",
    "dwd_listings",
    "dwd_item_periods",
    "ods_live_records",
    "dws_sales_daily",
    "dws_sales_owned",
    *CHANNEL_TABLES,
)

ReplacedDays = dict[str, list[date]]


def apply_dimension_delivery(
    warehouse: Warehouse,
    store: Store,
    delivery: Mapping[str, DataFrame],
    all_sheets: bool = False,
) -> ReplacedDays:
    """Merge new rows from any of the `SOURCES` into a stored warehouse and return the replaced days per summary table.

    A platform row overwrites the stored row unless its change timestamp is older; null timestamps count as oldest.
    Every sheet present in the delivery is fully overwritten, and `all_sheets` also clears the remaining sheets.
    Deliveries are idempotent and may be empty. An interrupted run is completed by the next run.

    `warehouse` provides the run time and the raw inputs. Raw inputs are read only to create missing source copies and
    during the window starting at 02:00, which writes `campaigns_due` and loads those campaigns' listings.
    """
    baseline = DimensionBaseline(store)
    recovered_days = (
        _propagate_changes(warehouse, store, baseline) if baseline.is_unfinished else {}
    )
    baseline.begin([*MERGED_TABLES, *REBUILT_TABLES])
    store_missing_tables(warehouse, store, MERGED_TABLES)
    steps = [
        step
        for source, df in delivery.items()
        for step in _plan_merge_steps(store, source, df, all_sheets)
    ]
    run_in_parallel(store.spark, lambda step: step(), steps)
    if is_item_refresh_due(warehouse):
        _refresh_item_lists(warehouse, store)
    replaced_days = _propagate_changes(warehouse, store, baseline)
    return {
        name: sorted({*recovered_days.get(name, ()), *replaced_days.get(name, ())})
        for name in recovered_days | replaced_days
    }


def load_new_dimension_files(warehouse: Warehouse, store: Store) -> None:
    """Load unprocessed raw files for the `SOURCES` into the stored warehouse, skipping files already loaded."""
    new_files = store.manifest(DIMENSION_FILES).unloaded_sources(
        warehouse.data_dir, SOURCES
    )
    # A sheet may span several files, so a change to any sheet file reloads all of them.
    delivery = {
        source: warehouse[source] if source == "sheet_rows" else new_files.rows(source)
        for source in new_files.sources
    }
    if (
        delivery
        or is_item_refresh_due(warehouse)
        or DimensionBaseline(store).is_unfinished
    ):
        apply_dimension_delivery(warehouse, store, delivery, all_sheets=True)
    new_files.enter()


def is_item_refresh_due(warehouse: Warehouse) -> bool:
    return (
        warehouse.run_time - timedelta(hours=POLL_EVERY_HOURS)
    ).hour == ITEM_REFRESH_HOUR


def compute_owner_totals(store: Store) -> DataFrame:
    """Return row count, categorized row count, GMV and income by anchor and BD for the `CONTROL_TOTAL_TABLES`.

    Columns missing from a table are treated as null.
    """
    column_types = {
        "anchor_name": "string",
        "bd_name": "string",
        "item_category": "string",
        "origin_gmv": YUAN,
    }

    def select_control_columns(name: str) -> DataFrame:
        df = store.table(name).read()
        cast_exprs = (
            f"cast({column if column in df.columns else 'null'} as {data_type}) as {column}"
            for column, data_type in (column_types | {"income": "double"}).items()
        )
        return df.selectExpr(f"'{name}' as table_name", *cast_exprs)

    by_owner = union_by_name(
        *run_in_parallel(store.spark, select_control_columns, CONTROL_TOTAL_TABLES)
    ).groupBy("table_name", "anchor_name", "bd_name")
    count_aggs = count("*").alias("row_count"), count("item_category").alias(
        "category_count"
    )
    return by_owner.agg(
        *count_aggs,
        total("origin_gmv", YUAN).alias("origin_gmv"),
        total("income", "double").alias("income"),
    )


def _plan_merge_steps(
    store: Store, source: str, rows: DataFrame, all_sheets: bool
) -> list[Callable[[], None]]:
    """Return the independent write steps that merge one source's rows into the store."""
    if source not in SOURCES:
        raise ValueError(f"{source} is not a source of the dimensions")
    steps = [
        partial(_merge_feed, store, name, rows)
        for name, feed in FEEDS.items()
        if feed.source == source
    ]
    if source == "sheet_rows":
        steps.append(partial(_replace_sheets, store.table(source), rows, all_sheets))
    elif source == "live_sessions":
        steps.append(
            partial(_merge_source_copy, store.table(source), rows, "session_id", [])
        )
    for table in (table for table in PLATFORM_TABLES if table.source == source):
        steps.append(
            partial(
                _merge_source_copy,
                store.table(source),
                rows,
                table.source_key,
                [table.version().desc()],
            )
        )
    return steps


def _merge_source_copy(
    copy: StoredTable, rows: DataFrame, key: str, newest_first: Sequence[Column]
) -> None:
    """Upsert the latest row per key unless it is already stored. Ranking and change detection share one shuffle."""
    stored_df = copy.read_near(rows, [key])
    combined_df = union_by_name(stored_df.withColumn("_is_stored", lit(True)), rows)
    row_struct = struct(*stored_df.columns)
    key_window = Window.partitionBy(key).orderBy(*newest_first, "_is_stored")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stored_structs = collect_list(when(col("_is_stored"), row_struct)).over(
        unbounded_window
    )
    ranked_df = combined_df.withColumns(
        {"_position": row_number().over(key_window), "_known": stored_structs}
    )
    changes_df = ranked_df.filter("_position = 1").filter(
        ~array_contains("_known", row_struct)
    )
    _upsert_if_not_empty(copy, changes_df.select(*stored_df.columns), [key])


def _merge_feed(store: Store, name: str, raw: DataFrame) -> None:
    feed = FEEDS[name]
    table = store.table(name)
    rejects_table = store.table(f"{name}_rejects")
    versions_df = materialize(feed.versions(feed.extract(raw)))
    stored_df = table.read_near(versions_df, feed.keys)
    _upsert_changes(
        table, feed.reduce(stored_df.unionByName(versions_df)), stored_df, feed.keys
    )
    if rejects_table.exists:
        _upsert_changes(
            rejects_table, feed.rejects(raw), rejects_table.read(), [feed.sequence]
        )


def _upsert_changes(
    table: StoredTable, merged_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> None:
    _upsert_if_not_empty(
        table, merged_df.select(*stored_df.columns).subtract(stored_df), keys
    )


def _upsert_if_not_empty(
    table: StoredTable, changes_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert the changes, if any. Skipping an empty upsert keeps the table version and avoids downstream rebuilds."""
    changes_df = materialize(changes_df)
    if not changes_df.isEmpty():
        table.upsert(changes_df, keys)


def _replace_sheets(table: StoredTable, delivered: DataFrame, all_sheets: bool) -> None:
    stored_df = table.read()
    retained_df = stored_df.join(delivered, "sheet", "left_anti").filter(
        lit(not all_sheets)
    )
    if not symmetric_difference(
        stored_df, merged_df := delivered.unionByName(retained_df)
    ).isEmpty():
        table.replace(merged_df)


def _refresh_item_lists(warehouse: Warehouse, store: Store) -> None:
    campaigns_df = activity_dimension(
        store.table("ods_activities").read(), warehouse.run_time
    )
    due_on = lit(warehouse.run_time.date()).alias("due_on")
    due_df = store.save(
        "campaigns_due",
        campaigns_df.filter("needs_refresh").select("activity_id", due_on),
    )
    join_condition = get_json_object("payload", "$.activityId") == col("activity_id")
    _merge_feed(
        store,
        "dwd_listings",
        warehouse[LISTINGS.source].join(due_df, join_condition, "left_semi"),
    )


def _propagate_changes(
    warehouse: Warehouse, store: Store, baseline: DimensionBaseline
) -> ReplacedDays:
    changed_tables = {name for name in MERGED_TABLES if baseline.has_changed(name)}
    stale_tables = [
        name
        for name in REBUILT_TABLES
        if (TABLES[name].timed or changed_tables & lineage(name))
        and store.table(name).exists
    ]
    stored_warehouse = Warehouse(store.spark, store.folder.path, warehouse.run_time)
    before = Warehouse(store.spark, baseline.folder.path)

    def update_table(name: str) -> None:
        # A source copy created during this run has no baseline to diff against.
        if name in SCOPE_RESOLVERS and all(
            map(before.is_stored, lineage(name).intersection(MERGED_TABLES))
        ):
            update_affected_keys(
                WarehouseChange(baseline, before, stored_warehouse), name
            )
        else:
            store_table(stored_warehouse, store, name, stale_tables)

    run_in_dependency_order(store.spark, update_table, stale_tables)

    # Restated rows count shipments for the same run day as existing rows; order deliveries advance that day.
    now = Warehouse(
        store.spark, store.folder.path, at_hour(FeedCheckpoint(store).run_day, 0)
    )
    restatements = (
        [partial(_restate_sales, baseline), _restate_slices] if changed_tables else []
    )
    results = run_in_parallel(
        store.spark, lambda restate: restate(before, now), restatements
    )
    replaced_days = {
        name: days for result in results for name, days in result.items() if days
    }
    baseline.finish(
        {name: list(map(str, days)) for name, days in replaced_days.items()}
    )
    return replaced_days


def _restate_sales(
    baseline: DimensionBaseline, before: Warehouse, now: Warehouse
) -> ReplacedDays:
    if not now.is_stored("dws_sales_daily"):
        return {}
    dimension_dfs = [
        sales_dimension_rows(*snapshot.tables("dim_accounts", "special_rates"))
        for snapshot in (before, now)
    ]
    changed_keys_df = materialize(
        symmetric_difference(*dimension_dfs)
        .select("account_id", "order_date")
        .distinct()
    )
    # A special rate applies to a single day, while account-level terms (null order_date) apply to every day.
    if not changed_keys_df.filter("order_date is null").isEmpty():
        changed_keys_df = changed_keys_df.select("account_id")
    orders_df = semi_join_by_keys(
        now["dwd_orders"].withColumn("order_date", business_day("order_create_time")),
        changed_keys_df,
    )
    replaced_days = _restate(
        now.given(dwd_orders=orders_df.drop("order_date")),
        "dws_sales_daily",
        changed_keys_df,
    )
    if now.is_stored("dws_sales_owned"):
        # dws_sales_owned has no income columns, so rate changes do not affect it.
        live_account_dfs = (
            snapshot["dim_accounts"].filter(LIVE_OR_UNSET_LINE)
            for snapshot in (before, now)
        )
        anchor_dfs = (df.select("account_id", "anchor_name") for df in live_account_dfs)
        key_dfs = symmetric_difference(*anchor_dfs).select(
            "account_id"
        ).distinct(), _find_items_with_owner_changes(
            WarehouseChange(baseline, before, now)
        )
        accounts_df, affected_keys_df = run_in_parallel(now.spark, materialize, key_dfs)
        sales_df = now.store.table("dws_sales_daily").read()
        if not accounts_df.isEmpty():
            sales_keys_df = union_by_name(
                *(
                    df.select("account_id", "item_id")
                    for df in (sales_df, now["dws_sales_owned"])
                )
            )
            affected_keys_df = materialize(
                union_by_name(
                    semi_join_by_keys(sales_keys_df, accounts_df),
                    semi_join_by_keys(sales_keys_df, affected_keys_df),
                ).distinct()
            )
        replaced_days |= _restate(
            now.given(dws_sales_daily=sales_df), "dws_sales_owned", affected_keys_df
        )
    return replaced_days


def _find_items_with_owner_changes(change: WarehouseChange) -> DataFrame:
    """Return items whose ownership periods changed, comparing only rewritten key ranges if the periods are stored."""
    if change.before.is_stored("dwd_item_periods"):
        return change.keys("dwd_item_periods", "item_id").distinct()
    return _find_changed_keys(
        change.before, change.now, "dwd_item_periods", "item_id", "*"
    )


def _restate_slices(before: Warehouse, now: Warehouse) -> ReplacedDays:
    """Restate slices for sellers affected by changes to their account, periods, clip authors or campaigns."""
    if not now.is_stored("dws_slices"):
        return {}
    changed_staff_df = materialize(
        _find_changed_keys(
            before, now, "ods_slice_periods", "account_id", "start_time", "end_time"
        )
    )
    changed_campaigns_df = symmetric_difference(
        *(
            code_list(snapshot["ods_code_lists"], "slice_activity")
            for snapshot in (before, now)
        )
    )
    clip_order_ids_df = semi_join_by_keys(
        now["ods_commission_income"], changed_staff_df.toDF("author_id")
    ).select("oid")
    campaign_orders_df = semi_join_by_keys(
        now["dwd_leader_orders"],
        materialize(changed_campaigns_df.selectExpr("ref_id as activity_id")),
    )
    sellers_df = union_by_name(
        _find_changed_keys(
            before, now, "dim_accounts", "account_id", "anchor_type", "line"
        ),
        changed_staff_df,
        now["dwd_orders"]
        .join(materialize(clip_order_ids_df), "oid", "left_semi")
        .select("account_id"),
        campaign_orders_df.selectExpr("promotion_id as account_id"),
    )
    sellers_df = materialize(sellers_df.distinct())
    filtered_warehouse = now.given(
        dwd_orders=semi_join_by_keys(now["dwd_orders"], sellers_df),
        dwd_leader_orders=semi_join_by_keys(
            now["dwd_leader_orders"], sellers_df.toDF("promotion_id")
        ),
    )
    replaced_days = _restate(filtered_warehouse, "dws_slices", sellers_df)
    restated_warehouse = now.given(dws_slices=now.store.table("dws_slices").read())
    for channel_days in run_in_parallel(
        now.spark,
        lambda name: _restate(restated_warehouse, name, sellers_df),
        filter(now.is_stored, CHANNEL_TABLES),
    ):
        replaced_days |= channel_days
    return replaced_days


def _find_changed_keys(
    before: Warehouse, now: Warehouse, name: str, key: str, *columns: str
) -> DataFrame:
    """Return the distinct keys whose values in `columns` differ between two snapshots of a table."""
    snapshot_dfs = (
        snapshot[name].select(key, struct(*columns).alias("cells"))
        for snapshot in (before, now)
    )
    return symmetric_difference(*snapshot_dfs).select(key).distinct()


def _restate(
    warehouse: Warehouse, name: str, affected_keys_df: DataFrame
) -> ReplacedDays:
    if affected_keys_df.isEmpty():
        return {}
    return {
        name: restate_rows(
            warehouse.store.table(name), warehouse.build(name), affected_keys_df
        )
    }
