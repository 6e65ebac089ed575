"""Load crawled CSV exports with varying column order, count and header language, tracking the outcome of every line."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from showledger.jobs.intraday import apply_delivery, filter_unloaded_rows
from showledger.jobs.progress import FeedCheckpoint
from showledger.operators.lookups import with_keys_of
from showledger.operators.totals import union_by_name
from showledger.operators.versions import latest_per_key, anti_join_by_keys
from showledger.plans.feeds import CLIP_COLUMNS, typed_cells
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.headed_csv import read_by_headers
from showledger.sources.raw import SCHEMAS
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

# Maps each feed to its header name -> column name mapping.
Headers = Mapping[str, Mapping[str, str]]

# Chinese header names in the clip exports. The two feeds use different headers for the order ID and amounts.
_SHARED_HEADERS = {
    **{column: column for column in ("arrival_no", "oid", *CLIP_COLUMNS)},
    "序号": "arrival_no",
    "订单状态": "order_status",
    "商品名称": "item_title",
    "下单时间": "order_create_time",
}
EXPORT_HEADERS: Headers = {
    "commission_income": {
        **_SHARED_HEADERS,
        "author_id": "author_id",
        "author_name": "author_name",
        "创作者ID": "author_id",
        "创作者昵称": "author_name",
        "订单ID": "oid",
        "订单金额": "order_trade_amount",
        "预估收入": "estimated_income",
    },
    "recreation": {
        **_SHARED_HEADERS,
        "订单编号": "oid",
        "订单金额(元)": "order_trade_amount",
        "预估收入(元)": "estimated_income",
    },
}

_HAS_KEYS = "oid is not null and arrival_no is not null"


def load_exports(
    store: Store,
    landing_dir: str,
    headers: Headers = EXPORT_HEADERS,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> None:
    """Load new CSV files from each feed's subdirectory of `landing_dir`, parsing each file by its own header.

    A feed's header mapping must include `oid` and `arrival_no`, which sequences an order's lines. Each feed has three
    tables: `export_<feed>` holds the latest line per order, `export_<feed>_lines` holds every line with its unmapped
    `extras`, and `export_<feed>_broken` holds the file path and raw text of malformed lines that do not match their
    header. If the store contains a warehouse, well-formed lines are also applied to its order facts, sales and slices.

    Reloading a file overwrites its lines, so an interrupted run is safe to retry, and an order whose line was removed
    reverts to its previous line. The warehouse never deletes lines, so corrections there require a new `arrival_no`.
    """
    new_files = store.manifest("exports").unloaded(
        {feed: f"{landing_dir}/{feed}" for feed in headers}
    )

    def load_feed(feed: str) -> DataFrame:
        raw_df = materialize(
            read_by_headers(store.spark, new_files.paths(feed), headers[feed])
        )
        files_df = new_files.listed(feed).selectExpr("path as file")
        _store_lines(
            store, feed, files_df, raw_df, {*headers[feed].values()} - {"arrival_no"}
        )
        return _to_crawled_orders(raw_df, feed)

    pending_feeds = [
        feed
        for feed in headers
        if new_files.paths(feed) or not store.table(f"export_{feed}").exists
    ]
    crawled_dfs = run_in_parallel(store.spark, load_feed, pending_feeds)
    if crawled_dfs and FeedCheckpoint(store).has_begun:
        warehouse = Warehouse(store.spark, store.folder.path, run_time)
        apply_delivery(
            warehouse,
            store,
            {
                "crawled_orders": filter_unloaded_rows(
                    store, "crawled_orders", union_by_name(*crawled_dfs)
                )
            },
        )
    new_files.enter()


def classify_lines(store: Store, feed: str) -> DataFrame:
    """Return every loaded line of a feed with its typed columns and an `outcome` column.

    The outcome is 'broken' if the line does not match its header (only `arrival_no` is retained), 'keyless' if `oid`
    or `arrival_no` is null, 'current' for an order's latest line, and 'superseded' otherwise.
    """
    lines_df = store.table(f"export_{feed}_lines").read()
    current_df = (
        store.table(f"export_{feed}")
        .read()
        .selectExpr("arrival_no", "oid", "true as is_current")
    )
    outcome_sql = f"""case when is_broken then 'broken' when not ({_HAS_KEYS}) then 'keyless'
                       when is_current then 'current' else 'superseded' end as outcome"""
    data_columns = lines_df.drop("arrival_no", "is_broken", "extras", "file").columns
    flagged_df = lines_df.join(current_df, ["arrival_no", "oid"], "left")
    return flagged_df.select(
        lit(feed).alias("feed"), "arrival_no", expr(outcome_sql), *data_columns
    )


def crawled_export_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the CSV exports of both clip feeds by header name and return the outcome of every line."""
    store = Store(spark, output_dir)
    load_exports(store, landing_dir, EXPORT_HEADERS, run_time)
    return union_by_name(*(classify_lines(store, feed) for feed in EXPORT_HEADERS))


def _store_lines(
    store: Store,
    feed: str,
    files_df: DataFrame,
    raw_df: DataFrame,
    data_columns: set[str],
) -> None:
    """Write a feed's export tables, nulling `data_columns` on malformed lines since their values may be misaligned."""
    is_malformed = isnotnull("raw_text")
    malformed_df = raw_df.filter(is_malformed).select("file", "raw_text")
    cleaned_df = raw_df.withColumns(
        {
            **{column: when(~is_malformed, col(column)) for column in data_columns},
            "is_broken": is_malformed,
        }
    )
    lines_df = typed_cells(_cast_ids(cleaned_df)).drop("raw_text")
    for table_name, df in (
        (f"export_{feed}_broken", malformed_df),
        (f"export_{feed}_lines", lines_df),
    ):
        _replace_file_rows(store.table(table_name), files_df, df)
    _merge_current(
        store.table(f"export_{feed}"),
        files_df,
        lines_df,
        store.table(f"export_{feed}_lines").read(),
    )


def _replace_file_rows(
    table: StoredTable, files_df: DataFrame, incoming_df: DataFrame
) -> None:
    table.merge(
        files_df,
        ["file"],
        lambda stored_df: union_by_name(
            incoming_df, anti_join_by_keys(stored_df, files_df, ["file"])
        ),
    )


def _merge_current(
    table: StoredTable,
    files_df: DataFrame,
    lines_df: DataFrame,
    all_lines_df: DataFrame,
) -> None:
    """Merge the latest line per order, looking up history only for orders whose current line is in a reloaded file."""
    table.create(lines_df.drop("is_broken").schema)
    reloaded_ids_df = materialize(
        with_keys_of(table.read(), files_df, "file").select("oid")
    )
    if not reloaded_ids_df.isEmpty():
        lines_df = union_by_name(
            lines_df, with_keys_of(all_lines_df, reloaded_ids_df, "oid")
        )
    valid_df = lines_df.filter(_HAS_KEYS).drop("is_broken")

    def get_latest_lines(stored_df: DataFrame) -> DataFrame:
        candidates_df = union_by_name(
            valid_df, anti_join_by_keys(stored_df, files_df, ["file"])
        )
        return latest_per_key(candidates_df, ["oid"], ["arrival_no", "file"])

    table.merge(
        reloaded_ids_df.union(valid_df.select("oid")), ["oid"], get_latest_lines
    )


def _cast_ids(df: DataFrame) -> DataFrame:
    id_columns = {"arrival_no", "oid", "author_id"}.intersection(df.columns)
    return df.withColumns(
        {column: col(column).try_cast("bigint") for column in id_columns}
    )


def _to_crawled_orders(raw_df: DataFrame, feed: str) -> DataFrame:
    """Convert valid lines to the raw `crawled_orders` schema, with file paths starting at the feed directory."""
    file_path = concat(lit(f"{feed}/"), substring_index("file", f"/{feed}/", -1))
    valid_df = _cast_ids(raw_df).filter(f"raw_text is null and {_HAS_KEYS}")
    orders_df = valid_df.withColumns({"feed": lit(feed), "file_path": file_path})
    return orders_df.to(StructType.fromDDL(SCHEMAS["crawled_orders"]))
