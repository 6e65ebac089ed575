"""Jobs that load the dimension tables and the cleaned detail (DWD) tables.

Windowed jobs accept `since` and upsert only rows changed at or after that time. By default they load all rows.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showledger.functions.values import literal
from showledger.jobs.loading import load_windows
from showledger.operators.lookups import with_keys_of
from showledger.operators.totals import union_by_name
from showledger.operators.versions import anti_join_by_keys
from showledger.plans import catalogue, labels, orders, reviews
from showledger.plans.warehouse import Warehouse
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.store import Store


def dwd_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
    windows: int = 1,
) -> DataFrame:
    """Load the main order fact table: current affiliate orders with service fees, yuan amounts and decoded values."""
    orders_df, leader_orders_df = Warehouse(spark, data_dir).tables(
        "ods_orders", "ods_leader_orders"
    )
    if since:
        orders_df = materialize(orders_df.filter(f"update_time >= {literal(since)}"))
        leader_orders_df = with_keys_of(leader_orders_df, orders_df, "oid")
    table = Store(spark, output_dir).table("dwd_orders")
    transform = partial(
        orders.affiliate_orders, fees=orders.service_fees(leader_orders_df)
    )
    return load_windows(
        table, orders_df, "update_time", transform, ["oid"], since, windows
    )


def dwd_leader_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
    windows: int = 1,
) -> DataFrame:
    """Load the service-fee order fact table, including orders from external promoters."""
    leader_orders_df = Warehouse(spark, data_dir)["ods_leader_orders"]
    table = Store(spark, output_dir).table("dwd_leader_orders")
    return load_windows(
        table,
        leader_orders_df,
        "update_time",
        orders.leader_orders,
        ["oid"],
        since,
        windows,
    )


def _upsert_export_orders(
    warehouse: Warehouse,
    store: Store,
    table_name: str,
    export_name: str,
    since: datetime | None,
) -> DataFrame:
    """Upsert the orders listed in an export, limited to those created at or after `since` if given."""
    if since:
        warehouse = warehouse.given(
            **{
                export_name: warehouse[export_name].filter(
                    f"order_create_time >= {literal(since)}"
                )
            }
        )
    table = store.table(table_name)
    table.upsert(warehouse.build(table_name), ["oid"])
    return table.read()


def dwd_commission_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert clip orders shared through the leader, with income split by recipient."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    return _upsert_export_orders(
        warehouse, store, "dwd_commission_orders", "ods_commission_income", since
    )


def dwd_recreation_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert orders from re-created clips, enriched with order facts and service fees."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    return _upsert_export_orders(
        warehouse, store, "dwd_recreation_orders", "ods_recreation", since
    )


def dwd_mcn_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert agency network (MCN) orders, keeping MCN settlement separate from order settlement."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    return _upsert_export_orders(
        warehouse, store, "dwd_mcn_orders", "ods_mcn_orders", since
    )


def dwd_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load item links, resolving each to a product either directly or through the anchor's selection."""
    item_links_df = Warehouse(spark, data_dir)["item_links"]
    table = Store(spark, output_dir).table("dwd_links")
    return load_windows(
        table, item_links_df, "updated_at", catalogue.links, ["link_id"], since
    )


def dwd_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load the decoded review log for products and suppliers."""
    action_log_df, staff_df = Warehouse(spark, data_dir).tables(
        "action_log", "staff_users"
    )
    table = Store(spark, output_dir).table("dwd_reviews")
    return load_windows(
        table,
        action_log_df,
        "updated_at",
        partial(reviews.reviews, staff=staff_df),
        ["log_id"],
        since,
    )


def dwd_suppliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load suppliers with their contact and current BD, and overwrite `dwd_users`."""
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    store.table("dwd_users").replace(warehouse.build("dwd_users"))
    table = store.table("dwd_suppliers")
    transform = partial(catalogue.suppliers, staff=warehouse["staff_users"])
    return load_windows(
        table,
        warehouse["supplier_firms"],
        "updated_at",
        transform,
        ["supplier_id"],
        since,
    )


def dwd_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each current product into its sourcing type's table (BD or anchor) and delete it from the other."""
    store = Store(spark, output_dir)
    keys = ["product_id"]
    products_df = store.save(
        "dwd_products", Warehouse(spark, data_dir).build("dwd_products")
    )

    def upsert_sourcing_table(sourcing: str) -> DataFrame:
        table = store.table(f"dwd_products_{sourcing}")
        sourced_df = catalogue.sourced_by(sourcing, products_df)
        table.merge(
            products_df,
            keys,
            lambda stored_df: anti_join_by_keys(
                stored_df, products_df, keys
            ).unionByName(sourced_df),
        )
        return table.read()

    return union_by_name(
        *run_in_parallel(spark, upsert_sourcing_table, labels.SOURCING.values())
    )


def dim_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the account dimension: each shop account with its anchor, business line, shares and five named roles."""
    return Warehouse(spark, data_dir).rebuild("dim_accounts", output_dir)


def dwd_supplier_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each supplier's BD ownership periods from the handover log."""
    return Warehouse(spark, data_dir).rebuild("dwd_supplier_periods", output_dir)


def dwd_item_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each item's BD ownership periods, along with its product and category."""
    return Warehouse(spark, data_dir).rebuild("dwd_item_periods", output_dir)
