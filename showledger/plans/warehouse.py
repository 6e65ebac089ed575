"""Table definitions and dependencies, and the `Warehouse` that jobs use to read tables."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from showledger.functions.values import literal
from showledger.plans import (
    audit,
    campaigns,
    catalogue,
    feeds,
    forecast,
    orders,
    ownership,
    people,
    platform,
    reviews,
    sales,
    sheets,
    slices,
    targets,
)
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.raw import SCHEMAS, read_source
from showledger.sources.store import Store


@dataclass(frozen=True)
class Table:
    """A table definition: its plan function and input table names, in argument order.

    A `timed` plan also takes the run time. A `view` is never read from storage; `by_day` tables are partitioned by day.
    Incrementally merged tables declare their merge `keys` and are range-partitioned on them.
    """

    plan: Callable[..., DataFrame]
    inputs: list[str]
    timed: bool = False
    view: bool = False
    by_day: bool = False
    keys: tuple[str, ...] = ()


def _sheet_table(plan: Callable[[DataFrame], DataFrame], view: bool = False) -> Table:
    return Table(plan, ["sheet_rows"], view=view)


FEEDS = {
    "ods_orders": feeds.ORDERS,
    "ods_leader_orders": feeds.LEADER_ORDERS,
    "ods_commission_income": feeds.COMMISSION_INCOME,
    "ods_recreation": feeds.RECREATION,
    "ods_mcn_orders": feeds.MCN_ORDERS,
    "ods_live_records": feeds.LIVE_RECORDS,
    "ods_activities": campaigns.ACTIVITIES,
    "dwd_listings": campaigns.LISTINGS,
}

TABLES = {
    # Typed sources deduplicated to their latest records, plus each feed's rejected rows (missing key)
    **{
        name: Table(feed.current, [feed.source], keys=feed.keys)
        for name, feed in FEEDS.items()
    },
    **{
        f"{name}_rejects": Table(feed.rejects, [feed.source])
        for name, feed in FEEDS.items()
    },
    "ods_excluded_orders": Table(feeds.excluded_orders, ["crawled_orders"]),
    "ods_products": Table(
        catalogue.current_products, ["product_versions"], keys=("product_id",)
    ),
    "ods_targets": _sheet_table(sheets.targets),
    "ods_item_owners": _sheet_table(sheets.item_owners),
    "ods_slice_periods": _sheet_table(sheets.slice_periods),
    "ods_code_lists": _sheet_table(sheets.code_lists),
    "special_rates": _sheet_table(sheets.special_rates, view=True),
    "bd_teams": _sheet_table(sheets.bd_teams, view=True),
    "bd_targets": _sheet_table(sheets.bd_targets, view=True),
    "anchor_merges": _sheet_table(sheets.anchor_merges, view=True),
    "submitter_aliases": _sheet_table(sheets.submitter_aliases, view=True),
    "report_starts": _sheet_table(sheets.report_starts, view=True),
    "offline_items": _sheet_table(sheets.offline_items, view=True),
    "contest_sales": _sheet_table(sheets.contest_sales, view=True),
    "event_days": _sheet_table(sheets.event_days, view=True),
    "ad_spend": _sheet_table(sheets.ad_spend, view=True),
    "ad_awards": _sheet_table(sheets.ad_awards, view=True),
    # Dimensions
    "dim_accounts": Table(people.accounts, ["shop_accounts", "staff_users"]),
    "dim_activities": Table(
        campaigns.activity_dimension, ["ods_activities"], timed=True
    ),
    # Orders
    "service_fees": Table(orders.service_fees, ["ods_leader_orders"], view=True),
    "dwd_orders": Table(
        orders.affiliate_orders, ["ods_orders", "service_fees"], keys=("oid",)
    ),
    "dwd_leader_orders": Table(
        orders.leader_orders, ["ods_leader_orders"], keys=("oid",)
    ),
    "marked_orders": Table(
        orders.marked_orders,
        ["dwd_orders", "ods_commission_income", "ods_recreation", "ods_mcn_orders"],
        view=True,
    ),
    "dwd_commission_orders": Table(
        orders.commission_orders, ["marked_orders"], keys=("oid",)
    ),
    "dwd_recreation_orders": Table(
        orders.recreation_orders, ["marked_orders"], keys=("oid",)
    ),
    "dwd_mcn_orders": Table(orders.mcn_orders, ["marked_orders"], keys=("oid",)),
    "direct_orders": Table(orders.direct_orders, ["marked_orders"], view=True),
    # Catalogue and ownership
    "dwd_links": Table(catalogue.links, ["item_links"], keys=("link_id",)),
    "dwd_products": Table(catalogue.products, ["ods_products"], keys=("product_id",)),
    "dwd_products_bd": Table(
        partial(catalogue.sourced_by, "bd"), ["dwd_products"], keys=("product_id",)
    ),
    "dwd_products_anchor": Table(
        partial(catalogue.sourced_by, "anchor"), ["dwd_products"], keys=("product_id",)
    ),
    "dwd_suppliers": Table(
        catalogue.suppliers, ["supplier_firms", "staff_users"], keys=("supplier_id",)
    ),
    "dwd_users": Table(people.users, ["staff_users"]),
    "bd_products": Table(
        catalogue.bd_products, ["ods_products", "dwd_suppliers"], view=True
    ),
    "dwd_supplier_periods": Table(
        ownership.supplier_periods,
        ["supplier_firms", "action_log", "staff_users"],
        keys=("supplier_id",),
    ),
    "dwd_item_periods": Table(
        ownership.item_periods,
        [
            "dwd_links",
            "dwd_products",
            "dwd_supplier_periods",
            "ods_item_owners",
            "dwd_listings",
            "ods_code_lists",
        ],
        keys=("item_id",),
    ),
    # Reviews
    "dwd_reviews": Table(
        reviews.reviews, ["action_log", "staff_users"], keys=("log_id",)
    ),
    "ads_bd_product_reviews": Table(
        reviews.bd_product_history,
        [
            "dwd_reviews",
            "dwd_products",
            "dwd_suppliers",
            "ods_code_lists",
            "staff_users",
        ],
    ),
    "ads_anchor_product_reviews": Table(
        reviews.anchor_product_history,
        ["dwd_reviews", "dwd_products", "ods_code_lists", "staff_users"],
    ),
    "ads_supplier_reviews": Table(
        reviews.supplier_history,
        [
            "dwd_reviews",
            "dwd_suppliers",
            "supplier_firms",
            "ods_code_lists",
            "staff_users",
        ],
    ),
    "audit_steps": Table(audit.steps, ["action_log"], view=True),
    "audit_journey": Table(audit.journey, ["audit_steps", "bd_products"], view=True),
    # Live sales
    "dws_sales_daily": Table(
        sales.daily_sales,
        ["direct_orders", "dim_accounts", "special_rates"],
        timed=True,
        by_day=True,
    ),
    "dws_sales_owned": Table(
        sales.owned_sales, ["dws_sales_daily", "dwd_item_periods"], by_day=True
    ),
    # Slice sales
    "traced_orders": Table(
        slices.traced_orders,
        ["marked_orders", "dim_accounts", "ods_slice_periods"],
        view=True,
    ),
    "outside_orders": Table(
        slices.outside_orders,
        ["dwd_leader_orders", "ods_code_lists", "ods_slice_periods"],
        view=True,
    ),
    "slice_orders": Table(
        slices.slice_orders, ["traced_orders", "outside_orders"], view=True
    ),
    "dws_slices": Table(slices.daily_slices, ["slice_orders"], timed=True, by_day=True),
    "dws_slice_mcn": Table(slices.mcn_sales, ["dws_slices"], by_day=True),
    "dws_slice_recreation": Table(slices.recreation_sales, ["dws_slices"], by_day=True),
    "dws_slice_slicer": Table(slices.slicer_sales, ["dws_slices"], by_day=True),
    # Forecast and targets
    "ads_invalidation_curve": Table(
        forecast.invalidation_curve,
        ["direct_orders", "ods_excluded_orders", "dim_accounts"],
        timed=True,
    ),
    "anchor_days": Table(
        forecast.anchor_days,
        ["dws_sales_daily", "ads_invalidation_curve", "dim_accounts", "special_rates"],
        timed=True,
        view=True,
    ),
    "ads_income_forecast": Table(forecast.income_forecast, ["anchor_days"]),
    "ads_sale_targets": Table(
        targets.sale_targets,
        ["ods_targets", "dws_sales_daily", "dws_slices", "dim_accounts"],
    ),
}


def lineage(name: str) -> set[str]:
    """Return a table's direct and transitive dependencies, including raw sources."""
    inputs = TABLES[name].inputs if name in TABLES else []
    return set(inputs).union(*map(lineage, inputs))


class Warehouse:
    """Provides access to raw sources and tables by name: `Warehouse(spark, data_dir)["dws_sales_daily"]`.

    `data_dir` is the raw input directory or the output directory of a refresh. Tables stored there are read directly;
    the rest are built from their inputs, so reports return the same results with or without a stored warehouse.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_time = run_time
        self.store = Store(spark, data_dir)
        self._stored = set(self.store.table_names()) - {
            name for name, table in TABLES.items() if table.view
        }
        self._given: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in (*SCHEMAS, *TABLES, *self._stored)}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = (
                    self.store.table(name).read()
                    if self.is_stored(name)
                    else self.build(name)
                )
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables concurrently, since file listing and query planning are mostly blocking calls."""
        run_in_parallel(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )
        return [self[name] for name in names]

    def is_stored(self, name: str) -> bool:
        return name in self._stored and self.store.table(name).exists

    def created_since(self, name: str, start: datetime) -> DataFrame:
        """Return order fact rows created at or after `start`. For stored tables, skip files with no matching rows."""
        if self.is_stored(name):
            return self.store.table(name).read_created_since(start)
        return self[name].filter(f"order_create_time >= {literal(start)}")

    def build(self, name: str) -> DataFrame:
        """Build a table's DataFrame from its inputs, ignoring any stored version of that table."""
        if name in SCHEMAS:
            return self._given[name] if name in self._given else self._read_raw(name)
        table = TABLES[name]
        inputs = self.tables(*table.inputs)
        return (
            table.plan(*inputs, self.run_time) if table.timed else table.plan(*inputs)
        )

    def given(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with these tables overridden. Downstream tables are rebuilt on access."""
        unaffected = {
            name for name in self._opening if lineage(name).isdisjoint(overrides)
        }
        warehouse = copy(self)
        warehouse._given = {**self._given, **overrides}
        warehouse._stored = self._stored & unaffected - set(overrides)
        warehouse._opened = {
            name: self._opened[name] for name in unaffected if name in self._opened
        }
        return warehouse

    def pinned(self, *names: str) -> list[DataFrame]:
        """Materialize tables that a job reads repeatedly. Stored tables are returned as is."""

        def materialize_table(name: str) -> DataFrame:
            return self[name] if self.is_stored(name) else materialize(self[name])

        return run_in_parallel(self.spark, materialize_table, names)

    def with_orders_pinned(self) -> Warehouse:
        """Materialize orders unless already stored, so jobs with several aggregations deduplicate them only once."""
        if self.is_stored("dwd_orders"):
            return self
        return self.given(
            marked_orders=materialize(
                self["marked_orders"].drop("buyer_open_id", "seller_id")
            )
        )

    def rebuild(self, name: str, output_dir: str | None = None) -> DataFrame:
        """Fully rebuild a table from its inputs, overwrite the stored version, and return the saved table."""
        return Store(self.spark, output_dir).save(
            name, self.build(name), TABLES[name].keys
        )

    def _read_raw(self, source: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, source)


class LandingWarehouse(Warehouse):
    """Warehouse for jobs that load from an append-only landing directory, where updates arrive as additional rows.

    These rows are deduplicated to their latest version in both nightly builds and intraday incremental updates.
    """

    def _read_raw(self, source: str) -> DataFrame:
        df = super()._read_raw(source)
        return (
            platform.deduplicate_source(source, df)
            if source in platform.CHANGING_SOURCES
            else df
        )
