"""Incremental, key-level updates for tables that grow with the catalogue, so cost scales with the affected keys.

Changes propagate through foreign keys: renaming a user affects the suppliers they own or handed over, a supplier
affects its products, and a product affects its linked items. Only those keys are rebuilt, using the same plans as a
full refresh, and only the key ranges containing them are rewritten.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from showledger.jobs.progress import DimensionBaseline
from showledger.operators.totals import union_by_name
from showledger.operators.versions import (
    symmetric_difference,
    semi_join_by_keys,
    anti_join_by_keys,
)
from showledger.plans.sheets import code_list
from showledger.plans.warehouse import Warehouse
from showledger.scratch import materialize

_HANDOVER = "target_kind = 'handover'"


@dataclass(frozen=True)
class WarehouseChange:
    """A stored warehouse at its `baseline` (`before`) and after loading a batch into its source replicas (`now`)."""

    baseline: DimensionBaseline
    before: Warehouse
    now: Warehouse

    def keys(self, copy: str, key: str, *columns: str) -> DataFrame:
        """Return the keys of inserted, deleted or updated rows in replica `copy`, comparing only `columns` if given."""
        return self.baseline.changed_rows(
            copy, [key, *columns] if columns else ["*"]
        ).select(key)

    def sheet_changes(self, table_name: str) -> DataFrame:
        """Return the old and new versions of changed rows in a table derived only from sheets."""
        changes = symmetric_difference(
            self.before.build(table_name), self.now.build(table_name)
        )
        return changes.filter(lit(self.baseline.has_changed("sheet_rows")))

    def rows(self, table_name: str, join_key: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows of a table whose `join_key` value appears in `keys_df`."""
        return semi_join_by_keys(self.now[table_name], keys_df.toDF(join_key))


# A table's affected keys, plus any inputs that can be filtered to the rows needed to rebuild those keys.
UpdateScope = tuple[DataFrame, dict[str, DataFrame]]


def update_affected_keys(change: WarehouseChange, table_name: str) -> None:
    """Replace the rows for all keys affected by a change, deleting keys that no longer qualify for the table.

    The table's stored inputs must be updated first. This operation is idempotent.
    """
    keys_df, inputs = SCOPE_RESOLVERS[table_name](change)
    if not keys_df.isEmpty():
        rebuilt_df = change.now.given(**inputs).build(table_name)
        key_cols = keys_df.columns
        table = change.now.store.table(table_name)
        table.merge(
            keys_df,
            key_cols,
            lambda df: anti_join_by_keys(df, keys_df, key_cols).unionByName(rebuilt_df),
        )


def _union_distinct_keys(key: str, *dfs: DataFrame) -> DataFrame:
    return materialize(union_by_name(*(df.select(key) for df in dfs)).distinct())


def _get_source_scope(
    copy: str, key: str, change: WarehouseChange, *also: DataFrame
) -> UpdateScope:
    """Return the update scope for a table whose rows each derive from a single key of the source replica `copy`."""
    affected_keys = _union_distinct_keys(key, change.keys(copy, key), *also)
    return affected_keys, {copy: change.rows(copy, key, affected_keys)}


def _find_renamed_users(change: WarehouseChange) -> DataFrame:
    return change.keys("staff_users", "user_id", "user_name")


def _get_review_scope(change: WarehouseChange) -> UpdateScope:
    return _get_source_scope(
        "action_log",
        "log_id",
        change,
        change.rows("action_log", "user_id", _find_renamed_users(change)),
    )


def _get_supplier_scope(change: WarehouseChange) -> UpdateScope:
    changed_users = change.keys(
        "staff_users", "user_id", "user_name", "mobile", "status_code"
    )
    supplier_dfs = (
        change.rows("supplier_firms", user_col, changed_users)
        for user_col in ("user_id", "commerce")
    )
    return _get_source_scope("supplier_firms", "supplier_id", change, *supplier_dfs)


def _find_suppliers_with_owner_changes(change: WarehouseChange) -> DataFrame:
    """Return the IDs of suppliers whose current owner or handover history changed, or that have a renamed owner."""
    users = _find_renamed_users(change)
    actions = union_by_name(
        change.baseline.changed_rows("action_log", ["*"]),
        change.rows("action_log", "user_id", users),
    )
    return _union_distinct_keys(
        "supplier_id",
        change.keys("supplier_firms", "supplier_id", "commerce"),
        change.rows("supplier_firms", "commerce", users),
        actions.filter(_HANDOVER).selectExpr("target_id as supplier_id"),
    )


def _get_supplier_period_scope(change: WarehouseChange) -> UpdateScope:
    supplier_ids = _find_suppliers_with_owner_changes(change)
    return supplier_ids, {
        "supplier_firms": change.rows("supplier_firms", "supplier_id", supplier_ids),
        "action_log": change.rows("action_log", "target_id", supplier_ids),
    }


def _get_item_period_scope(change: WarehouseChange) -> UpdateScope:
    """Return the update scope for item periods.

    Following only current foreign keys is sufficient, because a modified foreign key is itself detected as a change.
    """
    category_ids = code_list(change.sheet_changes("ods_code_lists"), "category").select(
        "ref_id"
    )
    product_ids = _union_distinct_keys(
        "product_id",
        change.keys("product_versions", "product_id"),
        change.rows(
            "dwd_products", "supplier_id", _find_suppliers_with_owner_changes(change)
        ),
        change.rows("dwd_products", "last_class", category_ids),
    )
    item_ids = _union_distinct_keys(
        "item_id",
        change.keys("item_links", "item_id"),
        change.keys(
            "dwd_listings", "item_id", "activity_id", "apply_time", "item_category"
        ),
        change.sheet_changes("ods_item_owners"),
        change.rows("dwd_links", "product_id", product_ids),
    )
    inputs = {
        name: change.rows(name, "item_id", item_ids)
        for name in ("dwd_links", "dwd_listings", "ods_item_owners")
    }
    linked_products = change.rows(
        "dwd_products", "product_id", inputs["dwd_links"].select("product_id")
    )
    supplier_periods = change.rows(
        "dwd_supplier_periods", "supplier_id", linked_products.select("supplier_id")
    )
    return item_ids, inputs | {
        "dwd_products": linked_products,
        "dwd_supplier_periods": supplier_periods,
    }


SCOPE_RESOLVERS: dict[str, Callable[[WarehouseChange], UpdateScope]] = {
    "dwd_links": partial(_get_source_scope, "item_links", "link_id"),
    **dict.fromkeys(
        ("ods_products", "dwd_products", "dwd_products_bd", "dwd_products_anchor"),
        partial(_get_source_scope, "product_versions", "product_id"),
    ),
    "dwd_reviews": _get_review_scope,
    "dwd_suppliers": _get_supplier_scope,
    "dwd_supplier_periods": _get_supplier_period_scope,
    "dwd_item_periods": _get_item_period_scope,
}
