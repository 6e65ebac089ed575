"""Restate the attribution of stored sales for late-arriving item links and supplier handovers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, collect_set, xxhash64

from showledger.functions.times import month_text
from showledger.functions.values import literal
from showledger.jobs.refresh import store_missing_tables
from showledger.operators.totals import union_by_name, sum_by
from showledger.operators.versions import (
    symmetric_difference,
    semi_join_by_keys,
    anti_join_by_keys,
)
from showledger.plans.sales import owned_sales
from showledger.plans.warehouse import TABLES, Warehouse
from showledger.scratch import materialize
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

OWNERSHIP_TABLES = ("dwd_links", "dwd_supplier_periods", "dwd_item_periods")
DEFAULT_LATE_FROM = datetime(2025, 4, 1)


def find_changed_days(stored_df: DataFrame, new_df: DataFrame) -> list[date]:
    """Return the days on which two versions of a daily summary differ, taking duplicate counts into account.

    Identical rows cancel out in a day's XOR checksum, so a nonzero checksum proves a change without shuffling the
    rows themselves. A zero checksum is inconclusive, so those days are compared row by row.
    """
    combined_df = stored_df.unionByName(new_df).filter("order_date is not null")
    # Safe to collect: these lists hold at most one value per business day.
    checksums = (
        combined_df.groupBy("order_date")
        .agg(bit_xor(xxhash64(*combined_df.columns)))
        .collect()
    )
    changed_days = [day for day, checksum in checksums if checksum]
    if inconclusive_days := [day for day, checksum in checksums if not checksum]:
        diff_df = symmetric_difference(stored_df, new_df).filter(
            col("order_date").isin(inconclusive_days)
        )
        changed_days += diff_df.agg(collect_set("order_date")).first()[0]
    return sorted(changed_days)


def restate_rows(
    summary: StoredTable, updates_df: DataFrame, keys_df: DataFrame
) -> list[date]:
    """Replace a daily summary's rows for the keys in `keys_df` with those in `updates_df`, and return the changed days.

    Only changed days are rewritten, and rows for all other keys are preserved. The operation is idempotent.
    """
    stored_df = summary.read()
    new_df = materialize(semi_join_by_keys(updates_df, keys_df))
    changed_days = find_changed_days(semi_join_by_keys(stored_df, keys_df), new_df)
    if changed_days:
        unaffected_df = anti_join_by_keys(stored_df, keys_df, keys_df.columns)
        summary.replace_listed_days(
            unaffected_df.unionByName(new_df), "order_date", changed_days
        )
    return changed_days


def restate_owners(warehouse: Warehouse, store: Store) -> list[date]:
    """Update the stored ownership periods, rewrite the affected sales days, and return those days.

    Orders are not read. Item periods are written last, so retrying an interrupted run detects the same changes.
    """
    for name in OWNERSHIP_TABLES[:-1]:
        warehouse = warehouse.given(
            **{name: store.save(name, warehouse.build(name), TABLES[name].keys)}
        )
    periods_df = materialize(warehouse.build("dwd_item_periods"))
    periods_table = store.table("dwd_item_periods")
    changed_ids_df = materialize(
        symmetric_difference(periods_df, periods_table.read())
        .select("item_id")
        .distinct()
    )
    if changed_ids_df.isEmpty():
        return []
    sales_df = semi_join_by_keys(store.table("dws_sales_daily").read(), changed_ids_df)
    changed_days = restate_rows(
        store.table("dws_sales_owned"),
        owned_sales(sales_df, periods_df),
        changed_ids_df,
    )
    updates_df = semi_join_by_keys(periods_df, changed_ids_df)
    keys = changed_ids_df.columns
    periods_table.merge(
        changed_ids_df,
        keys,
        lambda df: anti_join_by_keys(df, changed_ids_df, keys).unionByName(updates_df),
    )
    return changed_days


def compare_monthly_totals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row count, final GMV and commission between two versions of owned sales, by month, BD and `has_product`."""

    def select_measures(sales_df: DataFrame, suffix: str) -> DataFrame:
        measure_exprs = (
            f"1L as rows_{suffix}",
            f"final_gmv as final_{suffix}",
            f"commission as commission_{suffix}",
        )
        return sales_df.selectExpr(
            "order_date",
            "bd_name",
            "product_id is not null as has_product",
            *measure_exprs,
        )

    keys = [month_text("order_date").alias("month_text"), "bd_name", "has_product"]
    measures = [
        f"{measure}_{suffix}"
        for measure in ("rows", "final", "commission")
        for suffix in ("before", "after")
    ]
    return sum_by(
        union_by_name(
            select_measures(before_df, "before"), select_measures(after_df, "after")
        ),
        keys,
        measures,
    )


def sales_owner_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_from: datetime = DEFAULT_LATE_FROM,
) -> DataFrame:
    """Apply new item links and handovers to the stored sales, and return each BD's monthly totals before and after.

    Missing output tables are first built excluding the links and handovers updated at or after `late_from`.
    """
    warehouse = Warehouse(spark, data_dir)
    store = Store(spark, output_dir)
    is_late = f"updated_at >= {literal(late_from)}"
    baseline_warehouse = warehouse.given(
        item_links=warehouse["item_links"].filter(f"({is_late}) is not true"),
        action_log=warehouse["action_log"].filter(
            f"(target_kind = 'handover' and {is_late}) is not true"
        ),
    )
    store_missing_tables(
        baseline_warehouse,
        store,
        [*OWNERSHIP_TABLES, "dws_sales_daily", "dws_sales_owned"],
    )
    before_df = store.table("dws_sales_owned").read()
    restate_owners(warehouse, store)
    return compare_monthly_totals(before_df, store.table("dws_sales_owned").read())
