"""Tests that intraday dimension changes propagate to the stored summaries. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from showledger.jobs import dimensions, intraday, platform, restatement
from showledger.jobs.progress import DimensionBaseline
from showledger.jobs.summaries import ORDER_FACTS
from showledger.plans.warehouse import Warehouse
from showledger.session import run_in_parallel
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    fee,
    frame,
    poll,
    power_cut,
    write_inputs,
)

SUMMARIES = (*intraday.SUMMED, *intraday.DERIVED)
THEN = {"updated_at": at("2025-01-01")}
NOW = {"updated_at": at("2025-04-21 09:00")}


def sale(account_id: int, day: int) -> dict:
    timestamp = f"2025-03-{day:02d} 12:00"
    return {**poll(day, day, timestamp, timestamp), "distributor_id": account_id}


def make_account(
    account_id: int, line_code: int = 1, rate: str = "0.5", **fields
) -> dict:
    return {
        "account_id": account_id,
        "line_code": line_code,
        "organization_commission_rate": Decimal(rate),
        **fields,
    }


def sheets(*rows: dict) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


def make_staff_period(account_id: int, end_serial: float) -> dict:
    return {
        "sheet": "slice_account",
        "account_id": account_id,
        "start_serial": 45000.0,
        "end_serial": end_serial,
    }


def build_stored_warehouse(
    spark, store, folder, *table_names: str, **inputs
) -> Warehouse:
    warehouse = Warehouse(spark, write_inputs(folder, **inputs))
    intraday.bootstrap_store(
        warehouse,
        store,
        [*dimensions.MERGED_TABLES, "dwd_item_periods", *SUMMARIES, *table_names],
    )
    return warehouse


def assert_matches_full_refresh(store, data_dir: str, *table_names: str) -> None:
    run_in_parallel(
        store.spark,
        lambda name: assert_matches_sql(store.table(name).read(), name, data_dir),
        table_names,
    )


def test_intraday_update_applies_all_change_types_despite_crash(spark, store, tmp_path):
    export_fields = {
        "feed": "commission_income",
        "file_path": "a.csv",
        "order_create_time": "2025-03-07 12:00:00",
    }
    orders = {
        "cps_orders": [*(sale(n, n) for n in range(1, 7)), sale(None, 7), sale(9, 9)],
        "leader_orders": [{**fee(sale(0, 8)), "promotion_id": 80, "activity_id": "c"}],
        "crawled_orders": [
            {"arrival_no": 1, "oid": 7, "author_id": 70, **export_fields}
        ],
    }
    special_rate = {
        "sheet": "special_rate",
        "account_id": 6,
        "sheet_date": date(2025, 3, 6),
        "amount1": Decimal("0.9"),
    }
    port_mapping = {"sheet": "slice_activity", "ref_id": "c"}
    unchanged = [make_account(5, 2), make_account(6), make_account(9)]
    initial_dir = write_inputs(
        tmp_path / "before",
        shop_accounts=[
            make_account(2),
            make_account(3),
            make_account(4, 2),
            *unchanged,
        ],
        sheet_rows=sheets(
            special_rate,
            make_staff_period(5, 50000),
            make_staff_period(70, 50000),
            {**port_mapping, "caption": "B"},
        ),
        **orders,
    )
    # Add an account, change two line codes and a rate, end two staff periods, change a port and remove a special rate.
    updated_dir = write_inputs(
        tmp_path / "after",
        shop_accounts=[
            make_account(1),
            make_account(2, 2),
            make_account(3, rate="0.7"),
            make_account(4),
            *unchanged,
        ],
        sheet_rows=sheets(
            make_staff_period(5, 45001),
            make_staff_period(70, 45001),
            {**port_mapping, "caption": "C"},
        ),
        **orders,
    )
    intraday.warehouse_intraday_update(spark, initial_dir, store.folder.path)
    fact_paths = [store.table(name).paths for name in ORDER_FACTS]
    with power_cut("dws_sales_daily"):
        intraday.warehouse_intraday_update(spark, updated_dir, store.folder.path)
    totals_df = intraday.warehouse_intraday_update(
        spark, updated_dir, store.folder.path
    )

    assert_matches_full_refresh(store, updated_dir, "dim_accounts", *SUMMARIES)
    assert_matches_sql(
        totals_df.filter("stage_no = 3").drop("stage_no"),
        "stored_day_totals",
        updated_dir,
    )
    assert [store.table(name).paths for name in ORDER_FACTS] == fact_paths
    (untouched_path,) = (
        path
        for path in store.table("dws_sales_daily").paths
        if path.startswith("write=v00000001")
    )
    assert untouched_path.endswith("2025-03-09")


def test_platform_sync_propagates_all_six_tables_to_dimensions_and_sales(
    spark, store, tmp_path
):
    orders = {"cps_orders": [sale(1, 1), sale(1, 20)]}
    table_names = (
        "dwd_suppliers",
        "dwd_products",
        "dwd_reviews",
        "dwd_links",
        "ods_products",
    )
    build_stored_warehouse(spark, store, tmp_path / "before", *table_names, **orders)
    handover = {
        "target_kind": "handover",
        "target_id": 1,
        "user_id": "ann",
        "taker_id": "bo",
    }
    updated_dir = write_inputs(
        tmp_path / "after",
        shop_accounts=[make_account(1, anchor_id="cy", **NOW)],
        staff_users=[
            {"user_id": name.lower(), "user_name": name, **NOW}
            for name in ("Ann", "Bo", "Cy")
        ],
        supplier_firms=[{"supplier_id": 1, "commerce": "bo", **NOW}],
        action_log=[
            {"log_id": 1, **handover, "created_at": at("2025-03-10"), **NOW},
            {
                "log_id": 2,
                "target_kind": "product",
                "target_id": 5,
                "user_id": "cy",
                **NOW,
            },
        ],
        product_versions=[
            {"version_id": 1, "product_id": 5, "supplier_id": 1, "by_anchor": 0, **NOW}
        ],
        item_links=[
            {
                "link_id": 1,
                "item_id": "tea",
                "selected_product_id": 5,
                "status_code": 1,
                **NOW,
            }
        ],
        **orders,
    )
    platform.platform_sync(spark, updated_dir, store.folder.path, windows=1)
    assert_matches_full_refresh(
        store, updated_dir, *table_names, "dim_accounts", "dwd_item_periods", *SUMMARIES
    )
    owners_df = store.table("dws_sales_owned").read().select("anchor_name", "bd_name")
    assert_same_rows(owners_df, [("Cy", "Ann"), ("Cy", "Bo")])


def test_overwrites_only_changed_partitions_and_ignores_stale_or_replayed_rows(
    spark, store, tmp_path
):
    gmv_target = {"sheet": "gmv_target", "month_text": "2025-03", "person": "Ann"}
    inputs = {
        "cps_orders": [sale(1, 1), sale(1, 2), sale(2, 3)],
        "sheet_rows": sheets(gmv_target),
    }
    warehouse = build_stored_warehouse(
        spark,
        store,
        tmp_path / "raw",
        shop_accounts=[make_account(1, **NOW), make_account(2)],
        **inputs,
    )
    special_rate = {
        "row_id": 5,
        "sheet": "special_rate",
        "account_id": 1,
        "sheet_date": date(2025, 3, 2),
        "amount1": 1,
    }
    accounts = [make_account(1, rate="0.1", **THEN), make_account(2, rate="0.2")]
    source = Warehouse(
        spark,
        write_inputs(
            tmp_path / "new", shop_accounts=accounts, sheet_rows=[special_rate]
        ),
    )
    delivery = {name: source[name] for name in dimensions.SOURCES}

    replaced_days = dimensions.apply_dimension_delivery(warehouse, store, delivery)
    assert replaced_days == {"dws_sales_daily": [date(2025, 3, 2), date(2025, 3, 3)]}
    assert DimensionBaseline(store).history()[-1]["replaced_days"] == {
        "dws_sales_daily": ["2025-03-02", "2025-03-03"]
    }
    assert_same_rows(
        store.table("dws_sales_daily").read().select("income"),
        [(5.0,), (10.0,), (2.0,)],
    )
    assert store.table("sheet_rows").read().count() == 2

    paths_before = {name: store.table(name).paths for name in store.table_names()}
    assert dimensions.apply_dimension_delivery(warehouse, store, delivery) == {}
    assert {
        name: store.table(name).paths for name in store.table_names()
    } == paths_before
    with pytest.raises(ValueError, match="not a source of the dimensions"):
        dimensions.apply_dimension_delivery(
            warehouse, store, {"cps_orders": warehouse["cps_orders"]}
        )


def test_special_rate_reaggregates_only_its_own_day(
    spark, store, tmp_path, monkeypatch
):
    inputs = {
        "cps_orders": [sale(1, 1), sale(1, 2)],
        "shop_accounts": [make_account(1)],
    }
    warehouse = Warehouse(spark, write_inputs(tmp_path / "raw", **inputs))
    sales_tables = ["dws_sales_daily", "dws_sales_owned"]
    intraday.bootstrap_store(
        warehouse, store, [*dimensions.MERGED_TABLES, "dwd_item_periods", *sales_tables]
    )
    special_rate = {
        "sheet": "special_rate",
        "account_id": 1,
        "sheet_date": date(2025, 3, 2),
        "amount1": 1,
    }
    source = Warehouse(
        spark, write_inputs(tmp_path / "new", sheet_rows=sheets(special_rate))
    )
    reaggregated_days = []

    def spy_restate_rows(summary, df, affected):
        reaggregated_days.extend(row.order_date for row in df.collect())
        return restatement.restate_rows(summary, df, affected)

    monkeypatch.setattr(dimensions, "restate_rows", spy_restate_rows)
    dimensions.apply_dimension_delivery(
        warehouse, store, {"sheet_rows": source["sheet_rows"]}
    )
    assert reaggregated_days == [date(2025, 3, 2)]
    assert_same_rows(
        store.table("dws_sales_daily").read().select("income"), [(5.0,), (10.0,)]
    )


def test_detects_changed_days_when_row_hashes_cancel_out(spark):
    unchanged, changed, duplicated, swapped = (
        date(2025, 3, day) for day in range(1, 5)
    )
    stored_rows = [(unchanged, 1, 1), (changed, 1, 1), (swapped, None, 1)]
    new_rows = [
        (unchanged, 1, 1),
        (changed, 1, 2),
        (duplicated, 1, 1),
        (duplicated, 1, 1),
        (swapped, 1, None),
    ]
    snapshots = (
        frame(spark, "order_date date, a int, b int", rows)
        for rows in (stored_rows, new_rows)
    )
    assert restatement.find_changed_days(*snapshots) == [changed, duplicated, swapped]


def test_changed_product_rewrites_only_its_key_range_and_can_move_between_tables(
    spark, store, tmp_path
):
    versions = [
        {"version_id": n, "product_id": n, "by_anchor": 0, **THEN} for n in range(40)
    ]
    table_names = (
        "product_versions",
        "ods_products",
        "dwd_products",
        "dwd_products_bd",
    )
    warehouse = Warehouse(
        spark, write_inputs(tmp_path / "raw", product_versions=versions)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("showledger.sources.tables.RANGE_ROWS", 8)
        intraday.bootstrap_store(
            warehouse,
            store,
            [*dimensions.MERGED_TABLES, *table_names[1:], "dwd_products_anchor"],
        )
    paths_before = {name: set(store.table(name).paths) for name in table_names}

    anchor_version = {"version_id": 40, "product_id": 3, "by_anchor": 1, **NOW}
    source = Warehouse(
        spark,
        write_inputs(tmp_path / "after", product_versions=[*versions, anchor_version]),
    )
    dimensions.apply_dimension_delivery(
        warehouse, store, {"product_versions": source["product_versions"]}
    )
    assert [
        len(paths_before[name] - set(store.table(name).paths)) for name in table_names
    ] == [0, 1, 1, 1]
    assert_matches_full_refresh(store, source.data_dir, "ods_products", "dwd_products")
    assert [
        store.table(f"dwd_products_{suffix}").read().count()
        for suffix in ("bd", "anchor")
    ] == [39, 1]


def test_window_starting_at_2am_loads_active_campaign_listings(spark, store, tmp_path):
    def make_payload(arrival_no: int, feed: str, **fields) -> dict:
        return {
            "arrival_no": arrival_no,
            "feed": feed,
            "fetched_at": at("2025-04-20"),
            "payload": json.dumps(fields),
        }

    campaigns = [
        make_payload(status, "activity", activityId=status, activityStatus=status)
        for status in (3, 4)
    ]
    listings = [
        make_payload(10 + activity_id, "listing", activityId=activity_id, itemId=1)
        for activity_id in (3, 4)
    ]
    build_stored_warehouse(
        spark, store, tmp_path / "before", activity_payloads=campaigns
    )
    data_dir = write_inputs(tmp_path / "after", activity_payloads=campaigns + listings)

    dimensions.apply_dimension_delivery(
        Warehouse(spark, data_dir, at("2025-04-21 02:00")), store, {}
    )
    assert (
        not store.table("campaigns_due").exists
        and store.table("dwd_listings").read().isEmpty()
    )
    dimensions.apply_dimension_delivery(
        Warehouse(spark, data_dir, at("2025-04-21 04:00")), store, {}
    )
    assert_same_rows(store.table("campaigns_due").read(), [("3", date(2025, 4, 21))])
    assert_same_rows(
        store.table("dwd_listings").read().select("activity_id", "item_id"),
        [("3", "1")],
    )
