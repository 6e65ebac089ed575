"""Tests for intraday updates to a stored warehouse. All test data except the samples is synthetic."""

from datetime import date
from threading import Event

import pytest

from showledger.jobs import incremental, ingest, intraday, restatement, summaries
from showledger.jobs.refresh import refresh, store_missing_tables
from showledger.plans.warehouse import Warehouse
from showledger.reports import items, merchandising, slices
from showledger.session import run_in_parallel
from showledger.sources.tables import StoredTable
from tests.support import (
    LIVE_ACCOUNT,
    assert_matches_sql,
    assert_same_rows,
    at,
    fee,
    to_epoch_millis,
    poll,
    write_inputs,
)

NETWORK_ACCOUNT = {"account_id": 2, "line_code": 2, "anchor_type": "mcn"}


def network_poll(arrival_no, oid, timestamp):
    return {
        **poll(arrival_no, oid, timestamp, timestamp),
        "distributor_id": NETWORK_ACCOUNT["account_id"],
    }


def test_update_two_days_after_refresh_matches_full_build_despite_crash(
    spark, store, tmp_path, monkeypatch
):
    shipped_order = {
        **poll(11, 1, "2025-04-02 12:00", "2025-04-18 12:00"),
        "send_time": to_epoch_millis("2025-04-18 12:00"),
    }
    existing = [
        shipped_order,
        poll(12, 2, "2025-03-10 12:00", "2025-04-11"),
        poll(13, 3, "2025-04-12 12:00", "2025-04-13"),
    ]
    existing += [network_poll(14, 4, "2025-04-15 12:00")]
    redated = poll(15, 2, "2025-04-10 12:00", "2025-04-19 12:00")
    backfilled = poll(1, 5, "2025-04-05 12:00", "2025-04-06")
    accounts = [LIVE_ACCOUNT, NETWORK_ACCOUNT]
    output_dir = store.folder.path
    initial_dir = write_inputs(
        tmp_path / "1", cps_orders=existing, shop_accounts=accounts
    )
    refresh(spark, initial_dir, output_dir, at("2025-04-19 01:00"))

    export_fields = {
        "feed": "recreation",
        "file_path": "recreation/1/a.csv",
        "order_create_time": "2025-04-12 12:00:00",
    }
    updated_dir = write_inputs(
        tmp_path / "2",
        cps_orders=[
            *existing,
            redated,
            backfilled,
            network_poll(16, 6, "2025-04-20 12:00"),
        ],
        leader_orders=[
            {**backfilled, "regimental_promotion_amount": 150000, "product_view": None}
        ],
        crawled_orders=[{"arrival_no": 1, "oid": 3, **export_fields}],
        shop_accounts=accounts,
    )
    ingest.ods_recreation(spark, updated_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "replace_days", lambda *_: 1 / 0)
        incremental.dws_sales_incremental(spark, updated_dir, output_dir)
    incremental.dws_sales_incremental(spark, updated_dir, output_dir)

    table_names = (
        *summaries.ORDER_FACTS,
        *intraday.EXPORT_FACTS,
        *intraday.SUMMED,
        *intraday.DERIVED,
    )
    results = {name: store.table(name).read() for name in table_names}
    results |= {
        job.__name__: job(spark, output_dir)
        for job in (slices.slice_sales, merchandising.bd_weekly_gmv)
    }
    run_in_parallel(
        spark,
        lambda name: assert_matches_sql(results[name], name, updated_dir),
        results,
    )

    paths_before = [store.table(name).paths for name in table_names]
    warehouse = Warehouse(spark, updated_dir)
    assert (
        intraday.apply_delivery(
            warehouse, store, {"cps_orders": warehouse["cps_orders"]}
        )
        is None
    )
    assert [store.table(name).paths for name in table_names] == paths_before


def test_summaries_use_delivered_exports_instead_of_raw_directory(
    spark, store, tmp_path
):
    def make_export_row(oid):
        fields = {
            "feed": "recreation",
            "file_path": "recreation/1/a.csv",
            "order_create_time": "2025-04-12 12:00:00",
        }
        return {"arrival_no": oid, "oid": oid, **fields}

    polls = [poll(oid, oid, f"2025-04-1{oid} 12:00", "2025-04-13") for oid in (1, 2)]
    inputs = {
        "cps_orders": polls,
        "crawled_orders": [make_export_row(2)],
        "shop_accounts": [LIVE_ACCOUNT],
    }
    warehouse = Warehouse(spark, write_inputs(tmp_path / "raw", **inputs))
    intraday.bootstrap_store(
        warehouse.given(crawled_orders=warehouse["crawled_orders"].filter("false")),
        store,
        intraday.SUMMED,
    )

    delivered_df = Warehouse(
        spark, write_inputs(tmp_path / "delivered", crawled_orders=[make_export_row(1)])
    )["crawled_orders"]
    assert intraday.apply_delivery(
        warehouse, store, {"crawled_orders": delivered_df}
    ) == date(2025, 4, 11)
    assert_same_rows(
        store.table("dws_slices").read().select("order_date"), [(date(2025, 4, 11),)]
    )
    assert_same_rows(
        store.table("dws_sales_daily").read().select("order_date"),
        [(date(2025, 4, 12),)],
    )


def test_delivery_does_not_rewrite_fact_tables_of_other_feeds(spark, store, tmp_path):
    polls = [
        poll(n, 1, "2025-04-12 12:00", f"2025-04-1{n + 2}", 20 + 10 * n) for n in (1, 2)
    ]
    export_fields = {
        "feed": "recreation",
        "file_path": "recreation/1/a.csv",
        "order_create_time": "2025-04-12 12:00:00",
    }
    other_feeds = {
        "leader_orders": [fee(polls[0])],
        "crawled_orders": [{"arrival_no": 1, "oid": 1, **export_fields}],
    }
    warehouse = Warehouse(
        spark, write_inputs(tmp_path, cps_orders=polls, **other_feeds)
    )
    first_poll_df = warehouse["cps_orders"].filter("arrival_no = 1")
    empty_df = warehouse["crawled_orders"].filter("false")
    facts = (*summaries.ORDER_FACTS, "dwd_recreation_orders")
    intraday.bootstrap_store(
        warehouse.given(cps_orders=first_poll_df, crawled_orders=empty_df), store, facts
    )

    for source, unaffected_tables in (
        ("crawled_orders", summaries.ORDER_FACTS),
        ("cps_orders", ["dwd_leader_orders"]),
    ):
        paths_before = [store.table(name).paths for name in unaffected_tables]
        assert intraday.apply_delivery(
            warehouse, store, {source: warehouse[source]}
        ) == date(2025, 4, 12)
        assert [store.table(name).paths for name in unaffected_tables] == paths_before
    run_in_parallel(
        spark,
        lambda name: assert_matches_sql(
            store.table(name).read(), name, warehouse.data_dir
        ),
        facts,
    )


def test_table_build_waits_only_for_its_own_dependencies(spark, store, monkeypatch):
    fact_is_stored, write_order = Event(), []

    def fake_store_table(source, store, name, among):
        if name == "dim_accounts":
            fact_is_stored.wait(20)
        write_order.append(name)
        if name == "dwd_orders":
            fact_is_stored.set()

    monkeypatch.setattr("showledger.jobs.refresh.store_table", fake_store_table)
    store_missing_tables(
        Warehouse(spark, store.folder.path),
        store,
        ["dim_accounts", "dwd_orders", "ods_orders"],
    )
    assert write_order == ["ods_orders", "dwd_orders", "dim_accounts"]


def test_small_delivery_rewrites_few_files_and_recent_reads_prune_old_files(
    spark, store, samples
):
    warehouse = Warehouse(spark, str(samples / "sf0.1"))
    latest_oids_df = (
        warehouse["dwd_orders"]
        .filter("date(order_create_time) = '2025-04-21'")
        .select("oid")
    )
    intraday.bootstrap_store(warehouse, store, [])
    files_before = {
        name: set(store.table(name).read().inputFiles())
        for name in ("ods_orders", "dwd_orders")
    }

    recent_df = Warehouse(spark, store.folder.path).created_since(
        "dwd_orders", at("2025-04-20 04:00")
    )
    assert len(recent_df.inputFiles()) < len(files_before["dwd_orders"]) / 2
    assert (
        recent_df.count()
        == warehouse.created_since("dwd_orders", at("2025-04-20 04:00")).count()
        > 0
    )

    repolled_df = (
        warehouse["cps_orders"]
        .join(latest_oids_df, "oid")
        .withColumn("arrival_no", warehouse["cps_orders"].arrival_no + 10**12)
    )
    assert intraday.apply_delivery(
        warehouse, store, {"cps_orders": repolled_df}
    ) == date(2025, 4, 20)
    for name, files in files_before.items():
        assert (
            len(files) / 2
            < len(files & set(store.table(name).read().inputFiles()))
            < len(files)
        )
        assert not any(path.endswith(".parquet") for path in store.table(name).paths)


def test_channel_job_updates_all_channels_table(spark, store, tmp_path):
    polls = [network_poll(oid, oid, "2025-04-20 12:00") for oid in (1, 2)]
    initial_dir, updated_dir = (
        write_inputs(
            tmp_path / str(n), cps_orders=polls[:n], shop_accounts=[NETWORK_ACCOUNT]
        )
        for n in (1, 2)
    )
    summaries.dws_slices(spark, initial_dir, store.folder.path)
    mcn_df = summaries.dws_slice_mcn(
        spark, updated_dir, store.folder.path, first_day=date(2025, 4, 20)
    )
    assert_same_rows(mcn_df.select("origin_gmv"), [(200,)])
    assert_same_rows(
        slices.slice_sales(spark, store.folder.path).select("origin_gmv").distinct(),
        [(200,)],
    )


def test_owned_sales_are_built_from_stored_daily_sales_without_orders(
    spark, store, tmp_path
):
    polls = [poll(1, 1, "2025-04-20 12:00", "2025-04-21")]
    data_dir = write_inputs(tmp_path, cps_orders=polls, shop_accounts=[LIVE_ACCOUNT])
    store_missing_tables(
        Warehouse(spark, data_dir), store, ["dws_sales_daily", "dwd_item_periods"]
    )
    owned_sales_df = summaries.dws_sales_owned(
        spark, store.folder.path, first_day=date(2025, 4, 20)
    )
    assert_same_rows(owned_sales_df.select("origin_gmv"), [(100,)])


def test_late_handover_overwrites_only_partitions_with_changed_owners(
    spark, store, tmp_path
):
    handover_users = {"user_id": "ann", "taker_id": "bo"}
    timestamps = {"created_at": at("2025-03-10 09:00"), "updated_at": at("2025-04-01")}
    data_dir = write_inputs(
        tmp_path,
        staff_users=[
            {"user_id": name.lower(), "user_name": name} for name in ("Ann", "Bo")
        ],
        shop_accounts=[LIVE_ACCOUNT],
        supplier_firms=[{"supplier_id": 1, "commerce": "bo"}],
        action_log=[
            {
                "log_id": 1,
                "target_kind": "handover",
                "target_id": 1,
                **handover_users,
                **timestamps,
            }
        ],
        product_versions=[
            {
                "version_id": 1,
                "product_id": 5,
                "supplier_id": 1,
                "by_anchor": 0,
                **timestamps,
            }
        ],
        item_links=[
            {"link_id": 1, "item_id": "tea", "selected_product_id": 5, "status_code": 1}
        ],
        cps_orders=[
            poll(1, 1, "2025-03-09 12:00", "2025-03-11"),
            {**poll(2, 2, "2025-03-11 12:00", "2025-03-12"), "product_view": None},
        ],
    )
    comparison_df = restatement.sales_owner_restatement(
        spark, data_dir, store.folder.path
    ).drop("month_text")
    reassigned_rows = [
        ("Ann", True, 0, 1, 0, 100, 0, 10),
        ("Bo", True, 1, 0, 100, 0, 10, 0),
    ]
    assert_same_rows(
        comparison_df, [*reassigned_rows, (None, False, 1, 1, 100, 100, 0, 0)]
    )
    untouched_path, _ = store.table("dws_sales_owned").paths
    assert untouched_path.startswith("write=v00000001") and untouched_path.endswith(
        "2025-03-11"
    )
    assert restatement.restate_owners(Warehouse(spark, data_dir), store) == []
    assert [
        len(store.table(name).history())
        for name in ("dws_sales_daily", "dws_sales_owned")
    ] == [1, 2]


def test_renamed_item_is_not_duplicated_in_protected_items(spark, store, tmp_path):
    sale = {
        **poll(1, 1, "2025-04-01 12:00", "2025-04-01 12:00"),
        "order_trade_amount": 3_000_000,
    }
    for title in ("Tea", "Best tea"):
        polls = [{**sale, "product_view": [{"item_id": "tea", "item_title": title}]}]
        data_dir = write_inputs(
            tmp_path / title, cps_orders=polls, shop_accounts=[LIVE_ACCOUNT]
        )
        protected_df = items.protected_items(spark, data_dir, store.folder.path)
    assert_same_rows(
        protected_df.select("item_title", "protection_until"),
        [("Best tea", at("2025-03-30 12:00"))],
    )
