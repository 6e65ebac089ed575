"""Tests for load job guarantees: resumability, idempotency and quarantining of invalid rows.

All orders and payloads are synthetic.
"""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from showledger.jobs import detail, incremental, ingest, intraday, platform, summaries
from showledger.jobs.loading import get_delivery_log
from showledger.jobs.progress import FeedCheckpoint
from showledger.plans.feeds import COMMISSION_INCOME
from showledger.plans.warehouse import Warehouse
from showledger.sources.tables import StoredTable
from showledger.streaming.orders import stream_order_upsert
from tests.support import (
    LIVE_ACCOUNT,
    assert_matches_sql,
    assert_same_rows,
    at,
    poll,
    write_inputs,
)


def get_delivery_row_counts(store, table_name) -> dict[str, int]:
    log = get_delivery_log(store, table_name)
    return {delivery: log.entry(delivery)["rows"] for delivery in log.done_steps()}


def test_orders_are_partitioned_by_fetch_day_and_loaded_incrementally(
    spark, store, tmp_path
):
    initial = [
        poll(1, 7, "2025-03-01 20:00", "2025-03-05", status=50),
        poll(2, None, "2025-03-01 20:00", "2025-03-01"),
    ]
    stale_and_new = [
        poll(3, 7, "2025-03-01 20:00", "2025-03-02"),
        poll(4, 8, "2025-03-06", "2025-03-06"),
    ]
    ingest.ods_orders(
        spark,
        write_inputs(tmp_path / "1", cps_orders=initial),
        store.folder.path,
        deliveries=1,
    )
    full_dir = write_inputs(tmp_path / "2", cps_orders=initial + stale_and_new)
    current_df = ingest.ods_orders(spark, full_dir, store.folder.path)

    assert_same_rows(current_df.select("oid", "cps_order_status"), [(7, 50), (8, 30)])
    assert get_delivery_row_counts(store, "ods_orders") == {
        "up_to=2": 1,
        "up_to=3": 1,
        "up_to=4": 1,
    }
    assert [
        row.arrival_no for row in store.table("ods_orders_rejects").read().collect()
    ] == [2]
    ready_dir = Path(store.folder.path, "inbox/ods_orders/ready")
    assert list(
        ready_dir.glob("up_to=2/fetch_month=2025-03/fetch_day=2025-03-05/*.json.snappy")
    )

    versions = store.table("ods_orders").history()
    (ready_dir / "an-empty-delivery").mkdir()
    assert_same_rows(ingest.ods_orders(spark, full_dir, store.folder.path), current_df)
    assert store.table("ods_orders").history() == versions


def test_delivery_is_marked_done_only_after_successful_write(
    spark, store, tmp_path, monkeypatch
):
    row = {
        "arrival_no": 1,
        "feed": "recreation",
        "file_path": "recreation/042/a.csv",
        "oid": 5,
        "item_title": "-",
    }
    data_dir = write_inputs(tmp_path, crawled_orders=[row])
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.ods_recreation(spark, data_dir, store.folder.path)
    assert get_delivery_row_counts(store, "ods_recreation") == {}
    assert list(
        Path(store.folder.path).glob("inbox/ods_recreation/ready/*/account_id=42/*.csv")
    )

    loaded_df = ingest.ods_recreation(spark, data_dir, store.folder.path)
    assert_same_rows(
        loaded_df.select("oid", "account_id", "item_title"), [(5, 42, None)]
    )


def test_crawler_delivered_files_load_only_if_header_matches_schema(
    spark, store, tmp_path
):
    data_dir = write_inputs(tmp_path)
    ready_dir = Path(store.folder.path, "inbox/ods_commission_income/ready")
    columns = COMMISSION_INCOME.extract(
        Warehouse(spark, data_dir)["crawled_orders"]
    ).columns

    def deliver_and_load(name, header):
        (ready_dir / name).mkdir(parents=True)
        (ready_dir / name / "export.csv").write_text(
            ",".join(header) + "\n5,6,-,paid,Tea,yesterday,1.5,pending,1\n"
        )
        return ingest.ods_commission_income(spark, data_dir, store.folder.path)

    assert_same_rows(
        deliver_and_load("monday", columns),
        [(5, 6, None, "paid", "Tea", None, Decimal("1.5"), None)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deliver_and_load("tuesday", reversed(columns))
    assert get_delivery_row_counts(store, "ods_commission_income") == {"monday": 1}


def test_listings_keep_first_title_across_deliveries_and_reject_invalid_payloads(
    spark, store, tmp_path
):
    first, later = (
        {"activityId": 1, "itemId": 2, "itemTitle": t, "itemPrice": p}
        for t, p in (("old", 5), ("new", 9))
    )
    invalid = [
        '{"activityId": 1, "itemId": 2',
        '{"activityId": 1}',
        '{"activityId": 1, "itemId": 2} x',
        None,
    ]
    invalid += [
        json.dumps(later) + suffix
        for suffix in ("] junk", "} junk", ', "is_closed": true} junk')
    ]
    payloads = [
        {
            "arrival_no": arrival_no,
            "feed": "listing",
            "fetched_at": at("2025-03-01"),
            "payload": payload,
        }
        for arrival_no, payload in enumerate(
            [json.dumps(first), *invalid, json.dumps(later)]
        )
    ]
    listings_df = ingest.dwd_listings(
        spark, write_inputs(tmp_path, activity_payloads=payloads), store.folder.path
    )
    assert_same_rows(
        listings_df.select("item_title", "item_price"), [("old", Decimal("0.09"))]
    )
    assert len(get_delivery_row_counts(store, "dwd_listings")) == 2
    assert_same_rows(
        store.table("dwd_listings_rejects").read().select("payload"), zip(invalid)
    )


def test_negative_payload_timestamp_is_parsed_only_if_numeric(spark, tmp_path):
    payload = json.dumps(
        {"activityId": 1, "activityBeginTime": -5000, "activityEndTime": "-5000"}
    )
    data_dir = write_inputs(
        tmp_path,
        activity_payloads=[{"arrival_no": 1, "feed": "activity", "payload": payload}],
    )
    times_df = ingest.dim_activities(spark, data_dir).select(
        "activity_begin_time", "activity_end_time"
    )
    assert_same_rows(times_df, [(at("1970-01-01 07:59:55"), None)])


@pytest.mark.parametrize(
    "job", [ingest.ods_orders, ingest.ods_mcn_orders, stream_order_upsert]
)
def test_loads_backfill_with_lower_arrival_numbers(spark, store, tmp_path, job):
    for arrival_no in (2, 1):
        row = {
            "arrival_no": arrival_no,
            "feed": "mcn_order",
            "file_path": "mcn_order/a.json",
            "oid": arrival_no,
        }
        polls = [poll(arrival_no, arrival_no, "2025-03-01", "2025-03-01")]
        data_dir = write_inputs(
            tmp_path / str(arrival_no), cps_orders=polls, crawled_orders=[row]
        )
        loaded_df = job(spark, data_dir, store.folder.path)
    assert_same_rows(loaded_df.select("oid"), [(1,), (2,)])


def save(version_id, product_id, updated_at):
    return {
        "version_id": version_id,
        "product_id": product_id,
        "updated_at": updated_at and at(updated_at),
    }


def test_products_resume_from_last_window_and_backfill_late_arriving_versions(
    spark, store, tmp_path
):
    versions = [
        save(1, 1, "2025-01-01"),
        save(2, 1, "2025-01-04"),
        save(3, 2, "2025-01-10"),
        save(4, 3, None),
    ]
    versions += [save(5, 2, "2025-01-13"), save(6, 4, "2025-01-06")]
    for count, windows in ((4, 3), (5, 1), (6, 1), (6, 1)):
        data_dir = write_inputs(
            tmp_path / str(count), product_versions=versions[:count]
        )
        products_df = platform.ods_products(spark, data_dir, store.folder.path, windows)
    assert_same_rows(
        products_df.select("product_id", "version_id"), [(1, 2), (2, 5), (4, 6)]
    )
    entries = platform.get_window_log(store, "products").entries()
    days = [
        (
            at(entry["begin"]).day,
            at(entry["end"]).day,
            entry["rows"]["product_versions"],
        )
        for entry in entries
    ]
    assert days == [(1, 4, 2), (4, 7, 1), (7, 10, 1), (10, 13, 2), (6, 13, 3)]


def test_shared_window_is_committed_only_after_all_tables_are_merged(
    spark, store, tmp_path, monkeypatch
):
    common = {"updated_at": at("2025-01-01")}
    firms = [
        {"supplier_id": n, "class_ids": ids, **common}
        for n, ids in enumerate([None, [], ['a,"b"', None, ""]])
    ]
    users = [{"user_id": "", "user_name": "NULL", "mobile": "", **common}]
    data_dir = write_inputs(tmp_path, supplier_firms=firms, staff_users=users)
    original_merge = StoredTable.merge
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StoredTable,
            "merge",
            lambda *args: 1 / 0 if args[2] == ["user_id"] else original_merge(*args),
        )
        platform.platform_sync(spark, data_dir, store.folder.path, windows=1)
    assert len(platform.get_window_log(store, "platform")) == 0

    checks_df = platform.platform_sync(spark, data_dir, store.folder.path, windows=1)
    expected = [("", 4, 4), ("0", 8, 0), ("1", 7, 0), ("2", 7, 5)]
    assert_same_rows(checks_df.select("row_key", "null_count", "text_length"), expected)
    stored_rows = store.table("ods_suppliers").read().orderBy("supplier_id").collect()
    assert [row.class_ids for row in stored_rows] == [
        firm["class_ids"] for firm in firms
    ]


def test_rows_deleted_from_sheet_are_removed_from_table(spark, store, tmp_path):
    rows = [
        {"row_id": n, "sheet": "gmv_target", "month_text": "2025-04", "person": p}
        for n, p in enumerate("ab")
    ]
    ingest.ods_targets(
        spark, write_inputs(tmp_path / "1", sheet_rows=rows), store.folder.path
    )
    ingest.ods_targets(
        spark, write_inputs(tmp_path / "2", sheet_rows=rows[1:]), store.folder.path
    )
    assert_same_rows(store.table("ods_targets").read(), [("2025-04", "b", 0, 0)])


@pytest.mark.parametrize(
    "job", [detail.dwd_orders, detail.dwd_links, detail.dwd_mcn_orders]
)
def test_incremental_then_full_load_matches_single_full_load(
    spark, store, odd_dir, job
):
    incremental_count = job(
        spark, odd_dir, store.folder.path, since=at("2025-03-10")
    ).count()
    full_df = job(spark, odd_dir, store.folder.path)
    assert 0 < incremental_count < full_df.count()
    assert_matches_sql(full_df, job.__name__, odd_dir)


def test_supplier_job_also_writes_users_table(spark, store, odd_dir):
    detail.dwd_suppliers(spark, odd_dir, store.folder.path)
    assert_matches_sql(store.table("dwd_users").read(), "dwd_users", odd_dir)


def test_sourcing_change_removes_product_from_previous_table(spark, store, tmp_path):
    versions = [
        {
            "version_id": n,
            "product_id": 1,
            "by_anchor": n,
            "updated_at": at("2025-01-01"),
        }
        for n in (0, 1)
    ]
    for count in (1, 2):
        data_dir = write_inputs(
            tmp_path / str(count), product_versions=versions[:count]
        )
        detail.dwd_products(spark, data_dir, store.folder.path)
    assert [
        store.table(f"dwd_products_{sourcing}").read().count()
        for sourcing in ("bd", "anchor")
    ] == [0, 1]


def test_summary_is_recomputed_only_from_first_day(spark, store, tmp_path):
    times = ["2025-03-02 03:59:59", "2025-03-02 04:00", "2025-03-03 12:00"]
    polls = [poll(i, i, time, time) for i, time in enumerate(times)]
    updated_polls = [{**row, "order_trade_amount": 700} for row in polls[:2]]
    before_dir, after_dir = (
        write_inputs(tmp_path / name, cps_orders=rows, shop_accounts=[LIVE_ACCOUNT])
        for name, rows in (("before", polls), ("after", updated_polls))
    )
    summaries.dws_sales_daily(spark, before_dir, store.folder.path)
    sales_df = summaries.dws_sales_daily(
        spark, after_dir, store.folder.path, first_day=date(2025, 3, 2)
    )
    assert_same_rows(
        sales_df.select("order_date", "origin_gmv"),
        [(date(2025, 3, 1), 100), (date(2025, 3, 2), 7)],
    )


def test_order_date_change_clears_old_partition_and_is_idempotent(
    spark, store, tmp_path
):
    polls = [
        poll(1, 1, "2025-04-01 12:00", "2025-04-01 12:00"),
        poll(2, 2, "2025-04-10 12:00", "2025-04-10 12:00"),
        poll(3, 2, "2025-04-12 12:00", "2025-04-21 08:00"),
    ]
    data_dir = write_inputs(tmp_path, cps_orders=polls, shop_accounts=[LIVE_ACCOUNT])
    daily_df = incremental.dws_sales_incremental(spark, data_dir, store.folder.path)
    assert_same_rows(
        daily_df.select("order_date", "rebuilt"),
        [(date(2025, 4, 1), False), (date(2025, 4, 12), True)],
    )
    assert FeedCheckpoint(store).history()[-1]["rebuild_from"] == "2025-04-10"

    warehouse = Warehouse(spark, data_dir)
    intraday.apply_delivery(
        warehouse,
        store,
        {"cps_orders": warehouse["cps_orders"].filter("arrival_no = 3")},
    )
    sales_table = store.table("dws_sales_daily")
    assert_matches_sql(sales_table.read(), "dws_sales_daily", data_dir)
    assert any(
        path.startswith("write=v00000001") and path.endswith("2025-04-01")
        for path in sales_table.paths
    )


def test_incremental_load_catches_up_after_missed_run(spark, store, tmp_path):
    polls = [
        poll(day, day, f"2025-04-{day} 12:00", f"2025-04-{day} 12:00")
        for day in (10, 11, 12)
    ]
    for day, count in ((10, 1), (12, 3)):
        data_dir = write_inputs(
            tmp_path / str(day), cps_orders=polls[:count], shop_accounts=[LIVE_ACCOUNT]
        )
        incremental.dws_sales_incremental(
            spark, data_dir, store.folder.path, at(f"2025-04-{day} 14:00")
        )
    assert_matches_sql(
        store.table("dws_sales_daily").read(), "dws_sales_daily", data_dir
    )
