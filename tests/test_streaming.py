"""Tests for streaming jobs under restarts, crashes and late data. All orders are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from showledger.sources.formats import PARQUET
from showledger.sources.raw import read_source
from showledger.sources.tables import StoredTable
from showledger.streaming import crawled, orders
from showledger.streaming.batches import start
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    poll,
    write_inputs,
)

MOVED_ORDER = [
    poll(1, 7, "2025-03-01 20:00", "2025-03-01 20:00"),
    poll(2, 7, "2025-03-02 20:00", "2025-04-15", status=80),
    poll(3, 7, "2025-03-01 20:00", "2025-03-01 20:00"),
]
MOVED_TOTALS = [(date(2025, 3, 2), 1, 1, 10000, 0, 0)]


def test_newer_version_retracts_old_day_totals_and_stale_version_is_ignored(
    spark, store, tmp_path
):
    initial_dir = write_inputs(tmp_path / "1", cps_orders=MOVED_ORDER[:1])
    totals_df = orders.stream_business_day_gmv(spark, initial_dir, store.folder.path)
    assert_same_rows(totals_df, [(date(2025, 3, 1), 1, 1, 10000, 1, 10000)])
    full_dir = write_inputs(tmp_path / "2", cps_orders=MOVED_ORDER)
    assert_same_rows(
        orders.stream_business_day_gmv(spark, full_dir, store.folder.path), MOVED_TOTALS
    )
    assert store.table("business_day_gmv").notes == {"batch_id": 2}


@pytest.mark.parametrize("table", ["business_day_gmv", "business_day_gmv_orders"])
def test_crash_after_either_commit_does_not_double_count(
    spark, store, tmp_path, monkeypatch, table
):
    data_dir = write_inputs(tmp_path, cps_orders=MOVED_ORDER)
    original_save = StoredTable._save

    def save_and_crash(self, state):
        original_save(self, state)
        assert not (
            self.folder.path.endswith(table) and state["notes"].get("batch_id") == 1
        ), "power cut"

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "_save", save_and_crash)
        orders.stream_business_day_gmv(spark, data_dir, store.folder.path)
    assert_same_rows(
        orders.stream_business_day_gmv(spark, data_dir, store.folder.path), MOVED_TOTALS
    )


def test_each_batch_records_earliest_affected_order(spark, store, tmp_path):
    current_df = orders.stream_order_upsert(
        spark, write_inputs(tmp_path, cps_orders=MOVED_ORDER), store.folder.path
    )
    assert [row.arrival_no for row in current_df.collect()] == [2]
    earliest_dates = [
        metadata["earliest_order"][:10]
        for metadata in store.table("order_states").history()
        if metadata
    ]
    assert earliest_dates == ["2025-03-01", "2025-03-02", "2025-03-01"]


def test_change_log_is_append_only_and_drops_late_duplicates(spark, store, tmp_path):
    data_dirs = [
        write_inputs(tmp_path / str(count), cps_orders=MOVED_ORDER[:count])
        for count in (1, 3)
    ]
    initial_df, final_df = (
        orders.stream_order_dedup(spark, data_dir, store.folder.path)
        for data_dir in data_dirs
    )
    assert set(initial_df.inputFiles()) < set(final_df.inputFiles())
    assert_same_rows(final_df.select("arrival_no"), [(1,), (2,)])


def test_unmatched_fee_joins_order_arriving_in_later_run(spark, store, tmp_path):
    fee = {
        **MOVED_ORDER[0],
        "regimental_promotion_amount": 150000,
        "product_view": None,
    }
    fee_only_dir = write_inputs(tmp_path / "1", leader_orders=[fee])
    assert orders.stream_order_fee_join(
        spark, fee_only_dir, store.folder.path
    ).isEmpty()
    full_dir = write_inputs(tmp_path / "2", leader_orders=[fee], cps_orders=MOVED_ORDER)
    joined_df = orders.stream_order_fee_join(spark, full_dir, store.folder.path)
    assert_same_rows(
        joined_df.select("oid", "cps_order_status", "leader_status", "commission"),
        [(7, 80, 30, 11.5)],
    )


def test_rerun_without_new_files_leaves_tables_unchanged(spark, store, odd_dir):
    crawled.stream_crawled_files(spark, odd_dir, store.folder.path, batches=2)
    mtimes_before = get_file_mtimes((store.folder / "tables").path)
    assert_matches_sql(
        crawled.stream_crawled_files(spark, odd_dir, store.folder.path),
        "stream_crawled_files",
        odd_dir,
    )
    assert get_file_mtimes((store.folder / "tables").path) == mtimes_before


def test_running_stream_produces_same_totals_with_batches_in_reverse_order(
    spark, store, odd_dir
):
    polls_df = read_source(spark, odd_dir, "cps_orders")
    inbox = store.inbox("polls", PARQUET)
    states_df = orders.order_states(inbox.stream(polls_df.schema))
    aggregator = orders.create_business_day_totals(store)
    aggregator.create(states_df)
    query = start(
        store, "reversed", states_df, aggregator.apply, every="100 milliseconds"
    )
    try:
        for _ in inbox.land_gradually(
            polls_df.selectExpr("*", "-arrival_no as backwards"), "backwards", 2
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(aggregator.totals.read(), "stream_business_day_gmv", odd_dir)
