"""Tests that resumed runs process only new raw files. All rows are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from showledger.jobs import incremental, ingest, platform, polls
from showledger.jobs.drift import payload_schema_drift
from showledger.sources.store import Store
from showledger.streaming.crawled import stream_crawled_files
from showledger.streaming.orders import stream_order_upsert
from tests.support import (
    LIVE_ACCOUNT,
    assert_matches_sql,
    assert_same_rows,
    at,
    fee,
    get_file_mtimes,
    land_files,
    poll,
    power_cut,
    write_inputs,
)


def make_daily_rows(day: int) -> dict[str, list[dict]]:
    time = f"2025-04-{day} 12:00"
    return {
        "cps_orders": [poll(day, day, time, time)],
        "crawled_orders": [
            {
                "arrival_no": day,
                "feed": "mcn_order",
                "file_path": f"mcn_order/{day}.json",
                "oid": day,
            }
        ],
        "item_links": [{"link_id": day, "updated_at": at(time)}],
        "activity_payloads": [
            {
                "arrival_no": day,
                "feed": "listing",
                "fetched_at": at(time),
                "payload": '{"new": 1}',
            }
        ],
    }


@pytest.mark.parametrize(
    "job",
    [
        ingest.ods_orders,
        stream_order_upsert,
        stream_crawled_files,
        platform.platform_sync,
        payload_schema_drift,
    ],
)
def test_resumed_job_skips_processed_files_and_loads_backfill(
    spark, store, tmp_path, job
):
    initial = make_daily_rows(20)
    backfill = make_daily_rows(10)
    job(spark, land_files(tmp_path / "raw", **initial), store.folder.path)
    resumed_df = job(spark, land_files(tmp_path / "raw", **backfill), store.folder.path)
    full_dir = write_inputs(
        tmp_path / "whole",
        **{source: initial[source] + backfill[source] for source in initial},
    )
    assert_matches_sql(resumed_df, job.__name__, full_dir)

    mtimes = get_file_mtimes((store.folder / "tables").path)
    job(spark, land_files(tmp_path / "raw"), store.folder.path)
    assert get_file_mtimes((store.folder / "tables").path) == mtimes


def test_incremental_sales_skips_processed_order_files(spark, store, tmp_path):
    raw_dir = write_inputs(tmp_path / "raw", shop_accounts=[LIVE_ACCOUNT])
    for day in (20, 10):
        land_files(tmp_path / "polls", cps_orders=make_daily_rows(day)["cps_orders"])
        Path(raw_dir, "cps_orders.parquet").unlink()
        Path(raw_dir, "cps_orders.parquet").symlink_to(
            tmp_path / "polls" / "cps_orders.parquet"
        )
        daily_df = incremental.dws_sales_incremental(spark, raw_dir, store.folder.path)
    assert_same_rows(
        daily_df.select("order_date", "origin_gmv"),
        [(date(2025, 4, 10), 100), (date(2025, 4, 20), 100)],
    )


@pytest.mark.parametrize("is_stopped", [False, True])
def test_each_run_reports_change_counts_per_day(spark, store, tmp_path, is_stopped):
    def run_load(**tables):
        raw_dir = land_files(tmp_path, **tables)
        if is_stopped and tables:
            with power_cut("order_poll_loads"):
                polls.order_poll_load(spark, raw_dir, store.folder.path, buckets=2)
        return polls.order_poll_load(spark, raw_dir, store.folder.path, buckets=2)

    march = [
        poll(10, 1, "2025-02-01", "2025-03-01"),
        poll(11, 2, "2025-02-01", "2025-03-01"),
    ]
    run_load(
        cps_orders=[*march, march[0], poll(12, None, "2025-03-01", "2025-03-01")],
        leader_orders=[fee(march[0])],
    )
    run_load()
    stale = poll(1, 1, "2025-02-01", "2025-02-02")
    late = poll(2, 3, "2025-02-01", "2025-02-02")
    report = run_load(
        cps_orders=[stale, late, poll(20, 2, "2025-02-01", "2025-04-01", 80)],
        leader_orders=[fee(late)],
    )
    assert_same_rows(
        report,
        [
            ("cps", date(2025, 3, 1), 1, 4, 1, 2, 0, 1),
            ("leader", date(2025, 3, 1), 1, 1, 0, 1, 0, 1),
            ("cps", date(2025, 2, 2), 3, 2, 0, 1, 0, 1),
            ("cps", date(2025, 4, 1), 3, 1, 0, 0, 1, 0),
            ("leader", date(2025, 2, 2), 3, 1, 0, 1, 0, 1),
        ],
    )
    current_df = polls.load_new_polls(store, str(tmp_path)).tables["cps"].current()
    assert_same_rows(current_df.select("oid", "arrival_no"), [(1, 10), (2, 20), (3, 2)])


def test_single_order_update_writes_one_row_and_bucketed_join_avoids_shuffle(
    as_if_large, store, samples, tmp_path, capsys
):
    raw_dir = str(samples / "sf0.01")
    out_dir = store.folder.path
    min_oid = (
        polls.bucketed_order_facts(as_if_large, raw_dir, out_dir)
        .orderBy("oid")
        .first()
        .oid
    )
    mtimes = get_file_mtimes(f"{out_dir}/bucketed")
    updates_dir = write_inputs(
        tmp_path, cps_orders=[poll(1, min_oid, "2024-10-01", "2025-05-01", 80)]
    )
    polls.order_poll_load(as_if_large, updates_dir, out_dir)
    (new_file,) = (
        path
        for path in get_file_mtimes(f"{out_dir}/bucketed").keys() - mtimes.keys()
        if path.suffix == ".parquet"
    )
    assert as_if_large.read.parquet(str(new_file)).count() == 1

    # Simulate a new Spark application, which starts with an empty catalog.
    for table in as_if_large.catalog.listTables():
        as_if_large.sql(f"drop table {table.name}")
    uncompacted_df = polls.load_new_polls(
        Store(as_if_large, out_dir), updates_dir
    ).order_facts()
    compacted_df = polls.bucketed_order_facts(as_if_large, updates_dir, out_dir)
    for facts_df in (uncompacted_df, compacted_df):
        facts_df.explain()
        plan = capsys.readouterr().out
        assert (
            "SortMergeJoin" in plan
            and plan.count("Bucketed: true") == 2
            and "Exchange" not in plan
        )
    assert_same_rows(compacted_df, uncompacted_df)
    assert (
        compacted_df.filter(compacted_df.oid == min_oid).first().order_status
        == "invalid"
    )
