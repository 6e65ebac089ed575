"""Tests for stateful streaming jobs across restarts and crashes. All orders and shows are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest

from showledger.operators import sequences
from showledger.plans.warehouse import Warehouse
from showledger.session import clone_session
from showledger.streaming.attribution import stream_show_attribution
from showledger.streaming.day_close import stream_day_close
from showledger.streaming.lateness import stream_late_versions
from showledger.streaming.sale_changes import (
    SOURCES,
    get_latest_sides,
    sale_changes,
    side_lines,
)
from showledger.streaming.status_changes import stream_status_changes
from tests.support import (
    LIVE_ACCOUNT,
    assert_matches_sql,
    assert_same_rows,
    at,
    fee,
    land_files,
    poll,
    power_cut,
    write_inputs,
)


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions to keep the tests fast, since each partition has its own state stores."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": "2"})


def with_fetched_at(timestamp: str, version: dict) -> dict:
    return {**version, "fetched_at": at(timestamp)}


def test_accepted_status_changes_are_emitted_exactly_once_across_crash(
    spark, store, tmp_path
):
    updates = [(1, 30), (5, 30), (4, 80), (5, 40), (6, None), (7, None), (8, 30)]
    versions = [
        poll(n, 7, "2025-03-01", f"2025-03-0{day}", status)
        for n, (day, status) in enumerate(updates)
    ]
    raw_dir = land_files(
        tmp_path,
        cps_orders=[
            *versions[:4],
            versions[0],
            poll(-1, None, "2025-03-01", "2025-03-01"),
        ],
    )
    with power_cut("status_changes"):
        stream_status_changes(spark, raw_dir, store.folder.path, batches=2)
    initial_df = stream_status_changes(spark, raw_dir, store.folder.path, batches=1)

    undated = {**poll(9, 7, "2025-03-01", "2025-03-09", 60), "update_time": 0}
    df = stream_status_changes(
        spark,
        land_files(tmp_path, cps_orders=[*versions[4:], undated]),
        store.folder.path,
        1,
    )
    assert_same_rows(
        df.selectExpr(
            "arrival_no", "is_first", "old_status", "new_status", "day(old_update_time)"
        ),
        [
            (0, True, None, 30, None),
            (3, False, 30, 40, 5),
            (4, False, 40, None, 5),
            (6, False, None, 30, 7),
        ],
    )
    assert set(initial_df.inputFiles()) < set(df.inputFiles())


def test_skewed_order_key_is_split_across_tasks(spark, tmp_path, monkeypatch):
    rng, versions = random.Random(5), []
    for i in range(900):
        updated_at = f"2025-03-{1 + i // 40 + rng.randrange(3):02d}"
        version = poll(
            i,
            rng.choice([7, 7, i % 300]),
            "2025-03-01",
            updated_at,
            rng.choice([30, 40, None]),
        )
        versions += [
            version | {"update_time": 0} if i % 11 == 0 else version
        ] * rng.choice([1, 1, 2])
    raw_dir = write_inputs(tmp_path, cps_orders=versions)
    captured_dfs = []
    materialize = sequences.materialize
    monkeypatch.setattr(sequences, "HOT_GROUP_ROWS", 10)
    monkeypatch.setattr(
        sequences,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )

    assert_matches_sql(
        stream_status_changes(spark, raw_dir, batches=2),
        "stream_status_changes",
        raw_dir,
    )
    assert len(captured_dfs) == 2
    assert all(
        df.filter("oid = 7").select("_range").distinct().count() >= 4
        for df in captured_dfs
    )


@pytest.mark.parametrize("batches", [1, 8])
def test_lateness_is_evaluated_per_poll_and_expired_state_is_evicted(
    spark, store, tmp_path, batches
):
    polls = {
        "2025-03-01 12:00": [
            (1, "1960-01-01"),
            (2, "2025-03-01 09:59:59.999"),
            (3, "2025-03-01 10:00"),
        ],
        "2025-03-01 13:00": [
            (4, "2025-03-01 12:00"),
            (4, "2025-03-01 12:00"),
            (5, "2025-03-02"),
            (None, "2025-03-01"),
        ],
        "2025-03-01 14:00": [
            (2, "2025-03-01 09:59:59.999"),
            (3, "2025-03-01 10:00"),
            (6, "2025-03-01 10:00"),
        ],
    }
    records = (
        (ts, oid, updated)
        for ts, versions in polls.items()
        for oid, updated in versions
    )
    rows = [
        with_fetched_at(ts, poll(n, oid, "2025-03-01", updated))
        for n, (ts, oid, updated) in enumerate(records)
    ]
    raw_dir = write_inputs(tmp_path, cps_orders=rows)
    with power_cut("late_order_versions", commits=min(batches, 2)):
        stream_late_versions(spark, raw_dir, store.folder.path, batches, delay_hours=2)
    assert_same_rows(
        stream_late_versions(
            spark, raw_dir, store.folder.path, batches, delay_hours=2
        ).drop("fetched_at"),
        [
            (None, 3, 3, 0, 0, 0),
            (at("2025-03-01 08:00"), 4, 1, 1, 0, 2),
            (at("2025-03-01 10:00"), 3, 1, 1, 1, 0),
        ],
    )
    late_df, unusable_df = (
        store.table(f"{category}_order_versions").read()
        for category in ("late", "unusable")
    )
    assert_same_rows(
        late_df.selectExpr("arrival_no", "product_view[0].item_title"), [(7, "Tea")]
    )
    assert_same_rows(unusable_df.select("arrival_no"), [(5,), (6,)])
    state_df = spark.read.format("statestore").load(
        (store.folder / "progress" / "poll_lateness").path
    )
    assert_same_rows(state_df.select("key.oid"), [(3,), (4,), (6,)])


def test_orders_are_reattributed_when_show_arrives_or_changes_after_restart(
    spark, store, tmp_path
):
    def make_show(session_id: int, feed: str, start: str, end: str | None) -> dict:
        times = {"start_time": at(start), "end_time": end and at(end)}
        return {
            "session_id": session_id,
            "feed": feed,
            "account_id": 1,
            "status_code": 1,
            **times,
        }

    def run_attribution(path: str) -> list:
        return (
            stream_show_attribution(spark, path, store.folder.path, batches=1)
            .select("oid", "session_id")
            .collect()
        )

    orders = [
        poll(oid, oid, f"2025-03-01 {hour}:00", "2025-03-02")
        for oid, hour in ((1, 20), (2, 22), (3, 23))
    ]
    assert_same_rows(
        run_attribution(land_files(tmp_path, cps_orders=orders)),
        [(1, None), (2, None), (3, None)],
    )

    shows = [make_show(10, "record", "2025-03-01 20:00", "2025-03-01 22:00")]
    shows += [make_show(11, "plan", "2025-03-01 22:00", "9999-01-01")]
    assert_same_rows(
        run_attribution(land_files(tmp_path, live_sessions=shows)),
        [(1, 10), (2, 10), (2, 11), (3, 11)],
    )

    updated = poll(4, 3, "2025-03-01 20:30", "2025-03-03")
    stale = poll(5, 1, "2025-03-01 23:00", "2025-03-01")
    shortened_show = make_show(12, "record", "2025-03-01 20:00", "2025-03-01 21:00")
    raw_dir = land_files(
        tmp_path, cps_orders=[updated, stale], live_sessions=[shortened_show]
    )
    with power_cut("show_versions"):
        run_attribution(raw_dir)
    assert_same_rows(run_attribution(raw_dir), [(1, 12), (2, 11), (3, 12)])

    null_end = make_show(13, "record", "2025-03-01 20:00", None)
    assert_same_rows(
        run_attribution(land_files(tmp_path, live_sessions=[null_end])),
        [(1, None), (2, 11), (3, None)],
    )


DAY_ONE = date(2025, 3, 1)
DAY_TWO = date(2025, 3, 2)
FAR_AHEAD = date(2030, 1, 1)
POLLS = [
    with_fetched_at(
        "2025-03-02 04:00", poll(1, 1, "2025-03-02 03:59", "2025-03-02 04:00")
    ),
    with_fetched_at(
        "2025-03-02 04:00", poll(2, 9, "2030-01-01 12:00", "2025-03-02 04:00")
    ),
    with_fetched_at("2025-03-02 06:00", poll(3, None, "2025-03-02", "2025-03-02")),
    with_fetched_at(
        "2025-03-03 02:00", poll(4, 2, "2025-03-01 04:00", "2025-03-03 02:00")
    ),
    with_fetched_at(
        "2025-03-03 04:00",
        poll(5, 1, "2025-03-02 03:59", "2025-03-03 03:00", status=80),
    ),
    with_fetched_at(
        "2025-03-03 08:00", poll(6, 2, "2025-03-02 12:00", "2025-03-03 07:00")
    ),
    with_fetched_at(
        "2025-03-03 10:00", poll(7, 1, "2025-03-02 03:59", "2025-03-02 04:00")
    ),
]
FEES = [
    fee(with_fetched_at("2025-03-03 06:00", poll(1, 2, "2025-03-01", "2025-03-03")))
]
EXPECTED_LEDGER = [
    (DAY_ONE, "close", at("2025-03-03 02:00"), 2, 200, 200, 20),
    (DAY_ONE, "adjustment", at("2025-03-03 04:00"), 0, 0, -100, 0),
    (DAY_ONE, "adjustment", at("2025-03-03 06:00"), 0, 0, 0, Decimal("1.5")),
    (DAY_ONE, "adjustment", at("2025-03-03 08:00"), -1, -100, -100, Decimal("-11.5")),
    (DAY_TWO, "open", None, 1, 100, 100, Decimal("11.5")),
    (FAR_AHEAD, "open", None, 1, 100, 100, 10),
]


@pytest.mark.parametrize(
    ("batches", "table"), [(1, "day_ledger"), (3, "order_sides"), (2, "streamed_sales")]
)
def test_day_closes_once_and_late_changes_post_as_adjustments(
    spark, store, tmp_path, batches, table
):
    raw_dir = write_inputs(
        tmp_path, cps_orders=POLLS, leader_orders=FEES, shop_accounts=[LIVE_ACCOUNT]
    )
    with power_cut(table):
        stream_day_close(spark, raw_dir, store.folder.path, batches=batches)
    assert_same_rows(
        stream_day_close(spark, raw_dir, store.folder.path, batches=batches).drop(
            "account_id"
        ),
        EXPECTED_LEDGER,
    )
    assert_matches_sql(store.table("streamed_sales").read(), "dws_sales_daily", raw_dir)


def test_sale_changes_uses_one_shuffle_and_ignores_duplicates(spark, tmp_path, capsys):
    warehouse = Warehouse(
        spark, write_inputs(tmp_path, cps_orders=POLLS * 2, leader_orders=FEES)
    )
    df = (
        side_lines(*warehouse.tables(*SOURCES))
        .filter("oid is not null")
        .withColumnRenamed("fetched_at", "posted_at")
    )
    state_df = get_latest_sides(df, "oid").filter("false")
    sale_changes(state_df, df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1

    expected_inserts = [(1, 2, 4, True), (9, 2, 4, True), (2, 3, 2, True)]
    for input_df in (df, get_latest_sides(df, "oid", "posted_at")):
        changes_df = sale_changes(state_df, input_df).selectExpr(
            "oid", "day(posted_at)", "hour(posted_at)", "before is null"
        )
        assert_same_rows(
            changes_df,
            [*expected_inserts, (1, 3, 4, False), (2, 3, 6, False), (2, 3, 8, False)],
        )


def test_day_close_rerun_applies_new_exports_backfills_and_accounts(
    spark, store, tmp_path
):
    initial_orders = [
        poll(day, day, f"2025-03-0{day} 12:00", f"2025-03-0{day} 12:00")
        for day in (1, 2, 9)
    ]
    initial_orders[0]["distributor_id"], out_dir = 2, store.folder.path
    initial_dir = write_inputs(
        tmp_path / "1", cps_orders=initial_orders, shop_accounts=[LIVE_ACCOUNT]
    )
    stream_day_close(spark, initial_dir, out_dir, batches=1, wait_hours=0)
    ledger_files, sales_files = (
        set(store.table(name).read().inputFiles())
        for name in ("day_ledger", "streamed_sales")
    )

    clip_export = {
        "feed": "recreation",
        "file_path": "recreation/1/a.csv",
        "order_create_time": "2025-03-02 12:00:00",
    }
    raw_dir = write_inputs(
        tmp_path / "2",
        cps_orders=[
            *initial_orders,
            poll(3, 3, "2025-03-03 12:00", "2025-03-03 12:00"),
        ],
        crawled_orders=[{"arrival_no": 1, "oid": 2, **clip_export}],
        shop_accounts=[LIVE_ACCOUNT, {"account_id": 2}],
    )
    ledger_df = stream_day_close(spark, raw_dir, out_dir, batches=1, wait_hours=0)
    posted_at = at("2025-03-09 12:00:00.000001")
    assert_same_rows(
        ledger_df.selectExpr(
            "day(order_date)", "entry_kind", "posted_at", "origin_orders"
        ),
        [
            (1, "close", at("2025-03-02 04:00"), 1),
            (2, "close", at("2025-03-03 04:00"), 1),
            (2, "adjustment", posted_at, -1),
            (3, "adjustment", posted_at, 1),
            (9, "open", None, 1),
        ],
    )
    sales_df = store.table("streamed_sales").read()
    assert_matches_sql(sales_df, "dws_sales_daily", raw_dir)
    assert ledger_files < set(store.table("day_ledger").read().inputFiles())
    assert sales_files & set(sales_df.inputFiles()) == {
        file for file in sales_files if "2025-03-09" in file
    }
    with pytest.raises(ValueError, match="after 0 hours"):
        stream_day_close(spark, raw_dir, out_dir)
