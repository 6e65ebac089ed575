"""Tests for the warehouse refresh and commission workbook: execution order, interruption, resumption and reruns."""

from dataclasses import replace
from datetime import date

import pytest

from showledger.cli import build_parser, find_jobs, main
from showledger.jobs import detail, ingest, summaries
from showledger.jobs.refresh import (
    STORED_TABLES,
    group_by_dependency_level,
    control_totals,
    refresh,
    get_refresh_log,
    get_stored_dependencies,
)
from showledger.jobs.run_log import RunLog
from showledger.plans.warehouse import TABLES, Warehouse
from showledger.reports import workbook
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.sources.store import Store
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    LIVE_ACCOUNT,
    assert_matches_sql,
    at,
    get_file_mtimes,
    poll,
    run_sql,
    read_sheet_rows,
    write_inputs,
)


def test_tables_are_ordered_after_their_dependencies():
    completed = set()
    for level in group_by_dependency_level(STORED_TABLES):
        assert all(
            get_stored_dependencies(name, STORED_TABLES) <= completed for name in level
        )
        completed.update(level)
    assert completed == set(STORED_TABLES)


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    """Return the output store of a refresh that stopped early, failed on one table, and then resumed to completion."""
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    run_log = get_refresh_log(store, DEFAULT_RUN_TIME)
    assert not refresh(
        spark, odd_dir, store.folder.path, DEFAULT_RUN_TIME, max_tables=3
    )
    assert len(store.table_names()) == 3
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(
            TABLES, "dwd_orders", replace(TABLES["dwd_orders"], plan=lambda *_: 1 / 0)
        )
        refresh(spark, odd_dir, store.folder.path, DEFAULT_RUN_TIME)
    assert (
        run_log.entry("dwd_orders")["state"] == "failed"
        and run_log.entry("dws_sales_daily") is None
    )
    assert refresh(spark, odd_dir, store.folder.path, DEFAULT_RUN_TIME)
    return store


def test_resumed_refresh_writes_each_table_once_and_matches_uninterrupted_run(
    refreshed, odd_dir
):
    assert {len(refreshed.table(name).history()) for name in STORED_TABLES} == {1}
    assert_matches_sql(control_totals(refreshed), "warehouse_refresh", odd_dir)
    log_entry = get_refresh_log(refreshed, DEFAULT_RUN_TIME).entry("dwd_orders")
    assert log_entry == {
        "state": "done",
        "rows": len(run_sql("dwd_orders", odd_dir)[1]),
    }


def test_refresh_stores_products_by_sourcing_and_null_key_rejects(
    spark, refreshed, odd_dir
):
    null_key_count = (
        Warehouse(spark, odd_dir)["cps_orders"].filter("oid is null").count()
    )
    assert refreshed.table("ods_orders_rejects").read().count() == null_key_count > 0
    for sourcing in ("bd", "anchor"):
        assert {
            row.sourcing
            for row in refreshed.table(f"dwd_products_{sourcing}").read().collect()
        } == {sourcing}


def test_refresh_is_idempotent(spark, refreshed, odd_dir):
    mtimes_before = get_file_mtimes(refreshed.folder.path)
    assert refresh(spark, odd_dir, refreshed.folder.path, DEFAULT_RUN_TIME)
    assert get_file_mtimes(refreshed.folder.path) == mtimes_before


def test_table_override_recomputes_downstream_stored_tables(spark, refreshed):
    warehouse = Warehouse(spark, refreshed.folder.path)
    assert not warehouse["dws_sales_daily"].isEmpty()
    without_orders = warehouse.given(ods_orders=warehouse["ods_orders"].filter("false"))
    assert without_orders["dws_sales_daily"].isEmpty() and without_orders.is_stored(
        "dim_accounts"
    )


@pytest.mark.parametrize(
    "name", ["company_daily", "bd_weekly_gmv", "audit_funnel", "commission_workbook"]
)
def test_reports_run_on_stored_warehouse_without_raw_inputs(
    spark, refreshed, odd_dir, name
):
    assert_matches_sql(find_jobs()[name](spark, refreshed.folder.path), name, odd_dir)


def test_date_filter_on_stored_sales_prunes_partitions(spark, refreshed, capsys):
    Warehouse(spark, refreshed.folder.path)["dws_sales_daily"].filter(
        "order_date = '2025-04-20'"
    ).explain("formatted")
    assert "2025-04-20" in next(
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    )


def test_resumed_workbook_reuses_snapshot_and_new_run_replaces_it(
    spark, store, odd_dir, tmp_path
):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables(seed=1))
    first_run_log = RunLog(store.folder / "runs/workbook-000001/log")
    assert not workbook.write_workbook(spark, data_dir, store.folder.path, max_sheets=3)
    sheet_paths = {
        name: store.sheet(name).path
        for name in workbook.SHEETS
        if store.sheet(name).exists
    }
    assert len(sheet_paths) == 3 and not first_run_log.is_done(
        workbook.COMPLETION_MARKER
    )

    write_inputs(tmp_path)
    assert workbook.write_workbook(spark, data_dir, store.folder.path)
    assert first_run_log.is_done(workbook.COMPLETION_MARKER)
    assert {name: store.sheet(name).path for name in sheet_paths} == sheet_paths
    assert_matches_sql(workbook.sheet_sizes(store), "commission_workbook", odd_dir)

    assert workbook.write_workbook(spark, data_dir, store.folder.path)
    for name in workbook.SHEETS:
        assert read_sheet_rows(store, name) == [
            [column for column, _ in run_sql(name, data_dir)[0]]
        ]


def test_cli_parses_job_options_and_every_job_has_docstring():
    options = build_parser().parse_args(
        "dws_sales_daily in --first-day 2025-04-01 --run-time 2025-05-01".split()
    )
    assert (options.first_day.day, options.run_time, options.output_dir) == (
        1,
        at("2025-05-01"),
        None,
    )
    assert all(job.__doc__ for job in find_jobs().values())


def test_cli_runs_job(spark, odd_dir, tmp_path, capsys):
    main(["bd_supplier_contracts", odd_dir, "--save-to", str(tmp_path / "rows")])
    assert "contract_count" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "rows")), "bd_supplier_contracts", odd_dir
    )


def test_incremental_jobs_update_warehouse_after_nightly_refresh(
    spark, store, tmp_path
):
    initial = [
        poll(1, 1, "2025-04-01 12:00", "2025-04-01 12:00"),
        poll(2, 2, "2025-04-10 12:00", "2025-04-11"),
    ]
    delta = [
        poll(3, 2, "2025-04-10 12:00", "2025-04-21 09:00", 80),
        poll(4, 3, "2025-04-21 09:00", "2025-04-21 09:00"),
    ]
    fees = [
        {**row, "regimental_promotion_amount": 150000, "product_view": None}
        for row in delta
    ]
    raw_dir = write_inputs(tmp_path, cps_orders=initial, shop_accounts=[LIVE_ACCOUNT])
    out_dir = store.folder.path
    refresh(spark, raw_dir, out_dir, at("2025-04-21 01:00"))

    write_inputs(
        tmp_path,
        cps_orders=initial + delta,
        leader_orders=fees,
        shop_accounts=[LIVE_ACCOUNT],
    )
    ingest.ods_orders(spark, raw_dir, out_dir, deliveries=1)
    ingest.ods_leader_orders(spark, raw_dir, out_dir, deliveries=1)
    assert_matches_sql(
        detail.dwd_orders(spark, out_dir, out_dir, since=at("2025-04-21 08:00")),
        "dwd_orders",
        raw_dir,
    )
    for job in (summaries.dws_sales_daily, summaries.dws_sales_owned):
        assert_matches_sql(
            job(spark, out_dir, out_dir, first_day=date(2025, 4, 10)),
            job.__name__,
            raw_dir,
        )
