"""Tests for alternating nightly refreshes and intraday jobs on one growing raw directory. All rows are synthetic."""

import shutil
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pytest

from showledger.jobs.incremental import dws_sales_incremental
from showledger.jobs.intraday import warehouse_intraday_update
from showledger.jobs.refresh import STORED_TABLES, refresh
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.sources.raw import SCHEMAS, source_path
from showledger.sources.store import Store
from tests.support import (
    LIVE_ACCOUNT,
    assert_same_rows,
    at,
    land_files,
    poll,
    write_inputs,
)


def sale(day: int) -> dict:
    time = f"2025-04-{day} 12:00"
    return poll(day, day, time, time)


def make_account(rate: str, updated_at: str) -> dict:
    return {
        **LIVE_ACCOUNT,
        "organization_commission_rate": Decimal(rate),
        "updated_at": at(updated_at),
    }


def copy_delivery_to_raw(raw_dir: str, delivery: Path, sources: Iterable[str]) -> None:
    for source in sources:
        shutil.copy2(
            source_path(str(delivery), source),
            Path(source_path(raw_dir, source), f"{delivery.name}.parquet"),
        )


def add_files(raw_dir: str, delivery: Path, **tables: Iterable[Mapping]) -> None:
    write_inputs(delivery, **tables)
    copy_delivery_to_raw(raw_dir, delivery, tables)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Path:
    """Refresh a warehouse from raw data with redelivered rows, adding a poll just before the last table is built."""
    base_dir = tmp_path_factory.mktemp("night")
    show = {"session_id": 1, "feed": "plan"}
    initial = {
        "cps_orders": [sale(20)],
        "shop_accounts": [make_account("0.5", "2025-01-01")],
        "live_sessions": [show],
    }
    raw_dir = land_files(base_dir / "raw", **dict.fromkeys(SCHEMAS, ()) | initial)
    add_files(
        raw_dir, base_dir / "raised", shop_accounts=[make_account("0.6", "2025-02-01")]
    )
    add_files(
        raw_dir, base_dir / "retyped", shop_accounts=[make_account("0.7", "2025-02-01")]
    )
    add_files(
        raw_dir, base_dir / "stale", shop_accounts=[make_account("0.1", "2024-12-01")]
    )
    add_files(
        raw_dir, base_dir / "titled", live_sessions=[{**show, "live_name": "Tea time"}]
    )

    assert not refresh(
        spark,
        raw_dir,
        str(base_dir / "warehouse"),
        DEFAULT_RUN_TIME,
        len(STORED_TABLES) - 1,
    )
    add_files(raw_dir, base_dir / "meanwhile", cps_orders=[sale(19)])
    assert refresh(spark, raw_dir, str(base_dir / "warehouse"), DEFAULT_RUN_TIME)
    return base_dir


def test_refresh_keeps_only_latest_version_of_redelivered_rows(spark, refreshed):
    store = Store(spark, str(refreshed / "warehouse"))
    assert_same_rows(
        store.table("dim_accounts").read().select("organization_rate"),
        [(Decimal("0.7"),)],
    )
    assert_same_rows(
        store.table("live_sessions").read().select("live_name"), [("Tea time",)]
    )
    sales_df = store.table("dws_sales_daily").read().filter("day(order_date) = 20")
    assert_same_rows(sales_df.select("origin_gmv"), [(100,)])


def test_intraday_update_skips_refreshed_files_and_loads_all_new_files(
    spark, refreshed
):
    store = Store(spark, str(refreshed / "warehouse"))
    raw_dir = land_files(refreshed / "raw", cps_orders=[sale(10)])
    copy_delivery_to_raw(raw_dir, refreshed / "meanwhile", ["cps_orders"])
    warehouse_intraday_update(spark, raw_dir, store.folder.path)
    sales_df = store.table("dws_sales_daily").read()
    assert_same_rows(
        sales_df.selectExpr("day(order_date)", "origin_gmv"),
        [(10, 100), (19, 100), (20, 100)],
    )


def test_redelivered_account_is_deduplicated_without_prior_refresh(
    spark, store, tmp_path
):
    initial = {
        "cps_orders": [sale(20)],
        "shop_accounts": [make_account("0.5", "2025-01-01")],
    }
    raw_dir = land_files(tmp_path / "raw", **initial)
    dws_sales_incremental(spark, raw_dir, store.folder.path)
    add_files(
        raw_dir, tmp_path / "raised", shop_accounts=[make_account("0.6", "2025-02-01")]
    )
    assert_same_rows(
        dws_sales_incremental(spark, raw_dir, store.folder.path).select("origin_gmv"),
        [(100,)],
    )
    assert_same_rows(
        store.table("dim_accounts").read().select("organization_rate"),
        [(Decimal("0.6"),)],
    )
