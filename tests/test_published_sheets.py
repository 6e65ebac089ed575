"""Tests for the sheets that reports publish alongside their DataFrames, parsed as a spreadsheet application would."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from showledger.reports import (
    company,
    cost_review,
    delivery,
    finance,
    forecast,
    items,
    merchandising,
    performance,
    risk,
)
from tests.support import (
    LIVE_ACCOUNT,
    assert_matches_sql,
    poll,
    read_sheet_rows,
    read_sheet_records,
    write_inputs,
)


def test_finance_has_one_tab_per_month_with_total_row_last(spark, store, odd_dir):
    counts = Counter(
        row.month_text
        for row in finance.finance_detail(spark, odd_dir, store.folder.path).collect()
    )
    assert (
        len(list(Path(store.sheet("finance_detail").path).glob("tab=*")))
        == len(counts)
        > 1
    )
    for month, row_count in counts.items():
        records = read_sheet_records(store, "finance_detail", tab=month)
        assert [record["is_total"] for record in records] == ["false"] * (
            row_count - 1
        ) + ["true"]
        assert {record["month_text"] for record in records} == {month}


def test_delivery_progress_is_sorted_with_separate_urgent_sheet(spark, store, samples):
    report = delivery.delivery_progress(
        spark, str(samples / "sf0.01"), store.folder.path
    ).collect()
    keys = [
        (record["anchor_name"], record["order_date"])
        for record in read_sheet_records(store, "delivery_progress")
    ]
    assert keys == sorted(
        ((row.anchor_name, str(row.order_date)) for row in report), reverse=True
    )
    urgent_rates = sorted(
        Decimal(record["send_rate"])
        for record in read_sheet_records(store, "delivery_urgent")
    )
    assert urgent_rates and urgent_rates == sorted(
        row.send_rate for row in report if row.send_rate < Decimal("0.6")
    )


def test_backlog_has_one_tab_per_account_sorted_by_waiting_orders_desc(
    spark, store, odd_dir
):
    report = delivery.delivery_backlog(spark, odd_dir, store.folder.path).collect()
    assert report
    for account in {row.account_id for row in report}:
        actual = [
            int(record["waiting_orders"])
            for record in read_sheet_records(store, "delivery_backlog", str(account))
        ]
        assert actual == sorted(
            (row.waiting_orders for row in report if row.account_id == account),
            reverse=True,
        )


def test_urgent_slice_titles_are_sorted_by_waiting_orders_desc(spark, store, odd_dir):
    waiting_by_title = Counter()
    for row in (
        delivery.slice_delivery(spark, odd_dir, store.folder.path)
        .filter("send_rate < 0.6")
        .collect()
    ):
        waiting_by_title[row.item_title] += row.waiting_orders
    actual = [
        int(record["waiting_orders"])
        for record in read_sheet_records(store, "slice_delivery_urgent")
    ]
    assert actual and actual == sorted(waiting_by_title.values(), reverse=True)


def test_best_sellers_are_sorted_by_week_then_gmv_desc(spark, store, odd_dir):
    report = items.best_sellers_weekly(spark, odd_dir, store.folder.path).collect()
    keys = [
        (row["week_start"], -Decimal(row["origin_gmv"]))
        for row in read_sheet_records(store, "best_sellers_weekly")
    ]
    assert keys == sorted((str(row.week_start), -row.origin_gmv) for row in report)


def test_protected_items_rerun_adds_no_duplicates(spark, store, samples):
    data_dir = str(samples / "sf0.01")
    assert not items.protected_items(spark, data_dir, store.folder.path).isEmpty()
    assert_matches_sql(
        items.protected_items(spark, data_dir, store.folder.path),
        "protected_items",
        data_dir,
    )


def test_team_attainment_is_total_gmv_over_total_target(spark, store, odd_dir):
    report = merchandising.bd_target_attainment(
        spark, odd_dir, store.folder.path
    ).collect()
    teams = [
        record
        for record in read_sheet_records(store, "bd_team_attainment")
        if record["attainment"]
    ]
    assert teams
    for team in teams:
        members = [
            row
            for row in report
            if (row.month_text, row.team) == (team["month_text"], team["team"])
        ]
        final_gmv = sum(row.final_gmv for row in members)
        gmv_target = sum(row.gmv_target for row in members)
        assert float(team["attainment"]) == pytest.approx(float(final_gmv / gmv_target))


def test_anchor_performance_has_one_sheet_per_grain_with_matching_totals(
    spark, store, odd_dir
):
    performance.anchor_performance(spark, odd_dir, store.folder.path)
    sheets = {
        grain: read_sheet_records(store, f"anchor_performance_{grain}")
        for grain in performance.GRAINS
    }
    assert all(
        {record["grain"] for record in records} == {grain}
        for grain, records in sheets.items()
    )
    assert (
        len(
            {
                sum(Decimal(record["origin_gmv"]) for record in records)
                for records in sheets.values()
            }
        )
        == 1
    )


def test_company_sheet_has_monthly_totals_per_project(spark, store, odd_dir):
    daily_rows = (
        company.company_daily(spark, odd_dir, store.folder.path)
        .filter("is_slice")
        .collect()
    )
    first_record = read_sheet_records(store, "company_projects")[0]
    origin_gmv = sum(row.origin_gmv for row in daily_rows)
    final_gmv = sum(row.final_gmv for row in daily_rows)
    assert (first_record["project"], Decimal(first_record["origin_gmv"])) == (
        "slices",
        origin_gmv,
    )
    assert float(first_record["final_rate"]) == pytest.approx(
        float(final_gmv / origin_gmv)
    )


def test_forecast_is_published_by_day_and_by_anchor(spark, store, odd_dir):
    forecast.forecast_summary(spark, odd_dir, store.folder.path)
    daily = read_sheet_records(store, "forecast_daily")
    summary = read_sheet_records(store, "forecast_summary")
    assert {record["anchor_name"] for record in daily} == {
        record["anchor_name"] for record in summary
    }
    assert sum(
        float(record["agency_share"] or 0) for record in summary
    ) == pytest.approx(1)


def test_guild_gmv_sheet_supports_append_and_overwrite(spark, store, tmp_path):
    polls = [
        poll(1, 1, "2025-04-01 12:00", "2025-04-01"),
        poll(2, 2, "2025-04-02 12:00", "2025-04-02", status=80),
    ]
    first_dir = write_inputs(
        tmp_path / "1", cps_orders=polls[:1], shop_accounts=[LIVE_ACCOUNT]
    )
    second_dir = write_inputs(
        tmp_path / "2", cps_orders=polls[1:], shop_accounts=[LIVE_ACCOUNT]
    )
    company.guild_gmv_publish(spark, first_dir, store.folder.path)
    company.guild_gmv_publish(spark, second_dir, store.folder.path, append=True)
    assert read_sheet_rows(store, "guild_gmv") == [
        list(company.BOARD_HEADERS.values()),
        [
            "2025-04-01",
            "1",
            "unassigned",
            "100.00",
            "100.00",
            "100.0元",
            "100.0元",
            "100.00%",
        ],
        ["2025-04-01", "2", "", "100.00", "100.00", "100.0元", "100.0元", "100.00%"],
        [
            "2025-04-02",
            "1",
            "unassigned",
            "100.00",
            "0.00",
            "100.0元",
            "0.0元",
            "0.00%",
        ],
        ["2025-04-02", "2", "", "100.00", "0.00", "100.0元", "0.0元", "0.00%"],
    ]
    company.guild_gmv_publish(spark, second_dir, store.folder.path)
    assert len(read_sheet_rows(store, "guild_gmv")) == 3


def test_risk_rows_failing_consistency_checks_are_withheld(spark, store, samples):
    checks = risk.audit_consistency_checks(
        spark, str(samples / "sf0.01"), store.folder.path
    ).collect()
    failed = {(str(row.week_start), row.bd_name): [] for row in checks}
    for row in sorted(checks):
        if not row.passed:
            failed[str(row.week_start), row.bd_name].append(str(row.check_no))
    funnel, quality, withheld = (
        {
            (row["week_start"], row["bd_name"]): row.get("failed_checks")
            for row in read_sheet_records(store, name)
        }
        for name in ("risk_funnel", "risk_quality", "risk_withheld")
    )
    assert quality and quality.keys() <= funnel.keys() == {
        key for key, check_ids in failed.items() if not check_ids
    }
    assert withheld and withheld == {
        key: ",".join(check_ids) for key, check_ids in failed.items() if check_ids
    }


def test_review_waits_are_sorted_by_event_time(spark, store, odd_dir):
    monthly_rows = cost_review.reviewer_turnaround(
        spark, odd_dir, store.folder.path
    ).collect()
    event_times = [
        record["event_time"]
        for record in read_sheet_records(store, "cost_review_waits")
    ]
    assert (
        event_times == sorted(event_times)
        and len(event_times) == sum(row.audit_count for row in monthly_rows) > 0
    )


def test_price_changes_are_published_per_sourcing_type(spark, store, odd_dir):
    report = cost_review.cost_review_owner_sheets(
        spark, odd_dir, store.folder.path
    ).collect()
    for by_anchor, name in enumerate(["cost_review_bd", "cost_review_anchor"]):
        actual = sorted(
            int(record["product_id"]) for record in read_sheet_records(store, name)
        )
        assert actual and actual == sorted(
            row.product_id for row in report if row.by_anchor == by_anchor
        )
