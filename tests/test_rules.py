"""Tests for the most complex business rules, using synthetic datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from showledger.plans.warehouse import Warehouse
from showledger.reports import data_quality, forecast
from tests.support import LIVE_ACCOUNT, assert_same_rows, at, poll, write_inputs

OPEN_START = date(2000, 1, 1)
OPEN_END = date(2099, 12, 31)
STAFF = [{"user_id": name.lower(), "user_name": name} for name in ("Ann", "Bo", "Cy")]


def handover(log_id, supplier_id, old_owner, new_owner, timestamp):
    fields = {
        "target_id": supplier_id,
        "user_id": old_owner,
        "taker_id": new_owner,
        "created_at": at(timestamp),
    }
    return {"log_id": log_id, "target_kind": "handover", **fields}


@pytest.fixture(scope="module")
def ownership_dir(tmp_path_factory):
    """Write inputs for three supplier ownership scenarios.

    Supplier 1 has two handovers in one day, supplier 2 has a current owner with no matching handover,
    and supplier 3 has no handovers.
    """
    return write_inputs(
        tmp_path_factory.mktemp("ownership"),
        staff_users=STAFF,
        shop_accounts=[LIVE_ACCOUNT],
        supplier_firms=[
            {"supplier_id": supplier_id, "commerce": "cy"} for supplier_id in (1, 2, 3)
        ],
        action_log=[
            handover(1, 1, "ann", "bo", "2025-03-10 09:00"),
            handover(2, 1, "bo", "cy", "2025-03-10 17:00"),
            handover(3, 2, "ann", "bo", "2025-03-10 09:00"),
            handover(4, 9, "ann", "bo", "2025-03-10 09:00"),
        ],
        product_versions=[
            {
                "version_id": 1,
                "product_id": 5,
                "supplier_id": 2,
                "by_anchor": 0,
                "updated_at": at("2025-01-01"),
            }
        ],
        item_links=[
            {"link_id": 1, "item_id": "tea", "selected_product_id": 5, "status_code": 1}
        ],
        cps_orders=[
            poll(1, 1, "2025-03-10 03:00", "2025-03-11"),
            poll(2, 2, "2025-03-10 04:00", "2025-03-11"),
        ],
    )


def test_builds_ownership_periods_from_handovers(spark, ownership_dir):
    periods_df = Warehouse(spark, ownership_dir)["dwd_supplier_periods"].drop("bd_id")
    expected = [
        (1, OPEN_START, date(2025, 3, 9), "Ann"),
        (1, date(2025, 3, 10), OPEN_END, "Cy"),
        (2, OPEN_START, date(2025, 3, 9), "Ann"),
        (2, OPEN_START, OPEN_END, "Cy"),
        (3, OPEN_START, OPEN_END, "Cy"),
    ]
    assert_same_rows(periods_df, expected)


def test_overlapping_periods_credit_both_owners_and_report_double_counting(
    spark, ownership_dir
):
    sales_df = Warehouse(spark, ownership_dir)["dws_sales_owned"].select(
        "order_date", "bd_name", "origin_gmv"
    )
    overlap_day = date(2025, 3, 9)
    next_day = date(2025, 3, 10)
    assert_same_rows(
        sales_df,
        [(overlap_day, "Ann", 100), (overlap_day, "Cy", 100), (next_day, "Cy", 100)],
    )
    overlaps_df = data_quality.owner_period_overlaps(spark, ownership_dir)
    assert_same_rows(overlaps_df, [("tea", 1, OPEN_START, overlap_day, 1, 100)])


# Expected income per order is 100 yuan x 10% x 0.9. Of Ann's three orders, one is invalidated after one day, one
# after three days, and the last earns 9. At age one day, expected income is 18 and actual income is 9: a rate of 0.5.
HISTORY = [
    poll(1, 1, "2025-02-01 12:00", "2025-02-02", status=80, income=0),
    poll(2, 2, "2025-02-01 12:00", "2025-02-04", status=80, income=0),
    poll(3, 3, "2025-02-01 12:00", "2025-02-04", status=60, income=900),
]
ANCHORS = {
    "staff_users": STAFF,
    "shop_accounts": [
        {
            **LIVE_ACCOUNT,
            "account_id": account_id,
            "anchor_id": anchor,
            "organization_commission_rate": Decimal(rate),
        }
        for account_id, anchor, rate in (
            (1, "ann", "0.4"),
            (2, "ann", "0.9"),
            (3, "bo", "0.2"),
        )
    ],
}


def test_forecast_uses_rate_for_matching_order_age(spark, tmp_path):
    recent_orders = [
        poll(4, 4, "2025-04-20 12:00", "2025-04-20 12:00"),
        poll(5, 5, "2025-04-19 12:00", "2025-04-19 12:00"),
        {**poll(6, 6, "2025-04-18 12:00", "2025-04-18 12:00"), "distributor_id": 3},
    ]
    warehouse = Warehouse(
        spark, write_inputs(tmp_path, cps_orders=HISTORY + recent_orders, **ANCHORS)
    )
    curve_df = warehouse["ads_invalidation_curve"].select(
        "age_days", "invalid_income", "valid_income", "actual_income"
    )
    assert_same_rows(curve_df, [(1, 9, 18, 9), (3, 9, 9, 9)])
    expected = [
        (date(2025, 4, 20), "Ann", 1, 10, 0.5, 5.0, 2.0),
        (date(2025, 4, 19), "Ann", 2, 10, None, None, None),
        (date(2025, 4, 18), "Bo", 3, 10, 1.0, 10.0, 2.0),
    ]
    assert_same_rows(warehouse["ads_income_forecast"], expected)


def test_backtest_prediction_excludes_polls_fetched_after_cutoff(spark, tmp_path):
    versions = [
        poll(4, 4, "2025-03-20 12:00", "2025-03-21 01:00"),
        poll(5, 4, "2025-03-20 12:00", "2025-03-21 01:00:01", income=400),
    ]
    backtest_df = forecast.forecast_backtest(
        spark, write_inputs(tmp_path, cps_orders=HISTORY + versions, **ANCHORS)
    )
    assert_same_rows(backtest_df, [(date(2025, 3, 20), "Ann", 1, 10, 4, 5.0, 1.25)])


def test_return_without_reason_counts_as_pass_when_product_has_cost_review(
    spark, tmp_path
):
    reviews = [
        (1, 1, 14, ""),
        (2, 3, 10, ""),
        (2, 1, 14, ""),
        (3, 3, 10, ""),
        (3, 1, 14, "7"),
        (3, 1, 14, None),
    ]
    active_review = {
        "target_kind": "product",
        "status_code": 1,
        "user_id": "ann",
        "deny_type_2": "",
    }
    columns = ("target_id", "act_code", "result_code", "deny_type_1")
    version_defaults = {
        "by_anchor": 0,
        "status_code": 2,
        "updated_at": at("2025-01-01"),
    }
    data_dir = write_inputs(
        tmp_path,
        action_log=[
            {"log_id": i, **active_review, **dict(zip(columns, row))}
            for i, row in enumerate(reviews)
        ],
        product_versions=[
            {"version_id": i, "product_id": i, **version_defaults} for i in (1, 2, 3, 4)
        ],
    )
    journey_df = Warehouse(spark, data_dir)["audit_journey"].filter(
        "not audit_role <=> 'cost'"
    )
    expected = [
        (1, "fail"),
        (2, "pass"),
        (3, "fail"),
        (3, "unknown"),
        (4, "in_quality"),
    ]
    assert_same_rows(journey_df.select("product_id", "verdict"), expected)
