"""Test the reports that determine compensation against hand-calculated results for a small fictional agency.

By default, each order is worth 100 yuan and earns 10 in commission. Ann mentors Bo, Cy is listed as their own mentor,
and Dee is the only BD.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from showledger.cli import find_jobs
from showledger.jobs import ingest
from showledger.reports import items, merchandising, packs
from tests.support import (
    assert_same_rows,
    at,
    to_epoch_millis,
    poll,
    read_sheet_rows,
    write_inputs,
)

APRIL = date(2025, 4, 1)
APRIL_10 = date(2025, 4, 10)
APRIL_20 = date(2025, 4, 20)
MARCH_31 = date(2025, 3, 31)
APRIL_14 = date(2025, 4, 14)
ANN = 1
BO = 2
CY = 3
OWN_NETWORK = 4
OUTSIDE_NETWORK = 5
OWN_CLIPS = 6
OWN_AUTHOR = 70


def serial(timestamp: str) -> float:
    return (at(timestamp) - datetime(1899, 12, 30)) / timedelta(days=1)


def order(oid, account_id, created, status=30, sent=None, settled=None):
    row = {
        **poll(oid, oid, created, "2025-04-21 08:00", status),
        "distributor_id": account_id,
    }
    times = {
        "send_time": sent and to_epoch_millis(sent),
        "settlement_success_time": settled and to_epoch_millis(settled),
    }
    return {**row, **times, "send_status": int(bool(sent))}


def export(oid, feed, **fields):
    row = {"arrival_no": oid, "oid": oid, "feed": feed, "file_path": f"{feed}/1/a.csv"}
    return {**row, "order_create_time": "2025-04-10 12:00:00", **fields}


def review(log_id, product_id, result_code, created):
    fields = {
        "target_id": product_id,
        "result_code": result_code,
        "created_at": created and at(created),
    }
    return {
        "log_id": log_id,
        "target_kind": "product",
        "user_id": "cy",
        "act_code": 3,
        **fields,
    }


def show(session_id, feed, start, end, **fields):
    times = {"start_time": at(start), "end_time": end and at(end)}
    return {
        "session_id": session_id,
        "feed": feed,
        "account_id": BO,
        "status_code": 1,
        **times,
        **fields,
    }


def target(person, amount_10k_yuan):
    amounts = dict.fromkeys(("amount1", "amount2"), Decimal(amount_10k_yuan))
    return {"sheet": "gmv_target", "month_text": "2025-04", "person": person, **amounts}


OWN_STAFF = (OWN_NETWORK, OWN_CLIPS, OWN_CLIPS, OWN_AUTHOR)
STAFF_PERIOD = {
    "start_serial": serial("2025-04-01"),
    "end_serial": serial("2025-04-10 12:00"),
}
SHEET_ROWS = [
    *(
        {"sheet": "slice_account", "account_id": account_id, **STAFF_PERIOD}
        for account_id in OWN_STAFF
    ),
    {"sheet": "slice_activity", "ref_id": "clips", "caption": "C"},
    {"sheet": "item_owner", "sheet_date": APRIL, "ref_id": "jam", "person": "Dee"},
    {
        "sheet": "ad_spend",
        "account_id": BO,
        "start_serial": serial("2025-04-30"),
        "amount1": 20,
        "amount2": 120,
    },
    {"sheet": "ad_award", "account_id": BO, "month_text": "2025-04", "amount1": 5},
    target("Ann", "0.02"),
    target("Bo", "0.08"),
    target("slices", "0.2"),
]
LINK = {
    "item_id": "tea",
    "by_anchor": 0,
    "status_code": 1,
    "updated_at": at("2025-01-01"),
}
PRODUCT = {
    "supplier_id": 1,
    "by_anchor": 0,
    "mfr_name": "Hills",
    "updated_at": at("2025-01-01"),
}
AGENCY = {
    "staff_users": [
        {"user_id": name.lower(), "user_name": name}
        for name in ("Ann", "Bo", "Cy", "Dee")
    ],
    "shop_accounts": [
        {"account_id": ANN, "line_code": 1, "anchor_id": "ann"},
        {
            "account_id": BO,
            "line_code": 1,
            "anchor_id": "bo",
            "other_commission_belong": "ann",
            "group_leader": "ann",
        },
        {
            "account_id": 20,
            "line_code": 1,
            "anchor_id": "bo",
            "other_commission_belong": "cy",
        },
        {
            "account_id": CY,
            "line_code": 1,
            "anchor_id": "cy",
            "other_commission_belong": "cy",
        },
        {"account_id": OWN_NETWORK, "line_code": 2, "anchor_type": "mcn"},
        {"account_id": OUTSIDE_NETWORK, "line_code": 2, "anchor_type": "mcn"},
        {"account_id": OWN_CLIPS, "line_code": 2, "anchor_id": "ann"},
    ],
    "cps_orders": [
        order(1, ANN, "2025-04-01 04:00", sent="2025-04-04 04:00"),
        order(2, ANN, "2025-04-01 03:59", sent="2025-04-04 04:00"),
        order(3, BO, "2025-04-20 20:00"),
        order(4, BO, "2025-04-20 22:00"),
        order(5, BO, "2025-04-20 21:00", status=80, sent="2025-04-20 23:00"),
        order(6, BO, "2025-04-14 12:00", sent="2025-04-14 18:00"),
        order(7, CY, "2025-04-20 12:00"),
        order(
            11, OWN_NETWORK, "2025-04-10 12:00", status=60, settled="2025-04-20 01:00"
        ),
        order(12, OWN_NETWORK, "2025-04-10 12:00:01"),
        order(
            13, OUTSIDE_NETWORK, "2025-04-20 12:00", status=80, sent="2025-04-21 10:00"
        ),
        order(14, OWN_CLIPS, "2025-04-10 12:00"),
        order(15, ANN, "2025-04-10 12:00", status=60, settled="2025-04-20 01:00"),
        order(16, ANN, "2025-04-10 12:00"),
        order(17, None, "2025-04-10 12:00"),
    ],
    "leader_orders": [
        {
            **order(18, None, "2025-04-10 12:00"),
            "product_view": None,
            "activity_id": "clips",
            "promotion_id": 99,
            "regimental_promotion_amount": 400000,
        }
    ],
    "crawled_orders": [
        export(11, "mcn_order", mcn_id="net", settlement_amount="3"),
        export(13, "mcn_order", settlement_amount="3"),
        export(15, "commission_income", author_id=OWN_AUTHOR, estimated_income="2"),
        export(16, "commission_income", estimated_income="-"),
        export(17, "recreation"),
    ],
    "supplier_firms": [{"supplier_id": 1, "supplier_name": "Leaf", "commerce": "dee"}],
    "product_versions": [
        {"version_id": number, "product_id": number, **PRODUCT} for number in (5, 6)
    ],
    "item_links": [
        {"link_id": 1, "selected_product_id": 6, **LINK},
        {"link_id": 2, "selected_product_id": 5, **LINK},
    ],
    "action_log": [
        review(1, 5, 9, "2025-04-13"),
        review(2, 5, 10, "2025-04-13"),
        review(3, 6, 10, "2025-04-19 23:59"),
        review(4, 6, 9, "2025-04-20"),
        review(5, 6, 9, None),
    ],
    "live_sessions": [
        show(
            1,
            "plan",
            "2025-04-20 20:00",
            "2025-04-20 22:00",
            live_anchor="bo, ann,bo",
            live_staff="",
        ),
        show(2, "plan", "2025-04-20 22:00", "2025-04-20 23:00"),
        show(3, "plan", "2025-04-20 19:00", None),
        show(4, "record", "2025-04-20 20:00", "2025-04-20 22:00"),
        show(5, "record", "2025-04-20 22:00", "2025-04-20 23:00"),
    ],
    "sheet_rows": [{"row_id": number, **row} for number, row in enumerate(SHEET_ROWS)],
}

# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    # Both links have the same timestamp, so the higher link_id breaks the tie.
    "dwd_item_periods": (
        "item_id start_date end_date product_id bd_name",
        [
            ("tea", date(2000, 1, 1), date(2099, 12, 31), 5, "Dee"),
            ("jam", APRIL, APRIL, None, "Dee"),
        ],
    ),
    # Order 11 falls on the inclusive end of the staff period; order 12 is one second later.
    "dws_slice_mcn": (
        "order_date port mcn_id origin_gmv final_gmv sent_orders sent_yesterday estimated_income service_income",
        [
            (APRIL_10, "A", "net", 100, 100, 0, 0, 10, 3),
            (APRIL_20, "B", "-", 100, 0, 0, 1, 0, 0),
        ],
    ),
    "dws_slice_recreation": (
        "port account_id author_id origin_gmv estimated_income service_income",
        [
            ("A", ANN, "70", 100, 10, 2),
            ("C", ANN, None, 100, 10, 0),
            ("B", None, "-", 100, 10, 0),
        ],
    ),
    "dws_slice_slicer": (
        "port account_id origin_orders estimated_income service_income",
        [("A", OWN_CLIPS, 1, 10, 0), ("C", 99, 1, 0, 4)],
    ),
    "slice_owner_sales": (
        "period row_kind owner_name origin_gmv final_gmv total_income",
        [
            ("yesterday", "mcn", None, 100, 0, 0),
            ("yesterday", "total", None, 100, 0, 0),
            ("month", "mcn", None, 200, 100, 13),
            ("month", "owner", "Ann", 300, 300, 32),
            ("month", "owner", "unassigned", 200, 200, 14),
            ("month", "total", None, 700, 600, 59),
        ],
    ),
    "slice_income_daily": (
        "order_date origin_gmv final_gmv estimated_income service_income total_income",
        [(APRIL_10, 600, 600, 50, 9, 59), (APRIL_20, 100, 0, 0, 0, 0)],
    ),
    "slice_settlement": (
        "period_start channel port order_count total_income",
        [
            (start, *row)
            for start in (APRIL_20, APRIL)
            for row in (
                ("mcn", "MCN", 1, 3),
                ("slicer", "A", 1, 10),
                ("recreation", "A", 1, 12),
            )
        ],
    ),
    # Shipping delays are 4320 and 4321 minutes for orders 1 and 2, and 16, 14, 6 and 24 hours for orders 3, 4, 6 and 7.
    "supplier_shipping": (
        "week_start supplier_name avg_hours overtime_orders return_rate",
        [
            (MARCH_31, "Leaf", 8641 / 120, 1, 0.0),
            (date(2025, 4, 7), "Leaf", (6 * 264 * 60 - 1) / 360, 6, None),
            (APRIL_14, "Leaf", 15.0, 0, 2 / 3),
        ],
    ),
    # ROI is exactly 8, the ad-driven sales share is exactly 30%, and sales reach 500 yuan of a 1000 yuan target.
    "paid_traffic_kpi": (
        "account_id roi_score target_score share_score kpi",
        [(BO, 1.0, 0.5, 1.0, 0.925)],
    ),
    "live_session_gmv": (
        "session_id anchor_names staff_names order_count final_gmv commission",
        [(1, "Bo, ann,Bo", None, 2, 200, 20), (2, None, None, 1, 100, 10)],
    ),
    "stream_session_orders": (
        "start_time order_count origin_cents final_cents",
        [
            (at("2025-04-20 20:00"), 2, 20000, 10000),
            (at("2025-04-20 22:00"), 1, 10000, 10000),
        ],
    ),
    "cost_audit_rates": (
        "week_start owner_name reviewer product_count first_failed last_passed",
        [(date(2025, 4, 13), "Dee", "Cy", 2, 1, 2), (APRIL_20, "Dee", "Cy", 1, 1, 0)],
    ),
    # All 14 orders were updated at 08:00, the boundary of two windows. The 22:00 lookback window also includes them.
    "order_extract_windows": (
        "window_begin order_count rebuild_from",
        [
            (at(f"2025-04-{begin}:00"), 14, MARCH_31)
            for begin in ("20 10", "21 06", "21 08", "21 00")
        ],
    ),
    "anchor_month_to_date": (
        "anchor_name yesterday_final_gmv final_gmv attainment",
        [
            ("Ann", 0, 100, 0.5),
            ("Bo", 200, 300, 0.375),
            ("Cy", 100, 100, None),
            (None, 300, 500, 0.5),
        ],
    ),
    "anchor_target_success": (
        "month_text anchor_name commission attainment",
        [
            ("2025-03", "Ann", 10, 0.0),
            ("2025-04", "Ann", 10, 0.5),
            ("2025-04", "Bo", 40, 0.375),
            ("2025-04", "Cy", 10, 0.0),
        ],
    ),
    "team_month_to_date": (
        "group_leader anchor_name final_rate",
        [("Ann", "Bo", 0.75), ("Ann", None, 0.75)],
    ),
    "apprentice_month_to_date": (
        "mentor anchor_name final_gmv",
        [("Ann", "Bo", 300), ("Ann", None, 300)],
    ),
    "apprentice_team_sheets": (
        "mentor grain item_id return_gmv commission return_rate avg_price",
        [
            ("Ann", "day", None, 100, 30, 1 / 3, 100.0),
            ("Ann", "day_item", "tea", 100, 30, 1 / 3, None),
            ("Ann", "month", None, 100, 40, 0.25, 100.0),
            ("Ann", "month_item", "tea", 100, 40, 0.25, None),
        ],
    ),
    "company_segments": (
        "segment mentor final_gmv yesterday_origin_gmv",
        [
            ("mentor", "Ann", 100, 0),
            ("apprentices", "Ann", 300, 300),
            ("others", None, 100, 100),
            ("slices", None, 600, 100),
        ],
    ),
    "company_segment_targets": (
        "segment_kind segment_name final_target attainment",
        [
            ("mentor", "Ann", 200, 0.5),
            ("team", "Ann", 800, 0.375),
            ("others", None, 0, None),
            ("slices", None, 2000, 0.3),
        ],
    ),
    "items_sold_yesterday": (
        "anchor_name first_sell_at bd_name sold_early origin_gmv",
        [
            ("Bo", at("2025-04-20 20:00"), "Dee", False, 300),
            ("Cy", at("2025-04-20 12:00"), "Dee", False, 100),
        ],
    ),
    "daily_report_packs": (
        "sheet_name recipient row_count control_total",
        [
            ("items", "Bo", 1, 300),
            ("items", "Cy", 1, 100),
            ("team", "Ann", 4, 1400),
            ("placements", "Dee", 3, 3),
            ("coverage", "Dee", 1, 2),
        ],
    ),
    # Order 15 settles at 01:00 and is attributed to that calendar day. Order 11 belongs to a slice account.
    "settlement_daily": (
        "settle_date account_id anchor_name settlement_amount",
        [(APRIL_20, ANN, "Ann", 0)],
    ),
    "bd_commission_base": (
        "order_date anchor_name bd_name origin_gmv final_gmv commission",
        [
            (MARCH_31, "Ann", "Dee", 100, 100, 10),
            (APRIL, "Ann", "Dee", 100, 100, 10),
            (APRIL_14, "Bo", "Dee", 100, 100, 10),
            (APRIL_20, "Bo", "Dee", 300, 200, 30),
            (APRIL_20, "Cy", "Dee", 100, 100, 10),
        ],
    ),
    "external_gmv_share": (
        "month_text final_gmv bd_gmv external_gmv external_share",
        [("2025-03", 100, 100, 0, 0.0), ("2025-04", 500, 500, 0, 0.0)],
    ),
    "ads_sale_targets": (
        "anchor_name quarter_no group_leader line origin_target origin_finish final_finish",
        [
            ("Ann", 2, "ended", "ecommerce", 200, 100, 100),
            ("Bo", 2, "Ann", "ecommerce", 800, 400, 300),
            ("slices", 2, "ended", "", 2000, 700, 600),
        ],
    ),
    "team_performance": (
        "month_text group_leader anchor_name commission final_target final_rate attainment",
        [("2025-04", "Ann", anchor, 40, 800, 0.75, 0.375) for anchor in ("Bo", None)],
    ),
    # Ann and Cy tie on April sales, so the higher target ranks first.
    "target_monitor": (
        "month_text project rank_no final_gmv attainment mentor",
        [
            ("2025-03", "Ann", 1, 100, 0.0, None),
            ("2025-04", "slices", 1, 600, 0.3, None),
            ("2025-04", "Bo", 2, 300, 0.375, "Ann"),
            ("2025-04", "Ann", 3, 100, 0.5, None),
            ("2025-04", "Cy", 4, 100, 0.0, "Cy"),
        ],
    ),
    # Order 3 falls exactly at the start of a live session; order 4 is on the boundary between two sessions.
    "private_domain_sales": (
        "month_text account_id order_count final_gmv commission",
        [("2025-04", BO, 1, 100, 10)],
    ),
    "apprentice_lineage_gmv": (
        "anchor_id downline_count downline_depth own_gmv downline_gmv",
        [("ann", 1, 1, 200, 300), ("bo", 0, 0, 300, 0), ("cy", 0, 0, 100, 0)],
    ),
    "dwd_commission_orders": (
        "oid author_id anchor_keep_income leader_share_income leader_keep_income leader_origin_income",
        [(15, OWN_AUTHOR, 10, 0, 2, 0), (16, None, 10, 0, 0, 0)],
    ),
    "dwd_recreation_orders": (
        "oid account_id order_status amount service_income",
        [(17, None, "paid", 100, None)],
    ),
    "dwd_leader_orders": (
        "oid promotion_id item_id promotion_type send_status amount service_income expended_amount",
        [(18, 99, None, "unknown", "unsent", 100, 4, None)],
    ),
    "ods_slice_periods": (
        "account_id start_time end_time",
        [
            (account_id, at("2025-04-01"), at("2025-04-10 12:00"))
            for account_id in OWN_STAFF
        ],
    ),
    "order_feed_reconciliation": (
        "order_date finding order_count affiliate_cents leader_cents",
        [
            *(
                (day, "affiliate_only", 1, 10000, 0)
                for day in (MARCH_31, APRIL, APRIL_14)
            ),
            (APRIL_10, "affiliate_only", 6, 60000, 0),
            (APRIL_10, "leader_only", 1, 0, 10000),
            (APRIL_20, "affiliate_only", 5, 50000, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures by job name. Jobs run concurrently because one small job leaves most cores idle."""
    data_dir = write_inputs(tmp_path_factory.mktemp("agency"), **AGENCY)
    jobs = find_jobs()

    def run_job(name):
        return jobs[name](spark, data_dir).select(*EXPECTED[name][0].split()).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])


def test_urgent_sheet_lists_send_rates_below_60_percent_and_is_cleared_on_empty_rerun(
    spark, store, tmp_path
):
    def make_orders(day, shipped_count):
        created = f"2025-04-{day} 12:00"
        return [
            order(
                100 * day + n, ANN, created, sent=created if n < shipped_count else None
            )
            for n in range(50)
        ]

    data_dir = write_inputs(
        tmp_path / "1",
        **AGENCY
        | {
            "cps_orders": make_orders(10, 30) + make_orders(11, 29) + make_orders(12, 0)
        },
    )
    totals_df = packs.daily_report_packs(spark, data_dir, store.folder.path)
    assert_same_rows(
        totals_df.filter("sheet_name = 'urgent'"), [("urgent", "Ann", 2, 71)]
    )
    rows = [
        row[-2:] for row in read_sheet_rows(store, "packs/2025-04-21/urgent", "Ann")
    ]
    assert rows == [["unsent_orders", "send_rate"], ["50", "0.0000"], ["21", "0.5800"]]
    assert packs.daily_report_packs(
        spark, write_inputs(tmp_path / "2"), store.folder.path
    ).isEmpty()
    assert read_sheet_rows(store, "packs/2025-04-21/urgent", "Ann") == []


def test_watched_item_sales_keeps_sales_over_10k_yuan_from_earliest_start_through_yesterday(
    spark, tmp_path
):
    def make_order(oid, account_id, created, cents=1_500_000, status=30):
        return {
            **order(oid, account_id, f"2025-04-{created}", status),
            "order_trade_amount": cents,
        }

    orders = [
        make_order(1, ANN, "10 03:59"),
        make_order(2, ANN, "10 04:00"),
        make_order(3, ANN, "10 12:00", cents=500_000, status=80),
        make_order(4, ANN, "11 12:00", cents=1_000_000),
        make_order(5, ANN, "21 03:59", cents=1_000_001),
        make_order(6, ANN, "21 04:00"),
        make_order(7, BO, "15 12:00"),
        make_order(8, CY, "15 12:00"),
    ]
    report_start_rows = [
        {
            "row_id": number,
            "sheet": "report_start",
            "account_id": account_id,
            "sheet_date": day,
        }
        for number, (account_id, day) in enumerate(
            [(ANN, APRIL_20), (ANN, APRIL_10), (ANN, APRIL_10), (BO, None)]
        )
    ]
    data_dir = write_inputs(
        tmp_path, **AGENCY | {"cps_orders": orders, "sheet_rows": report_start_rows}
    )
    assert_same_rows(
        items.watched_item_sales(spark, data_dir).select(
            "order_date", "account_id", "final_gmv", "final_rate"
        ),
        [(APRIL_10, ANN, 15000, 0.75), (APRIL_20, ANN, Decimal("10000.01"), 1.0)],
    )


def test_products_are_counted_once_by_review_week_starting_monday(spark, tmp_path):
    sunday = at("2025-04-13 23:59:59")
    monday = at("2025-04-14")
    # Both versions of product 1 have the same updated_at, so the higher version_id breaks the tie.
    updates = [
        (1, 10, sunday),
        (1, 11, sunday),
        (2, 11, monday),
        (3, 11, monday),
        (4, 10, monday),
        (5, 9, monday),
    ]
    versions = [
        {
            "version_id": n,
            "product_id": product_id,
            "status_code": status,
            "reviewed_at": time,
            "class_codes": str(n),
        }
        for n, (product_id, status, time) in enumerate([*updates, (6, 11, None)])
    ]
    category = {"row_id": 1, "sheet": "category", "ref_id": "2", "caption": "Drinks"}
    tables = {
        "product_versions": [PRODUCT | version for version in versions],
        "sheet_rows": [category],
    }
    assert_same_rows(
        merchandising.bd_weekly_stored(
            spark, write_inputs(tmp_path, **AGENCY | tables)
        ),
        [(date(2025, 4, 7), "Dee", 1, 0), (APRIL_14, "Dee", 2, 1)],
    )


def test_excluded_orders_contains_only_distinct_fake_order_ids(spark, tmp_path):
    order_feeds = [
        (1, "fake_order"),
        (1, "fake_order"),
        (None, "fake_order"),
        (2, "mcn_order"),
        (999, "fake_order"),
    ]
    rows = [
        {**export(oid, feed), "arrival_no": number}
        for number, (oid, feed) in enumerate(order_feeds)
    ]
    excluded_df = ingest.ods_excluded_orders(
        spark, write_inputs(tmp_path, **AGENCY | {"crawled_orders": rows})
    )
    assert_same_rows(excluded_df, [(1,), (999,)])
