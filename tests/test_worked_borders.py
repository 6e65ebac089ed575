"""Test jobs against hand-calculated results on two small synthetic datasets covering boundaries, nulls and ties."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from showledger.cli import find_jobs
from tests.support import assert_same_rows, at, fee, poll, write_inputs

MARCH_31 = date(2025, 3, 31)
APRIL_1 = date(2025, 4, 1)
APRIL_20 = date(2025, 4, 20)
APRIL_21 = date(2025, 4, 21)
BASE_TIME = at("2025-03-10")
STAFF = [
    *({"user_id": name.lower(), "user_name": name} for name in ("Ann", "Bo", "Cy")),
    {"user_id": "root", "user_name": "Root", "user_role": "admin"},
    {"user_id": "nameless"},
]


def numbered(column: str, rows: list[dict]) -> list[dict]:
    return [{column: number, **row} for number, row in enumerate(rows, 1)]


def product(product_id, status_code, created=None, reviewed=None, **fields):
    times = {
        "created_at": created and at(created),
        "reviewed_at": reviewed and at(reviewed),
        "updated_at": BASE_TIME,
    }
    return {
        "product_id": product_id,
        "status_code": status_code,
        "supplier_id": 1,
        "by_anchor": 0,
        **times,
        **fields,
    }


def review(
    target_id, act_code, result_code, user_id="cy", denied=(None, None), **fields
):
    codes = {
        "act_code": act_code,
        "result_code": result_code,
        "deny_type_1": denied[0],
        "deny_type_2": denied[1],
    }
    defaults = {"target_kind": "product", "status_code": 1, "created_at": BASE_TIME}
    return {"target_id": target_id, "user_id": user_id, **codes, **defaults, **fields}


def make_code_row(sheet, ref_id, caption=None, severity=None):
    return {
        "sheet": sheet,
        "ref_id": ref_id,
        "caption": caption,
        "amount1": severity and Decimal(severity),
    }


def record(start, end=None, **fields):
    return {
        "feed": "record",
        "account_id": 1,
        "start_time": at(start),
        "end_time": end and at(end),
        **fields,
    }


def clip(oid, created, day="2025-04-20"):
    return {
        "feed": "recreation",
        "file_path": f"recreation/1/{day}.csv",
        "oid": oid,
        "order_create_time": created,
    }


def sale(
    account_id,
    created,
    item_id,
    amount_yuan,
    status=30,
    title=None,
    rate=100,
    fetched="2025-04-20 23:59",
):
    view = {
        "item_id": item_id,
        "item_title": title,
        "commission_rate": rate,
        "estimated_income": 1000,
    }
    fields = {
        "distributor_id": account_id,
        "order_trade_amount": round(amount_yuan * 100),
        "product_view": [view],
    }
    return {**poll(0, 0, created, fetched, status), **fields}


OWNERS = [
    (MARCH_31, "tea", "Ann"),
    (MARCH_31, "tea", "Cy"),
    (MARCH_31, "jam", "Bo"),
    (APRIL_1, "jam", "Bo"),
]
CATALOGUE = {
    "staff_users": STAFF,
    "supplier_firms": [
        {
            "supplier_id": 1,
            "supplier_name": "Leaf",
            "commerce": "ann",
            "user_id": "bo",
            "class_ids": list("txft"),
        },
        {"supplier_id": 2, "supplier_name": "Bean"},
    ],
    "product_versions": numbered(
        "version_id",
        [
            product(1, 9, price_sale=10),
            product(1, 9, price_sale=12, com_ratio=30),
            product(
                1,
                11,
                "2025-03-03",
                "2025-03-31 23:59:59",
                class_codes="c,d",
                price_sale=8,
                com_ratio=20,
            ),
            product(2, 10, "2025-03-09 23:59", "2025-03-30 23:59"),
            product(3, 9, reviewed="2025-04-01", price_sale=5),
            product(
                4,
                1,
                by_anchor=1,
                anchor_id="ann",
                anchor_live="bo",
                user_id="cy",
                class_codes="c",
            ),
            product(5, 14, "2024-04-06 23:59:59", is_sale=1, supplier_id=2),
            product(6, 20, "2024-04-07", is_sale=1, supplier_id=2),
            product(7, 20, "2024-04-07", is_sale=1),
            product(8, 14, is_sale=1),
        ],
    ),
    "action_log": numbered(
        "log_id",
        [
            review(1, 1, 3, denied=("q2,zz", "q1"), created_at=None),
            review(1, 1, 5, denied=("", "q1")),
            review(1, 3, 9, denied=("k", "")),
            review(1, 3, 9, "root"),
            review(1, 3, 25, "nameless"),
            review(2, 1, 4, denied=("q2", " q1")),
            review(3, 3, 9, denied=("k,k", None)),
            review(3, 3, 9, "bo", denied=("k", None)),
            review(4, 0, 2, special=1),
            review(4, 0, None, None),
            *(review(product_id, 4, 11) for product_id in (7, 7, 6, 8)),
            review(1, 2, 2, target_kind="supplier"),
            review(1, 2, 1, target_kind="supplier", created_at=None),
            review(2, None, None, target_kind="supplier", special=2),
            review(3, 2, 2, target_kind="supplier"),
            review(3, None, None, target_kind="handover"),
        ],
    ),
    "sheet_rows": numbered(
        "row_id",
        [
            *(
                make_code_row("review_qc", code, severity=severity)
                for code, severity in [("q1", "1"), ("q1", "4"), ("q2", "2")]
            ),
            *(
                make_code_row("review_qc", code, severity="2.5")
                for code in ("q5", None)
            ),
            make_code_row("review_cost", "k", severity="3"),
            make_code_row("category", "c", "food>tea"),
            *(
                make_code_row("supplier_class", name[0].lower(), name)
                for name in ("Tea", "Food")
            ),
            *(
                {"sheet": "bd_team", "person": name, "caption": team}
                for name, team in zip(["Ann", "Ann", "Bo"], "NSN")
            ),
            *(
                {
                    "sheet": "item_owner",
                    "sheet_date": day,
                    "ref_id": item,
                    "person": name,
                }
                for day, item, name in OWNERS
            ),
            {"sheet": "item_owner", "ref_id": "undated", "person": "Ann"},
            *(
                {
                    "sheet": "owner_fix",
                    "month_text": "2025-03",
                    "person": bd,
                    "ref_id": "#tea",
                }
                for bd in ("Bo", "Cy")
            ),
        ],
    ),
    "live_sessions": numbered(
        "session_id",
        [
            record("2025-04-20 23:59:59", "2025-04-21 02:00"),
            record("2025-04-20 23:59:59"),
            record("2025-04-20", account_id=None),
            record("2025-04-20", feed="plan"),
            record("2025-04-22", "2025-04-21"),
            record("2024-09-30 23:59:59"),
        ],
    ),
    "crawled_orders": numbered(
        "arrival_no",
        [clip(1, "2025-04-20 12:00:00"), clip(1, "2025-04-21 00:00:00"), clip(2, "-")],
    ),
}

ORDERS = [
    {**row, "arrival_no": number, "oid": number}
    for number, row in enumerate(
        [
            sale(1, "2025-04-15 12:00", "nut", 100, fetched="2025-04-21 00:00"),
            sale(1, "2025-04-01 04:00", "tea", 10000.01),
            sale(1, "2025-04-01 12:00", "tea", 10000.01, status=80, rate=200),
            sale(2, "2025-04-01 12:00", "tea", 10000, rate=300),
            sale(1, "2025-04-01 03:59", "tea", 20000, rate=None),
            sale(2, "2025-03-31 12:00", "tea", 100, status=80),
            sale(2, "2025-04-20 12:00", "jam", 500, title="Jam"),
            sale(1, "2025-04-20 12:00", "jam", 1000),
            sale(2, "2025-04-20 12:00", None, 100),
            sale(3, "2025-04-21 04:00", "jam", 2000, title="jam"),
            sale(4, "2024-12-31 12:00", "jam", 400),
            sale(2, "2024-11-11 03:59", "oat", 200),
        ]
    )
]
LINK = {
    "item_id": "tea",
    "by_anchor": 0,
    "status_code": 1,
    "created_at": BASE_TIME,
    "updated_at": BASE_TIME,
}
EVENT = {"sheet": "event_session", "account_id": 2, "start_serial": 45767.99}
SALES = {
    "staff_users": STAFF,
    "shop_accounts": [
        {"account_id": 1, "line_code": 1, "anchor_id": "ann"},
        {
            "account_id": 2,
            "line_code": 1,
            "anchor_id": "bo",
            "other_commission_belong": "ann",
        },
        {"account_id": 3, "line_code": 1, "anchor_status": 3},
        {"account_id": 4, "anchor_id": "cy"},
    ],
    "cps_orders": ORDERS,
    "leader_orders": [fee(ORDERS[0])],
    "crawled_orders": numbered(
        "arrival_no", [clip(0, "2025-04-15 12:00:00", "2025-04-21")]
    ),
    "supplier_firms": [{"supplier_id": 1, "commerce": "cy"}],
    "product_versions": numbered(
        "version_id",
        [
            product(5, 11, com_ratio=Decimal("12.55"), class_codes="c"),
            product(6, 11, by_anchor=1, settle_way=2),
        ],
    ),
    "item_links": numbered(
        "link_id",
        [
            {**LINK, "selected_product_id": 5, "selected_settle": 0},
            {**LINK, "by_anchor": 1, "product_id": 6, "updated_at": None},
            {**LINK, "status_code": 2},
        ],
    ),
    "sheet_rows": numbered(
        "row_id",
        [
            *(
                EVENT,
                EVENT,
                {**EVENT, "account_id": None},
                {**EVENT, "start_serial": None},
            ),
            make_code_row("category", "c", "food> tea"),
            {
                "sheet": "item_owner",
                "sheet_date": date(2024, 11, 10),
                "ref_id": "oat",
                "person": "Cy",
            },
            *(
                {"sheet": "report_start", "account_id": 1, "sheet_date": day}
                for day in (APRIL_20, APRIL_1, None)
            ),
            {"sheet": "report_start", "account_id": 2, "sheet_date": MARCH_31},
        ],
    ),
}

ANN_UNRETURNED = 21000.02 * 20 / 11000.01
LIVE_TABLES = ("dwd_orders", "dws_sales_daily", "dws_sales_owned")
# Job name -> (filter condition, columns to compare, expected rows).
CATALOGUE_CASES = {
    "ods_live_records": (
        "true",
        "session_id end_time",
        [(2, None), (5, at("2025-04-21")), (6, None)],
    ),
    "ods_item_owners": (
        "true",
        "order_date item_id bd_name",
        [(MARCH_31, "tea", "Bo"), (MARCH_31, "jam", None), (APRIL_1, "jam", "Bo")],
    ),
    "ods_code_lists": (
        "sheet = 'review_qc'",
        "ref_id severity grade",
        [("q1", 1, "S"), ("q2", 2, "A"), ("q5", None, None)],
    ),
    "dwd_reviews": (
        "log_id in (1, 5, 10, 17, 19)",
        "log_id reviewer audit_type audit_act audit_result",
        [
            (1, "Cy", "regular", "second_quality", "fail"),
            (5, "unknown", "regular", "final_cost", "unknown"),
            (10, "unknown", "regular", "first_bd", "unknown"),
            (17, "Cy", "unknown", "unknown", "unknown"),
        ],
    ),
    "ads_bd_product_reviews": (
        "product_id in (1, 4, 6, 7)",
        "log_id audit_role stage audit_num product_category contact_name bd_name",
        [
            (1, "quality", "second", 1, "food>tea", "Bo", "Ann"),
            (2, "quality", "second", 2, "food>tea", "Bo", "Ann"),
            (3, "cost", "final", 1, "food>tea", "Bo", "Ann"),
            (5, "cost", "final", 2, "food>tea", "Bo", "Ann"),
            (11, "store", "store", 1, None, "Bo", "Ann"),
            (12, "store", "store", 2, None, "Bo", "Ann"),
            (13, "store", "store", 1, None, None, None),
        ],
    ),
    "ads_anchor_product_reviews": (
        "true",
        "log_id audit_num submitter anchor_name reviewer product_category",
        [
            (9, 1, "Cy", "Ann", "Cy", "food>tea"),
            (10, 2, "Cy", "Bo", "unknown", "food>tea"),
        ],
    ),
    "ads_supplier_reviews": (
        "true",
        "log_id class_names audit_role audit_num",
        [
            (15, "Food,Tea,Tea", "head", 2),
            (16, "Food,Tea,Tea", "head", 1),
            (17, None, "unknown", 1),
        ],
    ),
    "audit_steps": (
        "product_id in (1, 7)",
        "log_id audit_role raw_verdict deny_list desc_num role_num role_desc_num roles_count last_role last_verdict",
        [
            (1, "quality", "fail", "q2,zz,q1", 5, 1, 2, 2, None, None),
            (2, "quality", "pass", "", 4, 2, 1, 2, "quality", "fail"),
            (3, "cost", "fail", "k", 3, 1, 3, 2, "quality", "pass"),
            (4, "cost", "fail", None, 2, 2, 2, 2, "cost", "fail"),
            (5, "cost", "fail", None, 1, 3, 1, 2, "cost", "fail"),
        ],
    ),
    "audit_quality_severity": (
        "true",
        "*",
        [(date(2025, 3, 3), "Ann", 2, 2, 0, 1, 1, 0, 0, 1, 1, 0, 1, 0, 0)],
    ),
    "returned_products": (
        "true",
        "product_id supplier_name bd_name return_kind",
        [(5, "Bean", None, "quality"), (7, "Leaf", "Ann", "cost")],
    ),
    "cost_review_price_changes": (
        "true",
        "*",
        [
            (1, 0, "Cy", 10, None, 8, 20, "B", None),
            (3, 0, "Cy,Bo", 5, None, None, None, None, "B"),
        ],
    ),
    "bd_product_intake": (
        "true",
        "*",
        [
            *(
                ("2025-03", "N", name, 2, 1, 1, 0, 2, 0.5, 0.0)
                for name in ("Ann", None)
            ),
            *(
                ("2025-04", "N", name, 1, 0, 0, 1, 1, 0.0, 1.0)
                for name in ("Ann", None)
            ),
            *(
                (month, "N", "Bo", 0, 0, 0, 0, 0, 0.0, 0.0)
                for month in ("2025-03", "2025-04")
            ),
        ],
    ),
    "bd_category_stored": (
        "true",
        "*",
        [(MARCH_31, "Ann", "food>tea", 1, 0), (date(2025, 3, 24), "Ann", None, 0, 1)],
    ),
    "crawl_arrival_calendar": (
        "feed in ('live_record', 'recreation') and crawl_day not between '2024-10-02' and '2025-04-19'",
        "feed crawl_day row_count rows_since is_gap",
        [
            ("live_record", date(2024, 10, 1), 0, 2, True),
            ("live_record", APRIL_20, 1, 2, False),
            ("live_record", APRIL_21, 0, 1, True),
            ("recreation", date(2024, 10, 1), 0, 1, True),
            ("recreation", APRIL_20, 0, 1, True),
            ("recreation", APRIL_21, 1, 1, False),
        ],
    ),
}
SALES_CASES = {
    "finance_by_anchor": (
        "month_text > '2024-11'",
        "*",
        [
            ("2025-03", False, "Ann", 20000, 20000, 10, 10.0),
            ("2025-03", False, "Bo", 100, 0, 0, 0.0),
            ("2025-03", True, None, 20100, 20000, 10, 10.0),
            (
                "2025-04",
                False,
                "Ann",
                Decimal("21000.02"),
                Decimal("11000.01"),
                20,
                ANN_UNRETURNED,
            ),
            ("2025-04", False, "Bo", 10600, 10600, 30, 30.0),
            (
                "2025-04",
                True,
                None,
                Decimal("31600.02"),
                Decimal("21600.01"),
                50,
                ANN_UNRETURNED + 30,
            ),
        ],
    ),
    "item_settlement_terms": (
        "true",
        "*",
        [
            (month, "tea", 5, "Cy", "cash", Decimal("0.1255"))
            for month in ("2025-03", "2025-04")
        ],
    ),
    "item_return_rates": (
        "order_date in ('2024-12-31', '2025-04-20') or order_date = '2025-04-01' and row_kind = 'anchor_total'",
        "row_kind team anchor_name item_id origin_gmv return_rate",
        [
            ("item", "Ann", "Ann", "jam", 1000, 0.0),
            ("item_total", "Ann", None, None, 1000, 0.0),
            ("anchor", "Ann", "Ann", None, 1000, 0.0),
            ("anchor", "Ann", "Bo", None, 600, 0.0),
            ("anchor_total", "Ann", None, None, 1600, 0.0),
            (
                "anchor_total",
                "Ann",
                None,
                None,
                Decimal("30000.02"),
                10000.01 / 30000.02,
            ),
        ],
    ),
    "category_sales": (
        "true",
        "category_one category_two category_three anchor_name order_date return_rate commission_rate",
        [("food", " tea", " tea", "Ann", APRIL_1, 0.5, 20 / 10000.01)],
    ),
    "item_commission_rates": (
        "true",
        "order_date account_id commission_rate service_rate by_anchor link_status",
        [
            (APRIL_1, 1, Decimal("0.1"), 0, 0, "refused"),
            (APRIL_1, 2, 0, 0, 0, "refused"),
            (MARCH_31, 1, 0, 0, 0, "refused"),
        ],
    ),
    "unprocessed_items": (
        "true",
        "*",
        [("jam", "jam", "Ann, Bo", 1500, date(2024, 12, 31))],
    ),
    "bd_anchor_coverage": (
        "true",
        "*",
        [
            (date(2024, 11, 4), "Cy", "Bo", 0, 0, 1, 0.0),
            *((MARCH_31, "Cy", anchor, 1, 1, 1, 1.0) for anchor in ("Ann", "Bo")),
        ],
    ),
    "event_session_actuals": (
        "true",
        "row_id live_date final_gmv commission",
        [(1, APRIL_20, 600, 20), (2, APRIL_20, 600, 20), (3, APRIL_20, None, None)],
    ),
    "warehouse_intraday_update": (
        "order_date = '2025-04-15'",
        "stage_no table_name row_count gmv commission",
        [
            *((1, name, 1, 100, 10) for name in LIVE_TABLES),
            *((2, name, 1, 100, Decimal("11.5")) for name in LIVE_TABLES),
            *(
                (3, name, 1, 100, Decimal("11.5"))
                for name in ("dwd_orders", "dws_slice_recreation")
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures by job name. Jobs run concurrently because one small job leaves most cores idle."""

    def run_job(name: str, data_dir: str, condition: str, columns: str) -> list:
        return (
            jobs[name](spark, data_dir)
            .filter(condition)
            .select(*columns.split())
            .collect()
        )

    jobs = find_jobs()
    pool = ThreadPoolExecutor(6)
    futures = {}
    for tables, cases in ((SALES, SALES_CASES), (CATALOGUE, CATALOGUE_CASES)):
        data_dir = write_inputs(tmp_path_factory.mktemp("borders"), **tables)
        futures |= {
            name: pool.submit(run_job, name, data_dir, *case[:2])
            for name, case in reversed(cases.items())
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CATALOGUE_CASES | SALES_CASES)
def test_job_returns_expected_rows_for_edge_cases(results, name):
    assert_same_rows(results[name].result(), (CATALOGUE_CASES | SALES_CASES)[name][2])
