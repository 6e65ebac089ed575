"""Generate small raw input tables in which nearly every row is an edge case.

All names, IDs and texts are synthetic, and malformed payloads and values are intentional. Values are drawn from
small ranges, so ties, duplicates, overlaps and boundary values are common. Any optional field may be null.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import at, to_epoch_millis

USERS = ["admin", "u1", "u2", "u3", "u4", "u5", "u6", "u7", "u8", "u9"]
NAMES = [
    "Ann",
    "ann",
    "Bo, Jr.",
    "Çelik",
    'Dee "D"',
    "晓雨",
    "slices",
    "Ann Lee",
    "😀 Eve",
    "Ｆay",
]
ACCOUNTS = list(range(1, 15))
ITEMS = ["1", "2", "3", "10", "10 ", "11", "12", "13", "20", "21"]
TEXTS = [
    "tea",
    "Tea",
    " tea ",
    "",
    "-",
    "NULL",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "🍵",
    "Ｘ",
    '"',
    "\\N",
    "#x",
]
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2024-10-22 2024-10-23 2024-12-31 2025-01-01 2025-02-28 2025-03-01 2025-03-06 2025-03-09 2025-03-19 "
        "2025-03-20 2025-03-31 2025-04-01 2025-04-06 2025-04-07 2025-04-19 2025-04-20 2025-04-21"
    ).split()
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:30:00",
    "03:59:59.999",
    "04:00:00",
    "08:00:00",
    "10:00:00",
    "10:00:00.001",
    "22:00:00",
]
MONTHS = ["2024-12", "2025-01", "2025-03", "2025-04", "2025-13", "2025-4", "2025-04\n"]
CODES = ["1", "2", "3", "4", " 1"]


class _RandomValueGenerator(random.Random):
    def maybe(self, values, null_rate=0.08):
        return None if self.random() < null_rate else self.choice(values)

    def moment(self, null_rate=0.06) -> datetime | None:
        return (
            None
            if self.random() < null_rate
            else at(f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}")
        )

    def epoch(self, timestamp: datetime) -> int | None:
        return (
            self.choice([0, None, to_epoch_millis(timestamp) * 1000, -(2**63)])
            if self.random() < 0.04
            else to_epoch_millis(timestamp)
        )

    def user(self) -> str | None:
        return self.maybe([*USERS, *USERS, "gone", "", " u1"])

    def money(self, *amounts: str) -> Decimal | None:
        return self.maybe([Decimal(amount) for amount in amounts])

    def serial(self) -> float | None:
        serial_date = (self.moment(0) - datetime(1899, 12, 30)) / timedelta(days=1)
        return self.maybe(
            [serial_date] * 12
            + [float("nan"), float("inf"), 1e300, -1e6, 2958465.9999999]
        )


def _with_duplicates(rng: _RandomValueGenerator, rows: list[dict]) -> list[dict]:
    numbered_rows = [
        {**row, "arrival_no": 7 * index - 70} for index, row in enumerate(rows)
    ]
    return numbered_rows + rng.sample(numbered_rows, len(numbered_rows) // 20)


def _polls(rng: _RandomValueGenerator) -> tuple[list[dict], list[dict]]:
    affiliate_rows, leader_rows, oid = [], [], 0
    for group_size in [70] * 12 + [14] * 30 + [1] * 400:
        account_id = rng.maybe([*ACCOUNTS, 99], 0.03)
        created_at = rng.moment(0)
        shipped_rate = rng.random()
        item = {"item_id": rng.maybe(ITEMS, 0.04), "item_title": rng.maybe(TEXTS)}
        for oid in range(oid + 1, oid + 1 + group_size):
            for _ in range(rng.choice([1, 1, 2, 3])):
                updated_at = created_at + timedelta(
                    hours=rng.choice([0, 2, 24, 49, 480])
                )
                version = {
                    "oid": rng.maybe([oid], 0.02),
                    "fetched_at": rng.choice(
                        [
                            at("2025-03-21 01:00"),
                            at("2025-04-20 22:00"),
                            at("2025-04-21"),
                        ]
                    ),
                    "cps_order_status": rng.maybe([30, 40, 50, 60, 60, 80, 80, 7]),
                    "send_status": rng.maybe(
                        [int(rng.random() < shipped_rate)] * 9 + [5], 0.02
                    ),
                    "order_trade_amount": rng.maybe(
                        [0, 20000, 50000, 125005, 99999, -300]
                    ),
                    "settlement_amount": rng.maybe([0, 999]),
                    "order_create_time": rng.epoch(
                        created_at if rng.random() < 0.95 else rng.moment(0)
                    ),
                    "send_time": rng.epoch(
                        created_at
                        + timedelta(seconds=rng.choice([-90, 0, 86400, 259259, 259260]))
                    ),
                    "settlement_success_time": rng.epoch(rng.moment(0)),
                    "update_time": rng.epoch(updated_at),
                }
                product = {
                    **item,
                    "num": rng.maybe([0, 1, 2]),
                    "seller_id": rng.maybe(["s1", "s2", ""]),
                    "commission_rate": rng.maybe([0, 100, 125]),
                    "estimated_income": rng.maybe([0, 1801]),
                }
                affiliate_fields = {
                    "distributor_id": account_id,
                    "buyer_open_id": rng.maybe(["", *map(str, range(200))]),
                    "settlement_biz_type": rng.maybe([1, 1, 1, 2, 9]),
                    "pay_time": rng.maybe(
                        [
                            -62135625600001,
                            -62135625600000,
                            253402271999999,
                            253402272000000,
                            1,
                        ]
                    ),
                    "product_view": rng.maybe(
                        [[product]] * 30 + [[], [None, product], [product, {}]], 0.02
                    ),
                }
                if rng.random() < 0.95:
                    affiliate_rows.append({**version, **affiliate_fields})
                if rng.random() < 0.5:
                    leader_rows.append(
                        {
                            **version,
                            **_random_fee(rng),
                            "product_view": rng.maybe([[item]]),
                        }
                    )
    rng.shuffle(affiliate_rows)
    return _with_duplicates(rng, affiliate_rows), _with_duplicates(rng, leader_rows)


def _random_fee(rng: _RandomValueGenerator) -> dict:
    return {
        "activity_id": rng.maybe(CODES),
        "promotion_id": rng.maybe([*ACCOUNTS, 70, 71]),
        "promotion_type": rng.maybe([0, 1, 2, 3]),
        "regimental_promotion_rate": rng.maybe([0, 35]),
        "regimental_promotion_amount": rng.maybe([0, 123457]),
        "expend_regimental_settle_amount": rng.maybe([0, 1001]),
    }


def _random_crawled_line(rng: _RandomValueGenerator, num_orders: int) -> dict:
    feed = rng.choice(
        [
            "commission_income",
            "recreation",
            "mcn_order",
            "mcn_order",
            "fake_order",
            "other",
        ]
    )
    amounts = [
        "1",
        "-2.5",
        "3.25",
        "4.125",
        "",
        "-",
        " 5",
        "5\n",
        "1e2",
        "１２",
        "1234567890123",
        ".5",
        "¥1,000.00",
    ]
    valid_times = ["2025-03-09 02:30:00"] * 9 + [
        "2024-09-30 23:59:59",
        "2025-04-22 00:00:00",
        "2025-01-01 00:00:00",
    ] * 3
    invalid_times = [
        "",
        "-",
        "2025-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01T00:00:00",
        "2025-1-1 00:00:00",
    ]
    paths = [
        f"{feed}/{folder}/a.csv" for folder in ("7", "007", "x7", "", "9" * 20)
    ] + ["a", "a/8"]
    return {
        "feed": feed,
        "file_path": rng.choice(paths),
        "oid": rng.maybe(range(num_orders + 20), 0.04),
        "author_id": rng.maybe([*ACCOUNTS, 80]),
        "author_name": rng.maybe(TEXTS),
        "mcn_id": rng.maybe(["m1", "-", ""]),
        "order_status": rng.maybe(TEXTS),
        "item_title": rng.maybe(TEXTS),
        "order_create_time": rng.maybe(valid_times + invalid_times),
        **{
            column: rng.maybe(amounts)
            for column in (
                "order_trade_amount",
                "estimated_income",
                "settlement_amount",
            )
        },
    }


def _random_payload(rng: _RandomValueGenerator) -> dict:
    def random_timestamp() -> object:
        epoch_ms = to_epoch_millis(rng.moment(0) + timedelta(days=rng.choice([0, 1])))
        return rng.maybe(
            [
                epoch_ms,
                epoch_ms,
                str(epoch_ms),
                0,
                "soon",
                f" {epoch_ms}",
                epoch_ms * 1000,
            ]
        )

    fields = {
        "activityId": rng.maybe([1, 2, 10, 3, 4, 5, 6, 7, "x", 1.5]),
        "itemId": rng.maybe([1, 2, 3, 10, 20]),
        "activityItemDataView": rng.maybe(
            [{}, {"applyItemCount": "many", "auditPassItemCount": 2}, 5]
        ),
        "promoterId": rng.maybe([[], [3, 1, 3], [None, 2]]),
        "contact": rng.maybe([[], ["b", "a"], [""]]),
        "itemCategoryName": rng.maybe(["a", "a>b", "a> b>c", "a>b>c>d", ">", ""], 0.3),
        **{
            name: random_timestamp()
            for name in ("activityBeginTime", "activityEndTime", "itemApplyTime")
        },
        **{name: rng.maybe(TEXTS) for name in ("activityTitle", "itemTitle", "tips")},
        **{
            name: rng.maybe([1, 2, 3, 4, 4, 5, "?"])
            for name in ("activityType", "activityStatus", "itemAuditStatus")
        },
        **{
            name: rng.maybe([0, 15, 250, "n/a"])
            for name in ("sellerId", "preActivityId", "itemPrice", "itemStock")
        },
        **{
            name: rng.maybe([0, 15])
            for name in ("itemCommissionRate", "investmentPromotionRate")
        },
    }
    included_fields = {
        key: value for key, value in fields.items() if rng.random() > 0.05
    }
    text = json.dumps(included_fields, indent=rng.maybe([1], 0.8))
    payload = rng.maybe(
        [text] * 20 + [text[:-9], f"{text} junk", f"[{text}]", "", "<html>"], 0.02
    )
    return {
        "feed": rng.choice(["activity", "listing", "listing"]),
        "fetched_at": rng.moment(0),
        "payload": payload,
    }


def _random_product_version(rng: _RandomValueGenerator, version_id: int) -> dict:
    return {
        "version_id": version_id,
        "product_id": rng.randrange(60),
        "supplier_id": rng.maybe(range(14)),
        "by_anchor": rng.maybe([0, 0, 0, 0, 1, 1, 2], 0.04),
        "class_codes": rng.maybe(["1", "1,2", "2, 1", "3,9", ",", ""]),
        "is_sale": rng.maybe([0, 1, 1]),
        "settle_way": rng.maybe([0, 1, 2, 3]),
        "status_code": rng.maybe(
            [-1, 1, 2, 2, 8, 9, 10, 11, 11, 12, 14, 14, 20, 20, 25]
        ),
        "price_sale": rng.money("9.90", "0.00", "120.05"),
        "com_ratio": rng.money("12.55", "30.00"),
        "wh_count": rng.maybe([0, 3]),
        "reviewed_at": rng.moment(),
        "created_at": rng.choice(
            [rng.moment()] * 5 + [at("2024-04-06 23:59:59.999999"), at("2024-04-07")]
        ),
        "updated_at": rng.moment(),
        **{
            name: rng.user()
            for name in ("user_id", "editor_id", "anchor_id", "anchor_live")
        },
        **{
            name: rng.maybe(TEXTS)
            for name in ("product_name", "brand", "mfr_name", "detail_text")
        },
    }


def _random_action(rng: _RandomValueGenerator, log_id: int) -> dict:
    target_kind = rng.choice(["product"] * 16 + ["supplier", "handover", "other"])
    common_codes = [
        (1, 3),
        (1, 4),
        (1, 5),
        (1, 14),
        (1, 14),
        (0, 4),
        (3, 9),
        (3, 10),
        (3, 20),
        (12, 20),
        (12, 23),
        (4, 11),
    ]
    act_code, result_code = (
        rng.choice(common_codes)
        if rng.random() < 0.7
        else (rng.maybe(range(16)), rng.maybe(range(-1, 26)))
    )
    return {
        "log_id": log_id,
        "target_kind": target_kind,
        "target_id": rng.maybe(
            [int(rng.random() ** 2 * (50 if target_kind == "product" else 14))], 0.03
        ),
        "user_id": rng.choice([rng.user()] * 5 + ["admin"]),
        "taker_id": rng.maybe(USERS[1:3]),
        "act_code": act_code,
        "result_code": result_code,
        "special": rng.maybe([0, 1, 2]),
        "status_code": rng.maybe([1, 1, 0]),
        "deny_type_1": rng.maybe(["", "", "1", "2", "3,2,3", "9, 1"]),
        "deny_type_2": rng.maybe(["", "", "4"]),
        "advice": rng.maybe(TEXTS),
        "created_at": rng.choice(
            [rng.moment()] * 30 + [at("1999-05-01"), at("2100-01-01 00:00:00.5")]
        ),
        "updated_at": rng.moment(),
    }


def _random_sheet_row(rng: _RandomValueGenerator, sheet: str) -> dict:
    is_keyed_by_item = sheet in ("item_owner", "offline_item")
    return {
        "sheet": sheet,
        "month_text": rng.maybe(MONTHS),
        "sheet_date": rng.maybe([*DAYS, date(2023, 10, 31)]),
        "person": rng.maybe([*NAMES, "", "unassigned"]),
        "account_id": rng.maybe(
            ACCOUNTS[::2] if sheet == "slice_account" else ACCOUNTS
        ),
        "ref_id": rng.maybe(
            [f"#{item}" for item in ITEMS]
            if sheet == "owner_fix"
            else ITEMS if is_keyed_by_item else CODES
        ),
        "caption": rng.maybe(["A", "B", "C", "x>y", "Ann", ""], 0.15),
        "start_serial": rng.serial(),
        "end_serial": rng.serial(),
        "amount1": rng.money(
            "0", "1", "2", "3", "4", "2.5", "0.125", "-0.045", "12500", "9999.995"
        ),
        "amount2": rng.money("0", "6", "22", "300", "900"),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw input table. The output is deterministic for a given seed."""
    rng = _RandomValueGenerator(seed)
    affiliate_rows, leader_rows = _polls(rng)
    sheet_sizes = {
        **dict.fromkeys(
            ["gmv_target", "item_owner", "special_rate", "ad_spend", "ad_award"], 80
        ),
        **dict.fromkeys(
            [
                "bd_target",
                "contest_sales",
                "slice_account",
                "report_start",
                "event_session",
            ],
            30,
        ),
        **dict.fromkeys(
            [
                "bd_team",
                "owner_fix",
                "category",
                "supplier_class",
                "review_qc",
                "review_cost",
            ],
            10,
        ),
        **dict.fromkeys(
            ["anchor_merge", "submitter_alias", "slice_activity", "offline_item"], 4
        ),
    }
    sheets = [sheet for sheet, size in sheet_sizes.items() for _ in range(size)]

    def random_audit_timestamps() -> dict:
        return {"created_at": rng.moment(), "updated_at": rng.moment()}

    def random_live_session(session_id: int) -> dict:
        start = rng.moment(0) - timedelta(hours=rng.choice([0, 0, 1, 30]))
        return {
            "session_id": session_id,
            "feed": rng.choice(["plan", "record"]),
            "account_id": rng.maybe([1, 1, 1, 1, 2, 2, 3, 4, 5, 6]),
            "start_time": rng.maybe([start]),
            "end_time": rng.maybe(
                [start + timedelta(hours=hours) for hours in (-1, 0, 1, 1, 4, 30, 200)]
            ),
            "live_name": rng.maybe(TEXTS),
            "status_code": rng.maybe([1, 1, 1, 0]),
            **{
                role: rng.maybe(["", "u1", "u2,u1,u2", "u3, u4,gone,", ","])
                for role in ("live_anchor", "live_staff", "live_operate")
            },
        }

    return {
        "cps_orders": affiliate_rows,
        "leader_orders": leader_rows,
        "crawled_orders": _with_duplicates(
            rng, [_random_crawled_line(rng, 1660) for _ in range(1000)]
        ),
        "activity_payloads": _with_duplicates(
            rng, [_random_payload(rng) for _ in range(200)]
        ),
        "product_versions": [
            _random_product_version(rng, version_id) for version_id in range(220)
        ],
        "action_log": [_random_action(rng, log_id) for log_id in range(600)],
        "sheet_rows": [
            {"row_id": row_id, **_random_sheet_row(rng, sheet)}
            for row_id, sheet in enumerate(sheets)
        ],
        "live_sessions": [random_live_session(session_id) for session_id in range(300)],
        "supplier_firms": [
            {
                "supplier_id": supplier_id,
                "supplier_name": rng.maybe(TEXTS),
                "firm_type": rng.maybe(["dealer", "Dealer", "manufacturer"]),
                "user_id": rng.user(),
                "commerce": rng.maybe(USERS[1:4]),
                "class_ids": rng.maybe([[], ["2", "1", "2"], ["9"], [None, "3", "4"]]),
                "contract": rng.maybe(["[]", "", "[ ]", '["a.pdf"]']),
                "status_code": rng.maybe([5, 5, 5, -1, 13, 7]),
                **random_audit_timestamps(),
            }
            for supplier_id in range(12)
        ],
        "item_links": [
            {
                "link_id": link_id,
                "item_id": rng.maybe(ITEMS[:-2]),
                "by_anchor": rng.maybe([0, 0, 1]),
                "product_id": rng.maybe(range(62), 0.15),
                "selected_product_id": rng.maybe(range(62), 0.15),
                "selected_settle": rng.maybe([0, 1, 2]),
                "status_code": rng.maybe([0, 1, 1, 1, 2, 5]),
                **random_audit_timestamps(),
            }
            for link_id in range(40)
        ],
        "staff_users": [
            {
                "user_id": user_id,
                "user_name": rng.maybe(NAMES),
                "user_role": rng.maybe(["anchor", "bd", "cost", "cost", "admin"]),
                "status_code": rng.maybe([0, 1, 2]),
                **random_audit_timestamps(),
            }
            for user_id in USERS
        ],
        "shop_accounts": [
            {
                "account_id": account_id,
                "status_code": rng.maybe([0, 1, 2]),
                "anchor_type": "mcn" if account_id > 10 else rng.maybe(["signed"]),
                "anchor_status": rng.maybe([1, 2, 3, 4]),
                "line_code": (
                    2 if account_id > 12 else rng.maybe([0, 1, 1, 1, 1, 2, 3, 9])
                ),
                "anchor_commission_rate": rng.money("0.7"),
                "organization_commission_rate": rng.money("0.3", "0.625"),
                "updated_at": rng.moment(0.2),
                "anchor_updated_at": rng.moment(0.2),
                **{
                    role: rng.user()
                    for role in (
                        "anchor_id",
                        "group_leader",
                        "specific_bd",
                        "specific_op",
                        "other_commission_belong",
                    )
                },
            }
            for account_id in ACCOUNTS
        ],
    }


def with_hot_keys(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables skewed so that one order and one product hold a third or more of their tables' rows."""

    def skew_table(
        table_name: str, sequence_column: str, key_column: str
    ) -> list[dict]:
        return [
            {**row, key_column: 1} if row[sequence_column] % 3 == 0 else row
            for row in tables[table_name]
        ]

    return {
        **tables,
        "cps_orders": skew_table("cps_orders", "arrival_no", "oid"),
        "product_versions": skew_table("product_versions", "version_id", "product_id"),
        "action_log": skew_table("action_log", "log_id", "target_id"),
    }
