"""Tests for full payload retention and schema drift. All payloads are synthetic, some deliberately malformed."""

import json
from datetime import date

from pyspark.sql.types import StructType

from showledger.jobs import drift
from showledger.plans import campaigns
from showledger.plans.payloads import DECLARED_FIELDS
from showledger.sources.raw import read_source
from tests.support import assert_matches_sql, assert_same_rows, at, write_inputs


def payloads(*texts_by_day: tuple[int, str | None]) -> list[dict]:
    return [
        {
            "arrival_no": arrival_no,
            "feed": "listing",
            "fetched_at": at(f"2025-03-0{day} 23:59"),
            "payload": text,
        }
        for arrival_no, (day, text) in enumerate(texts_by_day)
    ]


def test_declared_fields_match_load_schemas(spark):
    for feed, ddl in (
        ("activity", campaigns.ACTIVITY_SCHEMA),
        ("listing", campaigns.LISTING_SCHEMA),
    ):
        schema = StructType.fromDDL(ddl)
        nested_paths = {
            f"{field.name}.{name}"
            for field in schema
            for name in getattr(field.dataType, "names", ())
        }
        assert DECLARED_FIELDS[feed].keys() == {*schema.names, *nested_paths}


def test_reports_all_drift_verdicts_at_any_nesting_depth(spark, store, tmp_path):
    nested = '{"a": {"b": {"c": {"d": {"e": [{"hidden": 1}]}}}}, "a.b": {}, "": true, "ItemId": 1e400}'
    malformed = [
        None,
        "",
        "[{}]",
        '{"itemId": 1} x',
        '{"itemId": 1}] x',
        "{},{}",
        "{'itemId': 1}",
        "null",
    ]
    rows = payloads(
        (2, '{"itemId": 1, "itemId": "7", "contact": null}'),
        (2, nested),
        *((3, text) for text in malformed),
    )
    data_dir = write_inputs(tmp_path, activity_payloads=[*rows, rows[0]])
    report_df = drift.payload_schema_drift(spark, data_dir, store.folder.path)
    assert_same_rows(
        report_df.filter("verdict != 'absent' or payload_count = 1").drop(
            "feed", "fetch_day", "first_seen"
        ),
        [
            ("itemId", "string", "type_changed", 1),
            ("contact", "null", "ok", 1),
            *((path, "absent", "absent", 1) for path in ("itemId", "contact")),
            *(
                (path, "object", "undeclared", 1)
                for path in ("a", "a.b", "a.b.c", "a.b.c.d")
            ),
            ("a.b.c.d.e", "array", "undeclared", 1),
            ("", "boolean", "undeclared", 1),
            ("ItemId", "number", "undeclared", 1),
            ("", "unreadable", "unreadable", len(malformed)),
        ],
    )
    assert_matches_sql(report_df, "payload_schema_drift", data_dir)
    assert_same_rows(
        store.table(drift.UNREADABLE).read().select("payload"), zip(malformed)
    )
    nested_value_df = (
        store.table(drift.WHOLE)
        .read()
        .selectExpr("variant_get(body, '$.a.b.c.d.e[0].hidden', 'int')")
    )
    assert_same_rows(nested_value_df, [(None,), (1,)])


def test_reports_each_day_once_and_keeps_latest_listing_details(spark, store, tmp_path):
    def make_listing(item_id: int, **fields) -> str:
        return json.dumps({"activityId": 1, "itemId": item_id, **fields})

    rows = payloads(
        (2, make_listing(1, sellerNickName="old", itemLeafCategoryId=5)),
        (3, make_listing(2, sellerNickName="kept", itemLeafCategoryId=6)),
        (2, make_listing(1, sellerNickName="new")),
        (1, json.dumps({"sellerNickName": "keyless"})),
    )
    for count in (2, 4):
        data_dir = write_inputs(tmp_path / str(count), activity_payloads=rows[:count])
        report_df = drift.payload_schema_drift(spark, data_dir, store.folder.path)
    nickname_df = report_df.filter("field_path = 'sellerNickName'").selectExpr(
        "day(fetch_day)", "payload_count", "first_seen"
    )
    assert_same_rows(
        nickname_df,
        [(day, count, date(2025, 3, 1)) for day, count in ((1, 1), (2, 2), (3, 1))],
    )
    details_df = (
        store.table(drift.DETAILS)
        .read()
        .select("item_id", "seller_nick_name", "leaf_category_id")
    )
    assert_same_rows(details_df, [("1", "new", None), ("2", "kept", "6")])

    empty_df = read_source(spark, data_dir, "activity_payloads").filter("false")
    drift.ingest_payloads(store, empty_df, {"listing": {"sellerNickName": "string"}})
    verdicts_df = (
        store.table(drift.REPORT)
        .read()
        .filter("field_path = 'sellerNickName'")
        .select("verdict")
    )
    assert_same_rows(verdicts_df, [("ok",)] * 3)
