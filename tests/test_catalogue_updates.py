"""Tests that catalogue updates rewrite only the affected keys. All test data is synthetic."""

import json
from datetime import date

import pytest

from showledger.jobs import dimensions
from showledger.jobs.progress import FeedCheckpoint
from showledger.jobs.refresh import store_missing_tables
from showledger.plans.warehouse import TABLES, Warehouse
from showledger.session import run_in_parallel
from tests.support import assert_matches_sql, at, power_cut, write_inputs

CHECKED_TABLES = (
    "dwd_reviews",
    "dwd_suppliers",
    "dwd_supplier_periods",
    "dwd_item_periods",
)
ENTITY_IDS = range(14)


def handover(log_id: int, supplier_id: int, previous_owner: str) -> dict:
    event = {
        "user_id": previous_owner,
        "taker_id": f"bd{supplier_id}",
        "created_at": at("2025-03-10"),
    }
    return {
        "log_id": log_id,
        "target_kind": "handover",
        "target_id": supplier_id,
        **event,
    }


def product(version_id: int, product_id: int, supplier_id: int) -> dict:
    details = {
        "by_anchor": 0,
        "class_codes": f"c{product_id}",
        "updated_at": at("2025-03-01"),
    }
    return {
        "version_id": version_id,
        "product_id": product_id,
        "supplier_id": supplier_id,
        **details,
    }


def listing(arrival_no: int, category: str) -> dict:
    payload = json.dumps({"activityId": 1, "itemId": 10, "itemCategoryName": category})
    return {
        "arrival_no": arrival_no,
        "feed": "listing",
        "fetched_at": at("2025-04-20"),
        "payload": payload,
    }


def make_catalogue() -> dict[str, list[dict]]:
    """Build a catalogue where item n links to product n (class n) from supplier n, owned and reviewed by BD n."""
    users = [*(f"bd{n}" for n in ENTITY_IDS), "former"]
    return {
        "staff_users": [{"user_id": user, "user_name": user.title()} for user in users],
        "supplier_firms": [
            {"supplier_id": n, "commerce": f"bd{n}"} for n in ENTITY_IDS
        ],
        "action_log": [
            handover(100, 1, "former"),
            handover(101, 3, "admin"),
            *(
                {
                    "log_id": n,
                    "target_kind": "supplier",
                    "target_id": n,
                    "user_id": f"bd{n}",
                }
                for n in ENTITY_IDS
            ),
        ],
        "product_versions": [product(n, n, n) for n in ENTITY_IDS],
        "item_links": [
            {
                "link_id": n,
                "item_id": str(n),
                "selected_product_id": n,
                "status_code": 1,
            }
            for n in ENTITY_IDS
        ],
        "sheet_rows": [
            {"row_id": 0, "sheet": "category", "ref_id": "c9", "caption": "food>tea"},
            {
                "row_id": 1,
                "sheet": "item_owner",
                "sheet_date": date(2025, 3, 1),
                "ref_id": "noted",
                "person": "Ann",
            },
            {
                "row_id": 2,
                "sheet": "item_owner",
                "sheet_date": date(2025, 3, 1),
                "ref_id": "unlinked",
                "person": "Bo",
            },
        ],
        "activity_payloads": [listing(1, "home>cups")],
    }


def make_updated_catalogue() -> dict[str, list[dict]]:
    """Build a catalogue with each type of change on a different entity ID. Periods for IDs 11-13 are unaffected."""
    tables = make_catalogue()
    tables["staff_users"][0]["user_name"] = "Renamed owner"
    tables["staff_users"][-1]["user_name"] = None
    tables["supplier_firms"][2]["commerce"] = "bd13"
    tables["action_log"][1]["target_id"] = 4
    tables["action_log"].append(handover(102, 5, "bd13"))
    tables["product_versions"].append(product(100, 6, supplier_id=13))
    tables["item_links"][7]["status_code"] = 2
    tables["item_links"][8]["item_id"] = "unlinked"
    tables["sheet_rows"][0]["caption"] = "food>coffee"
    tables["sheet_rows"][1]["person"] = "Cy"
    tables["activity_payloads"].append(listing(2, "home>pots"))
    tables["staff_users"][11]["mobile"] = "000"
    tables["supplier_firms"][12]["supplier_name"] = "Renamed firm"
    return tables


@pytest.mark.parametrize("crash_after", [None, "dwd_supplier_periods"])
def test_update_rewrites_only_affected_keys_and_matches_full_refresh(
    spark, store, tmp_path, crash_after
):
    before = Warehouse(spark, write_inputs(tmp_path / "before", **make_catalogue()))
    input_tables = [*dimensions.MERGED_TABLES, "dwd_links", "dwd_products"]
    store_missing_tables(before, store, input_tables)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("showledger.sources.tables.RANGE_ROWS", 1)
        store_missing_tables(before, store, [*input_tables, *CHECKED_TABLES])
    FeedCheckpoint(store).finish(before.run_time.date())

    after = Warehouse(
        spark, write_inputs(tmp_path / "after", **make_updated_catalogue())
    )
    delivery = {source: after[source] for source in make_catalogue()}
    if crash_after:
        with power_cut(crash_after):
            dimensions.apply_dimension_delivery(after, store, delivery)
    dimensions.apply_dimension_delivery(after, store, {} if crash_after else delivery)

    def verify_and_get_untouched_keys(name: str) -> set:
        table = store.table(name)
        assert_matches_sql(table.read(), name, after.data_dir)
        initial_paths = [
            (table.folder / path).path
            for path in table.paths
            if path.startswith("write=v00000001")
        ]
        return {
            int(key)
            for key, in spark.read.parquet(*initial_paths)
            .select(*TABLES[name].keys)
            .collect()
        }

    reviews, suppliers, supplier_periods, item_periods = run_in_parallel(
        spark, verify_and_get_untouched_keys, CHECKED_TABLES
    )
    assert set(ENTITY_IDS) - reviews == {0}
    assert set(ENTITY_IDS) - suppliers == {0, 2, 11, 12}
    assert set(ENTITY_IDS) - supplier_periods == {0, 1, 2, 3, 4, 5}
    assert item_periods == {11, 12, 13}
