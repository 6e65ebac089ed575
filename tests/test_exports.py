"""Tests for loading CSV exports by header name. All files are synthetic, and malformed lines are intentional."""

from decimal import Decimal
from pathlib import Path

from showledger.cli import main
from showledger.jobs.exports import crawled_export_load, classify_lines, load_exports
from showledger.jobs.intraday import SUMMED, bootstrap_store
from showledger.plans.warehouse import Warehouse
from tests.support import (
    LIVE_ACCOUNT,
    assert_same_rows,
    at,
    get_file_mtimes,
    poll,
    power_cut,
    write_inputs,
)


def write_export_files(folder: Path, **files: str) -> str:
    for feed in ("commission_income", "recreation/7"):
        (folder / feed).mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / "recreation/7" / f"{name} [1+1].csv").write_bytes(text.encode())
    return str(folder)


def test_loads_reordered_translated_and_extra_columns_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    landing_dir = write_export_files(
        tmp_path,
        plain='arrival_no,oid,item_title\n1,5,old\n2,6,"a,""b""\r\nc"\n3,6\n4,6,x,"y\nz"\n5,-,keyless\n',
        chinese='\ufeff"序号",下单时间, 订单金额(元) ,订单编号\r\n6,2025-03-01 12:00:00,1.5,5\r\n7,soon,¥2,8\r\n',
        extra='oid,"gift\nnote",arrival_no,订单编号\n9,none,8,77',
        header_only="arrival_no,oid\n",
        empty="",
    )
    lines_df = crawled_export_load(spark, landing_dir, store.folder.path)
    assert_same_rows(
        lines_df.select(
            "arrival_no",
            "outcome",
            "oid",
            "item_title",
            "order_create_time",
            "order_trade_amount",
        ),
        [
            (1, "superseded", 5, "old", None, None),
            (2, "current", 6, 'a,"b"\r\nc', None, None),
            (3, "broken", None, None, None, None),
            (4, "broken", None, None, None, None),
            (5, "keyless", None, "keyless", None, None),
            (6, "current", 5, None, at("2025-03-01 12:00"), Decimal("1.5")),
            (7, "current", 8, None, None, None),
            (8, "current", 9, None, None, None),
        ],
    )
    malformed_df = store.table("export_recreation_broken").read()
    assert_same_rows(
        malformed_df.selectExpr("contains(file, 'plain')", "raw_text"),
        [(True, "3,6"), (True, '4,6,x,"y\nz"')],
    )
    current_by_oid = {
        row.oid: row for row in store.table("export_recreation").read().collect()
    }
    assert current_by_oid.keys() == {5, 6, 8, 9} and current_by_oid[9].extras == [
        ("gift\nnote", "none"),
        ("订单编号", "77"),
    ]


def test_interrupted_load_is_retried_and_later_loads_read_only_new_files(
    spark, store, tmp_path
):
    header_mappings = {
        "recreation": {"n": "arrival_no", "order": "oid", "income": "estimated_income"}
    }
    landing_dir = write_export_files(tmp_path, monday="n,order,income\n2,5,1\n3\n")
    with power_cut("export_recreation_lines"):
        load_exports(store, landing_dir, header_mappings)
    load_exports(store, landing_dir, header_mappings)
    mtimes_before = get_file_mtimes((store.folder / "tables").path)
    load_exports(store, landing_dir, header_mappings)
    assert get_file_mtimes((store.folder / "tables").path) == mtimes_before

    load_exports(
        store,
        write_export_files(tmp_path, backfill="order,n\n5,1\n6,0\n"),
        header_mappings,
    )
    expected = [
        (0, "current", 6, None),
        (1, "superseded", 5, None),
        (2, "current", 5, 1),
        (3, "broken", None, None),
    ]
    assert_same_rows(classify_lines(store, "recreation").drop("feed"), expected)
    assert store.table("export_recreation_broken").read().count() == 1


def test_loaded_lines_move_orders_from_sales_to_slices(spark, store, tmp_path):
    polls = [poll(oid, oid, f"2025-03-0{oid} 12:00", "2025-03-09") for oid in (1, 2, 3)]
    data_dir = write_inputs(
        tmp_path / "raw", cps_orders=polls, shop_accounts=[LIVE_ACCOUNT]
    )
    bootstrap_store(Warehouse(spark, data_dir), store, SUMMED)
    landing_dir = write_export_files(
        tmp_path / "in",
        clips="下单时间,订单编号,序号\n2025-03-01 12:00:00,1,1\n2025-03-03 12:00:00,3,3,?\n",
    )
    commission_csv = "创作者ID,序号,订单ID,下单时间\n70,2,2,2025-03-02 12:00:00\n"
    Path(landing_dir, "commission_income/a.csv").write_text(
        commission_csv, encoding="utf-8"
    )

    crawled_export_load(spark, landing_dir, store.folder.path)
    assert_same_rows(
        store.table("dws_sales_daily").read().selectExpr("day(order_date)"), [(3,)]
    )
    assert_same_rows(
        store.table("dws_slices").read().select("port", "partner_id"),
        [("B", "-"), ("C", "70")],
    )
    assert_same_rows(
        store.table("ods_recreation").read().select("oid", "account_id"), [(1, 7)]
    )


def test_cli_loads_landing_directory(spark, tmp_path, capsys):
    main(
        [
            "crawled_export_load",
            write_export_files(tmp_path, one="arrival_no,oid\n1,5\n"),
        ]
    )
    assert "current" in capsys.readouterr().out


def test_overwritten_file_replaces_its_lines_despite_crash(spark, store, tmp_path):
    header_mappings = {
        "recreation": {"n": "arrival_no", "order": "oid", "income": "estimated_income"}
    }
    initial_files = {
        "kept": "n,order,income\n1,5,1\n",
        "mended": "n,order,income\n2,5,2\n3,6,3\n4,7,4\n5\n",
    }
    load_exports(
        store,
        write_export_files(tmp_path, **initial_files, emptied="n,order\n6,8\n7\n"),
        header_mappings,
    )

    # Delete line 2, change the income on line 3 and the order ID on line 4, and fill in the missing fields on line 5.
    landing_dir = write_export_files(
        tmp_path, mended="n,order,income\n3,6,30\n4,9,4\n5,10,5\n", emptied="n,order\n"
    )
    with power_cut("export_recreation_lines"):
        load_exports(store, landing_dir, header_mappings)
    load_exports(store, landing_dir, header_mappings)

    expected = [(1, 5, 1), (3, 6, 30), (4, 9, 4), (5, 10, 5)]
    assert_same_rows(
        store.table("export_recreation")
        .read()
        .select("arrival_no", "oid", "estimated_income"),
        expected,
    )
    assert_same_rows(
        classify_lines(store, "recreation").drop("feed"),
        [(n, "current", *fields) for n, *fields in expected],
    )
    assert store.table("export_recreation_broken").read().isEmpty()
