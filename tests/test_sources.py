"""Tests for stored tables, landed files and report sheets. All malformed strings are synthetic."""

import shutil
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from showledger.files import Location
from showledger.scratch import materialize, create_temp_dir
from showledger.sources.formats import CSV, JSON, PARQUET
from showledger.sources.raw import SourceError, check_sources, source_path
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable
from tests.odd_inputs import TEXTS
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    frame,
    read_sheet_rows,
    write_inputs,
)

KEY_VALUE_SCHEMA = "k int, v string"
DAILY_SCHEMA = "day date, v string"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


def test_failed_write_leaves_previous_version_readable(spark, store):
    store.table("t").replace(frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]), {"run": 1})
    with pytest.raises(Exception, match="disk full"):
        store.table("t").replace(
            spark.range(1).selectExpr("1 as k", "string(raise_error('disk full')) v"),
            {"run": 2},
        )
    assert_same_rows(store.table("t").read(), [(1, "a")])
    assert store.table("t").notes == {"run": 1}


def test_readers_and_snapshots_are_isolated_from_later_writes(spark, store):
    original_df = store.save("t", frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    store.table("t").freeze_as(store.table("snapshot"))
    assert_same_rows(store.save("t", frame(spark, KEY_VALUE_SCHEMA, [])), [])
    assert_same_rows(original_df, [(1, "a")])
    assert_same_rows(store.table("snapshot").read(), [(1, "a")])
    assert len(store.table("t").superseded_writes()) == 1


def test_concurrent_write_is_rejected(spark, store):
    first_writer = store.table("t")
    second_writer = store.table("t")
    first_writer.replace(frame(spark, KEY_VALUE_SCHEMA, [(1, "first")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(frame(spark, KEY_VALUE_SCHEMA, [(1, "second")]))
    assert_same_rows(store.table("t").read(), [(1, "first")])


def test_replace_days_drops_empty_partitions_and_preserves_earlier_files(spark, store):
    table = store.table("t")
    table.replace_days(
        frame(
            spark, DAILY_SCHEMA, [(MONDAY, "old"), (TUESDAY, "old"), (WEDNESDAY, "old")]
        ),
        "day",
    )
    monday_files = {file for file in table.read().inputFiles() if str(MONDAY) in file}
    mtimes_before = get_file_mtimes(table.folder.path)

    table.replace_days(
        frame(spark, DAILY_SCHEMA, [(MONDAY, "new"), (WEDNESDAY, "new")]),
        "day",
        TUESDAY,
    )
    assert_same_rows(table.read(), [(MONDAY, "old"), (WEDNESDAY, "new")])
    table.replace_days(frame(spark, DAILY_SCHEMA, []), "day", TUESDAY)
    assert set(table.read().inputFiles()) == monday_files
    assert mtimes_before.items() <= get_file_mtimes(table.folder.path).items()


def test_upsert_rewrites_only_directories_with_changed_keys(spark, tmp_path):
    table = StoredTable(Location(spark, tmp_path / "a table"))
    for rows in ([(1, "a"), (2, "a")], [(10, "a"), (None, "a")], [(20, "a")]):
        table.append(frame(spark, KEY_VALUE_SCHEMA, rows).coalesce(1))
    files_before = set(table.read().inputFiles())

    changes_df = frame(spark, KEY_VALUE_SCHEMA, [(None, "b"), (30, "b")])
    assert_same_rows(table.read_near(changes_df, ["k"]), [(10, "a"), (None, "a")])
    table.upsert(changes_df, ["k"])
    assert len(files_before & set(table.read().inputFiles())) == 2
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(40, "c")]), ["k"])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(2, "d"), (30, "d")]), ["k"])
    assert_same_rows(
        table.read(),
        [(1, "a"), (2, "d"), (10, "a"), (None, "b"), (20, "a"), (30, "d"), (40, "c")],
    )


def test_append_rewrites_no_files_regardless_of_log_length(spark, store):
    table = store.table("t")
    table.append(frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    (first_path,) = table.paths
    existing_paths = [f"{first_path}-{i}" for i in range(600)]
    for copy_path in existing_paths:
        shutil.copytree(
            (table.folder / first_path).path, (table.folder / copy_path).path
        )
    table._commit(table.read().schema, existing_paths)
    table.append(frame(spark, KEY_VALUE_SCHEMA, [(2, "a")]))
    assert table.paths[:-1] == existing_paths and table.read().count() == 601


def test_single_key_upsert_write_amplification_does_not_grow_with_table_size(
    spark, store, monkeypatch
):
    monkeypatch.setattr("showledger.sources.tables.RANGE_ROWS", 1024)
    bytes_written = []
    for row_count in (12_000, 120_000):
        table = store.table(f"of_{row_count}")
        table.replace(
            spark.range(row_count).selectExpr("int(id) as k", "sha1(string(id)) as v"),
            keys=["k"],
        )
        mtimes_before = get_file_mtimes(table.folder.path)
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(7, "changed")]), ["k"])
        new_files = get_file_mtimes(table.folder.path).keys() - mtimes_before.keys()
        bytes_written.append(
            sum(path.stat().st_size for path in new_files if path.suffix == ".parquet")
        )
        assert table.read().count() == row_count
    assert bytes_written[1] < 1.1 * bytes_written[0]


@pytest.mark.parametrize("file_format", [CSV, JSON], ids=["csv", "json"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@example([*TEXTS, None, '""', '\\"', "\r", "\n\n", '"\0', "\ufeffx", "x" * 300_000])
@given(st.lists(st.text(" ,\"'\\\r\n\t\0#aé🍵\u2028"), min_size=40, max_size=40))
def test_file_format_round_trips_strings_numbers_and_timestamps(
    spark, file_format, texts
):
    schema = "before string, n int, amount decimal(18,2), t timestamp_ntz, after string"
    rows = [
        (text, n, Decimal("-0.10"), at("2025-03-09 02:30:00.000001"), text)
        for n, text in enumerate(texts)
    ]
    path = (create_temp_dir(spark) / "files").path
    file_format.write(frame(spark, schema, rows), path)
    # CSV does not distinguish empty strings from nulls.
    expected = [
        [None if value == "" and file_format is CSV else value for value in row]
        for row in rows
    ]
    assert_same_rows(file_format.read(spark, schema, [path]), expected)


def test_inbox_lands_each_row_exactly_once_in_order(spark, store):
    inbox = store.inbox("feed", PARQUET)
    df = spark.range(-5, 25)
    assert len(inbox.land(df.filter("id < 10"), "id", deliveries=3)) == 3
    assert inbox.land(df.filter("id < 10"), "id") == []
    inbox.land(df, "id")
    ids_by_batch = [
        sorted(row.id for row in inbox.read(name, df.schema).collect())
        for name in inbox.deliveries()
    ]
    assert [row_id for batch in ids_by_batch for row_id in batch] == list(range(-5, 25))


def test_inbox_groups_and_orders_batches_by_custom_column(spark, store):
    inbox = store.inbox("feed", PARQUET)
    df = spark.range(40).selectExpr("id", "nullif(-(id % 4), 0) as poll")
    names = inbox.land_gradually(df, "id", 3, by=col("poll"))
    assert [
        {row.poll for row in inbox.read(name, df.schema).collect()} for name in names
    ] == [{None, -3}, {-2}, {-1}]


def test_sheet_writes_display_headers_sorted_rows_and_nulls_as_empty_cells(
    spark, store
):
    df = frame(spark, DAILY_SCHEMA, [(TUESDAY, 'a,"b"\nc'), (MONDAY, None)])
    store.sheet("s").replace(df, ["day"], {"day": "The day"})
    assert read_sheet_rows(store, "s") == [
        ["The day", "v"],
        ["2025-03-03", ""],
        ["2025-03-04", 'a,"b"\nc'],
    ]
    store.sheet("s").replace(df.filter("false"), ["day"])
    assert read_sheet_rows(store, "s") == [["day", "v"]]


def test_append_days_adds_only_later_days_without_duplicating_header(spark, store):
    for rows in (
        [(MONDAY, "first")],
        [(MONDAY, "changed"), (TUESDAY, "second")],
        [(TUESDAY, "again")],
    ):
        store.sheet("s").append_days(
            frame(spark, DAILY_SCHEMA, rows), "day", ["day"], {"v": "Text"}
        )
    assert read_sheet_rows(store, "s") == [
        ["day", "Text"],
        ["2025-03-03", "first"],
        ["2025-03-04", "second"],
    ]


def test_temp_data_is_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Store(spark).folder.path.startswith(checkpoint_dir)
    assert checkpoint_dir in materialize(spark.range(3)).inputFiles()[0]


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_check_sources_reports_missing_inputs_and_columns(spark, tmp_path):
    check_sources(spark, write_inputs(tmp_path / "whole"))
    spark.range(1).select(lit("u1").alias("user_id")).write.parquet(
        source_path(str(tmp_path), "staff_users")
    )
    with pytest.raises(
        SourceError,
        match="item_links is missing; staff_users lacks user_name, user_role",
    ):
        check_sources(spark, str(tmp_path), ["item_links", "staff_users"])
