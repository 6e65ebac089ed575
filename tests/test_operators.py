"""Tests comparing the relational operators with brute-force results on skewed data."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from showledger.operators.hierarchy import find_ancestors
from showledger.operators.intervals import (
    IntervalColumns,
    resolve_interval_overlaps,
    join_intervals,
    find_period_overlaps,
)
from showledger.operators.lookups import with_name_lists
from showledger.operators.sequences import ordered_groups
from showledger.operators.totals import sum_with_totals, with_share_of_total
from showledger.operators.versions import (
    latest_with_frozen_columns,
    latest_per_key,
    upserted,
)
from tests.support import assert_same_rows, at, frame

SPAN = IntervalColumns("k", "first_at", "last_at")
INTERVAL_SCHEMA = "k int, first_at timestamp_ntz, last_at timestamp_ntz"


def hour(offset):
    return None if offset is None else at("2025-03-08") + timedelta(hours=offset)


def contains(interval, key, time):
    return (
        None not in (*interval, key, time)
        and interval[0] == key
        and interval[1] <= time <= interval[2]
    )


@pytest.fixture(scope="module")
def timeline():
    """Return points and intervals: short ones skewed toward key 1, plus very long, reversed and partly null ones."""
    rng = random.Random(3)
    short = {
        (rng.choice([1, 1, 1, 2]), start): start + rng.randrange(4)
        for start in rng.sample(range(200), 50)
    }
    edge_cases = {
        (1, -90_000): 20,
        (1, 150.5): 900_000,
        (1, 40.5): 30,
        (1, None): 60,
        (3, 5): None,
        (None, 0): 200,
    }
    intervals = [
        (key, hour(start), hour(end))
        for (key, start), end in {**short, **edge_cases}.items()
    ]
    points = [
        (key, hour(offset))
        for key in (1, 2, 3, None)
        for offset in (*range(-5, 210), -99_999, 999_999, None)
    ]
    return points, intervals


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_interval_join_matches_brute_force(spark, timeline, how):
    points, intervals = timeline
    matches = {
        point: [interval[1:] for interval in intervals if contains(interval, *point)]
        for point in points
    }
    expected = {
        "inner": [(*point, *bounds) for point in points for bounds in matches[point]],
        "left": [
            (*point, *bounds)
            for point in points
            for bounds in matches[point] or [(None, None)]
        ],
        "left_semi": [point for point in points if matches[point]],
        "left_anti": [point for point in points if not matches[point]],
    }
    points_df = frame(spark, "k int, t timestamp_ntz", points)
    intervals_df = frame(spark, INTERVAL_SCHEMA, intervals)
    assert_same_rows(
        join_intervals(points_df, "t", intervals_df, SPAN, how), expected[how]
    )


def test_overlaps_resolve_to_interval_with_latest_start(spark, timeline):
    points, intervals = timeline
    segments = resolve_interval_overlaps(
        frame(spark, INTERVAL_SCHEMA, intervals), SPAN
    ).collect()
    for point in points:
        starts = sorted(
            interval[1] for interval in intervals if contains(interval, *point)
        )
        actual = [
            row.first_at
            for row in segments
            if contains((row.k, row.stretch_start, row.stretch_end), *point)
        ]
        assert actual == starts[-1:]


def test_period_overlap_counts_match_brute_force(spark):
    rng = random.Random(4)
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(70)]
    periods = [
        (1, days[start], days[start + rng.randrange(6)])
        for start in rng.choices(range(60), k=25)
    ]
    segments = find_period_overlaps(
        frame(spark, "k int, first_at date, last_at date", periods), SPAN
    ).collect()
    pair_count = sum(a[1] <= b[2] and b[1] <= a[2] for a, b in combinations(periods, 2))
    assert sum(row.new_pairs for row in segments) == pair_count
    for day in days:
        depth = sum(contains(period, 1, day) for period in periods)
        assert [
            row.depth for row in segments if row.first_at <= day <= row.last_at
        ] == [depth] * (depth > 1)


@pytest.mark.parametrize("hot_rows", [10, 10_000], ids=["split", "whole"])
def test_window_results_match_with_and_without_hot_group_splitting(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr("showledger.operators.sequences.HOT_GROUP_ROWS", hot_rows)
    rng = random.Random(5)
    keys = [1] * 6 + [2, 3, None, None]
    times = [None, 1, 1, 1, 2]
    rows = [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(["a", "b", None]))
        for row_id in range(300)
    ]
    rows.append((1, 9, 300, "only in the last piece"))
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        groups[row[0]].append(row)
    expected = []
    for group_rows in groups.values():
        for i, row in enumerate(group_rows):
            same_label = [other for other in group_rows if other[3] == row[3]]
            positions = (
                i + 1,
                len(group_rows) - i,
                same_label.index(row) + 1,
                len(same_label) - same_label.index(row),
            )
            labels = {other[3] for other in group_rows} - {None}
            preceding_max = max((other[2] for other in group_rows[:i]), default=None)
            expected.append(
                (
                    *row,
                    *positions,
                    preceding_max,
                    group_rows[i - 1][3] if i else None,
                    len(labels),
                )
            )

    ordered = ordered_groups(
        frame(spark, "k int, t int, id int, label string", rows), ["k"], ["t", "id"]
    )
    assert ("_range" in ordered.frame.columns) == (hot_rows == 10)
    numbered = ordered.numbered("n", "n_back").numbered("m", "m_back", within=["label"])
    numbered = numbered.with_greatest_before("record", col("id"))
    assert_same_rows(
        numbered.with_previous({"before": "label"})
        .with_label_count("labels", "label")
        .rows(),
        expected,
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.none() | st.integers(0, 2), st.booleans()),
        max_size=12,
    )
)
def test_latest_per_key_is_order_independent_and_idempotent(spark, data):
    schema = "k int, t int, arrival int"
    version_cols = ["t", "arrival"]
    rows = [(key, time, arrival) for arrival, (key, time, _) in enumerate(data)]
    df1, df2 = (
        frame(spark, schema, [row for row in rows if data[row[2]][2] is flag])
        for flag in (True, False)
    )
    latest_by_key = {
        row[0]: row
        for row in sorted(
            rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
        )
    }
    target_df = frame(spark, schema, [])
    for batch_df in (df1, df2, df1):
        target_df = latest_per_key(target_df.unionByName(batch_df), ["k"], version_cols)
    assert_same_rows(target_df, latest_by_key.values())


def test_upsert_replaces_entire_rows_including_nulls(spark):
    target_df, source_df = (
        frame(spark, "k int, v string", rows)
        for rows in ([(1, "a"), (None, "b")], [(None, None)])
    )
    assert_same_rows(upserted(target_df, source_df, ["k"]), [(1, "a"), (None, None)])


def test_frozen_columns_keep_first_value_even_if_null(spark):
    schema = "k int, title string, price int, born int, seen int"
    df = frame(
        spark,
        schema,
        [(1, "late", None, 9, 9), (1, None, 5, 2, 2), (1, "middle", 6, 4, 4)],
    )
    assert_same_rows(
        latest_with_frozen_columns(df, ["k"], ["title"], "born", "seen"),
        [(1, None, None, 2, 9)],
    )


def test_null_grouping_key_is_distinct_from_total_row(spark):
    df = frame(spark, "a int, b int, v bigint", [(1, None, 2), (1, 7, 3), (1, 7, None)])
    expected = [(1, None, False, 2), (1, 7, False, 3), (1, None, True, 5)]
    assert_same_rows(sum_with_totals(df, ["a", "b"], ["v"], totals=[["a"]]), expected)


def test_share_is_null_when_total_is_zero(spark):
    df = frame(spark, "v double", [(1.0,), (-1.0,)])
    assert_same_rows(with_share_of_total(df, "v", "share"), [(1.0, None), (-1.0, None)])


def test_name_lists_preserve_order_duplicates_and_unmatched_ids(spark):
    shows_df = frame(
        spark,
        "id int, crew string",
        [(1, "b,a,b"), (2, "a, a,x,c,"), (3, ""), (4, None)],
    )
    names_df = frame(
        spark, "user_id string, name string", [("a", "Ann"), ("b", "Bo"), ("c", None)]
    )
    result_df = with_name_lists(
        shows_df, "id", names_df, {"crew_names": "crew"}
    ).select("id", "crew_names")
    assert_same_rows(
        result_df, [(1, "Bo,Ann,Bo"), (2, "Ann, a,x,c,"), (3, None), (4, None)]
    )


def test_find_ancestors_handles_deep_hierarchy_with_cycle(spark):
    parents = {
        **{member: member + 1 for member in range(130)},
        130: 126,
        200: 200,
        201: None,
        202: 200,
    }
    expected = []
    for member in parents:
        chain = [member]
        while parents.get(chain[-1]) not in (None, *chain):
            chain.append(parents[chain[-1]])
        expected += [
            (member, ancestor, depth) for depth, ancestor in enumerate(chain) if depth
        ]
    ancestors_df = find_ancestors(
        frame(spark, "member int, parent int", parents.items())
    )
    assert_same_rows(ancestors_df, expected)
    assert ancestors_df.agg(F.max("steps")).first()[0] == 130
