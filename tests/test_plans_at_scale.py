"""Tests for the physical plan properties that jobs need to scale to 1000x the data."""

import re

import pytest
from pyspark.sql.functions import expr

from showledger.cli import find_jobs
from showledger.operators.lookups import join_lookup
from showledger.operators.versions import latest_per_key
from showledger.plans.warehouse import TABLES, Warehouse
from showledger.reports import company, delivery, merchandising
from showledger.session import run_in_parallel
from tests.odd_inputs import generate_edge_case_tables, with_hot_keys
from tests.support import assert_matches_sql, write_inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_table_plans_avoid_cartesian_joins_single_partitions_and_python_udfs(
    spark, odd_dir, plan_of
):
    warehouse = Warehouse(spark, odd_dir)
    for name in TABLES:
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python", plan_of(warehouse[name])
        ), name


def test_versions_are_partially_deduplicated_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(Warehouse(spark, odd_dir)["ods_orders"])
    assert re.search(
        r"Exchange hashpartitioning\(oid.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_each_joined_order_feed_is_shuffled_once(as_if_large, odd_dir, plan_of):
    plan = plan_of(Warehouse(as_if_large, odd_dir)["marked_orders"])
    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 5


def test_report_with_multiple_aggregations_deduplicates_polls_once(spark, odd_dir):
    input_files = company.company_month_to_date(spark, odd_dir).inputFiles()
    assert not any("cps_orders" in file for file in input_files)


def test_reports_prune_unused_sources_and_columns(spark, odd_dir, plan_of):
    plan = plan_of(delivery.delivery_rate_buckets(spark, odd_dir), "formatted")
    assert "product_view:array<struct<item_id:string,item_title:string>>" in plan
    assert "buyer_open_id" not in plan and "leader_orders" not in plan
    assert "EqualTo(feed,recreation)" in plan and "mcn_order" not in plan
    assert "activity_payloads" not in plan_of(
        merchandising.bd_weekly_gmv(spark, odd_dir), "formatted"
    )


def test_accounts_are_broadcast_only_when_files_are_small(
    as_if_large, odd_dir, plan_of, monkeypatch
):
    assert "Broadcast" not in plan_of(
        Warehouse(as_if_large, odd_dir)["dws_sales_daily"]
    )
    monkeypatch.undo()
    assert (
        plan_of(Warehouse(as_if_large, odd_dir)["dws_sales_daily"]).count(
            "BroadcastExchange"
        )
        == 1
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    as_if_large, plan_of
):
    session = as_if_large
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000, numPartitions=4).select(
        "id", expr("if(id % 10 < 8, 0, id) as k")
    )
    lookup_df = latest_per_key(
        session.range(20_000).selectExpr("id div 2 as k", "id as version"),
        ["k"],
        ["version"],
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["k"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_large_and_skewed_data_code_paths_match_reference_sql(as_if_large, tmp_path):
    data_dir = write_inputs(
        tmp_path, **with_hot_keys(generate_edge_case_tables(seed=2))
    )
    jobs = find_jobs()
    merge_jobs = [
        "dwd_listings",
        "dwd_orders",
        "dws_sales_incremental",
        "stream_order_dedup",
        "stream_business_day_gmv",
    ]
    window_jobs = ["audit_journey", "reviewer_turnaround", "slice_item_ranks"]

    def assert_job_matches_sql(name):
        assert_matches_sql(jobs[name](as_if_large, data_dir), name, data_dir)

    run_in_parallel(as_if_large, assert_job_matches_sql, merge_jobs + window_jobs)
