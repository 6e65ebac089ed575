"""Tests that compare sketches with exact results and evaluate the invalidation model on held-out orders."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from showledger.analytics.invalidation import (
    MAX_ITERATIONS,
    NUMBERS,
    order_invalidation_model,
    score,
    train,
)
from showledger.analytics.sketches import (
    QUANTILES,
    approx_sales_reach,
    approx_shipping_quantiles,
)
from tests.support import (
    assert_same_rows,
    at,
    frame,
    poll,
    run_sql,
    read_sheet_records,
    write_inputs,
)


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, samples):
    return odd_dir if request.param == "odd" else str(samples / request.param)


def test_approx_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql("exact_sales_reach", data_dir)[1]}
    estimated = {
        row[:2]: row[2:] for row in approx_sales_reach(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (orders, buyers, items) in exact.items():
        assert estimated[group] == (
            orders,
            pytest.approx(buyers, 0.03, 1),
            pytest.approx(items, 0.03, 1),
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = dict(run_sql("exact_shipping_waits", data_dir)[1])
    estimated = approx_shipping_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        waits = exact[row.seller_id]
        assert (row.order_count, row.overtime_orders) == (
            len(waits),
            sum(wait > 4320 for wait in waits),
        )
        for name, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * len(waits))
            max_rank = math.ceil((quantile + 0.005) * len(waits))
            assert row[name] in waits[max(min_rank - 1, 0) : max_rank]


def area_under_roc(scores, labels):
    """Compute ROC AUC as the fraction of correctly ranked (invalid, valid) pairs, counting ties as half."""
    invalid, valid = (
        [score for score, label in zip(scores, labels) if label is target]
        for target in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in invalid for b in valid) / (
        len(invalid) * len(valid)
    )


def test_model_beats_account_baseline_on_held_out_orders(spark, store, samples):
    data_dir = str(samples / "sf0.01")
    columns, rows = run_sql("dwd_orders", data_dir)
    orders = [
        order
        for order in (dict(zip(dict(columns), row)) for row in rows)
        if order["order_create_time"]
    ]
    labels_by_account = defaultdict(list)
    for order in orders:
        if order["order_create_time"] < at("2025-03-01"):
            for account in {order["account_id"], None}:
                labels_by_account[account].append(order["order_status"] == "invalid")
    base_rates = {
        account: mean(labels) for account, labels in labels_by_account.items()
    }

    predictions = order_invalidation_model(spark, data_dir, store.folder.path).collect()
    scores = {row.oid: row.invalid_probability for row in predictions}
    assert scores.keys() == {
        order["oid"]
        for order in orders
        if order["order_create_time"] >= at("2025-03-01")
    }
    held_out = [
        order
        for order in orders
        if order["oid"] in scores and order["order_create_time"] < at("2025-04-07")
    ]
    labels = [order["order_status"] == "invalid" for order in held_out]
    expected_auc = {
        "model": area_under_roc([scores[order["oid"]] for order in held_out], labels),
        "baseline": area_under_roc(
            [
                base_rates.get(order["account_id"], base_rates[None])
                for order in held_out
            ],
            labels,
        ),
    }
    assert expected_auc["model"] > expected_auc["baseline"]
    reported_auc = {
        row["scorer"]: float(row["area_under_roc"])
        for row in read_sheet_records(store, "invalidation_quality")
    }
    assert reported_auc == pytest.approx(expected_auc, abs=1e-3)
    assert store.table("invalidation_baseline").notes["iterations"] < MAX_ITERATIONS


def test_feature_count_is_bounded_by_id_cardinality_and_model_distinguishes_items(
    spark, store
):
    def make_examples(count: int, item_expr: str):
        id_cols = (
            "1L as account_id",
            f"string({item_expr}) as item_id",
            "string(null) as seller_id",
            "'plan' as biz_type",
        )
        numeric_cols = (f"0D as {name}" for name in NUMBERS)
        order_cols = (
            "id as oid",
            "date '2025-03-01' as order_day",
            "id % 2 = 1 as is_invalid",
        )
        return spark.range(count).selectExpr(*order_cols, *id_cols, *numeric_cols)

    num_items = 10_000
    train(make_examples(4 * num_items, f"id % {num_items}"), store)
    model_name = store.table("invalidation_baseline").notes["model"]
    assert (
        LogisticRegressionModel.load(
            (store.folder / "models" / model_name).path
        ).numFeatures
        <= len(NUMBERS) + 2 + num_items
    )

    predictions = score(make_examples(2 * num_items, "id"), store).collect()
    assert len(predictions) == 2 * num_items and all(
        0 < row.invalid_probability < 1 for row in predictions
    )
    assert (
        mean(
            (row.invalid_probability > 0.5) == row.is_invalid
            for row in predictions
            if row.oid < num_items
        )
        > 0.9
    )


def test_null_commission_rate_is_imputed_with_typical_rate(spark):
    rates_df = frame(
        spark,
        "commission_rate decimal(10,4)",
        [(None,), (Decimal("0.2"),), (Decimal(3),)],
    )
    assert_same_rows(
        rates_df.selectExpr(NUMBERS["rate_level"]), [(0.0,), (0.0,), (8.0,)]
    )


def test_edge_case_orders_get_valid_probabilities(spark, odd_dir):
    predictions = order_invalidation_model(spark, odd_dir).collect()
    assert predictions and all(0 <= row.invalid_probability <= 1 for row in predictions)


def test_labels_of_scored_orders_do_not_leak_into_scores(spark, tmp_path):
    training_polls = [
        poll(oid, oid, "2025-02-01", "2025-02-09", status)
        for oid, status in enumerate([30, 80] * 4)
    ]

    def score_with_status(status):
        polls = [*training_polls, poll(20, 20, "2025-03-01", "2025-03-09", status)]
        data_dir = write_inputs(tmp_path / str(status), cps_orders=polls)
        return order_invalidation_model(spark, data_dir).drop("is_invalid")

    assert_same_rows(score_with_status(30), score_with_status(80))


@pytest.mark.parametrize(("statuses", "share"), [([], 0.0), ([80, 80], 1.0)])
def test_scores_fall_back_to_training_base_rate_without_both_classes(
    spark, tmp_path, statuses, share
):
    training_polls = [
        poll(oid, oid, "2025-02-01", "2025-02-09", status)
        for oid, status in enumerate(statuses)
    ]
    data_dir = write_inputs(
        tmp_path, cps_orders=[*training_polls, poll(20, 20, "2025-03-01", "2025-03-09")]
    )
    assert_same_rows(order_invalidation_model(spark, data_dir), [(20, False, share)])
