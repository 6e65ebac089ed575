"""Predict the probability that a new order is invalidated, training on orders old enough to have a known outcome.

The model is a logistic regression on features available at order creation. Each ID column is hashed into its own slot
range, so unseen values are handled safely and high-cardinality item IDs cannot collide with account IDs. Only slots
seen in training become features: any other slot would have zero weight and only add network traffic to each iteration.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    row_number,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from showledger.functions.money import ratio
from showledger.functions.values import literal
from showledger.operators.lookups import join_lookup
from showledger.plans.forecast import MATURE_AGE
from showledger.plans.orders import HAS_CREATE_TIME
from showledger.plans.warehouse import Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME, days_before, month_before
from showledger.scratch import materialize, create_temp_dir
from showledger.sources.formats import PARQUET
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

log = logging.getLogger(__name__)

CATEGORIES = ["account_id", "item_id", "seller_id", "biz_type"]
# Numeric features are centred on a typical order and roughly unit-scaled, so one regularization strength suits all.
NUMBERS = {
    "price_level": "coalesce(ln(1 + abs(amount)) - 4.5, 0)",
    "rate_level": "if(commission_rate is null, 0, double(least(abs(commission_rate), 1) - 0.2) * 10)",
    "quantity_level": "coalesce(ln(item_num), 0)",
}
# Several hash slots per distinct ID keep collisions rare. The cap ensures the weights fit in each task's memory.
FEATURES_PER_ID = 8
MIN_FEATURES = 2**10
MAX_FEATURES = 2**22
# Slots are indexed in blocks of this size to avoid a single-partition sort.
BLOCK_SLOTS = 2**16
_SLOTS = [f"{name}_slot" for name in CATEGORIES]
# Regularization strength in units of orders: an ID needs a few dozen orders to affect a score noticeably.
PRIOR_WEIGHT = 10
# Training stops when the loss improves by less than the tolerance; the limit only guards against non-convergence.
TOLERANCE, MAX_ITERATIONS = 1e-6, 1000
# Higher precision would be nondeterministic, as it depends on task completion order.
SCORE_DECIMALS = 6


def build_labelled_examples(orders: DataFrame) -> DataFrame:
    """Select the features and current label of each order that has a creation time."""
    return orders.filter(HAS_CREATE_TIME).selectExpr(
        "oid",
        "date(order_create_time) as order_day",
        "order_status = 'invalid' as is_invalid",
        *CATEGORIES,
        *(f"{expr} as {name}" for name, expr in NUMBERS.items()),
    )


def _get_hash_sizes(examples: DataFrame) -> dict[str, int]:
    cardinalities = (
        examples.agg(*(approx_count_distinct(name).alias(name) for name in CATEGORIES))
        .first()
        .asDict()
    )
    return {
        name: min(max(n * FEATURES_PER_ID, MIN_FEATURES), MAX_FEATURES)
        for name, n in cardinalities.items()
    }


def _hash_categoricals(examples: DataFrame, hash_sizes: Mapping[str, int]) -> DataFrame:
    """Add the `_SLOTS` columns by hashing the ID columns into consecutive slot ranges. Null IDs get a null slot."""
    offsets = accumulate((hash_sizes[name] for name in CATEGORIES), initial=0)
    for col, slot_col, offset in zip(CATEGORIES, _SLOTS, offsets):
        hasher = FeatureHasher(
            numFeatures=hash_sizes[col],
            inputCols=[col],
            categoricalCols=[col],
            outputCol="hashed",
        )
        hash_index = get(unwrap_udt("hashed")["indices"], 0)
        examples = (
            hasher.transform(examples)
            .withColumn(slot_col, hash_index + offset)
            .drop("hashed")
        )
    return examples


def _build_slot_index(hashed_df: DataFrame) -> DataFrame:
    """Map each used `slot` to a contiguous `feature` index, in slot order, starting after the numeric features."""
    used_slots = (
        hashed_df.select(explode(array(*_SLOTS)).alias("slot"))
        .filter("slot is not null")
        .distinct()
    )
    slot_blocks = materialize(
        used_slots.withColumn("block", F.expr(f"int(slot div {BLOCK_SLOTS})"))
    )
    # Safe to collect: MAX_FEATURES bounds the number of blocks.
    sizes = dict(slot_blocks.groupBy("block").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))),
        initial=len(NUMBERS),
    )
    index_in_block = row_number().over(Window.partitionBy("block").orderBy("slot")) - 1
    return slot_blocks.select(
        "slot", (get(lit(list(offsets)), "block") + index_in_block).alias("feature")
    )


def _build_features(
    hashed_df: DataFrame, keep_cols: Sequence[str], slot_index: DataFrame, size: int
) -> DataFrame:
    """Return `keep_cols` and the `features` vector. Slots missing from `slot_index` are ignored."""
    index_cols = [f"{name}_feature" for name in CATEGORIES]
    for slot_col, index_col in zip(_SLOTS, index_cols):
        hashed_df = join_lookup(
            hashed_df, slot_index.toDF(slot_col, index_col), [slot_col]
        )
    categorical_indices = array_compact(array(*index_cols))
    indices = concat(lit(list(range(len(NUMBERS)))), categorical_indices)
    values = concat(
        array(*NUMBERS), array_repeat(lit(1.0), F.size(categorical_indices))
    )
    return _with_sparse_vector(hashed_df, keep_cols, size, indices, values)


def _with_sparse_vector(
    df: DataFrame, columns: Sequence[str], size: int, indices: Column, values: Column
) -> DataFrame:
    """Build a sparse `features` vector by writing its underlying struct to Parquet and reading it as `VectorUDT`.

    `VectorAssembler` would add schema metadata for every feature, which stalls the driver for a large catalogue.
    """
    fields = {
        "type": lit(0).cast("tinyint"),
        "size": lit(size),
        "indices": indices,
        "values": values,
    }
    vector = struct(*(field.alias(name) for name, field in fields.items()))
    path = (create_temp_dir(df.sparkSession) / "rows").path
    PARQUET.write(df.select(*columns, vector.alias("features")), path)
    schema = StructType(
        [*df.select(*columns).schema, StructField("features", VectorUDT())]
    )
    return PARQUET.read(df.sparkSession, schema, [path])


def _get_slot_index_table(store: Store, model_name: str) -> StoredTable:
    return StoredTable(store.folder / "models" / f"{model_name}-slots")


def train(examples: DataFrame, store: Store) -> None:
    """Fit and save the model, along with a baseline for comparison: the invalidation rate per account.

    If only one class is present, training is skipped and the overall rate is used as a fallback.
    """
    baseline = store.table("invalidation_baseline")
    count_exprs = count("*").alias("seen"), count_if("is_invalid").alias("lost")
    baseline.replace(examples.groupBy("account_id").agg(*count_exprs))
    order_count, invalid_count = (
        baseline.read().agg(F.sum("seen"), F.sum("lost")).first()
    )
    metadata = {
        "model": None,
        "overall_share": invalid_count / order_count if order_count else 0.0,
    }
    if order_count and 0 < invalid_count < order_count:
        regression = LogisticRegression(
            regParam=PRIOR_WEIGHT / order_count,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            standardization=False,
        )
        model_name = f"invalidation-{uuid.uuid4().hex[:8]}"
        hash_sizes = _get_hash_sizes(examples)
        hashed_df = _hash_categoricals(examples, hash_sizes)
        slot_table = _get_slot_index_table(store, model_name)
        hashed_df = materialize(hashed_df.select("is_invalid", *NUMBERS, *_SLOTS))
        slot_table.replace(_build_slot_index(hashed_df))
        vectors = _build_features(
            hashed_df,
            ["is_invalid"],
            slot_table.read(),
            len(NUMBERS) + slot_table.read().count(),
        )
        model = regression.fit(
            vectors.selectExpr("features", "double(is_invalid) as label")
        )
        iterations = model.summary.totalIterations
        if iterations >= MAX_ITERATIONS:
            log.warning(
                "the invalidation model has not converged after %d iterations",
                iterations,
            )
        metadata |= {
            "model": model_name,
            "features": hash_sizes,
            "iterations": iterations,
        }
        model.save((store.folder / "models" / model_name).path)
    baseline.note(metadata)


def score(examples: DataFrame, store: Store) -> DataFrame:
    """Compute `invalid_probability` from the saved model and `baseline_probability` from the saved baseline."""
    baseline = store.table("invalidation_baseline")
    overall_share = lit(baseline.notes["overall_share"])
    probability = overall_share
    if model_name := baseline.notes["model"]:
        model = (
            LogisticRegressionModel.read()
            .session(store.spark)
            .load((store.folder / "models" / model_name).path)
        )
        hashed_df = _hash_categoricals(examples, baseline.notes["features"])
        slot_index = _get_slot_index_table(store, model_name).read()
        keep_cols = ["oid", "order_day", "is_invalid", "account_id"]
        examples = model.transform(
            _build_features(hashed_df, keep_cols, slot_index, model.numFeatures)
        )
        probability = vector_to_array("probability")[1]
    return examples.join(baseline.read(), "account_id", "left").select(
        "oid",
        "order_day",
        "is_invalid",
        F.round(probability, SCORE_DECIMALS).alias("invalid_probability"),
        coalesce(ratio("lost", "seen"), overall_share).alias("baseline_probability"),
    )


def evaluate_holdout(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the baseline. AUC is null unless both classes are present.

    Orders are pre-aggregated by rounded score to bound the number of rows to rank.
    """
    score_counts = (
        scored_df.selectExpr(
            "stack(2, 'model', invalid_probability, 'baseline', baseline_probability) as (scorer, score)",
            "is_invalid",
        )
        .groupBy("scorer", F.round("score", SCORE_DECIMALS).alias("score"))
        .agg(
            F.expr("double(count_if(is_invalid)) as invalid"),
            F.expr("double(count_if(not is_invalid)) as valid"),
        )
    )
    ranked = score_counts.withColumn(
        "valid_up_to",
        F.sum("valid").over(Window.partitionBy("scorer").orderBy("score")),
    )
    return ranked.groupBy("scorer").agg(
        F.expr("bigint(sum(invalid + valid)) as order_count"),
        ratio(
            "sum(invalid * (valid_up_to - valid / 2))", "sum(invalid) * sum(valid)"
        ).alias("area_under_roc"),
    )


def order_invalidation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score invalidation risk for orders from the current and previous month, training on all earlier orders.

    The `invalidation_quality` sheet compares the model with the baseline on scored orders that have since matured.
    """
    examples = materialize(
        build_labelled_examples(Warehouse(spark, data_dir, run_time)["dwd_orders"])
    )
    is_recent = F.expr(
        f"order_day >= {literal(month_before(run_time.date()).replace(day=1))}"
    )
    store = Store(spark, output_dir)
    train(examples.filter(~is_recent), store)
    scored_df = store.save(
        "invalidation_scores", score(examples.filter(is_recent), store)
    )
    matured_df = scored_df.filter(
        f"order_day <= {literal(days_before(run_time, MATURE_AGE))}"
    )
    store.sheet("invalidation_quality").replace(evaluate_holdout(matured_df))
    return scored_df.select("oid", "is_invalid", "invalid_probability")
