"""Exact top-k maximum inner product search (MIPS), with pruning by vector norm and direction.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).

Candidates are range-partitioned into shards by norm, then by direction among similar norms. Each query first searches
the shard with the highest mean score and uses its k-th score there as a threshold. It is then routed only to the shards
whose summary (maximum norm, bounding box and bounding ball) shows that they could reach that threshold.

Each task splits its shard into buckets of similar norm and scans them in descending norm order. The threshold divided
by both norms is the cosine similarity that a vector in the bucket must reach: above 1 the bucket is skipped, high
values use coordinate pruning, and low values use norm pruning. The remaining pairs are scored exactly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    format_string,
    isnotnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    rint,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from showledger.llm.arrays import lengths_to_offsets, to_padded_matrix, max_list_length
from showledger.llm.corpus import checkpointed

# Above this cosine similarity, a query's few largest coordinates are enough to prune most directions.
COORDINATE_THRESHOLD = 0.7
_FOCUS_COORDINATES = 8
_BUCKET_ROWS = 32, 512
_BUCKET_LENGTH_RATIO = 0.9
_QUERY_BATCH_SIZE = 512
# Each routing task compares about this many queries against the same number of shard summaries.
_ROUTING_BATCH_SIZE = 2048
# Bounds are relaxed by this tolerance so that floating-point rounding never prunes a tie.
_BOUND_TOLERANCE = 1e-6
_SHARD_SUMMARY_SCHEMA = "shard int, longest double, radius double, center array<double>, low array<double>, high array<double>"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = 2**21,
    skip_own_id: bool = True,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an array `embedding`; other columns are ignored. The score is an exact long
    if both hold integers, or integer-valued floats with `whole_numbers` set; otherwise it is a double. Vectors of any
    magnitude are accepted, and the search fails only if a returned score reaches the limits of its type. Ties are
    broken by the smaller id. `skip_own_id` excludes candidates with the same id as the query.

    Rows are dropped if their id, vector or any component is null or non-finite. Shorter vectors are zero-padded.
    Queries are deduplicated by id, keeping the smallest vector, while duplicate candidates can appear more than once.
    If either input is empty, so is the result. `block_components` limits the number of vector components that a task
    holds from each input and does not affect the result.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    search = _Search(k, skip_own_id, "long" if whole_numbers else numeric_type)
    queries = checkpointed(
        _usable(queries, numeric_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = checkpointed(
        _usable(candidates, numeric_type).withColumn(
            "turn", monotonically_increasing_id()
        )
    )
    dim = (
        queries.union(candidates.drop("turn")).agg(F.max(size("embedding"))).first()[0]
    )
    block_rows = max(1, block_components // (dim or 1))
    shards = checkpointed(_shard_candidates(candidates, block_rows))
    summaries = checkpointed(
        shards.groupBy("shard").applyInArrow(_summarize_shard, _SHARD_SUMMARY_SCHEMA)
    )

    shard_scores = _route_queries(
        queries,
        summaries,
        _select_initial_shards,
        "vec_id long, shard int, promise double",
    )
    initial_probes = queries.join(
        shard_scores.groupBy("vec_id").agg(max_by("shard", "promise").alias("shard")),
        "vec_id",
    )
    initial_probes = checkpointed(initial_probes.withColumn("threshold", lit(-np.inf)))
    initial_matches = checkpointed(
        _search_shards(initial_probes, shards, search, block_rows)
    )

    kth_score = when(count("*") == k, F.min("score").cast("double")).alias("kth_score")
    with_thresholds = initial_probes.join(
        initial_matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score),
        "vec_id",
        "left",
    )
    with_thresholds = with_thresholds.withColumn(
        "threshold", coalesce("kth_score", "threshold")
    )
    routes = checkpointed(
        _route_queries(
            with_thresholds,
            summaries,
            _select_remaining_shards,
            "vec_id long, threshold double, to array<int>",
        )
    )
    remaining_probes = queries.join(routes, "vec_id").withColumn("shard", explode("to"))
    remaining_matches = _search_shards(remaining_probes, shards, search, block_rows)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = (
        initial_matches.union(remaining_matches)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
    overflow = raise_error(
        format_string(
            "the product of vectors %d and %d overflows", "query_id", "vec_id"
        )
    )
    return top_k.withColumn(
        "score", when(F.abs("score") < search.limit, col("score")).otherwise(overflow)
    )


def _usable(vectors: DataFrame, number: str) -> DataFrame:
    valid_vectors = vectors.filter(
        isnotnull("vec_id")
        & forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    )
    return valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{number}>")
    )


def _shard_candidates(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Range-partition candidates into balanced shards by norm band, then by their largest coordinates and signs."""
    num_shards = max(
        ceil(candidates.count() / block_rows),
        candidates.sparkSession.sparkContext.defaultParallelism,
    )
    values = col("embedding").cast("array<double>")
    norm_band = rint(
        log(
            _BUCKET_LENGTH_RATIO**-2,
            aggregate(values, lit(0.0), lambda acc, x: acc + x * x),
        )
    )
    axes = transform(
        values, lambda x, i: struct(-F.abs(x), ((i + 1) * signum(x)).alias("axis"))
    )
    direction = F.slice(sort_array(axes)["axis"], 1, _FOCUS_COORDINATES)
    partitioned = candidates.repartitionByRange(
        num_shards, norm_band, direction, "turn"
    )
    return partitioned.select(
        "vec_id", "embedding", spark_partition_id().alias("shard")
    )


def _route_queries(
    queries: DataFrame,
    outlines: DataFrame,
    route_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `route_fn` to all pairs of queries and shard summaries, in blocks. A summary holds only three vectors."""
    num_query_blocks, num_summary_blocks = (
        max(1, ceil(df.count() / _ROUTING_BATCH_SIZE)) for df in (queries, outlines)
    )

    def bucket_and_replicate(
        rows: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = rows.withColumn(bucket_col, pmod(F.hash(key), lit(num_buckets)))
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def route_block(asked: pa.Table, summaries: pa.Table) -> pa.Table:
        return route_fn(asked if len(summaries) else asked[:0], summaries)

    query_groups = bucket_and_replicate(
        queries, "vec_id", "block", num_query_blocks, "page", num_summary_blocks
    ).groupBy("block", "page")
    summary_groups = bucket_and_replicate(
        outlines, "shard", "page", num_summary_blocks, "block", num_query_blocks
    ).groupBy("block", "page")
    return query_groups.cogroup(summary_groups).applyInArrow(route_block, schema)


def _search_shards(
    visits: DataFrame, shards: DataFrame, search: "_Search", block_rows: int
) -> DataFrame:
    """Return each query's top candidates in every `shard` it is routed to. Shards are replicated per query block."""
    visits = visits.select("shard", "vec_id", "embedding", "threshold")
    block_counts = checkpointed(
        visits.groupBy("shard").agg(
            F.ceil(count("*") / block_rows).cast("int").alias("blocks")
        )
    )
    queries = visits.join(block_counts, "shard").withColumn(
        "block", pmod(F.hash("vec_id"), "blocks")
    )
    candidates = shards.join(block_counts, "shard").withColumn(
        "block", explode(expr("sequence(0, blocks - 1)"))
    )
    queries, candidates = (
        df.drop("blocks").groupBy("shard", "block") for df in (queries, candidates)
    )
    schema = f"query_id long, vec_id long, score {search.score_type}"
    return queries.cogroup(candidates).applyInArrow(
        lambda left, right: search.best(left, right), schema
    )


class _VectorBlock:
    """A block of vectors sorted by descending norm. `order` maps each vector to its row in the input table."""

    def __init__(self, rows: pa.Table, dim: int):
        values = to_padded_matrix(rows["embedding"].combine_chunks(), dim)
        norms = _l2_norms(values)
        self.order = np.lexsort((rows["vec_id"].to_numpy(), -norms))
        self.ids, self.values, self.lengths = (
            a[self.order] for a in (rows["vec_id"].to_numpy(), values, norms)
        )

    def directions(self, rows: np.ndarray) -> np.ndarray:
        return (
            self.values[rows]
            / np.where(self.lengths[rows] > 0, self.lengths[rows], 1)[:, None]
        )

    def buckets(self) -> Iterator[np.ndarray]:
        start = 0
        while start < len(self.ids):
            has_similar_norm = (
                self.lengths[start : start + _BUCKET_ROWS[1]]
                >= self.lengths[start] * _BUCKET_LENGTH_RATIO
            )
            stop = min(
                start + max(has_similar_norm.sum(), _BUCKET_ROWS[0]), len(self.ids)
            )
            yield np.arange(start, stop)
            start = stop


def _l2_norms(values: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(values.astype(np.float64), axis=1, initial=0)


def _to_float64_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    arrays = [column.combine_chunks() for column in columns]
    return [
        to_padded_matrix(array, max_list_length(*arrays)).astype(np.float64)
        for array in arrays
    ]


def _summarize_shard(shard: pa.Table) -> pa.Table:
    (values,) = _to_float64_matrices(shard["embedding"])
    centroid = values.mean(axis=0)
    stats = {
        "longest": _l2_norms(values).max(),
        "radius": _l2_norms(values - centroid).max(),
        "center": centroid,
    }
    stats |= {"low": values.min(axis=0), "high": values.max(axis=0)}
    return pa.table(
        {
            "shard": shard["shard"][:1],
            **{name: [value] for name, value in stats.items()},
        }
    )


def _select_initial_shards(asked: pa.Table, outlines: pa.Table) -> pa.Table:
    """Select the shard with the highest mean inner product for each query."""
    queries, centroids = _to_float64_matrices(asked["embedding"], outlines["center"])
    mean_scores = queries @ centroids.T
    best_idx = mean_scores.argmax(axis=1) if mean_scores.size else np.zeros(0, np.int64)
    best_scores = mean_scores[np.arange(len(best_idx)), best_idx]
    return pa.table(
        {
            "vec_id": asked["vec_id"],
            "shard": outlines["shard"].take(best_idx),
            "promise": best_scores,
        }
    )


def _select_remaining_shards(asked: pa.Table, outlines: pa.Table) -> pa.Table:
    """Select each query's unsearched shards that are not pruned by the norm, box or ball bound."""
    queries, centroids, lows, highs = _to_float64_matrices(
        asked["embedding"], *outlines.select(["center", "low", "high"]).columns
    )
    norm_bounds = np.outer(_l2_norms(queries), outlines["longest"].to_numpy())
    box_bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    ball_bounds = queries @ centroids.T + np.outer(
        _l2_norms(queries), outlines["radius"].to_numpy()
    )
    upper_bounds = (
        np.minimum(norm_bounds, np.minimum(box_bounds, ball_bounds))
        + _BOUND_TOLERANCE * norm_bounds
    )
    shards = outlines["shard"].to_numpy()
    should_probe = ~(upper_bounds < asked["threshold"].to_numpy()[:, None]) & (
        asked["shard"].to_numpy()[:, None] != shards
    )
    target_shards = pa.ListArray.from_arrays(
        lengths_to_offsets(should_probe.sum(axis=1)),
        shards[np.nonzero(should_probe)[1]],
    )
    return pa.table(
        {
            "vec_id": asked["vec_id"],
            "threshold": asked["threshold"],
            "to": target_shards,
        }
    )


class _TopKAccumulator:
    """The running top-k candidates for each query in a block, sorted by descending score."""

    def __init__(
        self, query_ids: np.ndarray, min_scores: np.ndarray, k: int, sentinel: float
    ):
        self._scores = np.full((len(query_ids), k), sentinel)
        self._ids = np.zeros(self._scores.shape, np.int64)
        self._query_ids = query_ids
        self._floors = min_scores
        self._vacant = sentinel

    def thresholds(self, query_idx: np.ndarray) -> np.ndarray:
        kth_scores = self._scores[query_idx, -1]
        return np.maximum(
            self._floors[query_idx],
            np.where(kth_scores == self._vacant, -np.inf, kth_scores),
        )

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        k = self._scores.shape[1]
        query_idx = np.append(query_idx, np.repeat(updated_idx, k))
        ids = np.append(ids, self._ids[updated_idx])
        scores = np.append(scores, self._scores[updated_idx])
        order = np.lexsort((~ids, scores, -query_idx))[::-1]
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self._ids[updated_idx], self._scores[updated_idx] = (
            ids[top_idx],
            scores[top_idx],
        )

    def table(self) -> pa.Table:
        filled_idx = np.nonzero(self._scores != self._vacant)
        columns = [
            self._query_ids[filled_idx[0]],
            self._ids[filled_idx],
            self._scores[filled_idx],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class _Search:
    """Top-k search for one block of queries against one shard."""

    k: int
    skip_own_id: bool
    score_type: str

    @property
    def limit(self) -> int | float:
        """The magnitude to which overflowing scores are clamped, so they still rank correctly against other scores."""
        return (
            2**63 - 1 if self.score_type == "long" else float(np.finfo(np.float64).max)
        )

    def best(self, asked: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        """Return each query's top k candidates among those scoring at least its `threshold`."""
        dim = max_list_length(
            *(rows["embedding"].combine_chunks() for rows in (asked, candidate_rows))
        )
        queries = _VectorBlock(asked, dim)
        candidates = _VectorBlock(candidate_rows, dim)
        sentinel = -(2**63) if self.score_type == "long" else -np.inf
        top_k = _TopKAccumulator(
            queries.ids, asked["threshold"].to_numpy()[queries.order], self.k, sentinel
        )
        for start in range(0, len(asked), _QUERY_BATCH_SIZE):
            active = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(asked)))
            for bucket in candidates.buckets():
                thresholds = top_k.thresholds(active)
                upper_bounds = queries.lengths[active] * candidates.lengths[bucket[0]]
                is_feasible = thresholds <= upper_bounds * (1 + _BOUND_TOLERANCE)
                active = active[is_feasible]
                needs_high_cosine = (thresholds > upper_bounds * COORDINATE_THRESHOLD)[
                    is_feasible
                ]
                if not len(active):
                    break
                for prune, query_subset in (
                    (self._by_coordinates, active[needs_high_cosine]),
                    (self._by_length, active[~needs_high_cosine]),
                ):
                    query_idx, candidate_idx, scores = prune(
                        queries,
                        query_subset,
                        candidates,
                        bucket,
                        top_k.thresholds(query_subset),
                    )
                    allowed = (
                        queries.ids[query_idx] != candidates.ids[candidate_idx]
                    ) | (not self.skip_own_id)
                    top_k.offer(
                        query_idx[allowed],
                        candidates.ids[candidate_idx[allowed]],
                        scores[allowed],
                    )
        return top_k.table()

    def _by_length(
        self,
        queries: _VectorBlock,
        query_subset: np.ndarray,
        candidates: _VectorBlock,
        bucket: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Prune candidates whose norm is too small to reach any query's threshold, then score the rest exactly."""
        upper_bounds = np.outer(
            queries.lengths[query_subset], candidates.lengths[bucket]
        ) * (1 + _BOUND_TOLERANCE)
        bucket = bucket[(upper_bounds >= thresholds[:, None]).any(axis=0)]
        left = queries.values[query_subset]
        right = candidates.values[bucket].T
        scores = self._products(np.matmul, left, right, upper_bounds.max(initial=0))
        query_idx, candidate_idx = np.nonzero(scores >= thresholds[:, None])
        return (
            query_subset[query_idx],
            bucket[candidate_idx],
            scores[query_idx, candidate_idx],
        )

    def _by_coordinates(
        self,
        queries: _VectorBlock,
        query_subset: np.ndarray,
        candidates: _VectorBlock,
        bucket: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Prune pairs using each query's largest coordinates, then score the rest exactly.

        The upper bound assumes that the remaining coordinates are perfectly aligned.
        """
        query_dirs = queries.directions(query_subset)
        candidate_dirs = candidates.directions(bucket)
        focus_idx = np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES]
        query_dirs = np.take_along_axis(query_dirs, focus_idx, axis=1)
        candidate_dirs = candidate_dirs.T[focus_idx]
        residual_sq = (1 - (query_dirs**2).sum(axis=1))[:, None] * (
            1 - np.einsum("qfc,qfc->qc", candidate_dirs, candidate_dirs)
        )
        cosine_bounds = (
            np.einsum("qf,qfc->qc", query_dirs, candidate_dirs)
            + np.sqrt(np.maximum(residual_sq, 0))
            + _BOUND_TOLERANCE
        )
        norm_products = np.outer(
            queries.lengths[query_subset], candidates.lengths[bucket]
        )
        query_idx, candidate_idx = np.nonzero(
            cosine_bounds * norm_products >= thresholds[:, None]
        )

        batches = np.array_split(
            np.arange(len(query_idx)), len(query_idx) // _QUERY_BATCH_SIZE + 1
        )
        operands = (
            (
                queries.values[query_subset[query_idx[batch]]],
                candidates.values[bucket[candidate_idx[batch]]],
            )
            for batch in batches
        )
        scores = np.concatenate(
            [
                self._products(np.vecdot, *pair, norm_products.max(initial=0))
                for pair in operands
            ]
        )
        meets_threshold = scores >= thresholds[query_idx]
        return (
            query_subset[query_idx[meets_threshold]],
            bucket[candidate_idx[meets_threshold]],
            scores[meets_threshold],
        )

    def _products(
        self,
        multiply: np.ufunc,
        left: np.ndarray,
        right: np.ndarray,
        upper_bound: float,
    ) -> np.ndarray:
        """Compute inner products. Integer scores use doubles while those are exact (no sum above 2^53), else Python ints."""
        if self.score_type == "double":
            return np.nan_to_num(multiply(left, right), nan=self.limit)
        if upper_bound < 2**52:
            return multiply(left.astype(np.float64), right.astype(np.float64)).astype(
                np.int64
            )
        to_python_int = np.frompyfunc(int, 1, 1)
        return np.clip(
            multiply(to_python_int(left), to_python_int(right)), -self.limit, self.limit
        ).astype(np.int64)
