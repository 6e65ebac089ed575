"""Cluster near-duplicate embeddings using p-stable LSH and exact cosine similarity.

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions"
(2004). In each hash table, unit vectors with identical quantized random projections share a *bucket*. Each bucket picks
a random member as its leader, and buckets with the same leader are merged into a *cell*, so a vector is shuffled once
per leader rather than once per table. Similarities are computed within cells, and each pair is counted only in the
first cell that contains both vectors.

Pairs are never shuffled, and three optimizations keep very large duplicate clusters cheap:

- Identical vectors are deduplicated into one *node*, whose `weight` is the number of copies.
- Nodes are grouped by their top-ranked leader, and those within half the threshold angle of the group's centroid form a
  *core*. All pairs in a core are guaranteed to match, so their links are counted without pairwise comparison.
- The rest of a cell is split into blocks, and a task compares one *tile* (a pair of blocks) at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, erf, exp, inf, log, log1p, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from showledger.llm.arrays import (
    list_offsets,
    offsets_to_segment_ids,
    to_padded_matrix,
    run_offsets,
    max_list_length,
)
from showledger.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    flat_map_batches,
    make_record_batch,
    rebatch_by_group,
    with_arrow_columns,
)
from showledger.llm.components import find_component_roots, union_components
from showledger.llm.corpus import checkpointed, unique_column_name

# Bucket keys for this many hash tables are shuffled together, then released before the next batch is computed.
_TABLES_PER_BATCH = 16
_COMPONENTS_PER_BATCH = 2**18
# Small tiles are batched into a single matrix multiplication of about this many rows.
_ROWS_PER_BATCH = 256
# Safety margin on core membership, so floating-point error never admits a pair below the threshold.
_TOLERANCE = 1e-9
_TILE_KEYS = ("cell", "low", "high")
_COMPARISON_COLUMNS = ("node", "label", "core", "weight", "embedding", "earlier_cells")
_LINKS_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class PStableLsh:
    """LSH scheme in which each table quantizes `projections` Gaussian projections into bins of size `width`.

    The number of tables is chosen so that a pair exactly at the threshold is missed with probability at most
    `miss_probability`; closer pairs are missed far less often. At a cosine similarity of 0.98, the defaults give 64
    tables, and two unrelated vectors collide with probability 3e-8 per table. Each additional projection halves that.
    """

    projections: int = 24
    width: float = 2.0
    miss_probability: float = 1e-4
    seed: int = 0

    def collision_probability(self, cosine: float) -> float:
        """Return the per-table collision probability of two vectors. `cosine` must be less than 1."""
        ratio = self.width / sqrt(2 - 2 * cosine)
        return (
            erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))
        ) ** self.projections

    def tables(self, threshold: float) -> range:
        return range(
            ceil(
                log(self.miss_probability)
                / log1p(-self.collision_probability(threshold))
            )
        )

    def buckets(self, table: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector. Trailing zeros do not affect the key."""
        rng = np.random.default_rng([self.seed, table])
        shifts = rng.uniform(0, self.width, self.projections)
        salt, *multipliers = rng.integers(-(2**63), 2**63, self.projections + 1)
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], self.projections)
        )
        return (
            np.floor((projected + shifts) / self.width).astype(np.int64) @ multipliers
            + salt
        )


def find_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: PStableLsh = PStableLsh(),
    block_rows: int = 1024,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Adds `n_links`, the number of other directly linked vectors; `component_id`, the smallest ID in the connected
    component; and `kept`, which is true if that ID is the row's own. If `within` is set, only rows with the same value
    in that column are compared. `block_rows` bounds per-task memory and does not affect the result.

    A row has no links if its ID or `within` value is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite element. Shorter vectors are treated as zero-padded. Rows that share an ID are treated as one
    vector and get the same result; if they differ, one is selected by hash. Other columns pass through unless an output
    column has the same name. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    id_digests, nodes = _deduplicate_exact_vectors(vectors, within)
    assigned = checkpointed(_assign_cells(nodes, hashing, hashing.tables(threshold)))
    assigned = checkpointed(_assign_cores(assigned, threshold))
    links = checkpointed(
        _find_tile_links(_tiles(assigned, block_rows), threshold).union(
            _find_core_links(assigned)
        )
    )

    roots = find_component_roots(links.filter("root < node").select("node", "root"))
    link_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    node_results = link_counts.join(roots, "node", "left").selectExpr(
        "digest",
        "weight - 1 + coalesce(links, 0) as n_links",
        "coalesce(root, node) as component_id",
    )
    result_name = unique_column_name(vectors, "found")
    result_col = col(result_name)
    vec_id = col("vec_id").cast("long")
    results = (
        id_digests.join(checkpointed(node_results), "digest")
        .drop("digest")
        .select(struct("*").alias(result_name))
    )
    component_id = coalesce(result_col["component_id"], vec_id)
    columns = {
        "n_links": coalesce(result_col["n_links"], lit(0)),
        "component_id": component_id,
        "kept": vec_id.eqNullSafe(component_id),
    }
    return (
        vectors.join(results, vec_id == result_col["vec_id"], "left")
        .withColumns(columns)
        .drop(result_name)
    )


def _deduplicate_exact_vectors(
    vectors: DataFrame, within: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the 128-bit `digest` for each valid ID, and one node per digest, keyed by its smallest ID."""
    label = col(within) if within else lit(0)
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    is_valid_vector = is_finite & exists("embedding", lambda x: x != 0)
    valid_df = vectors.filter(isnotnull("vec_id") & label.isNotNull() & is_valid_vector)
    digest = struct(
        *(xxhash64(lit(salt), label, "embedding") for salt in range(2))
    ).alias("digest")
    hashed_df = valid_df.select(
        col("vec_id").cast("long"), "embedding", xxhash64(label).alias("label"), digest
    )
    id_digests = checkpointed(
        hashed_df.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    )
    canonical_ids = id_digests.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("weight")
    )
    nodes = hashed_df.dropDuplicates(["vec_id", "digest"]).join(
        canonical_ids, ["vec_id", "digest"]
    )
    return id_digests, checkpointed(nodes.withColumnRenamed("vec_id", "node"))


def _assign_cells(nodes: DataFrame, hashing: PStableLsh, tables: range) -> DataFrame:
    """Return the nodes with at least one bucket collision, adding their `cells` and top-ranked leader (`pivot`).

    Leaders are ranked the same way in every table, so the members of a tight cluster, which all collide with its
    top-ranked node, get the same pivot.
    """
    assignments = []
    for start in tables[::_TABLES_PER_BATCH]:
        hash_nodes = partial(
            _compute_bucket_keys, hashing, tables[start : start + _TABLES_PER_BATCH]
        )
        bucket_keys = flat_map_batches(
            nodes.select("embedding", "label", "node"),
            hash_nodes,
            "bucket long, node long",
            _COMPONENTS_PER_BATCH,
        )
        leaders = bucket_keys.groupBy("bucket").agg(
            min_by("node", xxhash64("node")).alias("cell"), count("*").alias("members")
        )
        shared_buckets = checkpointed(leaders.filter("members > 1").drop("members"))
        assignments.append(
            checkpointed(bucket_keys.join(shared_buckets, "bucket").drop("bucket"))
        )
    aggregations = collect_set("cell").alias("cells"), min_by(
        "cell", xxhash64("cell")
    ).alias("pivot")
    return nodes.drop("digest").join(
        reduce(DataFrame.union, assignments).groupBy("node").agg(*aggregations), "node"
    )


def _assign_cores(placed: DataFrame, threshold: float) -> DataFrame:
    """Replace `pivot` with `core`, which is null unless the node is within half the threshold angle of the centroid.

    Any reference point would produce the same links. The centroid covers the most nodes because noisy duplicates are
    closer to their mean than to each other.
    """
    schema = "pivot long, place int, total double"
    partial_sums = flat_map_batches(
        placed.select("embedding", "pivot"),
        _sum_unit_vectors,
        schema,
        _COMPONENTS_PER_BATCH,
    )
    totals = partial_sums.groupBy("pivot", "place").agg(F.sum("total").alias("total"))
    centroids = totals.groupBy("pivot").agg(
        expr("sort_array(collect_list(struct(place, total))).total as centre")
    )
    joined = placed.join(checkpointed(centroids), "pivot")
    scored = with_arrow_columns(
        joined, _cosine_similarities, [col("embedding"), col("centre")], "cosine double"
    )
    core = when(col("cosine") >= sqrt((1 + threshold) / 2) + _TOLERANCE, col("pivot"))
    return scored.withColumn("core", core).drop("pivot", "centre", "cosine")


def _find_core_links(placed: DataFrame) -> DataFrame:
    core_nodes = placed.filter("core is not null")
    cores = checkpointed(
        core_nodes.groupBy("core").agg(
            F.sum("weight").alias("total"), F.min("node").alias("root")
        )
    )
    return core_nodes.join(cores, "core").selectExpr(
        "node", "total - weight as links", "root"
    )


def _tiles(placed: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per node and tile containing it. `side` is -1 or 1, or 0 for a block paired with itself.

    A cell's largest core is assigned to the last blocks, which are not paired with each other.
    """
    cell_members = placed.withColumn("cell", explode("cells"))
    core_sizes = cell_members.groupBy("cell", "core").agg(count("*").alias("size"))
    cell_sizes = core_sizes.groupBy("cell").agg(
        F.sum("size").alias("size"),
        expr("max(struct(size, core)) filter (where core is not null) as largest"),
    )
    layouts = cell_sizes.selectExpr(
        "cell",
        "largest.core as largest_core",
        f"ceil(coalesce(largest.size, 0) / {block_rows}) as core_blocks",
        f"ceil((size - coalesce(largest.size, 0)) / {block_rows}) as loose_blocks",
    )
    block_sql = "if(core = largest_core, loose_blocks + pmod(hash(node), core_blocks), pmod(hash(node), loose_blocks))"
    paired_blocks_sql = (
        "sequence(0, loose_blocks + if(core = largest_core, 0, core_blocks) - 1)"
    )
    return (
        cell_members.join(checkpointed(layouts.filter("loose_blocks > 0")), "cell")
        .selectExpr(
            "*",
            f"{block_sql} as block",
            "filter(cells, other -> other < cell) as earlier_cells",
        )
        .withColumn("partner", explode(expr(paired_blocks_sql)))
        .selectExpr(
            "cell",
            "least(block, partner) as low",
            "greatest(block, partner) as high",
            "sign(block - partner) as side",
            *_COMPARISON_COLUMNS,
        )
    )


def _find_tile_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked node's count of linked vectors and its smallest reachable node, computed per tile."""
    arrow_schema = ddl_to_arrow_schema(_LINKS_SCHEMA)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS, _ROWS_PER_BATCH):
            yield make_record_batch(_compare_tiles(batch, threshold), arrow_schema)

    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(compare, _LINKS_SCHEMA)
    )


def _compare_tiles(rows: pa.RecordBatch, threshold: float) -> Columns:
    nodes, sides, labels, weights = (
        rows[name].to_numpy() for name in ("node", "side", "label", "weight")
    )
    tile_ids = offsets_to_segment_ids(
        run_offsets(*(rows[name].to_numpy() for name in _TILE_KEYS))
    )
    cores = rows["core"].dictionary_encode().indices.fill_null(-1).to_numpy()
    vectors = _rescale_vectors(rows["embedding"], max_list_length(rows["embedding"]))
    squared_norms = np.vecdot(vectors, vectors)

    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    similarities = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    matches = np.nonzero(
        (similarities >= threshold) & (tile_ids[left, None] == tile_ids[right])
    )
    left, right = _filter_first_collisions(
        rows["earlier_cells"], left[matches[0]], right[matches[1]]
    )
    is_canonical_pair = (sides[left] < 0) | (left < right)
    is_link = (
        is_canonical_pair
        & (labels[left] == labels[right])
        & ((cores[left] < 0) | (cores[left] != cores[right]))
    )
    left, right = left[is_link], right[is_link]

    links = np.bincount(
        np.append(left, right), np.append(weights[right], weights[left]), len(nodes)
    ).astype(np.int64)
    roots = np.arange(len(nodes))
    union_components(roots, left, right)
    return nodes[links > 0], links[links > 0], nodes[roots[links > 0]]


def _filter_first_collisions(
    earlier_cells: pa.Array, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the row pairs that share no earlier cell, using a bitset of cells for each row."""
    cell_ids = (
        earlier_cells.flatten().dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    bitsets = np.zeros(
        (int(cell_ids.max(initial=0)) // 64 + 1, len(earlier_cells)), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (cell_ids // 64, offsets_to_segment_ids(list_offsets(earlier_cells))),
        1 << cell_ids % 64,
    )
    for word in bitsets:
        is_disjoint = word[left] & word[right] == 0
        left = left[is_disjoint]
        right = right[is_disjoint]
    return left, right


def _compute_bucket_keys(
    hashing: PStableLsh,
    tables: range,
    embeddings: pa.Array,
    labels: pa.Array,
    nodes: pa.Array,
) -> Columns:
    unit_vectors = _to_unit_vectors(embeddings, max_list_length(embeddings))
    buckets = (
        np.stack([hashing.buckets(table, unit_vectors) for table in tables])
        + labels.to_numpy()
    )
    return buckets.ravel(), np.tile(nodes.to_numpy(), len(tables))


def _sum_unit_vectors(embeddings: pa.Array, pivots: pa.Array) -> Columns:
    """Sum a batch's unit vectors by pivot, returning one row per pivot and dimension."""
    (unique_pivots, inverse), width = np.unique(
        pivots.to_numpy(), return_inverse=True
    ), max_list_length(embeddings)
    totals = np.zeros((len(unique_pivots), width))
    np.add.at(totals, inverse, _to_unit_vectors(embeddings, width))
    return (
        np.repeat(unique_pivots, width),
        np.tile(np.arange(width), len(unique_pivots)),
        totals.ravel(),
    )


def _cosine_similarities(left: pa.Array, right: pa.Array) -> Columns:
    return [
        np.vecdot(
            *(
                _to_unit_vectors(side, max_list_length(left, right))
                for side in (left, right)
            )
        )
    ]


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors. Zero vectors stay zero, since Spark treats a NaN similarity as above any threshold."""
    vectors = _rescale_vectors(embeddings, width)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _rescale_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Scale each vector by a power of two so its squared norm cannot overflow. Cosine similarity is unaffected."""
    vectors = to_padded_matrix(embeddings, width).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
