"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints that differ in at most r bits must match on at least one of any r + 1 disjoint bit blocks. Fingerprints
that match on a block form a *cell* (a candidate bucket), and oversized cells are split again on their remaining bits.
Each cell is indexed with a BK-tree, the trees are packed into shards, and each shard is sent to the tasks that probe it.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from showledger.llm.batches import with_arrow_columns
from showledger.llm.bk_tree import BkForest, build_forest, search_forest
from showledger.llm.components import find_component_roots, union_components
from showledger.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpointed,
    unique_column_name,
    identity,
    text_bytes,
    join_results,
)
from showledger.operators.sizing import broadcast_if_small

SEED = 42
SHARD_ROWS = 16_384
# A shard of dense cells is slow to search, so its probes are spread over this many tasks.
_PROBE_GROUPS = 4
_PROBES_PER_BATCH = 512
_SHINGLES_PER_BATCH = 65_535
_ALL_BITS = -1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, duplicates included.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle is treated as a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, skip, None) for skip in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_rows: int = 1024,
) -> DataFrame:
    """Add each document's `fingerprint` (a signed long) and `component_id`.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest `doc_id` in the connected component, or null if all its ids are null. Null and empty texts have
    fingerprint 0 and are matched like any other. `max_cell_rows` limits BK-tree size and does not affect the result.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_cell_rows)
    component_ids = checkpointed(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return join_results(
        docs,
        members.join(component_ids, "root").select(
            *IDENTITY_COLUMNS, "fingerprint", "component_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by text hash, then by the other columns. Texts are shuffled
    at most once, to join against the rows to drop; `row_number` only runs on rows with a duplicate id and text.
    """
    key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "turn")
    members = _assign_components(
        docs, shingle_words, max_distance, max_cell_rows
    ).withColumn(key_col, struct(*IDENTITY_COLUMNS))
    with_first_key = members.join(
        checkpointed(members.groupBy("root").agg(F.min(key_col).alias("first"))), "root"
    )
    is_first = col(key_col) == col("first")
    duplicate_keys = checkpointed(
        with_first_key.filter(~is_first | (col("count") > 1)).select(
            key_col, is_first.alias("is_first")
        )
    )
    tied_keys = checkpointed(duplicate_keys.filter("is_first"))

    tiebreaker = to_json(
        struct(
            *(col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns)
        )
    )
    keyed_docs = docs.withColumn(key_col, struct(*identity()))
    tied_docs = keyed_docs.join(broadcast_if_small(tied_keys), key_col, "left_semi")
    ranked_docs = tied_docs.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    )
    return unique_docs.union(
        ranked_docs.filter(col(row_number_col) == 1).drop(row_number_col)
    ).drop(key_col)


def find_fingerprint_roots(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the smallest fingerprint in its connected component."""
    cells = _cells(
        fingerprints.select("fingerprint").distinct(), max_distance, max_cell_rows
    )
    num_shards = max(
        cells.count() // SHARD_ROWS + 1,
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    cells = cells.withColumn("shard", pmod("cell", lit(num_shards)))

    schema = "shard long, " + ", ".join(
        f"{name} array<long>" for name in BkForest._fields
    )
    trees = checkpointed(cells.groupBy("shard").applyInArrow(_build_shard, schema))
    probes = cells.groupBy(
        "shard", pmod(xxhash64("fingerprint"), lit(_PROBE_GROUPS)).alias("group")
    ).agg(collect_list(struct("cell", "fingerprint")).alias("probes"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(row, max_distance)
            for batch in batches
            for row in batch.to_struct_array()
        )

    edges = probes.join(broadcast_if_small(trees), "shard").mapInArrow(
        search_partition, "node long, root long"
    )
    return find_component_roots(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Return the row `count`, `fingerprint` and component `root` fingerprint for each document identity."""
    projected = docs.select("doc_id", "text", *identity())
    fingerprints = with_arrow_columns(
        projected,
        partial(_compute_fingerprints, shingle_words),
        [text_bytes()],
        "fingerprint long",
    )
    fingerprints = checkpointed(
        fingerprints.groupBy("doc_id", *IDENTITY_COLUMNS, "fingerprint").count()
    )
    with_roots = fingerprints.join(
        find_fingerprint_roots(fingerprints, max_distance, max_cell_rows),
        "fingerprint",
        "left",
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )
    ]


def _cells(fingerprints: DataFrame, max_distance: int, max_cell_rows: int) -> DataFrame:
    """Bucket distinct fingerprints into size-limited cells so that any pair within `max_distance` shares a cell."""
    limit = max(max_cell_rows, 2 ** min(max_distance, 62))
    pending, free_masks, completed = (
        fingerprints.withColumn("free", lit(_ALL_BITS).cast("long")),
        [_ALL_BITS],
        [],
    )
    while free_masks:
        submask_arrays = [
            lit(_leave_one_block_out_masks(mask, max_distance + 1)).cast("array<long>")
            for mask in free_masks
        ]
        submasks = map_from_arrays(
            lit(free_masks).cast("array<long>"), F.array(*submask_arrays)
        )[col("free")]
        bucketed = pending.select(
            "fingerprint", explode(submasks).alias("free")
        ).distinct()
        bucketed = bucketed.withColumn(
            "cell", xxhash64("free", col("fingerprint").bitwiseOR(col("free")))
        )
        cell_sizes = checkpointed(bucketed.groupBy("cell").count().filter("count > 1"))
        with_sizes = checkpointed(bucketed.join(cell_sizes, "cell"))
        is_oversized = col("count") > limit
        completed.append(with_sizes.filter(~is_oversized).select("cell", "fingerprint"))
        pending = with_sizes.filter(is_oversized)
        # The masks depend only on the distance and split depth, so their number does not grow with the data.
        free_masks = pending.agg(collect_set("free")).first()[0]
    return reduce(DataFrame.union, completed)


def _leave_one_block_out_masks(mask: int, num_blocks: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into blocks and return the mask with each block cleared in turn."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if mask & bit
    ]
    return [mask - sum(bits[block::num_blocks]) for block in range(num_blocks)]


def _build_shard(rows: pa.Table) -> pa.Table:
    forest = build_forest(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy())
    return pa.table(
        {
            "shard": rows["shard"][:1],
            **{name: [array] for name, array in forest._asdict().items()},
        }
    )


def _search_shard(row: pa.StructScalar, radius: int) -> pa.RecordBatch:
    """Search a shard with a group of probes and return the edges found, reduced to at most one per fingerprint."""
    forest = BkForest(*(row[name].values.to_numpy() for name in BkForest._fields))
    cells, probes = (field.to_numpy() for field in row["probes"].values.flatten())
    nodes = np.unique(forest.fingerprints)
    roots = np.arange(len(nodes))
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        batch_slice = slice(start, start + _PROBES_PER_BATCH)
        union_components(
            roots,
            *np.searchsorted(
                nodes,
                search_forest(forest, cells[batch_slice], probes[batch_slice], radius),
            ),
        )
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
