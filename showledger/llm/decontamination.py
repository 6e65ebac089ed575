"""Finding benchmark text in documents, even with a few words replaced, using built-in functions only.

A *mask* such as 11001010011 hashes the words under its ones and ignores those under its zeros. The masks are chosen so
that wherever the replaced words lie in a window, one mask fits in between. Equal hashes, or *seeds*, are then verified
on the words around them.

A seed that many items share, such as the opening of a question template, would pair each of them with every document
that has the phrase. It is replaced on both sides by the seeds of all *long masks* around it, which ignore no more words
of a window than may be replaced. Those are equal only for true overlaps, and none is lost.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from showledger.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpointed,
    unique_column_name,
    identity,
    valid_text,
    join_results,
)
from showledger.llm.words import UNSPACED_RANGES
from showledger.operators.sizing import broadcast_if_small

# Kana and Han characters are a word each; elsewhere a word is a run of letters and digits.
_UNSPACED = "".join(f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_RANGES)
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|[{_UNSPACED}]"
# A seed with more occurrences in the benchmark gives way to long masks. This does not change the result.
FREQUENT_SEED = 16
# The sieve has at most 2^20 rows of 64 bits, however large the benchmark is.
_BITMAP_ROW_BITS = 20


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


def _find_uncovered_substitutions(
    masks: Sequence[str], window: int, substitutions: int
) -> list[tuple[int, ...]]:
    """The sets of replaced words between which none of the masks fits."""
    placed = [
        {shift + one for one in _mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    options = combinations(range(window), substitutions)
    return [
        replaced
        for replaced in options
        if not any(hashed.isdisjoint(replaced) for hashed in placed)
    ]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is `window` consecutive words of an item, of which the document replaces at most `substitutions`."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        if missed := _find_uncovered_substitutions(
            self.masks, self.window, self.substitutions
        ):
            raise ValueError(
                f"the masks would miss an overlap with the words {missed[0]} replaced"
            )

    @property
    def reach(self) -> int:
        """How many words before a hit its window can begin."""
        return self.window - min(map(len, self.masks))

    def for_item(self, words: int) -> "OverlapRule":
        """An item shorter than the window is a window of its own, with the same share of substitutions rounded down.

        It gets the mask with the most ones that has at most one gap and misses nothing.
        """
        if words >= self.window:
            return self
        allowed = self.substitutions * words // self.window
        sizes = (
            (ones - after, after)
            for ones in range(words, 0, -1)
            for after in range(ones // 2 + 1)
        )
        masks = (f"{'1' * before}0{'1' * after}".rstrip("0") for before, after in sizes)
        return OverlapRule(
            words,
            allowed,
            (
                next(
                    mask
                    for mask in masks
                    if not _find_uncovered_substitutions([mask], words, allowed)
                ),
            ),
        )

    def long_masks(self, mask: str, hit: int) -> Iterator[tuple[int, list[int]]]:
        """For each window around a mask placed at `hit`, and each choice of replaced words: its start and the rest."""
        for start in range(hit + len(mask) - self.window, hit + 1):
            window = set(range(start, start + self.window))
            free = sorted(window - {hit + one for one in _mask_offsets(mask)})
            for replaced in combinations(free, min(self.substitutions, len(free))):
                yield start, sorted(window - set(replaced))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add `overlaps`, the benchmark items that each document overlaps, and whether it is thus `contaminated`.

    `benchmark` has `item_id` and `text`. Case and punctuation are ignored. An overlap holds the `item_id` and the
    numbers of the document's words from the `start` of its first matching window to the `stop` of its last. Every item
    with a word takes part, however short (see `OverlapRule.for_item`), so leave bare answers out of the benchmark.
    """
    found = join_results(docs, _find_overlaps(docs, benchmark, rule))
    return found.withColumns(
        {
            "contaminated": isnotnull("overlaps"),
            "overlaps": coalesce("overlaps", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents in which `find_contamination` finds nothing, with their columns unchanged.

    Items are not told apart, so a window that thousands of them share is verified once.
    """
    overlaps = unique_column_name(docs, "overlaps")
    found = _find_overlaps(
        docs, benchmark.withColumn("item_id", lit(0)), rule
    ).withColumnRenamed("overlaps", overlaps)
    return join_results(docs, found).filter(isnull(overlaps)).drop(overlaps)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """One row per contaminated document.

    A bitmap of the benchmark's hashes discards nearly all of the corpus's inside the scan. Only the rest, with a few
    words around each, meet the benchmark, so the text is not shuffled even if the benchmark is too large to broadcast.
    """
    lengths = benchmark.agg(
        collect_set(least(size(_tokenize_words()), lit(rule.window)))
    ).first()[0]
    seeding = _SeedPlan(
        {words: rule.for_item(words) for words in sorted({*lengths, rule.window} - {0})}
    )
    items = checkpointed(seeding.of_items(benchmark).distinct())
    long_masks = broadcast_if_small(checkpointed(seeding.long_masks_of_frequent(items)))

    row = shiftrightunsigned("seed", 64 - _BITMAP_ROW_BITS)
    bit = expr("shiftleft(1L, int(seed & 63))")
    sieve = items.groupBy(row.alias("row")).agg(bit_or(bit).alias("bits"))
    passes = (row == col("row")) & (col("bits").bitwiseAND(bit) != 0)
    likely = seeding.of_texts(docs, identity()).join(broadcast(sieve), passes)
    probes = _extend_frequent_seeds(
        likely.select(*IDENTITY_COLUMNS, "seed", "position", seeding.context()),
        long_masks,
        ["seed"],
    )

    # All of an item's places with one long seed verify alike, so one of them stands for the others.
    index = _extend_frequent_seeds(items, long_masks, ["seed", "needed"]).groupBy(
        "seed",
        "item_id",
        "needed",
        when(isnull("long_mask"), col("context")).alias("place"),
    )
    index = checkpointed(index.agg(F.min("context").alias("expected")).drop("place"))
    hits = probes.drop("needed", "long_mask").join(broadcast_if_small(index), "seed")

    windows = hits.select(
        *IDENTITY_COLUMNS,
        "item_id",
        "needed",
        explode(seeding.verified_starts()).alias("start"),
    )
    per_item = windows.groupBy(*IDENTITY_COLUMNS, "item_id").agg(
        F.min("start").alias("start"), F.max(col("start") + col("needed")).alias("stop")
    )
    overlaps = sort_array(collect_list(struct("item_id", "start", "stop")))
    return broadcast_if_small(
        checkpointed(
            per_item.groupBy(*IDENTITY_COLUMNS).agg(overlaps.alias("overlaps"))
        )
    )


class _SeedPlan:
    """The masks that a benchmark needs. `rules` has the rule for each number of words `needed` of some item."""

    def __init__(self, rules: Mapping[int, OverlapRule]):
        self._rules = rules
        self._masks = sorted({mask for rule in rules.values() for mask in rule.masks})
        self._reach = max(rule.reach for rule in rules.values())
        self._window = max(rules)

    def of_texts(self, rows: DataFrame, keys: list[Column]) -> DataFrame:
        """The seed of every mask at every position, beside the text's word hashes with nulls at either end."""
        before, after = (
            array_repeat(lit(None).cast("long"), count)
            for count in (self._reach, self._window)
        )
        hashes = transform(_tokenize_words(), lambda word: xxhash64(word))
        texts = rows.select(*keys, concat(before, hashes, after).alias("words"))
        texts = texts.withColumn(
            "word_count", size("words") - self._reach - self._window
        )

        masked = texts.select(
            "*",
            posexplode(lit([len(mask) for mask in self._masks])).alias("mask", "span"),
        )
        last = col("word_count") - col("span")
        placed = masked.withColumn(
            "position", explode(when(last >= 0, sequence(lit(0), last)))
        )
        seed = lit(0).cast("long")
        for number, mask in enumerate(self._masks):
            hashed = (
                get("words", col("position") + (self._reach + offset))
                for offset in _mask_offsets(mask)
            )
            seed = when(col("mask") == number, xxhash64("mask", *hashed)).otherwise(
                seed
            )
        return placed.withColumn("seed", seed)

    def of_items(self, benchmark: DataFrame) -> DataFrame:
        """The seeds of each item under the masks of its own rule."""
        seeds = self.of_texts(benchmark, [col("item_id")])
        seeds = seeds.withColumn("needed", least("word_count", lit(self._window)))
        own_masks = self._by_rule(
            lambda rule: sum(1 << self._masks.index(mask) for mask in set(rule.masks))
        )
        own = seeds.filter(getbit(own_masks.cast("long"), "mask") == 1)
        return own.select("seed", "item_id", "needed", "mask", self.context())

    def context(self) -> Column:
        return F.slice("words", col("position") + 1, self._reach + self._window).alias(
            "context"
        )

    def long_masks_of_frequent(self, items: DataFrame) -> DataFrame:
        """A row per frequent seed and `long_mask`, which holds places in the context."""

        def placed(rule: OverlapRule) -> str:
            structs = (
                f"({self._masks.index(mask)} as mask, {start} as start, array({', '.join(map(str, ones))}) as ones)"
                for mask in rule.masks
                for start, ones in rule.long_masks(mask, self._reach)
            )
            return f"array({', '.join(structs)})"

        counted = items.groupBy("seed", "mask").agg(
            F.count("*").alias("count"), collect_set("needed").alias("sizes")
        )
        frequent = counted.filter(col("count") > FREQUENT_SEED).withColumn(
            "needed", explode("sizes")
        )
        around = frequent.withColumn("long_mask", explode(self._by_rule(placed)))
        return around.filter("mask = long_mask.mask").select(
            "seed", "needed", "long_mask"
        )

    def verified_starts(self) -> Column:
        """Where in the document the windows around a hit begin that match well enough. Padding makes a count null."""
        differences = zip_with(
            "context",
            "expected",
            lambda found, expected: (found != expected).cast("int"),
        )
        allowed = self._by_rule(lambda rule: rule.substitutions)

        def matches(shift: Column) -> Column:
            return (
                aggregate(
                    F.slice(differences, shift + 1, "needed"),
                    lit(0),
                    lambda a, b: a + b,
                )
                <= allowed
            )

        shifts = F.filter(lit(list(range(self._reach + 1))), matches)
        return transform(shifts, lambda shift: col("position") - self._reach + shift)

    def _by_rule(self, constant: Callable[[OverlapRule], object]) -> Column:
        """A constant, given as SQL, that depends on the row's rule."""
        cases = " ".join(
            f"when {words} then {constant(rule)}" for words, rule in self._rules.items()
        )
        return expr(f"case needed {cases} end")


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(valid_text()), lit(WORD_PATTERN), 0)


def _extend_frequent_seeds(
    seeds: DataFrame, long_masks: DataFrame, keys: list[str]
) -> DataFrame:
    """Replace each frequent seed by those of its long masks whose window lies inside the text."""
    context = col("context")
    start = col("long_mask.start")
    ones = col("long_mask.ones")
    is_inside = isnotnull(get(context, start)) & isnotnull(
        get(context, start + col("needed") - 1)
    )
    longer = xxhash64(
        "seed",
        "needed",
        "long_mask",
        transform(ones, lambda place: get(context, place)),
    )
    placed = seeds.join(long_masks, keys, "left").filter(
        isnull("long_mask") | is_inside
    )
    return placed.withColumn(
        "seed", when(isnull("long_mask"), col("seed")).otherwise(longer)
    )
