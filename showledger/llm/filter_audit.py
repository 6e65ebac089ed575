"""What each document filter removes under every order of the filters, using built-in functions only.

A filter's yield depends on those that ran before it. Every document is therefore reduced to one bit per filter that it
fails, documents are counted per combination of bits, and all orders are replayed on those few counts.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    length,
    lit,
    position,
    regexp_count,
    regexp_extract_all,
    size,
    substr,
)

from showledger.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpointed,
    identity,
    text_bytes,
    valid_text,
)

# The report has a row per order and step, which is 35,280 rows a part for seven filters.
MAX_FILTERS = 7


def heuristic_filters(
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_capital_percent: int = 10,
    symbols: str = "[#$%&*|]",
) -> dict[str, Column]:
    """When a `text` fails as too short (A), repetitive (B), shouting (C) or marked up (D)."""
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    counts = (
        size(words),
        size(array_distinct(words)),
        regexp_count("text", lit("[A-Z]")),
        length("text"),
    )
    all_words, distinct_words, capitals, characters = (
        count.cast("long") for count in counts
    )
    return {
        "A": all_words < min_words,
        "B": 100 * distinct_words < min_distinct_percent * all_words,
        "C": 100 * capitals > max_capital_percent * characters,
        "D": col("text").rlike(symbols),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    duplicates: str = "E",
    by: str = "lang",
) -> DataFrame:
    """One row per `part`, which is a value of the column `by`, per `filter_order` and per `step` of that order.

    `filters` maps a letter to the condition on `text` under which a document fails. The filter named `duplicates`
    fails a document whose text a smaller `doc_id` has too, in any part and whether or not that one is removed.
    `labels` has `doc_id`, `quality` and `toxic`. The counts are of the documents

    - `kept` after the step, and `removed` by it;
    - `redundant`: failing its filter, but removed earlier;
    - `unique_fails`: failing its filter and no other;
    - `good_lost`, `toxic_lost`: removed by it, and labelled 1;
    - `shapley`: removed by its filter, summed over all orders.

    Whole texts are judged. A null text or part counts as empty, a null condition as passed, and a null id as the
    greatest. Every row counts, and rows that share an id are not duplicates of each other. An id is labelled 1 if any
    of its labels is. Other columns are ignored, and an empty table gives no rows.
    """
    names = [*filters, duplicates]
    if (
        len(set(names)) != len(names)
        or len(names) > MAX_FILTERS
        or any(len(name) != 1 for name in names)
    ):
        raise ValueError(
            f"filters need distinct names of one character, and there can be at most {MAX_FILTERS}"
        )
    part = coalesce(col(by).cast("string"), lit("")).alias("part")
    rows = docs.select("doc_id", *identity(), part, text_bytes())
    return _expand_filter_orders(
        _count_combinations(rows, labels, list(filters.values())), "".join(names)
    )


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """The rows for which a row with the same hash, the same text and a smaller id exists.

    Only texts whose hash recurs take part. If any smaller id has a text then the smallest has, so the other side is
    reduced to that one, and a text with millions of copies meets a single row.
    """
    spread = rows.groupBy("text_hash").agg(
        (F.min("ordinal") < F.max("ordinal")).alias("recurs")
    )
    suspects = checkpointed(
        rows.join(checkpointed(spread.filter("recurs")), "text_hash", "left_semi")
    )
    originals = checkpointed(
        suspects.groupBy("text_hash", "text").agg(F.min("ordinal").alias("ordinal"))
    )
    exists = "copy.text_hash = original.text_hash and copy.text = original.text and original.ordinal < copy.ordinal"
    return suspects.alias("copy").join(
        originals.alias("original"), expr(exists), "left_semi"
    )


def _count_combinations(
    rows: DataFrame, labels: DataFrame, conditions: list[Column]
) -> DataFrame:
    """All, good and toxic documents per part and set of `failed` filters. The duplicates' bit is the highest."""
    document = ["doc_id", *IDENTITY_COLUMNS, "part"]
    bits = (
        condition.eqNullSafe(True).cast("int") * (1 << bit)
        for bit, condition in enumerate(conditions)
    )
    judged = rows.select(*document, valid_text()).select(
        *document, sum(bits, lit(0)), lit(1)
    )
    copies = _find_exact_duplicates(rows).select(
        *document, lit(1 << len(conditions)), lit(0)
    )
    marks = judged.union(copies).toDF(*document, "failed", "documents")
    failures = marks.groupBy(*document).agg(
        bit_or("failed").alias("failed"), F.sum("documents").alias("documents")
    )

    known = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) as is_good"), expr("any(toxic = 1) as is_toxic")
    )
    return (
        failures.join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("documents").alias("documents"),
            _sum_if("documents", "is_good").alias("good"),
            _sum_if("documents", "is_toxic").alias("toxic"),
        )
    )


def _expand_filter_orders(combinations: DataFrame, names: str) -> DataFrame:
    """Spread each combination over all steps, with the bit of the step's `own` filter and those of the `earlier`."""

    def bit_at(step: Column) -> Column:
        place = position(substr("filter_order", step, lit(1)), lit(names))
        return element_at(lit([1 << bit for bit in range(len(names))]), place)

    all_steps = lit(list(range(1, len(names) + 1)))
    before = F.filter(all_steps, lambda step: step < col("step"))
    earlier = aggregate(before, lit(0), lambda bits, step: bits + bit_at(step))
    steps = (
        combinations.withColumn(
            "filter_order", explode(lit(list(map("".join, permutations(names)))))
        )
        .withColumn("step", explode(all_steps))
        .withColumns({"own": bit_at(col("step")), "earlier": earlier})
    )
    removed = "failed & (earlier | own) = own"
    report = steps.groupBy("part", "filter_order", "step", "own").agg(
        _sum_if("documents", "failed & (earlier | own) = 0").alias("kept"),
        _sum_if("documents", removed).alias("removed"),
        _sum_if("documents", "failed & own != 0 and failed & earlier != 0").alias(
            "redundant"
        ),
        _sum_if("documents", "failed = own").alias("unique_fails"),
        _sum_if("good", removed).alias("good_lost"),
        _sum_if("toxic", removed).alias("toxic_lost"),
    )
    return report.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
    ).drop("own")


def _sum_if(count: str, condition: str) -> Column:
    return expr(f"sum(if({condition}, {count}, 0))")
