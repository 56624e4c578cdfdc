"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

1. The words that the mix should hold are shared out by weight. No source is repeated more than
   ``max_copies`` times; what it cannot supply goes to the others.
2. Every document gets the whole copies that its source's target makes certain.
3. The rest of the target is a sample of a fixed number of words. Documents are ranked by random
   odds over their inclusion odds, and taken in that order for as long as they fit.
4. Of the documents left over, the one that best fills the last gap closes the sample.

The random numbers are hashes, so reruns and retried tasks agree. No source is ever sorted in one
task, and everything runs on built-in functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    min_by,
    octet_length,
    regexp_count,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from stayspark.llm.expressions import index_range
from stayspark.llm.frames import (
    ROW_KEY,
    WORD_PATTERN,
    attach,
    select_keyed_texts,
    materialize,
    uniform_hash,
    variant,
)
from stayspark.operators import ordered
from stayspark.operators.joins import lookup

_SORT_KEY = ("rank", *ROW_KEY)


@dataclass(frozen=True)
class MixConfig:
    """How much to take, and how to choose within a source."""

    volume: float = 1.5  # the words of the mix, as a multiple of all words
    max_copies: int = 2
    # What a document's chance of one more copy is proportional to, given its size. The default
    # prefers full articles to stubs, without letting the longest texts crowd out all others.
    priority: Callable[[Column], Column] = log1p
    seed: int = 0


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``, dealt from a repeating cycle in code point order, null last."""
    sources = materialize(
        documents.select("source", isnull("source").alias("unnamed")).distinct()
    )
    placed = ordered.with_running_measures(
        sources, [], ["unnamed", "source"], place=ordered.running_row_number()
    )
    weight = get(lit(list(cycle)), ((col("place") - 1) % len(cycle)).cast("int"))
    return placed.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """How many ``copies`` of each document to take, given one ``weight`` per ``source``.

    Returns a row per input row: ``ROW_KEY``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, the ``inclusion`` probability of a sampled copy, and ``copies``.

    A null source is a source like any other, and one without a positive weight has target 0. A null
    or empty text has size 0 and is not taken. Rows that agree in id (null included), source and
    text all count, and get the same copies. Equal ranks are ordered by id. Other columns are
    ignored, and an empty table gives an empty plan.
    """
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    sized = (
        select_keyed_texts(documents, "source")
        .groupBy(*ROW_KEY, "source", size)
        .count()
    )
    units = materialize(sized.withColumn("words", col("size") * col("count")))
    priority = mix.priority(col("size"))
    sources = units.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum(col("words") * priority).alias("priority_mass"),
    )
    targets = compute_source_targets(
        lookup(sources, weights.select("source", "weight"), ["source"]), mix
    )
    certain = zeroifnull(floor(try_divide("target", "source_size")))
    budgets = targets.withColumn("certain", certain).withColumn(
        "budget", expr("target - certain * source_size")
    )

    share = zeroifnull(try_divide(priority, "priority_mass"))
    odds = _join_by_source(units, materialize(budgets)).withColumns(
        {
            "inclusion": least(col("budget") * share, lit(1.0)),
            "lot": uniform_hash(lit(mix.seed), *map(col, ROW_KEY)),
        }
    )
    rank = expr("try_divide(lot * (1 - inclusion), (1 - lot) * inclusion)")
    ranked = odds.withColumn("rank", coalesce(rank, lit(float("inf"))))
    copies = expr("IF(size = 0, 0, certain + int(sampled))").cast("int").alias("copies")
    return (
        _sample_in_rank_order(ranked, units.count())
        .withColumn("row", explode(sequence(lit(1), "count")))
        .select(
            *ROW_KEY, "source", "size", "source_size", "target", "inclusion", copies
        )
    )


def compute_source_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add the ``target`` words to rows of ``source``, ``source_size`` and ``weight``.

    A target is the weight times a common level, cut off at the source's limit. Sources reach their
    limits in the order of size per weight. Supposing that just those before some source are full
    gives a level that is never too high, and exact for the right source: the highest one holds.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(sources.withColumn("weight", weight))
    all_words, all_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    filling = ordered.with_running_measures(
        sources.filter("weight > 0").withColumn(
            "depth", try_divide("source_size", "weight")
        ),
        [],
        ["depth", "source"],
        words_so_far=ordered.total("source_size"),
        weight_so_far=ordered.total("weight"),
    )
    from_full = mix.max_copies * expr("words_so_far - source_size")
    open_words = mix.volume * lit(all_words) - from_full
    open_weight = lit(all_weight) - expr("weight_so_far - weight")
    (level,) = filling.agg(F.max(try_divide(open_words, open_weight))).first()
    limit = col("source_size") * float(mix.max_copies)
    return sources.withColumn("target", least(limit, col("weight") * (level or 0.0)))


def _sample_in_rank_order(ranked: DataFrame, count: int) -> DataFrame:
    """Mark as ``sampled`` the lowest ranks that fit the ``budget``, and the closing document."""
    totals = ordered.with_running_measures(
        ranked, ["source"], _SORT_KEY, row_count=count, so_far=ordered.total("words")
    )
    totals = materialize(totals.withColumn("fits", expr("so_far <= budget")))
    gaps = totals.groupBy("source").agg(
        expr("min(budget - IF(fits, so_far, 0)) AS gap")
    )
    miss = F.abs(col("gap") - col("words"))
    closers = (
        _join_by_source(totals.filter("NOT fits AND inclusion > 0"), materialize(gaps))
        .filter(miss < col("gap"))
        .groupBy("source")
        .agg(min_by(struct(*_SORT_KEY), struct(miss, *_SORT_KEY)).alias("closer"))
    )
    sampled = col("fits") | struct(*_SORT_KEY).eqNullSafe(col("closer"))
    return _join_by_source(totals, materialize(closers)).withColumn("sampled", sampled)


def _join_by_source(rows: DataFrame, entries: DataFrame) -> DataFrame:
    entry_bytes = zeroifnull(octet_length("source")) + 128
    return attach(rows, entries, ("source",), entry_bytes=entry_bytes)


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as often as planned. ``copy`` counts from 0 and replaces a column so named."""
    taken = plan.filter("copies > 0").select(*ROW_KEY, "source", "copies").distinct()
    taken = taken.toDF("_taken_id", "_taken_variant", "_taken_source", "_taken_copies")
    same_row = (
        col("doc_id").eqNullSafe(taken["_taken_id"])
        & (variant() == taken["_taken_variant"])
        & col("source").eqNullSafe(taken["_taken_source"])
    )
    return (
        documents.join(taken, same_row)
        .withColumn("copy", explode(index_range(taken["_taken_copies"])))
        .drop(*(taken[name] for name in taken.columns))
    )
