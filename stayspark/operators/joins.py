"""Skew-tolerant joins and deduplication that never require a key's rows to fit in one task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, min_by, struct

# Maximum Bloom filter size in 64-bit words. Each word is stored as one (index, bits) row.
FILTER_WORDS = 2**19


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe many-to-one join to ``lookup_df``, which must have at most one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides read directly
    from a shuffle, which is not true of a side just aggregated by the join key. The null-safe
    comparison partitions by a different expression, so each side gets its own shuffle and the split
    is always possible. Spark still broadcasts a small ``lookup_df`` based on its size threshold.
    """
    aliases = {column: f"_entry_{column}" for column in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def bloom_prefilter(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to rows whose key may be in ``batch``, without shuffling ``stored``.

    Use this before an exact join to shuffle only candidate rows instead of the whole table. The
    keys are broadcast as a bounded-size Bloom filter, so it also works for batches too large to
    broadcast. The false positive rate rises as the batch grows into millions of keys.
    """
    return _join_bloom_filter(stored, batch, on, "left_semi")


def anti_join_parts(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Return an anti-join in two parts: unshuffled Bloom filter misses and the few false positives."""
    false_positives = bloom_prefilter(stored, batch, on).join(
        batch.select(*on), list(on), "left_anti"
    )
    return [_join_bloom_filter(stored, batch, on, "left_anti"), false_positives]


def _join_bloom_filter(
    stored: DataFrame, batch: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join to a Bloom filter of the batch keys. Each key sets four bits of one 64-bit word."""
    stored_types = dict(stored.dtypes)
    batch_types = dict(batch.dtypes)
    if any(stored_types[name] != batch_types[name] for name in on):
        # Equal values of different types hash differently, so no row can be ruled out.
        return stored.filter(lit(how == "left_semi"))
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    bloom_filter = batch.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits")
    return stored.join(broadcast(bloom_filter), might_contain, how)


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in ``batch``.

    With a small batch, filtering a large table this way scans it without shuffling it.
    """
    return lookup(stored, batch.select(*on).distinct(), on, "left_semi")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order_by`` order.

    Partial aggregation keeps one candidate per key in each task before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in key]
    first_row = min_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*key).agg(first_row.alias("_first")).select(*key, "_first.*")


def insert_if_absent(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows to append for an idempotent load: the first row for each new key."""
    return first_per_key(exclude_existing_keys(batch, existing, key), key, order_by)


def exclude_existing_keys(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``."""
    existing_keys = bloom_prefilter(existing.select(*key), batch, key).distinct()
    return lookup(batch, existing_keys, key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
