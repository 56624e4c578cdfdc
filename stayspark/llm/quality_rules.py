"""Heuristic quality rules, kept as a ledger of failure bits.

Texts are read once. The ledger stores their measurements and one bit per rule that they fail. A
policy is a versioned mask over those bits, so trying another policy, or asking what each rule
contributes, needs no second look at the texts. Everything here runs on built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stayspark.llm.expressions import array_sum, index_range, let
from stayspark.llm.frames import WORD_PATTERN, text_or_empty

WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# When each rule fails. Its place is its bit, so stored ledgers stay valid if rules are only added.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "no_sentence_end": "NOT has_sentence_end",
    "short_lines": "n_words < 4 * n_lines",
}
RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. A changed policy gets a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def failures(self) -> Column:
        """The failure bits of a ledger row that count under this policy."""
        return col("failed_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_windows"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "shouting",
        "few_letters",
    ),
)
PROSE_ONLY_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "no_sentence_end", "short_lines")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, PROSE_ONLY_POLICY)


def write_ledger(documents: DataFrame, path: str) -> DataFrame:
    """Store ``doc_id``, the measurements and ``failed_bits`` at a new path, and read them back.

    There is one row per input row, whether its id is null or repeated; other columns are ignored.
    A null text measures like an empty one, and fails ``few_words``. Texts count in full.
    """
    bits = (
        expr(f"IF({fails}, {RULE_BITS[rule]}L, 0L)") for rule, fails in RULES.items()
    )
    ledger = compute_quality_metrics(documents).withColumn("failed_bits", sum(bits))
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Count what the rules look at. A word is a run of anything but ASCII white space."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    parts = documents.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_words_in_repeated_windows),
        "n_lines": size(lines),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
    }
    return parts.select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        text.rlike("[.!?。！？।؟]").alias("has_sentence_end"),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Hashes clear most texts without a sort."""
    starts = index_range(size(words) - WINDOW_WORDS + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    def spelled(start: Column) -> Column:
        return struct(
            array_join(window(start), " ").alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            return own["words"].isin(
                *(get(ordered, at + step)["words"] for step in (-1, 1))
            )

        return sort_array(
            transform(F.filter(ordered, has_twin), lambda own: own["start"])
        )

    def covered(repeated: Column) -> Column:
        def newly(start: Column, at: Column) -> Column:
            return least(start - get(repeated, at - 1), lit(WINDOW_WORDS))

        return array_sum(transform(repeated, newly))

    all_differ = let(
        transform(starts, lambda start: xxhash64(window(start))),
        lambda hashes: size(array_distinct(hashes)) == size(hashes),
    )
    ordered = sort_array(transform(starts, spelled))
    return when(all_differ, 0).otherwise(let(let(ordered, repeated_starts), covered))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, the names of the ``failed_rules`` of a policy, and its ``policy_version``."""
    failed = (
        when(policy.failures().bitwiseAND(RULE_BITS[rule]) != 0, lit(rule))
        for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": concat_ws(",", *failed),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For every policy and rule, what the policy keeps, and would keep with that rule toggled.

    The ledger is first reduced to its distinct bit patterns. An empty ledger gives no rows.
    """
    patterns = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    trials = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    )

    def total(column: str, condition: str) -> Column:
        return expr(f"sum(IF({condition}, {column}, 0))")

    return (
        patterns.select("*", inline(array(*trials)))
        .groupBy("policy_version", "rule", "in_policy")
        .agg(
            total("documents", "(failed_bits & bit) != 0").alias("failing_documents"),
            total("documents", "(failed_bits & mask) = 0").alias("kept_documents"),
            total("documents", "(failed_bits & (mask ^ bit)) = 0").alias(
                "toggled_documents"
            ),
            total("words", "(failed_bits & mask) = 0").alias("kept_words"),
            total("words", "(failed_bits & (mask ^ bit)) = 0").alias("toggled_words"),
        )
    )
