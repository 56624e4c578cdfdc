"""Incremental secret scanning across all file versions, deduplicated by content hash.

Each file version is identified by its *blob*, the SHA-256 of its text. The ledger is a Parquet
directory that records which rule versions have scanned each blob, along with their findings. A run
scans only the missing pairs: new content against all rules, and existing content against new or
changed rules. The ledger stores offsets, never the secrets. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    getbit,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from stayspark.llm.expressions import index_range, let, cumulative_sums
from stayspark.llm.frames import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
    text_or_empty,
)
from stayspark.operators.joins import lookup

_POSITION_FIELDS = "start: bigint, end: bigint, secret_start: bigint"
SPANS_TYPE = f"array<struct<kind: string, {_POSITION_FIELDS}>>"
_FINDINGS_TYPE = f"array<struct<rule_version: string, {_POSITION_FIELDS}>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose ``group`` captures a secret of at least ``min_length`` characters.

    The group must end where the match ends. Matches are leftmost and non-overlapping, and a match
    whose secret is too short still consumes its text. A span covers only the secret unless
    ``whole_match`` is set, in which case it includes the matched prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group} {self.min_length} {self.whole_match} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


@dataclass(frozen=True)
class SecretLedger:
    """Scan results stored at ``path``, with findings reported for the current ``rules``.

    Inputs have one row per file version with a ``text`` column; path and revision columns are up
    to the caller. Null text is treated as empty. Texts are scanned in full, and all rows with the
    same text, including duplicate rows, get the same spans.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = RULES

    def entries(self) -> DataFrame:
        """Read one row per blob and scan run. Rows are independent, so interrupted runs are safe."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return the file versions with a ``spans`` column."""
        self.update(file_versions)
        return self.with_spans(file_versions)

    def update(self, file_versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Texts are deduplicated map-side. If the pending set is small enough to broadcast, already
        scanned texts are filtered out before the shuffle.
        """
        self._create()
        texts = file_versions.select(
            _content_hash().alias("blob"), text_or_empty().alias("text")
        )
        pending_blobs = materialize(self._due(texts.select("blob").distinct()))
        (num_pairs,) = pending_blobs.agg(F.sum(bit_count("due_bits"))).first()
        if not num_pairs:
            return 0
        if is_broadcastable(pending_blobs, row_bytes=1024):
            texts = texts.join(broadcast(pending_blobs), "blob", "left_semi")
        pending_texts = texts.dropDuplicates(["blob"]).join(pending_blobs, "blob")
        self._scanned(pending_texts).write.mode("append").parquet(self.path)
        return num_pairs

    def with_spans(self, file_versions: DataFrame) -> DataFrame:
        """Add the recorded ``spans`` to each file version, replacing any column of that name.

        Offsets are in code points with an exclusive end. Spans are ordered by start, then by rule.
        The secret itself covers ``[secret_start, end)``.
        """
        blob_spans = materialize(self._spans_by_blob())
        blob_spans = broadcast_if_small(blob_spans, 80 + 48 * size("_found_spans"))
        joined = file_versions.drop("spans").join(
            blob_spans, _content_hash() == blob_spans["_found_blob"], "left"
        )
        spans = coalesce(blob_spans["_found_spans"], array().cast(SPANS_TYPE))
        return joined.withColumn("spans", spans).drop(
            blob_spans["_found_blob"], blob_spans["_found_spans"]
        )

    def _create(self) -> None:
        empty_df = self.spark.range(0).select(
            lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("entry")
        )
        empty_df.select("entry.*").write.mode("ignore").parquet(self.path)

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _due(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with a bitmask of their pending rules."""
        scanned_mask = sum(
            array_contains("rule_versions", rule.version).cast("long") * 2**rule_index
            for rule_index, rule in enumerate(self.rules)
        )
        scanned_blobs = (
            self.entries().groupBy("blob").agg(bit_or(scanned_mask).alias("done_bits"))
        )
        pending_mask = zeroifnull("done_bits").bitwiseXOR(2 ** len(self.rules) - 1)
        scan_status = lookup(blobs, scanned_blobs, ["blob"]).select(
            "blob", pending_mask.alias("due_bits")
        )
        return scan_status.filter("due_bits != 0")

    def _scanned(self, pending_texts: DataFrame) -> DataFrame:
        def is_pending(rule_index: Column) -> Column:
            return getbit("due_bits", rule_index) == 1

        findings = (
            when(is_pending(lit(rule_index)), _find_secrets(rule, col("text")))
            for rule_index, rule in enumerate(self.rules)
        )
        return pending_texts.select(
            "blob",
            F.filter(
                self._versions(), lambda _, rule_index: is_pending(rule_index)
            ).alias("rule_versions"),
            flatten(array_compact(array(*findings))).alias("findings"),
        )

    def _spans_by_blob(self) -> DataFrame:
        kinds = lit([rule.kind for rule in self.rules])

        def to_span(finding: Column) -> Column:
            kind = element_at(kinds, finding["place"])
            return struct(
                kind, finding["start"], finding["end"], finding["secret_start"]
            )

        rule_position = array_position(self._versions(), col("rule_version")).cast(
            "int"
        )
        sorted_findings = sort_array(
            collect_set(struct("start", "place", "end", "secret_start"))
        )
        return (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("place", rule_position)
            .filter("place > 0")
            .groupBy(col("blob").alias("_found_blob"))
            .agg(
                transform(sorted_findings, to_span)
                .cast(SPANS_TYPE)
                .alias("_found_spans")
            )
        )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_secrets(rule: SecretRule, text: Column) -> Column:
    """Return the findings for one rule, or null if its pattern does not match.

    Spark has no built-in that returns all match offsets, so they are derived from the lengths of
    the matches and the gaps between them.
    """
    pattern = lit(rule.pattern)

    def build_finding(end: Column, capture: Column) -> Column:
        span_text = capture["match" if rule.whole_match else "secret"]
        secret_start = end - length(capture["secret"])
        return struct(lit(rule.version), end - length(span_text), end, secret_start)

    def locate_matches(matches: Column) -> Column:
        offset_deltas = zip_with(
            matches,
            split(text, pattern),
            lambda match, gap: length(gap) + length(match),
        )
        captures = zip_with(
            matches,
            regexp_extract_all(text, pattern, rule.group),
            lambda match, secret: struct(match.alias("match"), secret.alias("secret")),
        )
        return zip_with(
            cumulative_sums(array_compact(offset_deltas)), captures, build_finding
        )

    valid_findings = F.filter(
        let(regexp_extract_all(text, pattern, 0), locate_matches).cast(_FINDINGS_TYPE),
        lambda finding: finding["end"] - finding["secret_start"] >= rule.min_length,
    )
    return when(text.rlike(rule.pattern), valid_findings)


def redacted(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """Replace each contiguous range of secrets with ``marker``. Text without spans is unchanged.

    Starts and ends are sorted independently, so the text to keep runs from each end to the next start.
    """

    def get_sorted_offsets(field: str) -> Column:
        return sort_array(transform(spans, lambda span: span[field].cast("int")))

    gaps = arrays_zip(
        array_prepend(get_sorted_offsets("end"), 0).alias("start"),
        array_append(get_sorted_offsets("secret_start"), length(text)).alias("end"),
        index_range(size(spans) + 1).alias("place"),
    )
    unredacted_ranges = F.filter(
        gaps,
        lambda gap: (gap["start"] < gap["end"]) | gap["place"].isin(0, size(spans)),
    )

    def extract_unredacted(chars: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return array_join(
                F.slice(chars, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )

        return transform(unredacted_ranges, extract_gap)

    chars = regexp_extract_all(text, lit("(?s)."), 0)
    return when(
        size(spans) > 0, array_join(let(chars, extract_unredacted), marker)
    ).otherwise(text)
