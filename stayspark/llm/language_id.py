"""Language identification that combines text likelihoods with source metadata.

The posterior probability of a language is proportional to the product of three factors:

* the likelihood of the text, from a ``LanguageModel``;
* the likelihood of the language declared in the markup, estimated from how often texts of each
  language declare it in this corpus, so that a template's default ``lang="en"`` has little weight;
* a prior with hierarchical smoothing over corpus, domain suffix, domain and host. Each level
  excludes the texts counted at the next level down, so that no text is evidence for itself.

The text likelihood dominates for long texts. The other factors resolve short or ambiguous ones.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from stayspark.llm.batches import Batches, slice_batches
from stayspark.llm.expressions import let
from stayspark.llm.frames import (
    ROW_KEY,
    attach,
    select_keyed_texts,
    materialize,
    text_or_empty,
    exclude_rows,
)
from stayspark.llm.language_model import UNDETERMINED, LanguageModel
from stayspark.operators.joins import lookup

MIN_CONFIDENCE = 0.5
# Weight of the prior inherited from the parent level, as a pseudo-count of texts.
PRIOR_STRENGTH = 10.0
# Prior assumptions, updated by corpus counts: the probability that a declared language is correct,
# and the odds multiplier for a language under the TLD of a country where it is spoken.
DECLARED_RELIABILITY = 0.9
COUNTRY_ODDS = 20.0

# Country-code TLDs where most sites use a single language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# The last two labels of a host, or three under suffixes such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[a-z][^.]*))\.?$"
)
# Keep priors above zero, since even a monolingual host has occasional pages in other languages.
_PRIOR_FLOOR = 1e-3


def identify_languages(
    texts: DataFrame,
    model: LanguageModel,
    key: Sequence[str] = ("doc_id",),
    address: str | None = None,
    declared: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``key``, ``language``, ``confidence``, ``text_language`` and ``kept`` for each row.

    ``address`` names a column of URLs, hosts or source names, and ``declared`` a column of language
    tags such as ``de-AT``; nulls in either contribute no evidence. ``text_language`` is predicted
    from the full text alone. A text is rejected if it is null, has no letters, matches no known
    language, or scores below ``min_confidence``; a model without languages rejects only texts that
    are null or have no letters. Ties are broken by language name. Duplicate rows are counted
    separately, and other columns are ignored.
    """
    null_string = lit(None).cast("string")
    inputs = texts.select(
        struct(*key).alias("key"),
        _extract_host(col(address) if address else null_string).alias("host"),
        _declared_language_index(
            col(declared) if declared else null_string, model
        ).alias("declared"),
        text_or_empty().alias("text"),
    )
    scored = materialize(_with_log_likelihoods(inputs, model))
    scored = scored.withColumn("likelihoods", _softmax(col("log_likelihoods")))
    num_languages = len(model.languages)
    text_votes = scored.filter("has_letters").withColumn("votes", col("likelihoods"))
    votes = materialize(_sum_votes(text_votes, ["host", "declared"], num_languages))

    corpus_prior, tag_likelihoods = _compute_corpus_statistics(
        _sum_votes(votes, ["declared"], num_languages), num_languages
    )
    host_priors = materialize(
        _compute_host_priors(votes, corpus_prior, model.languages)
    )
    prior_bytes = octet_length("host") + 16 * num_languages + 64
    with_priors = attach(scored, host_priors, ("host",), entry_bytes=prior_bytes)
    host_prior = _dirichlet_smooth(col("inherited"), "host_votes", "likelihoods")
    prior = transform(
        coalesce(host_prior, corpus_prior), lambda prob: prob + _PRIOR_FLOOR
    )
    tag_likelihood = get(tag_likelihoods, coalesce("declared", lit(num_languages)))
    posteriors = with_priors.withColumn(
        "posterior", _normalized_product(col("likelihoods"), prior, tag_likelihood)
    )

    def predict_language(probs_col: str) -> Column:
        position = array_position(probs_col, array_max(probs_col)).cast("int")
        language = element_at(lit(list(model.languages)), position)
        return when(col("has_letters"), language).otherwise(UNDETERMINED)

    confidence = when(col("has_letters"), F.round(array_max("posterior"), 6)).otherwise(
        0.0
    )
    is_known = (
        predict_language("posterior") != UNDETERMINED
        if num_languages > 1
        else col("has_letters")
    )
    return posteriors.select(
        "key.*",
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        predict_language("likelihoods").alias("text_language"),
        (is_known & (confidence >= min_confidence)).alias("kept"),
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out documents rejected by ``identify_languages``, using ``source`` as the host."""
    predictions = identify_languages(
        select_keyed_texts(documents, "source"), model, ROW_KEY, "source"
    )
    return exclude_rows(documents, predictions.filter("NOT kept"))


def _extract_host(address: Column) -> Column:
    return nullif(regexp_extract(lower(address), _HOST_PATTERN, 1), lit(""))


def _declared_language_index(tag: Column, model: LanguageModel) -> Column:
    """Return the tag's index in ``model.languages``, mapping unknown tags to ``UNDETERMINED``."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]+)", 1)
    position = array_position(lit(list(model.languages)), nullif(code, lit("")))
    return pmod(position - 1, len(model.languages)).cast("int")


def _with_log_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with per-language ``log_likelihoods`` and a ``has_letters`` flag."""

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            scores, has_letters = model.log_likelihoods(batch["text"].to_pylist())
            offsets = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "log_likelihoods", pa.ListArray.from_arrays(offsets, scores.ravel())
                )
                .append_column("has_letters", pa.array(has_letters))
            )

    score_schema = StructType.fromDDL(
        "log_likelihoods array<double>, has_letters boolean"
    )
    return df.mapInArrow(
        score_batches, StructType([*df.drop("text").schema, *score_schema])
    )


def _sum_votes(df: DataFrame, group_by: Sequence[str], num_languages: int) -> DataFrame:
    """Sum the ``votes`` arrays (expected text counts per language) element-wise in each group."""
    sums = (F.sum(col("votes")[index]) for index in range(num_languages))
    return df.groupBy(*group_by).agg(array(*sums).alias("votes"))


def _compute_corpus_statistics(
    votes_by_tag: DataFrame, num_languages: int
) -> tuple[Column, Column]:
    """Return the corpus language prior and the likelihood of each declared tag given each language.

    The input has at most one row per language, plus one for a missing tag, which is indexed last.
    """
    votes = np.zeros((num_languages + 1, num_languages))
    for row in votes_by_tag.collect():
        votes[num_languages if row.declared is None else row.declared] = row.votes
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_languages)
    tag_prior = (
        DECLARED_RELIABILITY * np.eye(num_languages)
        + (1 - DECLARED_RELIABILITY) / num_languages
    )
    tag_counts = votes[:num_languages] + PRIOR_STRENGTH * tag_prior
    likelihoods = np.vstack(
        [tag_counts / tag_counts.sum(axis=0), np.ones(num_languages)]
    )
    return lit(corpus_prior.tolist()), lit(likelihoods.tolist())


def _compute_host_priors(
    votes: DataFrame, corpus_prior: Column, languages: Sequence[str]
) -> DataFrame:
    """Return ``host_votes`` and the prior ``inherited`` from parent levels for each ``host``."""
    num_languages = len(languages)
    domain = regexp_extract("host", _DOMAIN_PATTERN, 1)
    with_domains = votes.filter("host IS NOT NULL").withColumns(
        {
            "domain": coalesce(nullif(domain, lit("")), "host"),
            "suffix": substring_index(domain, ".", -1),
        }
    )
    hosts = _sum_votes(with_domains, ["suffix", "domain", "host"], num_languages)
    level_votes = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        totals = _sum_votes(with_domains, [level], num_languages).withColumnRenamed(
            "votes", f"{level}_votes"
        )
        level_votes = lookup(level_votes, totals, [level])

    country_odds = array(
        *(
            when(
                col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ())), COUNTRY_ODDS
            ).otherwise(1)
            for lang in languages
        )
    )
    suffix_prior = _dirichlet_smooth(
        _normalized_product(corpus_prior, country_odds), "suffix_votes", "domain_votes"
    )
    domain_prior = _dirichlet_smooth(suffix_prior, "domain_votes", "host_votes")
    return level_votes.select("host", "host_votes", domain_prior.alias("inherited"))


def _dirichlet_smooth(prior: Column, votes_col: str, own_votes_col: str) -> Column:
    """Return a level's Dirichlet posterior mean, leaving out the current member's own votes."""
    other_votes = zip_with(
        votes_col, own_votes_col, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize(
        zip_with(prior, other_votes, lambda prob, count: PRIOR_STRENGTH * prob + count)
    )


def _normalized_product(product: Column, *factors: Column) -> Column:
    for factor in factors:
        product = zip_with(product, factor, lambda left, right: left * right)
    return _normalize(product)


def _softmax(logits: Column) -> Column:
    weights = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
    return _normalize(weights)


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)
