"""Fuzzy matching of guest profiles with similar names in the same location.

Pairwise comparison of all names in a city is quadratic. Instead, each name and its single-deletion
variants are used as blocking keys. Two names that differ by one deletion, insertion, substitution
or transposition always share a variant, so exact key matching finds them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    nullif,
    struct,
    when,
)

from stayspark.functions.text import normalize_letters
from stayspark.operators.hot_keys import salted_lookup
from stayspark.operators.joins import lookup
from stayspark.quality.identity import normalized_contacts
from stayspark.shared_folder import checkpoint

# Match score multiplier applied when either profile has no location.
MISSING_LOCATION_WEIGHT = 0.8


def fuzzy_guest_matching(guests: DataFrame) -> DataFrame:
    """Find candidate matches between profiles without relying on email or phone.

    Profiles with the same name and location are matched to the one with the lowest ID, and only
    that profile is matched against similar names. A person with n profiles therefore yields about
    n rows, which link all of the profiles transitively.

    ``chance_namesakes`` is the expected number of guests in the city who have the matched name by
    chance, based on first and last name frequencies. ``match_score`` is the normalized Levenshtein
    similarity, discounted by that number and for a missing location. Any name with at least one
    letter is eligible, but short names score lower. ``shares_contact`` flags matches that are also
    confirmed by contact details.
    """
    profiles = checkpoint(_normalize_profiles(guests)).filter("letters <> ''")
    match_keys = ["letters", "city", "country"]
    names = profiles.groupBy(*match_keys).agg(
        F.min("guest_id").alias("matched_guest_id"), count("*").alias("holders")
    )
    exact_matches = salted_lookup(
        profiles, names.filter("holders > 1"), match_keys, "guest_id", "inner"
    )
    fuzzy_matches = _match_similar_names(
        names.withColumnRenamed("matched_guest_id", "guest_id")
    )
    pairs = (
        exact_matches.select(*fuzzy_matches.columns)
        .union(fuzzy_matches)
        .filter("guest_id <> matched_guest_id")
    )
    matched_profiles = profiles.select(
        col("guest_id").alias("matched_guest_id"),
        "first",
        "last",
        "city",
        struct("full_name", "letters", "contacts", "has_place").alias("matched"),
    )
    source_profiles = profiles.select(
        "guest_id", "full_name", "letters", "contacts", "has_place"
    )
    candidates = lookup(pairs, matched_profiles, ["matched_guest_id"])
    comparisons = _with_expected_collisions(candidates, profiles).join(
        source_profiles, "guest_id"
    )

    edit_distance = levenshtein("letters", "matched.letters")
    similarity = 1 - edit_distance / greatest(
        length("letters"), length("matched.letters")
    )
    location_weight = when(expr("has_place AND matched.has_place"), 1.0).otherwise(
        MISSING_LOCATION_WEIGHT
    )
    return comparisons.select(
        "guest_id",
        "matched_guest_id",
        "full_name",
        col("matched.full_name").alias("matched_full_name"),
        edit_distance.alias("name_edits"),
        arrays_overlap("contacts", "matched.contacts")
        .eqNullSafe(True)
        .alias("shares_contact"),
        "chance_namesakes",
        (location_weight * similarity / (1 + col("chance_namesakes"))).alias(
            "match_score"
        ),
    )


def _normalize_profiles(guests: DataFrame) -> DataFrame:
    """Normalize names and locations to plain letters. Fields with no letters become null."""

    def normalize(column: str) -> Column:
        return nullif(normalize_letters(column), lit(""))

    return guests.select(
        "guest_id",
        concat_ws(" ", "first_name", "last_name").alias("full_name"),
        normalize("first_name").alias("first"),
        normalize("last_name").alias("last"),
        normalize("city").alias("city"),
        normalize("country_code").alias("country"),
        normalized_contacts().alias("contacts"),
    ).selectExpr(
        "*",
        "concat_ws('', first, last) AS letters",
        "coalesce(city, country) IS NOT NULL AS has_place",
    )


def _generate_name_variants(names: DataFrame) -> DataFrame:
    """Explode each name into hashed single-deletion variants. Position 0 yields the full name."""
    return names.selectExpr(
        "*", "explode(sequence(0, length(letters))) AS gap"
    ).selectExpr(
        "guest_id",
        "city",
        "country",
        "xxhash64(left(letters, gap - 1) || substr(letters, gap + 1)) AS spelling",
    )


def _match_similar_names(names: DataFrame) -> DataFrame:
    """Match each name to the lowest guest ID that shares a variant in the same location.

    A missing city is imputed if exactly one city in the same country has the variant. Otherwise,
    the name can only match other names without a city. Likewise, a fully missing location is
    imputed if exactly one location has the variant.

    Identical names are already deduplicated, so the rows per variant and location are bounded by
    the number of single-letter insertions, regardless of the number of guests.
    """

    def get_value_if_unique(column: str, *partition_cols: str) -> Column:
        min_value, max_value = (
            agg(column).over(Window.partitionBy(*partition_cols))
            for agg in (F.min, F.max)
        )
        return when(min_value == max_value, min_value)

    imputed_city = when(
        isnotnull("country"), get_value_if_unique("city", "spelling", "country")
    )
    location = coalesce("city", imputed_city, concat(lit("country "), "country"))
    min_guest_id = F.min("guest_id").over(Window.partitionBy("spelling", "place"))
    return (
        _generate_name_variants(names)
        .repartition("spelling")
        .withColumn("place", location)
        .withColumn(
            "place", coalesce("place", get_value_if_unique("place", "spelling"))
        )
        .select("guest_id", min_guest_id.alias("matched_guest_id"))
        .distinct()
    )


def _with_expected_collisions(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    for column in ("first", "last", "city"):
        counts = profiles.groupBy(column).agg(count("*").alias(f"same_{column}"))
        matches = lookup(matches, counts, [column])
    return matches.withColumn("everyone", profiles.agg(count("*")).scalar()).withColumn(
        "chance_namesakes",
        expr("same_city * (same_first / everyone) * (same_last / everyone)"),
    )
