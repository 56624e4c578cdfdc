"""ID generation, reference formatting and text normalization."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    greatest,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    translate,
    when,
)

# Maps accented lowercase Latin letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if unicodedata.normalize("NFD", letter)[0] in ascii_lowercase
}


def _is_ascii(text: Column | str) -> Column:
    """Return whether text is ASCII, the common case that can skip the slow ``translate``."""
    return octet_length(text) == length(text)


def normalize_letters(text: Column | str) -> Column:
    """Lowercase text, strip accents and remove non-letter characters."""
    lowered = lower(text)
    unaccented = translate(
        lowered, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(
        when(_is_ascii(text), lowered).otherwise(unaccented), r"\P{L}+", ""
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the letters A to Z. ``lower`` would also convert the Kelvin sign to k."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(_is_ascii(text), lower(text)).otherwise(translated)


def stable_id(table_name: str, *key: Column | str) -> Column:
    """Return a deterministic UUIDv8 from a table name and business key, or null for a null key.

    Task retries and replayed loads therefore produce the same IDs, and a child row can compute
    the ID of a new parent without a join.
    """
    parts = [concat(length(part).cast("string"), lit(":"), part) for part in key]
    digest = sha2(concat(lit(f"{table_name}:"), *parts), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def numbered_reference(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` plus ``number`` zero-padded to ``width``. Longer numbers are not truncated."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def hash_bucket(key: Column | str) -> Column:
    """Return a deterministic bucket from 0 to 99, using the first 32 bits of the key's MD5 digest."""
    return (conv(substring(md5(key), 1, 8), 16, 10).cast("bigint") % 100).cast("int")
