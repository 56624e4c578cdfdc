"""Vectorized tokenization of text batches into arrays of word and subword hashes."""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stayspark.llm.batches import lengths_to_offsets
from stayspark.llm.hashing import RollingHasher

GAP, DIGIT, LETTER, SIGN = range(4)


def _build_character_kinds() -> np.ndarray:
    """Build a lookup table of each BMP code point's kind, with a final entry for all higher ones.

    A ``SIGN`` is a single-character token: an ideograph, a kana or an emoji.
    """
    kind_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT}
    categories = (unicodedata.category(chr(code))[0] for code in range(0x10000))
    kinds = np.array(
        [*(kind_by_category.get(category, GAP) for category in categories), SIGN],
        np.uint8,
    )
    cjk_kinds = kinds[0x3040:0xA000]
    cjk_kinds[cjk_kinds == LETTER] = SIGN
    return kinds


_CHARACTER_KINDS = _build_character_kinds()


class TokenizedTexts(NamedTuple):
    """Word hashes of a batch of texts. Text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def spaced_words(texts: Sequence[bytes], hasher: RollingHasher) -> TokenizedTexts:
    """Tokenize UTF-8 texts on ASCII whitespace, lowercasing ASCII letters only."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(
        hasher.spans(data, starts, ends), np.searchsorted(starts, text_starts)
    )


def plain_words(texts: Sequence[str], hasher: RollingHasher) -> TokenizedTexts:
    """Tokenize texts into alphanumeric runs, ignoring case, punctuation and whitespace."""
    codes, kinds, text_starts = _casefold_code_points(texts)
    is_boundary = (kinds == GAP) | (kinds == SIGN)
    in_word = kinds[1:-1] != GAP
    starts = np.flatnonzero(in_word & (is_boundary[1:-1] | is_boundary[:-2])) + 1
    ends = np.flatnonzero(in_word & (is_boundary[1:-1] | is_boundary[2:])) + 2
    return TokenizedTexts(
        hasher.spans(codes, starts, ends), np.searchsorted(starts, text_starts)
    )


class SubwordHasher(NamedTuple):
    """Hashes the character n-grams of words, including start and end boundary markers."""

    shortest: int
    longest: int
    bits: int
    with_digits: bool

    @property
    def blank(self) -> int:
        """The number of buckets, also used as the sentinel for positions where no n-gram starts."""
        return 2**self.bits

    def of(self, texts: Sequence[str]) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return the bucket at every position for each n-gram length, and the text offsets.

        Every text has at least one position, so the offsets are safe for ``np.add.reduceat``.
        """
        codes, kinds, offsets = _casefold_code_points(texts, padding=self.longest)
        in_word = kinds >= (DIGIT if self.with_digits else LETTER)
        return self._buckets(codes * in_word, in_word, offsets[-1]), offsets

    def words(self, texts: Sequence[str]) -> list[list[str]]:
        """Split each text into case-folded words that yield exactly the text's subwords."""
        codes, kinds, offsets = _casefold_code_points(texts)
        in_word = kinds >= (DIGIT if self.with_digits else LETTER)
        normalized = np.where(in_word, codes, ord(" ")).tobytes().decode("utf-32-le")
        return [
            normalized[start:end].split() for start, end in pairwise(offsets.tolist())
        ]

    def _buckets(
        self, codes: np.ndarray, in_word: np.ndarray, n_positions: int
    ) -> Iterator[np.ndarray]:
        hashes = np.ones(n_positions, np.uint32)
        in_same_word = in_word[:n_positions]
        for offset in range(self.longest):
            hashes += codes[offset : offset + n_positions]
            hashes ^= hashes >> 15
            hashes *= 0x9E3779B1
            if offset == 1:
                in_same_word = in_same_word | in_word[1 : 1 + n_positions]
            elif offset > 1:
                in_same_word = (
                    in_same_word & in_word[offset - 1 : offset - 1 + n_positions]
                )
            if offset + 1 >= self.shortest:
                yield np.where(in_same_word, hashes >> (32 - self.bits), self.blank)


def _casefold_code_points(
    texts: Sequence[str], padding: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return case-folded code points, their kinds and text offsets. A space precedes each text."""
    folded = [text.casefold() for text in texts]
    joined = " ".join(["", *folded, " " * padding])
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    return (
        codes,
        _CHARACTER_KINDS.take(codes, mode="clip"),
        lengths_to_offsets([len(text) + 1 for text in folded]),
    )
