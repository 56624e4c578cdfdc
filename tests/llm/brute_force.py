"""Brute-force reference implementations of the text operators, not intended to scale."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from html import unescape
from itertools import combinations

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def article(html: str | None) -> str:
    """Extract the text of a sample page's ``article`` element."""
    match = re.search(r"<article>(.*)</article>", html or "", re.DOTALL)
    parts = re.split(r"</?(?:p|h1)>", match[1] if match else "")
    blocks = (
        " ".join(unescape(re.sub(r"<br>|</?b>", " ", part)).split()) for part in parts
    )
    return "\n".join(filter(None, blocks))


def infix_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance to any substring of ``text``, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def remove_repeated_passages(
    texts: Texts, window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate passages and return each text's removed byte ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = (
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return result


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def connected_components(
    texts: Texts, min_jaccard_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each text's shingle count and the lowest ID in its near-duplicate component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= min_jaccard_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the total word count across sources with repeating weights 3, 1, 2.

    Each source is capped at twice its size, and the excess is redistributed.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while weights:
        shares = {
            name: budget * weights[name] / sum(weights.values()) for name in weights
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        for source, target in (capped or shares).items():
            targets[source], budget = float(target), budget - target
            del weights[source]
    return targets


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) spans for secret assignments, access keys and long hex strings."""
    assignment_prefix = (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    )
    rules = (
        ("assign", assignment_prefix + r"([A-Za-z0-9+/_.=-]+)", 12),
        ("access", r"(AKIA[A-Z0-9]+)", 18),
        ("hex", r"([0-9a-f]+)", 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
