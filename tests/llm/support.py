"""Synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, unless ``doc_id`` is passed in ``columns``."""
    texts = list(texts)
    doc_ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())} | columns)
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    digits_to_letters = str.maketrans(string.digits, "ghijklmnop")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return words


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = spaced_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(vertices):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in roots:
                roots[vertex] = root
                stack += neighbours[vertex]
    return roots


def reference_duplicate_components(
    texts: dict[int, str | None], threshold: str
) -> dict[int, int]:
    """Cluster near-duplicates by computing the Jaccard similarity of every pair of documents."""
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    min_similarity = Fraction(threshold)
    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    )
    return reference_connected_components(shingle_sets, edges)


def benchmark_hits(
    text: str | None, items: list[tuple], window_size: int = 13
) -> tuple[set[int], set]:
    """Return the positions of words covered by a benchmark n-gram, and the IDs of the matching items."""
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return hit_positions, matched_ids


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    return _matches(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
        ),
        card=(
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        phone=(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    )


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return _matches(
        text,
        assign=(assignment_pattern, lambda match: len(match[1]) >= 6),
        access=(r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=(r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def _matches(text: str, **detectors: tuple) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return sorted(spans, key=lambda span: span[1])
