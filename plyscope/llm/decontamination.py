"""Detect and remove benchmark contamination in a training corpus.

Benchmark items are indexed in a suffix automaton, and each document is streamed through it. A match is a *hit* if it
is at least ``window`` words long or covers an entire shorter item. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased.

Each automaton is sent to every executor, so the benchmark is split into partitions of about ``part_bytes``. With one
partition, the corpus is read once without a shuffle. With more, a single pass with a Bloom filter of all benchmark
n-grams first selects candidate documents, and only those are matched against each partition's automaton.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.llm.automaton import SuffixAutomaton
from plyscope.llm.staging import explode_salt_mask, salt, collect_salt_mask
from plyscope.llm.tasks import (
    text_udf_column,
    shared,
    unique_column_name,
    sanitized_text,
    with_text,
)
from plyscope.llm.words import ALPHANUMERIC, hash_ngrams, mix64, split_words
from plyscope.sources.scratch import materialize, temporary_path

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05
PART_BYTES = 4 << 20

# The Bloom filter is twice the size of the benchmark, up to this cap. Reaching the cap only adds false positives.
MAX_FILTER_BYTES = 64 << 20
_BLOOM_HASH_COUNT = 8

# Placeholder for a removed passage. It counts as a word, so the surrounding words cannot form a new match.
GAP_MARKER = "…"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report each document's overlap with a ``benchmark`` that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (in words, 0 without a hit), ``item_ids`` (distinct,
    sorted strings), ``spans`` (runs of hit words, as word and code point offsets) and ``contaminated``, which is true
    if there is a hit and hits cover at least ``max_coverage`` of the words.

    A null or empty text has no words and is not contaminated. Items without words match nothing. An item with a null
    id produces hits but is omitted from ``item_ids``, and duplicate ids are listed once.
    """
    scanned, report_col = _scan(
        docs.select("doc_id", "text"), benchmark, window, part_bytes, cut=False
    )
    contaminated = _is_contaminated(F.col(report_col), max_coverage).alias(
        "contaminated"
    )
    return scanned.select("doc_id", f"{report_col}.*", contaminated).drop("remainder")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop documents flagged by :func:`benchmark_overlap`, and replace hits in the rest with ``GAP_MARKER``.

    Rows without a hit, including those with a null text, are returned unchanged.
    """
    scanned, report_col = _scan(docs, benchmark, window, part_bytes, cut=True)
    uncontaminated = scanned.filter(~_is_contaminated(F.col(report_col), max_coverage))
    return with_text(uncontaminated, F.col(report_col)["remainder"]).drop(report_col)


class BenchmarkMatcher:
    """A suffix automaton over benchmark items that maps each n-gram window's state to the ids of its items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        self._window = window
        self._automaton = automaton = SuffixAutomaton(
            words, int(words.counts[words.counts > 0].min(initial=window))
        )
        longest, link = automaton.longest, automaton.link
        suffix_window_state = automaton.nearest(
            {s for s in range(1, len(link)) if longest[link[s]] < window <= longest[s]}
        )
        item_ids_by_state = defaultdict(list)
        for item_id, prefixes in zip(items["item_id"].to_pylist(), automaton.prefixes):
            for state in {
                suffix_window_state[prefix] for prefix in prefixes[window - 1 :]
            } or prefixes[-1:]:
                item_ids_by_state[state].append(item_id)
        interned_ids = {}
        self._owners = {
            state: interned_ids.setdefault(tuple(ids), ids)
            for state, ids in item_ids_by_state.items()
        }
        self._nearest_window = automaton.nearest(self._owners)

    def scan(
        self, texts: pa.Array, prior_reports: pa.Array | None = None, cut: bool = False
    ) -> list[tuple]:
        """Return an overlap report per text, merged with its ``prior_reports`` from other benchmark partitions."""
        words = split_words(texts, ALPHANUMERIC)
        hits_by_row = {
            row_idx: list(self._hits(matching_stats))
            for row_idx, matching_stats in self._automaton.matching_statistics(
                words
            ).items()
        }
        for row_idx, reports in enumerate(
            prior_reports.to_pylist() if prior_reports is not None else ()
        ):
            hits_by_row.setdefault(row_idx, []).extend(
                (
                    span["first_word"],
                    span["end_word"],
                    report["longest_match"],
                    report["item_ids"],
                )
                for report in reports or ()
                for span in report["spans"]
            )
        reports = [(count, 0, 0, [], [], None) for count in words.counts.tolist()]
        for row_idx, hits in hits_by_row.items():
            if hits:
                word_spans = _merge_spans(sorted(hit[:2] for hit in hits))
                char_spans = words.character_spans(row_idx, word_spans)
                reports[row_idx] = (
                    reports[row_idx][0],
                    sum(end - start for start, end in word_spans),
                    max(hit[2] for hit in hits),
                    sorted({item_id for hit in hits for item_id in hit[3]} - {None}),
                    [
                        word_span + char_span
                        for word_span, char_span in zip(word_spans, char_spans)
                    ],
                    _remove_spans(texts[row_idx].as_py(), char_spans) if cut else None,
                )
        return reports

    def _hits(
        self, matching_stats: list[tuple[int, int, int]]
    ) -> Iterator[tuple[int, int, int, list]]:
        """Yield the start, end, full match length and item ids for each occurrence of a benchmark window."""
        for end, match_length, state in matching_stats:
            while state := self._nearest_window[state]:
                window_length = min(self._window, self._automaton.longest[state])
                if match_length >= window_length:
                    yield end - window_length, end, match_length, self._owners[state]
                state = self._automaton.link[state]


class WindowBloomFilter:
    """A Bloom filter of the benchmark's n-gram windows that rules out nearly all texts without a hit."""

    def __init__(self, window: int, size: int):
        self._window = window
        self._widths = set()
        self._bits = np.zeros(size, np.uint8)

    def add(self, items: pa.Array) -> None:
        words = split_words(items, ALPHANUMERIC)
        widths = np.minimum(words.counts, self._window)
        for width in set(widths.tolist()) - {0}:
            self._widths.add(width)
            hashes, bounds = hash_ngrams(words.hashes, words.bounds, width)
            hashes = hashes[np.repeat(widths == width, np.diff(bounds))]
            for _ in range(_BLOOM_HASH_COUNT):
                np.bitwise_or.at(self._bits, *self._places(hashes := mix64(hashes)))

    def sift(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words`` and a ``suspect`` flag that is true if it may contain a hit."""
        words = split_words(texts, ALPHANUMERIC)
        is_candidate = np.zeros(len(texts), bool)
        for width in self._widths:
            hashes, bounds = hash_ngrams(words.hashes, words.bounds, width)
            ngram_indices = np.arange(len(hashes))
            for _ in range(_BLOOM_HASH_COUNT):
                byte_indices, bit_masks = self._places(hashes := mix64(hashes))
                is_set = self._bits[byte_indices] & bit_masks > 0
                hashes = hashes[is_set]
                ngram_indices = ngram_indices[is_set]
            is_candidate[np.searchsorted(bounds, ngram_indices, "right") - 1] = True
        return pa.StructArray.from_arrays(
            [words.counts, is_candidate], ["n_words", "suspect"]
        )

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3) % len(self._bits), (1 << (hashes & 7)).astype(np.uint8)


_REPORT_SCHEMA = """struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>,
    spans: array<struct<first_word: int, end_word: int, start: int, end: int>>, remainder: string>"""
_PREFILTER_SCHEMA = "struct<n_words: long, suspect: boolean>"


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int, cut: bool
) -> tuple[DataFrame, str]:
    """Return the documents with an added overlap report column, and the name of that column."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    num_partitions = _choose_partition_count(items, part_bytes)

    def build_report(
        partition: int, *prior_reports: Column, cut: bool = False
    ) -> Column:
        get_matcher = shared(
            spark,
            BenchmarkMatcher(
                items.filter(_partition_id(num_partitions) == partition).toArrow(),
                window,
            ),
        )
        return text_udf_column(
            lambda *columns: get_matcher().scan(*columns, cut=cut),
            _REPORT_SCHEMA,
            *prior_reports,
            once=True,
        )

    report_col = unique_column_name(docs, "report")
    if num_partitions == 1:
        return docs.withColumn(report_col, build_report(0, cut=cut)), report_col
    bloom_filter = WindowBloomFilter(
        window, min(2 * num_partitions * part_bytes, MAX_FILTER_BYTES)
    )
    for partition in range(num_partitions):
        bloom_filter.add(
            items.filter(_partition_id(num_partitions) == partition)
            .toArrow()["text"]
            .combine_chunks()
        )
    get_bloom_filter = shared(spark, bloom_filter)
    is_candidate = F.col(report_col)["suspect"]
    flagged = docs.withColumn(
        report_col,
        text_udf_column(
            lambda texts: get_bloom_filter().sift(texts), _PREFILTER_SCHEMA, once=True
        ),
    )
    if not cut:
        flagged = materialize(
            flagged.withColumn("text", F.when(is_candidate, F.col("text"))), "sifted"
        )
    candidates = materialize(flagged.filter(is_candidate).drop(report_col), "suspects")
    empty_report = F.expr(
        f"struct({report_col}.n_words, 0, 0, array(), array(), null)"
    ).cast(_REPORT_SCHEMA)
    clean_docs = flagged.filter(~is_candidate).withColumn(report_col, empty_report)
    return (
        _scan_by_partition(
            candidates, report_col, build_report, num_partitions, cut
        ).union(clean_docs),
        report_col,
    )


def _scan_by_partition(
    docs: DataFrame,
    report_col: str,
    build_report: Callable[..., Column],
    num_partitions: int,
    cut: bool,
) -> DataFrame:
    """Store the hits of all partitions but the first by text hash, then merge them into the first one's report."""
    spark = docs.sparkSession
    hash_col, salt_col, prior_reports_col = (
        unique_column_name(docs, name) for name in ("key", "task", "earlier")
    )
    keyed = docs.withColumns(
        {hash_col: F.unhex(F.sha2(sanitized_text(), 256)), salt_col: salt("doc_id")}
    )
    with temporary_path(spark, "benchmark-hits") as path:
        for partition in range(1, num_partitions):
            hits = keyed.select(
                "doc_id", hash_col, build_report(partition).alias("report")
            ).filter("report.n_hit > 0")
            hits.write.parquet(path, mode="append")
        hits = (
            spark.read.schema(hits.schema)
            .parquet(path)
            .groupBy(hash_col, "report")
            .agg(collect_salt_mask("doc_id").alias("met"))
        )
        reports = hits.groupBy(hash_col, "met").agg(
            F.collect_list("report").alias(prior_reports_col)
        )
        salted_reports = materialize(
            reports.select(
                hash_col, explode_salt_mask("met").alias(salt_col), prior_reports_col
            ),
            "benchmark-hits",
        )
    joined = keyed.join(salted_reports, [hash_col, salt_col], "left")
    return joined.withColumn(
        report_col, build_report(0, F.col(prior_reports_col), cut=cut)
    ).drop(hash_col, salt_col, prior_reports_col)


def _partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))


def _choose_partition_count(items: DataFrame, part_bytes: int) -> int:
    """Find a partition count where each partition's measured size, excluding its largest item, fits ``part_bytes``."""
    num_partitions = 1
    item_bytes = F.octet_length("text") + 1
    while True:
        partition_sizes = items.groupBy(_partition_id(num_partitions)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        max_partition_bytes = partition_sizes.agg(F.max("bytes")).first()[0] or 0
        if max_partition_bytes <= part_bytes:
            return num_partitions
        num_partitions = math.ceil(num_partitions * max_partition_bytes / part_bytes)


def _is_contaminated(report: Column, max_coverage: float) -> Column:
    threshold = Fraction(max_coverage).limit_denominator(1_000_000)
    return (report["n_hit"] > 0) & (
        report["n_hit"] * threshold.denominator
        >= report["n_words"] * threshold.numerator
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = spans[:1]
    for start, end in spans:
        if start > merged[-1][1]:
            merged.append((start, end))
        else:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return GAP_MARKER.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
