"""Per-source counts of the common terms in each language.

A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Texts are tokenized once and staged
by language. For each language, a ``CountVectorizer`` with an unlimited vocabulary finds the terms that meet the minimum
document frequency and converts each document to an exact sparse vector. Vectors are summed per source and index, so
the sums stay sparse and each task pre-aggregates its share of a large source before the shuffle.

Fitting only needs to establish that a term meets the minimum document frequency. Once a task has seen a term in that
many documents, it omits the term from the fit input, which removes most occurrences of common terms. The vectors still
count every occurrence.

A vectorizer holds its vocabulary on the driver and broadcasts it. Vocabulary size is therefore estimated up front, and
a language with too many terms is hash-partitioned by term, with one vectorizer per vocabulary partition (``part``).
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscope.llm.tasks import release_memory, iter_text_slices, sanitized_text
from plyscope.llm.words import LETTERS, Words, mix64, split_words
from plyscope.plans.concurrency import run_concurrently
from plyscope.sources.scratch import materialize, new_scratch_path, staged
from plyscope.sources.table import Table

GROUP_COLUMNS = ["lang", "source"]

# Approximate maximum vocabulary size per vectorizer.
MAX_PART_TERMS = 500_000

_UNLIMITED_VOCABULARY = 2**31 - 1
_MAX_CONCURRENT_FITS = 4
_MAX_BUFFERED_ENTRIES = 1_500_000
_WITNESS_SLOTS = 1 << 20
# Number of terms sampled to estimate the size of a full vocabulary partition, accurate to within a few percent.
_PROBED_TERMS = 2_000

_TERMS_SCHEMA = "lang string, source string, part int, witnessed string, others string, probes array<long>"
_COUNTS_TABLE = Table(
    {
        "lang": "string",
        "source": "string",
        "term_id": "bigint",
        "term": "string",
        "count": "bigint",
    }
)


def count_terms(
    docs: DataFrame, min_documents: int, part_terms: int = MAX_PART_TERMS
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: document counts and non-zero term counts, both per ``lang`` and ``source``.

    Only terms that occur in at least ``min_documents`` rows of a language are kept. Each gets a small ``term_id`` that
    is unique within the language. A null text, language or source is treated as empty, and duplicate rows count as
    separate documents. ``part_terms`` does not affect the counts.
    """
    spark = docs.sparkSession
    stride = max(part_terms // _PROBED_TERMS, 1)
    docs = docs.select(
        *map(_clean_group_column, GROUP_COLUMNS), sanitized_text().alias("text")
    )
    doc_counts = materialize(
        docs.groupBy(GROUP_COLUMNS).agg(F.count("*").alias("documents")), "sources"
    )
    lang_totals = doc_counts.groupBy("lang").agg(F.sum("documents").alias("documents"))
    languages = lang_totals.filter(F.col("documents") >= min_documents)
    path = new_scratch_path(spark, "term-counts")
    batch_ids = count()

    def count_partition(
        terms_df: DataFrame, lang: str, part: int, parts: int, batch_id: int
    ) -> None:
        key_cols = {"lang": F.lit(lang), "term_id": F.col("index") * parts + part}
        _COUNTS_TABLE.append(
            _fit_and_sum_vectors(terms_df, min_documents).withColumns(key_cols),
            path,
            batch_id,
        )

    def count_partitions(
        staged_terms: _StagedTerms, parts_per_lang: Iterable[tuple[str, int]]
    ) -> None:
        jobs = (
            partial(
                count_partition,
                staged_terms.of(lang, part),
                lang,
                part,
                parts,
                next(batch_ids),
            )
            for lang, parts in parts_per_lang
            for part in range(parts)
        )
        while job_batch := list(islice(jobs, _MAX_CONCURRENT_FITS)):
            run_concurrently(spark, *job_batch)

    stage_terms = partial(_stage_terms, stride=stride, min_documents=min_documents)
    with stage_terms(docs, {}, languages.count()) as all_terms:
        sample = all_terms.rows.select("lang", F.explode("probes").alias("term"))
        sizes = (
            sample.groupBy("lang", "term")
            .count()
            .filter(F.col("count") >= min_documents)
            .groupBy("lang")
            .count()
        )
        parts = sizes.select(
            "lang", F.ceil(F.col("count") * stride / part_terms).alias("parts")
        )
        split = dict(parts.filter("parts > 1").collect())
        count_partitions(
            all_terms,
            (
                (row.lang, 1)
                for row in languages.toLocalIterator()
                if row.lang not in split
            ),
        )
        if split:
            large_vocab_docs = all_terms.rows.filter(F.col("lang").isin(*split)).select(
                *GROUP_COLUMNS, _concat_terms().alias("text")
            )
            with stage_terms(
                large_vocab_docs, split, sum(split.values())
            ) as partitioned_terms:
                count_partitions(partitioned_terms, split.items())
    return doc_counts, _COUNTS_TABLE.read_or_empty(spark, path)


@dataclass(frozen=True)
class _StagedTerms:
    """Output of :func:`_partition_terms`, hashed into enough ``folders`` that most vocabulary partitions get their own."""

    rows: DataFrame
    folders: int

    def of(self, lang: str, part: int) -> DataFrame:
        folder = F.pmod(F.hash(F.lit(lang), F.lit(part)), self.folders)
        return self.rows.filter(
            (F.col("folder") == folder)
            & (F.col("lang") == lang)
            & (F.col("part") == part)
        )


@contextmanager
def _stage_terms(
    docs: DataFrame, split: dict[str, int], parts: int, stride: int, min_documents: int
) -> Iterator[_StagedTerms]:
    terms_df = docs.mapInArrow(
        partial(
            _partition_terms, split=split, stride=stride, min_documents=min_documents
        ),
        _TERMS_SCHEMA,
    )
    n_folders = 16 * parts + 1
    terms_df = terms_df.withColumn("folder", F.pmod(F.hash("lang", "part"), n_folders))
    with staged(docs.sparkSession, terms_df, "terms", ["folder"]) as staged_df:
        yield _StagedTerms(staged_df, n_folders)


class _DocFrequencyCache:
    """Per-task cache of term document frequencies. A term evicted by a slot collision restarts from 0."""

    def __init__(self, min_documents: int):
        self._enough = min_documents
        self._slots = np.zeros((_WITNESS_SLOTS, 2), np.int64)

    def mark(self, hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Flag the first occurrence per document of each term that may still be below the minimum document frequency.

        ``hashes`` must be in document order. Updates the cached frequencies.
        """
        cached_hashes, counts = self._slots.take(
            hashes & (_WITNESS_SLOTS - 1), axis=0
        ).T
        counts = np.where(cached_hashes == hashes, counts, 0)
        below_min = np.flatnonzero(counts < self._enough)
        below_min = below_min[np.argsort(hashes[below_min], kind="stable")]
        first_in_doc = below_min[
            _changes(hashes[below_min]) | _changes(doc_indices[below_min])
        ]
        starts = np.flatnonzero(_changes(hashes[first_in_doc]))
        unique_hashes = hashes[first_in_doc[starts]]
        totals = counts[first_in_doc[starts]] + np.diff(
            starts, append=len(first_in_doc)
        )
        self._slots[unique_hashes & (_WITNESS_SLOTS - 1)] = np.column_stack(
            [unique_hashes, totals]
        )
        mask = np.zeros(len(hashes), bool)
        mask[first_in_doc] = True
        return mask


def _partition_terms(
    batches: Iterator[pa.RecordBatch],
    split: dict[str, int],
    stride: int,
    min_documents: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and vocabulary partition (``part``) in which the document has any terms.

    Each term occurrence is written, followed by a space, to either ``witnessed`` (the fit input) or ``others``.
    ``probes`` holds the hashes of the ``witnessed`` terms that fall in a 1-in-``stride`` sample of all distinct terms,
    and is used to estimate vocabulary size.
    """
    freq_cache = _DocFrequencyCache(min_documents)
    lang_ids = {}
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words, langs = split_words(docs["text"], LETTERS), docs["lang"].to_pylist()
        doc_indices = words.owners
        parts = np.array([split.get(lang, 1) for lang in langs], np.uint64)
        salts = mix64(
            np.array(
                [lang_ids.setdefault(lang, len(lang_ids)) for lang in langs], np.int64
            )
        )
        fit_mask = freq_cache.mark(
            (words.hashes ^ salts[doc_indices]).view(np.int64), doc_indices
        )
        keys = doc_indices << 32 | (words.hashes % parts[doc_indices]).view(np.int64)
        order = np.argsort(keys, kind="stable")
        row_keys, fit_idx, other_idx = (
            keys[order][_changes(keys[order])],
            order[fit_mask[order]],
            order[~fit_mask[order]],
        )
        sample_idx = fit_idx[words.hashes[fit_idx] <= (2**64 - 1) // stride]
        columns = [
            *docs.select(GROUP_COLUMNS).take(row_keys >> 32).columns,
            pa.array(row_keys & 0xFFFFFFFF, pa.int32()),
            *(
                _join_words(words, indices, _row_offsets(keys[indices], row_keys))
                for indices in (fit_idx, other_idx)
            ),
            pa.ListArray.from_arrays(
                _row_offsets(keys[sample_idx], row_keys),
                words.hashes[sample_idx].view(np.int64),
            ),
        ]
        yield pa.record_batch(
            columns, names=[*GROUP_COLUMNS, "part", "witnessed", "others", "probes"]
        )


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _row_offsets(keys: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    return np.append(np.searchsorted(keys, row_keys), len(keys)).astype(np.int32)


def _join_words(
    words: Words, indices: np.ndarray, bounds: np.ndarray
) -> pa.StringArray:
    text, offsets = words.spaced(indices)
    buffers = pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(text)
    return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)


def _fit_and_sum_vectors(docs: DataFrame, min_documents: int) -> DataFrame:
    """Fit a vectorizer and return the non-zero entries of each source's summed vectors, with ``index`` and ``term``."""
    fit_df = docs.filter("witnessed != ''").select(
        F.split(F.rtrim("witnessed"), " ").alias("terms")
    )
    terms_df = docs.select(
        "source", F.split(F.rtrim(_concat_terms()), " ").alias("terms")
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector")
    model = (
        vectorizer.setMinDF(min_documents)
        .setVocabSize(_UNLIMITED_VOCABULARY)
        .fit(fit_df)
    )
    vectors = model.transform(terms_df).select(
        "source", F.unwrap_udt("vector").alias("vector")
    )
    partial_sums = vectors.mapInArrow(
        _sum_by_source, "source string, index long, count long"
    )
    sums = (
        partial_sums.repartition("source", "index")
        .groupBy("source", "index")
        .agg(F.sum("count").alias("count"))
    )
    terms = pa.array(model.vocabulary, pa.string())
    vocabulary = docs.sparkSession.createDataFrame(
        pa.table({"index": np.arange(len(terms)), "term": terms})
    )
    return sums.join(F.broadcast(vocabulary), "index")


def _sum_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a task's sparse vectors per source, flushing partial sums whenever the buffer grows too large."""
    source_ids, keys, counts = {}, [], []
    for batch, next_batch in pairwise(chain(batches, [None])):
        indices, values = (
            batch["vector"].field(name) for name in ("indices", "values")
        )
        row_source_ids = np.array(
            [
                source_ids.setdefault(name, len(source_ids))
                for name in batch["source"].to_pylist()
            ],
            np.int64,
        )
        keys.append(
            np.repeat(row_source_ids << 32, indices.value_lengths())
            | indices.flatten().to_numpy()
        )
        counts.append(values.flatten().to_numpy())
        if next_batch is None or sum(map(len, keys)) > _MAX_BUFFERED_ENTRIES:
            unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            keys = [unique_keys]
            counts = [np.bincount(inverse, np.concatenate(counts))]
            if next_batch is None or len(unique_keys) > _MAX_BUFFERED_ENTRIES // 2:
                names = pa.array(list(source_ids), pa.string()).take(unique_keys >> 32)
                yield pa.record_batch(
                    {
                        "source": names,
                        "index": unique_keys & 0xFFFFFFFF,
                        "count": counts[0].astype(int),
                    }
                )
                source_ids, keys, counts = {}, [], []
    release_memory()


def _concat_terms() -> Column:
    return F.concat("witnessed", "others")


def _clean_group_column(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )
