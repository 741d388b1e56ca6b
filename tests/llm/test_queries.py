"""Test the queries on realistic tables against Python reference implementations, DuckDB and held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from plyscope.llm import queries, statements
from tests.llm.support import (
    alphanumeric_words,
    collect_by_doc_id,
    plain_identifiers,
    plain_secrets,
)
from tests.support import assert_matches_sql, get_final_plan, read_table_rows


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(sample_data, "documents")
    }


@pytest.fixture(scope="module")
def larger_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.source_mix, statements.SOURCE_MIX_SQL),
        (queries.source_divergence, statements.SOURCE_DIVERGENCE_SQL),
        (queries.infill_digests, statements.INFILL_DIGESTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    assert_matches_sql(query(spark, sample_data), sample_data, statement)


@pytest.mark.parametrize(
    "query, plain, kinds",
    [
        (
            queries.personal_data_spans,
            plain_identifiers,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, plain_secrets, ["assign", "access", "hex"]),
    ],
)
def test_span_summaries_match_reference(spark, sample_data, texts, query, plain, kinds):
    actual = collect_by_doc_id(query(spark, sample_data))
    assert actual.keys() == texts.keys() and any(
        row["spans"] for row in actual.values()
    )
    for doc_id, row in actual.items():
        spans = plain(texts[doc_id])
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(kind for kind, _, _ in spans)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))


def test_license_labels_match_reference(spark, sample_data, texts):
    label_by_phrase = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    actual = collect_by_doc_id(queries.license_labels(spark, sample_data))
    for doc_id, text in texts.items():
        words, row = tuple(alphanumeric_words(text)), actual[doc_id]
        phrases = (
            (i, words[i : i + size]) for i in range(len(words)) for size in (2, 3)
        )
        label_by_position = {
            i: label_by_phrase[phrase]
            for i, phrase in phrases
            if phrase in label_by_phrase
        }
        expected = (
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
        assert row["base_labels"] == ",".join(sorted(set(label_by_position.values())))
        assert (
            set(label_by_position.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
        assert ("cc-by-nc" in row["labels"]) >= ("Licensed under CC BY-NC 4.0" in text)


def test_embedding_neighbours_against_brute_force(spark, larger_data):
    rows = read_table_rows(larger_data, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    neighbours_by_query = {
        query_id: ids[np.argsort(-row)[:20]]
        for query_id, row in zip(ids, dot_products)
        if query_id % 20 == 0
    }
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in neighbours_by_query.items()
        for vec_id in vec_ids
    }
    result_df = queries.embedding_neighbours(spark, larger_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_stored_tokens_match_reference_tokenizer(spark, sample_data, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    actual = collect_by_doc_id(queries.stored_tokens(spark, sample_data))
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        row = actual[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            zlib.crc32(ids),
        )
        start += len(ids)


@pytest.mark.parametrize(
    "query, label, verdict, least_recalls",
    [
        (queries.quality_scores, "quality", "predicted", (0.95, 0.99)),
        (queries.toxicity_severity, "toxic", "toxic", (0.99, 0.8)),
    ],
)
def test_per_class_recall_on_held_out_set(
    spark, larger_data, query, label, verdict, least_recalls
):
    predictions = collect_by_doc_id(query(spark, larger_data))
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    held_out_rows = [
        row
        for row in read_table_rows(larger_data, "labels")
        if is_held_out(row["doc_id"])
    ]
    for class_id, min_recall in enumerate(least_recalls):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]][verdict] == class_id
                    for row in held_out_rows
                    if row[label] == class_id
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_severity])
def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, sample_data, tmp_path, query
):
    labels = read_table_rows(sample_data, "labels")
    modified_labels = [
        row | {"quality": 0, "toxic": 1} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(modified_labels), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{sample_data}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert collect_by_doc_id(query(spark, str(tmp_path))) == collect_by_doc_id(
        query(spark, sample_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_spans,
        queries.secret_spans,
        queries.license_labels,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.toxicity_severity,
        queries.infill_digests,
    ],
)
def test_plan_has_single_column_pruned_scan_and_no_shuffle(spark, sample_data, query):
    plan = get_final_plan(query(spark, sample_data))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("FileScan"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
