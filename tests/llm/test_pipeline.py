"""Test the pipeline end to end on a corpus with injected cases. The toxic examples are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from plyscope.llm.queries import read_table
from plyscope.sources.scratch import materialize
from tests.llm.support import apply_random_edits, random_words


def test_each_stage_removes_exactly_its_injected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [random_words(rng, 150) for _ in range(300)]
    benchmark_item = random_words(rng, 30)
    injected_by_stage = {
        "toxicity": [
            random_words(rng, 150) + rng.sample(["nitwit", "oaf", "wretch"], 2)
            for _ in range(60)
        ],
        "near_dedup": [
            apply_random_edits(rng, words, i % 3)
            for i, words in enumerate(clean_docs[:30])
        ],
        "decontamination": [
            random_words(rng, 100) + benchmark_item[i : i + 15] for i in range(10)
        ],
    }
    docs_by_category = {"clean": clean_docs} | injected_by_stage
    categories, texts = zip(
        *(
            (category, " ".join(words))
            for category, group in docs_by_category.items()
            for words in group
        )
    )
    ids = range(len(texts))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": ["abc"[doc_id % 3] for doc_id in ids],
        },
        "labels": {
            "doc_id": ids,
            "toxic": [int(category == "toxicity") for category in categories],
        },
        "benchmark": {"item_id": [0], "text": [" ".join(benchmark_item)]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")

    docs_df, remaining_ids = read_table(spark, str(tmp_path), "documents"), list(ids)
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *injected_by_stage,
        "mixing",
        "token_output",
    ]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        remaining_ids = [
            doc_id for doc_id in remaining_ids if categories[doc_id] != name
        ]
        assert sorted(docs_df.select("doc_id", "text").collect()) == [
            (doc_id, texts[doc_id]) for doc_id in remaining_ids
        ]

    mixed_rows = corpus_pipeline.mixed(spark, docs_df, str(tmp_path)).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert (
        source_counts["a"] == 200
        and abs(source_counts["b"] - 83) < 12
        and abs(source_counts["c"] - 167) < 15
    )

    stored_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        row.doc_id for row in mixed_rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]
