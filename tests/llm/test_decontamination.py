import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyscope.llm.decontamination import (
    GAP_MARKER,
    BenchmarkMatcher,
    WindowBloomFilter,
    benchmark_overlap,
    decontaminate,
)
from tests.llm.support import benchmark_hits, collect_by_doc_id, documents, random_words
from tests.support import get_final_plan, plans_run

SENTENCES = st.lists(
    st.lists(st.sampled_from("abc"), max_size=12).map(" ".join), max_size=6
)
ITEM = " ".join(f"q{i}" for i in range(13))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=500, deadline=None)
@given(SENTENCES, SENTENCES, st.integers(1, 6))
def test_hits_match_brute_force_reference(items, texts, window):
    item_ids = [str(i) for i in range(len(items))]
    matcher = BenchmarkMatcher(
        pa.table({"item_id": item_ids, "text": pa.array(items, pa.string())}), window
    )
    for text, (_, n_hit, _, actual_ids, spans, _) in zip(
        texts, matcher.scan(pa.array(texts, pa.string())), strict=True
    ):
        expected_positions, expected_ids = benchmark_hits(
            text, list(zip(item_ids, items)), window
        )
        assert (n_hit, actual_ids) == (len(expected_positions), sorted(expected_ids))
        assert {
            position for start, end, _, _ in spans for position in range(start, end)
        } == expected_positions


@settings(max_examples=300, deadline=None)
@given(
    SENTENCES, SENTENCES.filter(len), st.integers(1, 6), st.sampled_from([1, 1 << 16])
)
def test_bloom_filter_has_no_false_negatives_and_is_exact_when_large(
    items, texts, window, size
):
    bloom_filter = WindowBloomFilter(window, size)
    bloom_filter.add(pa.array(items, pa.string()))
    for text, result in zip(
        texts, bloom_filter.sift(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        is_hit = bool(benchmark_hits(text, list(enumerate(items)), window)[0])
        assert result["suspect"] == is_hit or (size == 1 and not is_hit)


def test_multi_part_benchmark_scans_corpus_once(spark, tmp_path):
    rng = random.Random(2)
    items = [(item_id, " ".join(random_words(rng, 20))) for item_id in range(30)]
    documents(spark, [items[7][1], "nothing of the kind"]).write.parquet(
        f"{tmp_path}/corpus"
    )
    docs = spark.read.parquet(f"{tmp_path}/corpus")
    with plans_run(spark) as plans:
        overlaps = collect_by_doc_id(
            benchmark_overlap(docs, benchmark(spark, items), part_bytes=999)
        )
    assert [(overlaps[n]["n_words"], overlaps[n]["item_ids"]) for n in (0, 1)] == [
        (20, ["7"]),
        (4, []),
    ]
    assert sum(f"{tmp_path}/corpus" in plan for plan in plans) == 1


def test_drops_document_at_five_percent_overlap_and_redacts_below(spark):
    texts = [
        f"{ITEM}{' é' * 247}",
        f"É, {ITEM.upper()}!{' é' * 247}",
        ITEM.rpartition(" ")[0],
        None,
    ]
    docs = documents(spark, texts, n_chars=[0, 0, 0, 0])
    benchmark_df = benchmark(spark, [(1, ITEM)])
    overlaps = collect_by_doc_id(benchmark_overlap(docs, benchmark_df))
    assert [overlaps[n]["n_hit"] for n in range(4)] == [13, 13, 0, 0]
    assert [overlaps[n]["contaminated"] for n in range(4)] == [
        True,
        False,
        False,
        False,
    ]
    clean_docs = decontaminate(docs, benchmark_df)
    redacted_text = f"É, {GAP_MARKER}!{' é' * 247}"
    assert sorted(clean_docs.collect()) == [
        (1, redacted_text, len(redacted_text)),
        (2, texts[2], 0),
        (3, None, 0),
    ]
    plan = get_final_plan(clean_docs)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_redaction_does_not_create_new_matches(spark):
    prefix, suffix = ITEM[:14], ITEM[14:]
    docs = documents(spark, [f"{prefix} {ITEM}{suffix}{' x' * 300}"])
    benchmark_df = benchmark(spark, [(1, ITEM)])
    assert (
        benchmark_overlap(decontaminate(docs, benchmark_df), benchmark_df).first().n_hit
        == 0
    )


def test_handles_duplicate_null_and_empty_benchmark_items(spark):
    items = [
        (10, "a b"),
        (9, "a b"),
        (9, "a b"),
        (9, "b c"),
        (None, "z"),
        (3, None),
        (4, " !? "),
    ]
    row = benchmark_overlap(
        documents(spark, ["a b c y z"]), benchmark(spark, items)
    ).first()
    assert (row.n_hit, row.item_ids, row.longest_match) == (4, ["10", "9"], 2)
    assert (
        benchmark_overlap(documents(spark, ["a b"]), benchmark(spark, [])).first().n_hit
        == 0
    )


@pytest.mark.parametrize("operator", [benchmark_overlap, decontaminate])
def test_multi_part_benchmark_matches_single_part_result(spark, operator):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(random_words(rng, rng.randrange(5, 30))))
        for item_id in range(40)
    ]
    texts = [
        " ".join(
            [
                *random_words(rng, 30 * n),
                *(text for _, text in rng.sample(items, n % 4)),
            ]
        )
        for n in range(50)
    ]
    docs = documents(spark, [*texts, *texts[:9], None], key=[1] * 60, earlier=[2] * 60)
    benchmark_df = benchmark(spark, items)
    assert collect_by_doc_id(
        operator(docs, benchmark_df, part_bytes=1500)
    ) == collect_by_doc_id(operator(docs, benchmark_df))
