"""Test the learned index and fill-in-the-middle examples against a regex-based reference tokenizer."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plyscope.llm.infill import (
    InfillConfig,
    apply_fill_in_middle,
    build_infill_examples,
)
from plyscope.llm.rank_index import (
    build_boundary_index,
    fit_indexes,
    offset_at,
    token_count,
)
from tests.llm.support import documents, random_words
from tests.support import get_final_plan

TEXT_FRAGMENTS = [
    "a",
    "be",
    "x" * 300,
    " ",
    " ",
    "\n\t",
    " " * 200,
    "é",
    "\U0001f600",
    "\xa0",
    "\x1c",
    "\0",
    "<",
    "S>",
    "<M",
]


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)


def reference_token_boundaries(text: str) -> list[int]:
    return list(accumulate(map(len, reference_tokenize(text)), initial=0))


def reference_infill_example(
    doc_id: int | None, text: str, config: InfillConfig
) -> tuple:
    tokens = reference_tokenize(text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, apply_draw, order_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or apply_draw % 100 >= config.percent
    ):
        return doc_id, len(tokens), "plain", None, None, text
    split_points = [
        0,
        *sorted(draw % (len(tokens) + 1) for draw in (first_draw, second_draw)),
        len(tokens),
    ]
    prefix, middle, suffix = (
        "".join(tokens[start:end]) for start, end in pairwise(split_points)
    )
    form = "psm"
    context = config.prefix + prefix + config.suffix + suffix
    if order_draw % 100 < config.suffix_first_percent:
        form = "spm"
        context = config.suffix + suffix + config.prefix + prefix
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        context + config.middle + middle,
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(400)
    ]
    return [
        None,
        "",
        " ",
        "<P>",
        "one",
        " ".join(random_words(rng, 150_000)),
        "é" * 700_000,
        *random_texts,
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
    ),
    st.sampled_from([0, 3, 127]),
)
def test_segments_respect_error_bound_and_residuals_restore_exact_offsets(
    texts, max_error
):
    for text, index in zip(
        texts, fit_indexes(pa.array(texts), max_error).to_pylist(), strict=True
    ):
        segments = pairwise(zip(index["ranks"], index["offsets"]))
        predicted = [
            y0 + (r - r0) * (y1 - y0) // (r1 - r0)
            for (r0, y0), (r1, y1) in segments
            for r in range(r0, r1)
        ]
        corrected = map(
            sum,
            zip([*predicted, index["offsets"][-1]], index["residuals"], strict=True),
        )
        assert (
            list(corrected) == reference_token_boundaries(text)
            and max(map(abs, index["residuals"])) <= max_error
        )


def test_prose_needs_few_segments():
    rng = random.Random(1)
    (index,) = fit_indexes(
        pa.array([" ".join("x" * rng.randint(1, 12) for _ in range(50_000))])
    ).to_pylist()
    assert len(index["ranks"]) < 1_000


def test_offset_at_returns_every_token_boundary(spark, texts):
    short_texts = [text for text in texts if text is None or len(text) < 10_000]
    indexed_df = documents(spark, short_texts).select(
        "doc_id", build_boundary_index(max_error=5).alias("index")
    )
    ranks_df = indexed_df.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), token_count(F.col("index"))))
    )
    actual = ranks_df.select(
        "doc_id", "rank", offset_at(F.col("index"), F.col("rank"))
    ).collect()
    assert [row[2] for row in sorted(actual)] == [
        offset
        for text in short_texts
        for offset in reference_token_boundaries(text or "")
    ]


@pytest.mark.parametrize(
    "infill",
    [InfillConfig(42, 50, 80), InfillConfig(7, 100, 50, "⟦pre⟧", "[.*]", "<mid>")],
)
def test_examples_match_reference_and_round_trip(spark, texts, infill):
    ids = [*range(-5, len(texts) - 9), None, None, 3, 3]
    examples_df = build_infill_examples(documents(spark, texts, doc_id=ids), infill)
    actual = examples_df.withColumn(
        "restored", infill.restored(F.col("output"), F.col("form"))
    ).collect()
    expected = [
        (*reference_infill_example(doc_id, text or "", infill), text or "")
        for doc_id, text in zip(ids, texts)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_persisted_index_is_reused_without_python_udfs(spark, texts, tmp_path):
    documents(spark, texts).withColumn("tokens", build_boundary_index()).write.parquet(
        f"{tmp_path}/indexed"
    )
    examples_df = build_infill_examples(
        spark.read.parquet(f"{tmp_path}/indexed"), InfillConfig(seed=2), F.col("tokens")
    )
    assert sorted(examples_df.collect()) == [
        reference_infill_example(doc_id, text or "", InfillConfig(2))
        for doc_id, text in enumerate(texts)
    ]
    assert "Python" not in get_final_plan(examples_df)


def test_fill_in_middle_preserves_other_columns(spark):
    texts = [None, "", "a b c d"]
    config = InfillConfig(percent=100)
    conflicting_columns = dict.fromkeys(
        ["n", "form", "Output", "row", "index", "a.b"], ["extra"] * 3
    )
    docs_df = documents(spark, texts, n_chars=[None, 0, 7], **conflicting_columns)
    result_df = apply_fill_in_middle(docs_df, config)
    assert (
        result_df.dtypes == docs_df.dtypes
        and apply_fill_in_middle(docs_df.limit(0)).collect() == []
    )
    expected = [
        (0, None, None),
        (1, "", 0),
        (2, reference_infill_example(2, texts[2], config)[-1], 16),
    ]
    assert sorted(result_df.collect()) == [(*row, *["extra"] * 6) for row in expected]


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("|p|", "<s>", "<m>"), ("", "s", "m")],
)
def test_rejects_markers_that_can_overlap(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(0, 50, 50, *markers)
