import random
import re
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plyscope.llm import staging
from plyscope.llm.blocks import BlockComparison
from plyscope.llm.chosen_path import LEVELS_PER_PASS, MAX_DEPTH, ChosenPathForest
from plyscope.llm.components import connected_components
from plyscope.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_groups,
    similar_sets,
)
from plyscope.sources.scratch import materialize
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    reference_duplicate_components,
    apply_random_edits,
    random_words,
    shingles,
    reference_connected_components,
)
from tests.support import get_final_plan, settings

# Spread small test inputs across multiple tasks and Arrow batches to mimic a large input.
MULTI_PARTITION_CONF = {
    "adaptive.coalescePartitions.enabled": False,
    "execution.arrow.maxRecordsPerBatch": 97,
}


def assert_exact_groups(
    spark, texts: list[str], forest: ChosenPathForest
) -> dict[int, int]:
    actual = collect_by_doc_id(duplicate_groups(documents(spark, texts), forest))
    expected = reference_duplicate_components(
        dict(enumerate(texts)), str(forest.threshold)
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        assert (row["n_shingles"], row["kept"]) == (
            len(shingles(texts[doc_id])),
            expected[doc_id] == doc_id,
        )
    return expected


@given(st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=8))
def test_similar_sets_matches_pairwise_jaccard(sets):
    actual = similar_sets(
        [np.array(sorted(members), np.uint64) for members in sets], Fraction(3, 5)
    )
    expected = np.array(
        [[5 * len(a & b) >= 3 * len(a | b) for a in sets] for b in sets]
    )
    assert ((actual | np.eye(len(sets), dtype=bool)) == expected).all()


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = random_words(random.Random(0), 400, vocabulary=10**9)
    pairs = [words[:24], words[:21], words[100:123], words[100:120]]
    chain = [words[200 + 5 * step : 300 + 5 * step] for step in range(20)]
    short_texts = [
        "Too Short",
        "too\t\nshort ",
        "too short indeed",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    groups = assert_exact_groups(
        spark, [*map(" ".join, pairs + chain), *short_texts], ChosenPathForest(0.85)
    )
    assert [groups[doc_id] for doc_id in (1, 3, 23, 25, 28, 30)] == [
        0,
        3,
        4,
        24,
        28,
        30,
    ]


@pytest.mark.parametrize("broadcast_rows", [staging.MAX_BROADCAST_ROWS, 0])
def test_skewed_groups_are_exact_and_split_across_blocks(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)
    original = random_words(rng, 120)
    passage = random_words(rng, 70)
    near_duplicates = [
        apply_random_edits(rng, original, rng.choice([1, 1, 2, 3, 4]))
        for _ in range(250)
    ]
    overlapping_docs = [
        passage + random_words(rng, rng.randrange(5, 60)) for _ in range(200)
    ]
    texts = [
        " ".join(words)
        for words in [
            *near_duplicates,
            *overlapping_docs,
            *[original] * 300,
            *(random_words(rng, 50) for _ in range(100)),
        ]
    ]
    rng.shuffle(texts)
    original_connect = BlockComparison._connect
    max_block_sizes = []

    def record_max_block_size(comparison, assignments_df, *precedence):
        assignments_df = materialize(assignments_df, "seats")
        max_block_sizes.append(
            assignments_df.groupBy("group", "block")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return original_connect(comparison, assignments_df, *precedence)

    with settings(spark, MULTI_PARTITION_CONF), patch.object(
        BlockComparison, "_connect", record_max_block_size
    ):
        groups = assert_exact_groups(spark, texts, ChosenPathForest(0.8, leaf_size=10))
    assert max(Counter(groups.values()).values()) > 400
    assert (
        len(max_block_sizes) >= MAX_DEPTH // LEVELS_PER_PASS + 3
        and max(max_block_sizes) < 120
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark):
    rng = random.Random(6)
    template = random_words(rng, 165, vocabulary=10**9)
    templated_docs = [
        template + random_words(rng, 35, vocabulary=10**9) for _ in range(600)
    ]
    # In each pair, the shorter document lacks exactly a fifth of the longer one's shingles, namely its rarest ones.
    near_duplicates = [
        words + random_words(rng, 49, vocabulary=10**9) for words in templated_docs[:30]
    ]
    original_connect = BlockComparison._connect
    text_assignment_counts = []

    def record_text_assignments(comparison, assignments_df, *precedence):
        text_assignment_counts.append(
            assignments_df.count()
            if dict(assignments_df.dtypes)["payload"] == "string"
            else 0
        )
        return original_connect(comparison, assignments_df, *precedence)

    with patch.object(BlockComparison, "_connect", record_text_assignments):
        groups = assert_exact_groups(
            spark,
            [*map(" ".join, templated_docs + near_duplicates)],
            ChosenPathForest(0.8, leaf_size=10),
        )
    assert [groups[600 + i] for i in range(30)] == list(range(30))
    assert 600 < sum(text_assignment_counts) < 800


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_forest_reaches_target_recall_at_threshold_and_max_depth(recall):
    forest = ChosenPathForest(0.8, recall)
    num_pairs = 3000
    elements = np.random.default_rng(3).integers(
        1 << 63, size=(num_pairs, 100), dtype=np.uint64
    )
    sketches = forest.sketch(
        [members for row in elements for members in (row[:90], row[10:])]
    )
    num_trees = forest.calibrate()[0]
    nodes = [
        list(range(n // 2 * num_trees, (n // 2 + 1) * num_trees))
        for n in range(2 * num_pairs)
    ]
    for _ in range(MAX_DEPTH // LEVELS_PER_PASS):
        frontier = pa.record_batch(
            {"id": range(2 * num_pairs), "payload": sketches, "nodes": nodes}
        )
        nodes = [[] for _ in nodes]
        for batch in forest.descend([frontier], ["id"]):
            for member, node in zip(*batch.to_pydict().values()):
                nodes[member].append(node)
    observed_recall = np.mean(
        [not set(a).isdisjoint(b) for a, b in zip(nodes[::2], nodes[1::2])]
    )
    assert (
        recall - 3 * (recall * (1 - recall) / num_pairs) ** 0.5 <= observed_recall < 1
    )


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(-1000, 1000), 2000)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(5000, 7000)),
        (7, 7),
        (8000, 8001),
        (8001, 8000),
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        edges_df = spark.createDataFrame(
            rng.sample(edges, len(edges)), "id long, root long"
        )
        components_df = connected_components(
            edges_df, lambda df: materialize(df, "edges")
        )
    assert dict(components_df.collect()) == reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_rows", [1, 1000])
def test_join_prefilters_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, how, filter_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(staging, "_FILTER_ROWS", filter_rows)
    large_df = spark.range(-2000, 2000).selectExpr("id", "-id as filter_row")
    keys_df = spark.range(-2000, 2000, 10)
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        joined_df = staging.join_with_prefilter(large_df, keys_df, "id", how)
        assert re.search(
            r"Exchange hashpartitioning\(id.*\n.*BroadcastHashJoin.*LeftSemi",
            get_final_plan(joined_df),
        )
    assert sorted(joined_df.collect()) == [
        (n, -n) for n in range(-2000, 2000) if (n % 10 == 0) != (how == "left_anti")
    ]


@pytest.mark.parametrize("broadcast_rows", [staging.MAX_BROADCAST_ROWS, 0])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    first = random_words(rng, 200)
    second = " ".join(random_words(rng, 200))
    first, near_duplicate = " ".join(first), " ".join(apply_random_edits(rng, first, 1))
    texts = [first, near_duplicate, first, second, second, "other", "alone", "", ""]
    docs_df = documents(spark, texts, doc_id=[7, 3, None, 5, 5, 7, None, 1, 1])
    expected = [
        (3, texts[1]),
        (5, second),
        (7, "other"),
        (None, "alone"),
        (1, ""),
        (1, ""),
    ]
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        expected
    )
