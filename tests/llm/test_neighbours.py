import math
import re

import numpy as np
import pyarrow as pa
import pytest

from plyscope.llm.neighbours import (
    CodeBlock,
    Quantizer,
    build_index,
    find_nearest_neighbours,
)
from tests.support import get_final_plan

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("length", [5, 64, 200])
def test_estimates_are_unbiased_and_within_error_bound(length):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((4000, length)) * rng.uniform(0.1, 5, (4000, 1)) + 3
    quantizer = Quantizer.around(vectors.mean(axis=0), seed=1)
    encoded = quantizer.encode(vectors)
    assert len(encoded[0]["signs"].as_py()) == 8 * math.ceil(length / 64)
    estimates, errors = CodeBlock(quantizer, encoded).estimate(
        query := rng.standard_normal(length)
    )
    deviations = (estimates - vectors @ query) / errors
    assert abs(deviations.mean()) < 0.1 and (np.abs(deviations) < 2.5).mean() > 0.97


def test_recall_against_brute_force_over_many_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((3000, 96)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 50 = 0"),
        10,
        index_block=700,
        query_block=25,
    )
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    rows = sorted(neighbours_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 11)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [dot_products[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-dot_products[row.query_id])[:10] for row in rows]
        )
        >= 0.98
    )


def test_index_is_shuffled_once_regardless_of_query_block_count(spark):
    embeddings_df = spark.range(900).selectExpr(
        "id as vec_id", "array(sin(id), cos(id)) as embedding"
    )
    plan = get_final_plan(
        find_nearest_neighbours(
            build_index(embeddings_df),
            embeddings_df,
            1,
            index_block=200,
            query_block=10,
        )
    )
    assert re.findall(r"- Exchange hashpartitioning\((\w+)#\w+, (\d+)", plan) == [
        ("query_id", "8"),
        ("id", "5"),
    ]
    assert "Generate" not in plan and plan.count("FileScan") == 1


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark):
    embeddings_df = spark.range(900).selectExpr(
        "id as vec_id", "array(if(id % 3 = 0, 2, sin(id)), 1) as embedding"
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 3"),
        4,
        index_block=200,
    )
    assert sorted(neighbours_df.collect()) == [
        (3, 1, 0, 5.0),
        (3, 2, 6, 5.0),
        (3, 3, 9, 5.0),
        (3, 4, 12, 5.0),
    ]


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0, 1.0]),
        (1, [9.0, 9.0]),
        (2, [-1.0, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_embeddings, 3)], SCHEMA
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 as id", "2 as vector", "3 as code", "4 as score"
    )
    assert sorted(
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df, 20).collect()
    ) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 5.0),
        (1, 2, 2, -3.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    assert (
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df, 3).collect()
        == []
    )
