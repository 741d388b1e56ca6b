"""Fingerprints, Golay keys and groups against plain Python that compares all pairs."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plyscope.llm import golay, queries, simhash, staging
from plyscope.llm.simhash import (
    deduplicate_by_simhash,
    fingerprint,
    fingerprint_groups,
    find_spanning_links,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    spaced_words,
)
from tests.support import settings, read_table_rows


def plain_fingerprint(text: str | None) -> int:
    words = spaced_words(text)
    shingles = [
        " ".join(words[at : at + 4]) for at in range(max(len(words) - 3, bool(words)))
    ]
    digits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(column)] for column in zip(*digits)),
        2,
    )


def reference_components(
    prints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(prints, 2)
    links = (
        (a, b)
        for a, b in pairs
        if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(prints, links)


def generate_bit_flip_masks(bits: int, most: int) -> np.ndarray:
    singles = [1 << bit for bit in range(bits)]
    patterns = (
        sum(chosen)
        for count in range(most + 1)
        for chosen in combinations(singles, count)
    )
    return np.fromiter(patterns, np.uint64).view(np.int64)


def test_a_word_has_one_or_six_nearby_codewords_and_shares_one_with_all_words_within_two_bits():
    errors = generate_bit_flip_masks(golay.WORD_BITS, 2)
    words = generate_bit_flip_masks(golay.WORD_BITS, 3) ^ 0x2B5A31
    nearby = golay.find_nearby_codewords(words)
    assert (
        Counter((nearby >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1771}
        and nearby.max() < 4096
    )
    for word, own in zip(words, nearby):
        assert (
            np.isin(golay.find_nearby_codewords(word ^ errors), own[own >= 0])
            .any(axis=1)
            .all()
        )


def test_every_pattern_of_up_to_four_errors_leaves_a_key_intact():
    rng = np.random.default_rng(0)
    for errors in np.array_split(rng.permutation(generate_bit_flip_masks(64, 4)), 300):
        value = rng.integers(-(2**63), 2**63, 1)
        own = np.sort(golay.compute_fuzzy_keys(value)[0])
        keys = golay.compute_fuzzy_keys(value ^ errors)
        assert (
            ((own[np.searchsorted(own[:-1], keys)] == keys) & (keys >= 0))
            .any(axis=1)
            .all()
        )


def test_unrelated_fingerprints_seldom_share_a_key():
    keys = golay.compute_fuzzy_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    sizes = np.unique(keys[keys >= 0], return_counts=True)[1]
    assert (sizes * (sizes - 1)).sum() / 20_000**2 < 4e-6


def test_fingerprints(spark):
    rng = random.Random(2)
    scraps = [
        "".join(rng.choices("aB É\n\t\x0b\x1c\xa0😀\0", k=rng.randrange(40)))
        for _ in range(300)
    ]
    texts = [
        None,
        "",
        " \r",
        "one",
        "a b c d e",
        "a " * 9,
        " ".join(random_words(rng, 120_000)),
        *scraps,
    ]
    found = (
        documents(spark, texts)
        .select("doc_id", fingerprint(), F.xxhash64("text"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1] % 2**64 for row in found] == list(map(plain_fingerprint, texts))
    assert found[3][1] == found[3][2]


@pytest.mark.parametrize("max_distance, bucket_size", [(4, 1024), (4, 64), (2, 32)])
def test_crowded_buckets_are_cut_up_without_losing_a_link(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    verify = simhash._verify
    # All share their first segment and half of the rest, and few have more than one neighbour.
    values = {rng.getrandbits(64) & ~(2**23 - 1 | 511 << 46) for _ in range(500)}
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(23, 46), rng.randint(2, 5)))
        for value in values
    }
    values = [
        value - 2**63 for value in values | {number << 20 for number in range(100)}
    ]

    def verify_small_buckets(batches, max_distance):
        batches = list(batches)
        sizes = Counter(
            group for batch in batches for group in batch["group"].to_pylist()
        )
        if max(sizes.values(), default=0) > 2 * bucket_size:
            raise MemoryError("a crowd came together in one task")
        return verify(batches, max_distance)

    prints = spark.createDataFrame(pa.table({"id": values}))
    small_batches = {"execution.arrow.maxRecordsPerBatch": 777}
    with patch.multiple(
        simhash,
        BUCKET_SIZE=bucket_size,
        _LINKS_AT_ONCE=50,
        _verify=verify_small_buckets,
    ):
        with staging.scratch_tables(spark, "links") as stage, settings(
            spark, small_batches
        ):
            links = find_spanning_links(prints, max_distance, stage).collect()
    assert reference_connected_components(values, links) == reference_components(
        {value: value for value in values}, max_distance
    )


@pytest.mark.parametrize("broadcast_rows", [staging.MAX_BROADCAST_ROWS, 0])
def test_groups_of_copies_near_copies_and_chains(spark, broadcast_rows):
    rng = random.Random(4)
    original = random_words(rng, 400)
    chain = [random_words(rng, 900)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    near = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(250)]
    texts = [
        None,
        "",
        *map(
            " ".join,
            [
                *near,
                *chain,
                *[original] * 200,
                *(random_words(rng, 9) for _ in range(100)),
            ],
        ),
    ]
    rng.shuffle(texts)
    with patch.object(staging, "MAX_BROADCAST_ROWS", broadcast_rows), patch.object(
        simhash, "BUCKET_SIZE", 64
    ):
        found = dict(
            fingerprint_groups(documents(spark, texts)).drop("fingerprint").collect()
        )
    assert found == reference_components(dict(enumerate(map(plain_fingerprint, texts))))


def test_the_query_on_realistic_documents(spark, sample_data):
    prints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(sample_data, "documents")
    }
    wanted = [
        (doc_id, f"{prints[doc_id]:016x}", root)
        for doc_id, root in reference_components(prints).items()
    ]
    assert sorted(queries.simhash_groups(spark, sample_data).collect()) == sorted(
        wanted
    )


def test_null_and_repeated_ids(spark):
    rows = [
        (1, "first"),
        (2, "first"),
        (2, "second"),
        (3, "second"),
        (3, "second"),
        (None, "first"),
        (None, "third"),
    ]
    docs = documents(
        spark,
        [text for _, text in rows],
        doc_id=[doc_id for doc_id, _ in rows],
        row=[0] * 7,
    )
    groups = fingerprint_groups(docs).drop("fingerprint")
    assert Counter(groups.collect()) == Counter(
        [(1, 1), (2, 1), (2, 2), (3, 2), (3, 2), (None, 1), (None, None)]
    )
    kept = deduplicate_by_simhash(docs.select("row", "doc_id", "text"))
    assert Counter(kept.collect()) == Counter((0, *row) for row in rows if row[0] != 3)


def test_a_distance_that_the_keys_do_not_cover_is_refused(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        find_spanning_links(spark.range(1), 5, lambda rows: rows)
