"""The audit of sources against dense vectors in plain Python. All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizer

from plyscope.llm import divergence, term_counts
from plyscope.llm.divergence import audit_sources
from tests.llm.support import documents, random_words


def reference_audit(
    rows: list[tuple], min_documents: int, prior: int = 5, top: int = 50
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    holders = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang, sources in counts.items():
        kept = [term for term, held in holders[lang].items() if held >= min_documents]
        found += reference_findings(lang, sources, kept, prior, top)
    return sorted(found)


def reference_findings(
    lang: str, sources: dict[str, Counter], kept: list[str], prior: int, top: int
) -> list[tuple]:
    def shares(uses: Counter) -> dict[str, int]:
        total = sum(uses[term] + prior for term in kept)
        return {term: 1 + 10**9 * (uses[term] + prior) // total for term in kept}

    own = {name: shares(uses) for name, uses in sources.items()}
    overall = shares(sum(sources.values(), Counter()))
    found = []
    for name, p in own.items():
        pairs = [
            (-sum(abs(p[term] - q[term]) for term in kept), other)
            for other, q in own.items()
            if other != name
        ]
        terms = [
            (overall[term] - p[term], term)
            for term in kept
            if sources[name][term] and p[term] > overall[term]
        ]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found += [
                (lang, name, part, item, -value, rank)
                for rank, (value, item) in enumerate(ranked, 1)
            ]
    return found


def run_audit(
    spark, rows: list[tuple], extra: tuple[str, ...] = (), **options
) -> list[tuple]:
    texts, langs, sources = (
        pa.array([row[at] for row in rows], pa.string()) for at in range(3)
    )
    docs = documents(
        spark,
        texts.to_pylist(),
        lang=langs,
        source=sources,
        **dict.fromkeys(extra, texts),
    )
    return sorted(map(tuple, audit_sources(docs, **options).collect()))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * 6 + [f"source {number}" for number in range(11)]
    return [
        (
            " ".join(random_words(rng, rng.randrange(40), rng.choice([20, 400]))),
            rng.choice(["en", "de"]),
            rng.choice(sources),
        )
        for _ in range(400)
    ]


def test_the_audit_equals_dense_arithmetic(spark, corpus):
    assert run_audit(
        spark, corpus, min_documents=3, prior=2, top_terms=7
    ) == reference_audit(corpus, 3, prior=2, top=7)


def test_small_vocabularies_blocks_and_tiles_change_no_figure(spark, corpus):
    sizes, fit = [], CountVectorizer.fit

    def noting_size(vectorizer, rows):
        model = fit(vectorizer, rows)
        sizes.append(len(model.vocabulary))
        return model

    with patch.multiple(
        divergence, _BLOCK_TERMS=64, _TILE_SOURCES=4, MAX_BROADCAST_ROWS=0
    ):
        with patch.object(CountVectorizer, "fit", noting_size):
            assert run_audit(
                spark, corpus, min_documents=3, part_terms=130
            ) == reference_audit(corpus, 3)
    assert sum(sizes) > 600 and max(sizes) < 160


@pytest.mark.parametrize("slots", [4, 1 << 16])
def test_the_fit_is_shown_enough_documents_of_every_term_and_no_occurrence_is_lost(
    corpus, slots
):
    batches = pa.table(list(zip(*corpus)), ["text", "lang", "source"]).to_batches(1)
    with patch.object(term_counts, "_WITNESS_SLOTS", slots):
        rows = pa.Table.from_batches(
            term_counts._partition_terms(iter(batches), {"de": 3}, 1, 5)
        ).to_pylist()
    held = Counter(
        (lang, term)
        for text, lang, _ in corpus
        for term in set(re.findall("[a-z]+", text.lower()))
    )
    shown = Counter(
        (row["lang"], term) for row in rows for term in row["witnessed"].split()
    )
    assert all(
        min(documents, 5) <= shown[term] <= documents
        for term, documents in held.items()
    )
    assert slots < len(held) or shown.total() < 1.1 * sum(
        min(documents, 5) for documents in held.values()
    )
    shown.update((row["lang"], term) for row in rows for term in row["others"].split())
    assert shown == Counter(
        (lang, term)
        for text, lang, _ in corpus
        for term in re.findall("[a-z]+", text.lower())
    )


def test_odd_rows(spark):
    rows = [
        (None, None, None),
        ("", "", "blank"),
        ("Tie tie2knot", "en", None),
        ("Tie tie2knot", "en", None),
        ("É é ZÉ zé \U0001f600 \uffff", "en", "\U0001f600"),
        ("É é ZÉ zé \U0001f600 \uffff", "en", "\uffff"),
        ("12 _ 34", "en", "no terms"),
        ("long " * 200_000 + "x" * 700_000, "a/b=%", "alone"),
        ("x" * 700_000 + " long", "a/b=%", "alone"),
        ("nothing", "rare", "one"),
        ("shared", "rare", "other"),
    ]
    found = run_audit(
        spark,
        rows,
        extra=("term", "count", "part", "value", "terms", "a.b"),
        min_documents=2,
    )
    assert found == reference_audit(rows, 2)
    assert ("", "", "pair", "blank", 0, 1) in found and (
        "rare",
        "one",
        "pair",
        "other",
        0,
        1,
    ) in found


def test_an_empty_table_gives_no_rows(spark):
    assert run_audit(spark, []) == []


def test_counts_whose_scaled_values_exceed_64_bits_stay_exact(spark):
    sources = {"a": Counter(x=3 * 10**13 + 1, y=7), "b": Counter(y=10**13 - 1)}
    rows = [
        ("en", name, "xy".index(term), term, n)
        for name, uses in sources.items()
        for term, n in uses.items()
    ]
    counts = spark.createDataFrame(
        rows, "lang string, source string, term_id long, term string, count long"
    )
    with patch.object(
        divergence,
        "count_terms",
        return_value=(counts.select("lang", "source").distinct(), counts),
    ):
        assert run_audit(spark, []) == sorted(
            reference_findings("en", sources, ["x", "y"], 5, 50)
        )
