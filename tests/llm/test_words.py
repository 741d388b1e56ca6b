import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from plyscope.llm.automaton import SuffixAutomaton
from plyscope.llm.words import ALPHANUMERIC, NON_WHITESPACE, hash_ngrams, split_words
from tests.llm.support import alphanumeric_words, shingles, spaced_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "😀",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\0",
    "_",
    "7",
    "abcdefgh",
    "ABCDEFGH",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)
SENTENCES = st.lists(st.lists(st.sampled_from("abc"), max_size=14), max_size=5)


def split_texts(texts, char_classes=ALPHANUMERIC):
    return split_words(pa.array(["skipped", *texts], pa.string())[1:], char_classes)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    for char_classes, reference_split in (
        (ALPHANUMERIC, alphanumeric_words),
        (NON_WHITESPACE, spaced_words),
    ):
        hashes = split_texts(texts, char_classes).sequences()
        pairs = {
            pair
            for text, word_hashes in zip(texts, hashes)
            for pair in zip(reference_split(text), word_hashes, strict=True)
        }
        assert (
            len(pairs)
            == len({word for word, _ in pairs})
            == len({word_hash for _, word_hash in pairs})
        )


@given(TEXTS)
def test_word_spans_use_code_point_offsets(texts):
    words = split_texts(texts)
    for text_index, text in enumerate(texts):
        spans = words.character_spans(
            text_index, [(i, i + 1) for i in range(words.counts[text_index])]
        )
        assert [alphanumeric_words(text[start:end]) for start, end in spans] == [
            [w] for w in alphanumeric_words(text)
        ]


@given(SENTENCES, st.integers(1, 6))
def test_ngrams_do_not_cross_text_boundaries(sentences, width):
    texts = [" ".join(sentence) for sentence in sentences]
    words = split_texts(texts)
    hashes, bounds = hash_ngrams(words.hashes, words.bounds, width)
    actual = [set(hashes[start:end]) for start, end in zip(bounds, bounds[1:])]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(SENTENCES, SENTENCES, st.integers(1, 4))
def test_matching_statistics_return_longest_matching_suffixes(
    indexed_sentences, query_sentences, min_length
):
    automaton = SuffixAutomaton(
        split_texts(map(" ".join, indexed_sentences)), min_length
    )
    assert len(automaton.link) <= 1 + 2 * sum(map(len, indexed_sentences))
    actual = automaton.matching_statistics(split_texts(map(" ".join, query_sentences)))
    haystack = "|".join(map("".join, indexed_sentences))
    for text_index, text in enumerate(map("".join, query_sentences)):
        match_lengths = [
            max(n for n in range(end + 1) if text[end - n : end] in haystack)
            for end in range(len(text) + 1)
        ]
        expected = [
            (end, length)
            for end, length in enumerate(match_lengths)
            if length >= min_length
        ]
        assert [match[:2] for match in actual.get(text_index, [])] == expected
