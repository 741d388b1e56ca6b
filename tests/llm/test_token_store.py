import os
import random
import string
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plyscope.llm import tokenizing
from plyscope.llm.shards import ShardReader
from plyscope.llm.token_store import read_document, read_token_store, write_token_store
from plyscope.llm.tokenizing import Encoder
from tests import support
from tests.llm.support import documents, random_words

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER = Encoder(Path(WORD_BPE_PATH).read_text(), end_id=1)
LIBRARY = Tokenizer.from_file(WORD_BPE_PATH)
TEXT_FRAGMENTS = ["it", "IT", "'s", "42", *"'S.=\u0338e\u0301Σİ \n\x1c\x85\xa0\0"]


def ids_of(
    text: str | None, tokenizer: Tokenizer = LIBRARY, end_id: int = 1
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def assert_matches_reference_tokenizer(encoder: Encoder, texts: list[str]) -> None:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
        ).map("".join),
        max_size=4,
    )
)
def test_encoding_word_by_word_changes_no_id(texts):
    assert_matches_reference_tokenizer(ENCODER, texts)


@pytest.mark.parametrize("neighbour", ["plain", "<|endoftext|>"])
def test_every_letter_with_every_accent_is_encoded_like_the_library(neighbour):
    texts = [
        f"{letter}{chr(mark)}olon"
        for letter in string.ascii_letters
        for mark in range(0x300, 0x370)
    ]
    assert_matches_reference_tokenizer(ENCODER, [*texts, neighbour])


def test_special_tokens_in_a_text_are_left_to_the_library():
    assert_matches_reference_tokenizer(
        ENCODER, ["a<|endoftext|>b", "<|ENDOFTEXT|>", "plain"]
    )


def test_a_crowded_or_full_memo_changes_no_id():
    rng = random.Random(0)
    encoder = Encoder(Path(WORD_BPE_PATH).read_text(), end_id=1)
    with patch.multiple(tokenizing, _MEMO_SLOTS=16, _MEMO_IDS=1000):
        for _ in range(10):
            assert_matches_reference_tokenizer(
                encoder, [" ".join(random_words(rng, 200, vocabulary=300))]
            )


@pytest.mark.parametrize(
    "vocabulary, end_id",
    [(WORD_BPE_PATH, 1), (BYTE_BPE_PATH, 70_000)],
    ids=["16 bits", "32 bits"],
)
def test_round_trip_in_id_order_over_many_shards(spark, tmp_path, vocabulary, end_id):
    rng = random.Random(1)
    folder = str(tmp_path / "a store é")
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = {
        doc_id: " ".join(random_words(rng, rng.randrange(60)))
        for doc_id in rng.sample(range(-500, 10**6, 2), 400)
    }
    with support.settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        docs = documents(spark, texts.values(), doc_id=list(texts))
        write_token_store(docs, folder, vocabulary, end_id, shard_bytes=2000)
    assert len(list(Path(folder).glob("shards/*"))) > 16
    wanted, start = [], 0
    for doc_id in sorted(texts):
        wanted.append((doc_id, start, ids_of(texts[doc_id], tokenizer, end_id)))
        start += len(wanted[-1][2])
    assert (
        sorted(read_token_store(spark, folder).drop("stored_bytes").collect()) == wanted
    )
    doc_id, _, ids = wanted[123]
    assert read_document(spark, folder, doc_id).tolist() == ids
    assert (
        read_document(spark, folder, doc_id + 1) is None
        and read_document(spark, folder, -999) is None
    )


def test_odd_rows_are_all_stored(spark, tmp_path):
    docs = documents(
        spark, ["last", "twice", None, "twice", ""], doc_id=[None, 2, 0, 2, 1]
    )
    write_token_store(docs, str(tmp_path), WORD_BPE_PATH, end_id=1)
    stored = (
        read_token_store(spark, str(tmp_path)).orderBy("start").select("doc_id", "ids")
    )
    assert stored.collect() == [
        (0, [1]),
        (1, [1]),
        (2, ids_of("twice")),
        (2, ids_of("twice")),
        (None, ids_of("last")),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), WORD_BPE_PATH, end_id=1)


def test_the_dictionary_pays_on_short_documents_and_is_checked(spark, tmp_path):
    rng = random.Random(2)
    phrases = [" ".join(random_words(rng, 6)) for _ in range(100)]
    texts = [" ".join(rng.sample(phrases, 3)) for _ in range(2000)]
    write_token_store(
        documents(spark, texts), str(tmp_path), WORD_BPE_PATH, end_id=1, sample_rows=500
    )
    # The file of a task attempt that was lost, made up for the test.
    shard = next(tmp_path.glob("shards/*"))
    shard.with_name("000000-0000-lost.tok").write_bytes(shard.read_bytes()[:100])
    sizes = [
        row.stored_bytes for row in read_token_store(spark, str(tmp_path)).collect()
    ]
    alone = sum(
        len(zstandard.compress(np.array(ids_of(text), "<u2").tobytes()))
        for text in texts
    )
    assert len(sizes) == 2000 and sum(sizes) < alone / 2
    with pytest.raises(ValueError, match="another dictionary"):
        ShardReader(pa.BufferReader(shard.read_bytes()), b"something else")
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(
            pa.BufferReader(shard.read_bytes()[:-1]),
            next(tmp_path.glob("*.zdict")).read_bytes(),
        )
