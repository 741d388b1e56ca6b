"""Text encoding with the ``tokenizers`` library, caching token ids per word when the tokenizer config allows it."""

import json
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plyscope.llm.words import (
    NON_WHITESPACE,
    Words,
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
)

# Config of lowercasing BPE tokenizers with an end-of-word suffix. It drops whitespace and splits between letters and
# punctuation, so encoding a text is equivalent to concatenating the ids of its words.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Byte lookup table: 1 for an ASCII letter, 2 for punctuation, 0 otherwise.
_BYTE_CLASSES = bytes(
    (chr(byte) in string.ascii_letters) + 2 * (chr(byte) in string.punctuation)
    for byte in range(256)
)

# Each cache slot takes 16 bytes. The cache is reset once it holds more than _MEMO_IDS token ids.
_MEMO_SLOTS = 1 << 21
_MEMO_IDS = 1 << 24
_WORDS_PER_CALL = 64


class Encoder:
    """Encodes texts as little-endian ``id_type`` arrays of token ids terminated by ``end_id``, without truncation."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        vocab_size = max(end_id, *vocabulary.values()) + 1
        suffix = config["model"].get("end_of_word_suffix")
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._end = np.array([end_id], self.id_type).tobytes()
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        uncacheable = config["model"].get("dropout") or any(
            token["normalized"] for token in config["added_tokens"]
        )
        self._by_words = (
            suffix
            and not uncacheable
            and all(
                config[key] == expected for key, expected in _WORD_LEVEL_CONFIG.items()
            )
        )
        self._ends_word = np.zeros(vocab_size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._slots, self._known_ids = None, bytearray()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        data, offsets = get_bytes_and_offsets(texts)
        if not self._by_words or any(token in data for token in self._added):
            return [
                np.array(ids, self.id_type).tobytes() + self._end
                for ids in self._ids(texts.to_pylist())
            ]
        words = _words(data, offsets)
        starts, counts = self._look_up(words)
        ids = np.frombuffer(self._known_ids, self.id_type)[
            concat_ranges(starts, counts)
        ]
        bounds = np.append(0, np.cumsum(counts))[words.bounds]
        return [
            ids[start:end].tobytes() + self._end
            for start, end in pairwise(bounds.tolist())
        ]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, encoding any cache misses.

        A slot stores a word's hash and its entry: the offset and count packed into one integer.
        """
        if (
            self._slots is None
            or len(self._known_ids) > _MEMO_IDS * self.id_type.itemsize
        ):
            self._slots, self._known_ids = (
                np.zeros((_MEMO_SLOTS, 2), np.int64),
                bytearray(),
            )
        hashes = words.hashes.view(np.int64)
        cached_hashes, entries = self._slots.take(hashes & (_MEMO_SLOTS - 1), axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_idx]].tolist(),
            words.ends[misses[first_idx]].tolist(),
        )
        new_entries = self._learn(
            [words.data[start:end].decode() for start, end in spans]
        )
        entries[misses] = new_entries[inverse]
        self._slots[new_hashes & (_MEMO_SLOTS - 1)] = np.column_stack(
            [new_hashes, new_entries]
        )
        return entries >> 32, entries & 0xFFFFFFFF

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode words, append their token ids to the cache and return their packed entries.

        Alphabetic words have exactly one end-of-word token each, so they can be batched into a single tokenizer input.
        """
        alpha_mask = np.fromiter(map(str.isalpha, words), bool, len(words))
        alpha_words = [
            word for word, is_alpha in zip(words, alpha_mask.tolist()) if is_alpha
        ]
        lines = [
            " ".join(alpha_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(alpha_words), _WORDS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(lines)), self.id_type)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(alpha_words):
            # Python and the tokenizer may use different Unicode versions, so fall back to encoding word by word.
            alpha_mask[:], ids, ends = False, ids[:0], ends[:0]
        other_ids = self._ids([words[i] for i in np.flatnonzero(~alpha_mask)])
        counts = np.append(
            np.diff(ends, prepend=0), np.fromiter(map(len, other_ids), np.int64)
        )
        starts = (
            len(self._known_ids) // self.id_type.itemsize + np.cumsum(counts) - counts
        )
        self._known_ids += (
            ids.tobytes()
            + np.fromiter(chain.from_iterable(other_ids), self.id_type).tobytes()
        )
        entries = np.empty(len(words), np.int64)
        entries[np.argsort(~alpha_mask, kind="stable")] = starts << 32 | counts
        return entries


def _words(data: bytes, offsets: np.ndarray) -> Words:
    """Split on whitespace and wherever punctuation follows a letter.

    Lowercasing is left to the tokenizer, which applies NFC normalization first: some combining accents compose with a
    lowercase letter but not with its uppercase form.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    split_points = (
        np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    )
    spaced_data = np.insert(np.frombuffer(data, np.uint8), split_points, ord(" "))
    buffers = [
        None,
        pa.py_buffer(offsets + np.searchsorted(split_points, offsets)),
        pa.py_buffer(spaced_data),
    ]
    texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return split_words(texts, NON_WHITESPACE, keep_case=True)
