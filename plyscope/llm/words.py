"""Vectorised tokenisation of text batches with NumPy. Words are identified by a 64-bit hash, with A-Z lower-cased."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes(classify) -> bytes:
    return bytes(classify(chr(byte)) if byte < 128 else 1 for byte in range(256))


# Tokenisation lookup tables. Each maps every byte to a class; a word is a run of bytes of the same non-zero class.
NON_WHITESPACE = _build_byte_classes(lambda char: char not in string.whitespace)
ALPHANUMERIC = _build_byte_classes(str.isalnum)
LETTERS = _build_byte_classes(str.isalpha)
WITH_PUNCTUATION = _build_byte_classes(
    lambda char: char.isalnum() + 2 * (char in string.punctuation) + 3 * (char == "\n")
)


@dataclass(frozen=True)
class Words:
    """A tokenised batch. Text ``i`` starts at byte ``origins[i]`` and contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word."""
        return _hash_spans(
            self.data.lower(),
            self.starts,
            np.minimum(self.ends, self.starts + prefix_length),
        )

    def spaced(
        self, order: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Join the lower-cased words in ``order``, each with a trailing space. Return the bytes and word offsets."""
        starts = self.starts[order]
        sizes = (self.ends - self.starts)[order] + 1
        joined = np.frombuffer(self.data.lower() + b" ", np.uint8)[
            concat_ranges(starts, sizes)
        ]
        ends = np.cumsum(sizes)
        joined[ends - 1] = ord(" ")
        return joined.tobytes(), np.append(0, ends)

    def sequences(self) -> list[list[int]]:
        """Return the word hashes of each text."""
        return [
            self.hashes[start:end].tolist()
            for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def character_spans(
        self, text: int, word_spans: list[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert word spans in the text at index ``text`` to code point spans. Ends are exclusive."""
        if not word_spans:
            return []
        text_start = self.origins[text]
        first_word = self.bounds[text]
        text_bytes = np.frombuffer(self.data, np.uint8)[
            text_start : self.origins[text + 1]
        ]
        continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)
        word_indices = np.array(word_spans) + first_word
        offsets = (
            np.column_stack(
                [self.starts[word_indices[:, 0]], self.ends[word_indices[:, 1] - 1]]
            )
            - text_start
        )
        return list(
            map(
                tuple,
                (offsets - np.searchsorted(continuation_offsets, offsets)).tolist(),
            )
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, class_table: bytes, keep_case: bool = False) -> Words:
    """Tokenise texts using one of the lookup tables above. With ``keep_case``, hashing is case-sensitive."""
    data, text_offsets = get_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    hashes = _hash_spans(data if keep_case else data.lower(), starts, ends)
    return Words(
        data, text_offsets, np.searchsorted(starts, text_offsets), starts, ends, hashes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.view(np.uint64) + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(
    tokens: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text bounds of all ``width``-grams. A shorter, non-empty text yields one n-gram."""
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(tokens, np.repeat(bounds[1:], width - 1), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    ngram_starts = concat_ranges(
        bounds[:-1] + np.arange(len(lengths)) * (width - 1), counts
    )
    return mix64(rolling_hashes[ngram_starts]), np.concatenate([[0], np.cumsum(counts)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its eight-byte chunks, each salted with its offset."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def read_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )

    lengths = ends - starts
    hashes = mix64(
        read_chunks(starts, lengths) + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = mix64(
        read_chunks(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        )
        ^ mix64(chunk_offsets)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, np.cumsum(tail_counts) - tail_counts
    )
    return hashes
