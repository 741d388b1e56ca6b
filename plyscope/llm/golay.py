"""Fuzzy join keys for 64-bit fingerprints: any two within Hamming distance 4 share at least one key.

The binary Golay code has 4,096 codewords of 23 bits, and every word is within three bits of exactly one. Decoding a
word and its 23 neighbours gives the indexes of one or six *nearby* codewords. Two words within Hamming distance 2 are
both within one bit of a common word, so they share such an index (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into two 23-bit segments and an 18-bit tail. An index has only 12 bits, so each key adds another
index or exact bits to reach at least 30 bits. For any distribution of up to four bit errors, one of these keys matches:

- At most two in each segment, and at least two across both: an index of each segment, and a third of the tail.
- None in one segment and at most one in the other: the error-free segment, and an index of the other.
- None in one segment and three or four in the other: the error-free segment, and half of the tail.
- One in one segment and three in the other: an index of the former, and the whole tail.
"""

from itertools import combinations

import numpy as np

from plyscope.llm.words import mix64

MAX_DISTANCE = 4
WORD_BITS, _CHECK_BITS = 23, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _bits(offset: int, width: int) -> int:
    return ((1 << width) - 1) << offset


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which depends only on its error pattern."""
    for shift in reversed(range(WORD_BITS - _CHECK_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's top 12 bits into nearby codeword indexes, padded with -1."""
    single_bit_masks = 1 << np.arange(WORD_BITS)
    error_patterns = np.array(
        [
            sum(bits)
            for weight in range(4)
            for bits in combinations(single_bit_masks.tolist(), weight)
        ]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    flip_masks = np.append(0, single_bit_masks)
    table = np.full((len(error_patterns), 6), -1)
    for row, corrections in zip(
        table,
        flip_masks
        ^ error_patterns[_compute_syndromes(error_patterns[:, None] ^ flip_masks)],
    ):
        index_masks = sorted(set((corrections >> _CHECK_BITS).tolist()))
        row[: len(index_masks)] = index_masks
    return table


_CORRECTION_TABLE = _build_correction_table()

# Bit offsets of the two segments and the tail.
_FIRST = 0
_SECOND = WORD_BITS
_REST = 2 * WORD_BITS

# Each layout lists the segments that contribute a codeword index, and the mask of bits that must match exactly.
_KEY_LAYOUTS = [
    *(((_FIRST, _SECOND), _bits(_REST + 6 * third, 6)) for third in range(3)),
    ((_FIRST,), _bits(_SECOND, WORD_BITS)),
    ((_SECOND,), _bits(_FIRST, WORD_BITS)),
    *(
        ((), _bits(offset, WORD_BITS) | _bits(_REST + 9 * half, 9))
        for offset in (_FIRST, _SECOND)
        for half in range(2)
    ),
    ((_FIRST,), _bits(_REST, 18)),
    ((_SECOND,), _bits(_REST, 18)),
]


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return a row of nearby codeword indexes for each 23-bit word, padded with negative values."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTION_TABLE[
        _compute_syndromes(words)
    ]


def compute_fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a row of about 110 join keys for each signed 64-bit fingerprint, padded with -1."""
    indexes = {
        offset: find_nearby_codewords(fingerprints >> offset & _bits(0, WORD_BITS))
        for offset in (_FIRST, _SECOND)
    }
    key_columns = []
    for layout_id, (segment_offsets, exact_mask) in enumerate(_KEY_LAYOUTS):
        # Each index replaces its segment's bits. Any combination that includes a padding value is negative.
        fuzzy_bits = np.zeros((len(fingerprints), 1), np.int64)
        for offset in segment_offsets:
            fuzzy_bits = np.hstack(
                [fuzzy_bits | index[:, None] << offset for index in indexes[offset].T]
            )
        exact_bits = fingerprints.view(np.uint64) & np.uint64(exact_mask)
        # Short keys compress better in a shuffle, and a hash collision only costs an extra comparison.
        keys = (
            mix64(fuzzy_bits.view(np.uint64) | exact_bits[:, None]) >> np.uint64(28)
        ).view(np.int64) | layout_id << 36
        key_columns.append(np.where(fuzzy_bits < 0, -1, keys))
    return np.hstack(key_columns)
