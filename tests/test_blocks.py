"""Tests for reassembling PGN text from archive block fragments."""

import pyarrow as pa

from plyscope.operators.blocks import _decode_pgn


def test_decode_pgn_limits_output_batch_size():
    offsets = list(range(10_001))
    batch = pa.record_batch(
        {
            "game_offset": offsets,
            "parts": [[b"{%d}\r" % offset, b"\n1. e4 *\n"] for offset in offsets],
        }
    )
    decoded = list(_decode_pgn(iter([batch])))
    assert max(map(len, decoded)) <= 1_000
    expected = [
        {"game_offset": offset, "pgn": f"{{{offset}}}\n1. e4 *"} for offset in offsets
    ]
    assert pa.Table.from_batches(decoded).to_pylist() == expected
