"""The binary shard format of a token store. All numbers are little-endian.

========  ==============================================================================================
frames    One zstandard frame per document, holding its token ids compressed with the store's dictionary.
index     One ``INDEX_ENTRY_DTYPE`` record per document, sorted by ascending ``doc_id`` with nulls last.
footer    The dictionary's SHA-256, the document count (8 bytes), the bytes per token id (1), ``MAGIC``.
========  ==============================================================================================
"""

import struct
from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

MAGIC = b"PLYTOK1"
# ``offset`` and ``size`` locate the frame; ``start`` is the number of tokens before the document in its shard.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("unnamed", "?"),
        ("doc_id", "<i8"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("start", "<i8"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER_FORMAT = "<32sQB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, dict_id=1 << 15
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[: max(size - 8, 0)]


def open_output(uri: str) -> pa.NativeFile:
    """Open a file for writing on any file system that PyArrow supports, creating its parent directory."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def write_shard(
    uri: str,
    documents: Iterable[tuple[int | None, bytes]],
    dictionary: bytes,
    id_bytes: int,
    level: int,
    target_bytes: int,
) -> np.ndarray:
    """Write (``doc_id``, serialised token ids) pairs until exhausted or ``target_bytes`` is reached; return the index."""
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    index, offset, token_offset = bytearray(), 0, 0
    with open_output(uri) as file:
        for doc_id, token_bytes in documents:
            size, n_tokens = (
                file.write(compressor.compress(token_bytes)),
                len(token_bytes) // id_bytes,
            )
            index += np.array(
                (doc_id is None, doc_id or 0, offset, size, token_offset, n_tokens),
                INDEX_ENTRY_DTYPE,
            ).tobytes()
            offset, token_offset = offset + size, token_offset + n_tokens
            if offset + len(index) >= target_bytes:
                break
        entries = np.frombuffer(index, INDEX_ENTRY_DTYPE)
        file.write(
            index
            + struct.pack(
                _FOOTER_FORMAT,
                sha256(dictionary).digest(),
                len(entries),
                id_bytes,
                MAGIC,
            )
        )
    return entries


class ShardReader:
    """Reads an open shard file. It does not depend on Spark, so training data loaders can use it too."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes):
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        digest, num_docs, id_bytes, magic = struct.unpack(
            _FOOTER_FORMAT,
            file.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES),
        )
        if magic != MAGIC:
            raise ValueError("This is not a complete token shard.")
        if digest != sha256(dictionary).digest():
            raise ValueError("The shard was written with another dictionary.")
        index_bytes = num_docs * INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), INDEX_ENTRY_DTYPE
        )
        self._file, self._id_type = file, f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, entries: np.ndarray) -> list[np.ndarray]:
        """Return the token ids for consecutive ``index`` entries, fetching only their frames in a single range read."""
        if not len(entries):
            return []
        base_offset = int(entries["offset"][0])
        data = memoryview(self._file.read_at(int(entries["size"].sum()), base_offset))
        frames = (
            data[offset - base_offset : offset - base_offset + size]
            for offset, size in entries[["offset", "size"]].tolist()
        )
        return [
            np.frombuffer(self._decompressor.decompress(frame), self._id_type)
            for frame in frames
        ]

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this ``doc_id``, or None if there is no match."""
        non_null_ids = self.index["doc_id"][~self.index["unnamed"]]
        pos = np.searchsorted(non_null_ids, doc_id)
        return (
            self.read(self.index[pos : pos + 1])[0]
            if doc_id in non_null_ids[pos : pos + 1]
            else None
        )
