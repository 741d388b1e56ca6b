"""FEN parsing and board tensor encoding.

A board tensor is a binary vector of length 768, with index ``64 * plane + 8 * rank + file`` set for each piece; a1 is
square 0. Spark interprets array lambdas element by element, so tensors are encoded and decoded with NumPy in Arrow
batches instead.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType

from plyscope.functions.labels import ply

# Piece symbol for each tensor plane; White's pieces are uppercase.
PIECE_PLANES = "PNBRQKpnbrqk"
TENSOR_SIZE = 64 * len(PIECE_PLANES)

STARTING_FEN = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"

_FEN_FIELDS_PATTERN = (
    r"\A(?!\S*\d\d)\S+ [wb] (?:-|(?=\S)K?Q?k?q?) (?:-|[a-h][36]) \d+ 0*[1-9]\d{0,14}\z"
)
_FEN_RANKS_PATTERN = rf"\A[1{PIECE_PLANES}]{{8}}(?:/[1{PIECE_PLANES}]{{8}}){{7}}\z"


def piece_placement(fen: Column) -> Column:
    """Extract the piece placement field from a FEN or position key."""
    return F.substring_index(fen, " ", 1)


def is_white_to_move(fen: Column) -> Column:
    """Check whether a FEN or position key has White to move."""
    return fen.contains(" w ")


def is_valid_fen(fen: Column) -> Column:
    """Check whether the string has all six FEN fields and a board of eight complete ranks."""
    return fen.rlike(_FEN_FIELDS_PATTERN) & expand_fen_ranks(
        piece_placement(fen)
    ).rlike(_FEN_RANKS_PATTERN)


def first_ply(fen: Column) -> Column:
    """Return the ply of the first move from this position; 1 for a null FEN, which denotes the standard start."""
    return F.when(fen.isNull(), 1).when(
        is_valid_fen(fen),
        ply(is_white_to_move(fen), F.substring_index(fen, " ", -1).try_cast("bigint")),
    )


def expand_fen_ranks(ranks: Column) -> Column:
    """Expand FEN ranks to one character per square, using ``1`` for an empty square."""
    for run_length in range(2, 9):
        ranks = F.replace(ranks, F.lit(str(run_length)), F.lit("1" * run_length))
    return ranks


def squares(board_fen: Column) -> Column:
    """Convert a board FEN to a 64-character string ordered from a1 to h8."""
    return expand_fen_ranks(F.array_join(F.reverse(F.split(board_fen, "/")), ""))


def board_tensor(board_fen: Column) -> Column:
    """Encode a board FEN as a tensor, stored as an array of ``tinyint``."""
    return squares_to_tensor(squares(board_fen))


def squares_to_tensor(board_squares: Column) -> Column:
    """Encode a :func:`squares` string as a board tensor."""
    return F.arrow_udf(_encode_tensor_batch, ArrayType(ByteType(), containsNull=False))(
        board_squares
    )


def tensor_to_squares(tensor: Column) -> Column:
    """Invert :func:`squares_to_tensor`. Marked nondeterministic so the optimizer cannot move a join ahead of it."""
    return F.arrow_udf(_decode_tensor_batch, "string").asNondeterministic()(tensor)


def tensor_ones(tensor: Column) -> Column:
    """Return the nonzero indices of a :func:`board_tensor` in ascending order."""
    return F.arrow_udf(_nonzero_indices_batch, "array<int>")(tensor)


def squares_to_matrix(boards: pa.Array) -> np.ndarray:
    """Convert a batch of :func:`squares` strings to a boolean matrix with one tensor per row. For use on executors."""
    fixed_width = boards.fill_null("1" * 64).cast(pa.binary(64))
    symbols = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        64 * len(fixed_width),
        64 * fixed_width.offset,
    ).reshape(-1, 1, 64)
    return (symbols == np.frombuffer(PIECE_PLANES.encode(), np.uint8)[:, None]).reshape(
        -1, TENSOR_SIZE
    )


def _encode_tensor_batch(boards: pa.Array) -> pa.Array:
    offsets = np.arange(len(boards) + 1, dtype=np.int32) * TENSOR_SIZE
    return pa.ListArray.from_arrays(
        offsets, squares_to_matrix(boards).view(np.int8).ravel(), mask=boards.is_null()
    )


def _decode_tensor_batch(tensors: pa.Array) -> pa.Array:
    indices = _nonzero_indices_batch(tensors)
    plane, square = np.divmod(indices.flatten().to_numpy(), 64)
    symbols = np.full((len(tensors), 64), ord("1"), np.uint8)
    symbols[indices.value_parent_indices().to_numpy(), square] = np.frombuffer(
        PIECE_PLANES.encode(), np.uint8
    )[plane]
    return pa.array(
        symbols.view("S64").ravel(), pa.string(), mask=np.asarray(tensors.is_null())
    )


def _nonzero_indices_batch(tensors: pa.Array) -> pa.Array:
    flat_indices = np.flatnonzero(tensors.flatten().to_numpy().view(bool))
    input_offsets = tensors.offsets.to_numpy()
    output_offsets = np.searchsorted(
        flat_indices, input_offsets - input_offsets[0]
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        output_offsets,
        (flat_indices % TENSOR_SIZE).astype(np.int32),
        mask=tensors.is_null(),
    )
