"""Compressed on-disk storage for token ids, with random access by document.

Short documents compress poorly on their own, so all documents share one Zstandard dictionary, trained on the serialized
ids of a sample. A store is a folder containing that dictionary, the binary :mod:`~plyscope.llm.shards` and a Parquet
``manifest`` that lists them in order. Each task attempt writes its own files, and only files in the manifest are
committed, so a lost executor cannot corrupt the store. The folder must be accessible to both Spark and PyArrow.
"""

import os
import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyscope.llm.shards import (
    ShardReader,
    open_input,
    open_output,
    train_dictionary,
    write_shard,
)
from plyscope.llm.tasks import text_udf_column, shared, iter_text_slices, sanitized_text
from plyscope.llm.tokenizing import Encoder
from plyscope.llm.training import sample_texts
from plyscope.sources import filesystem

_SHARDS_SCHEMA = "part long, piece long, file string, n_docs long, n_tokens long, first_doc_id long, last_doc_id long"
_TOKENS_PER_BATCH = 1 << 21


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 112 << 10,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
    shard_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> None:
    """Encode each text without special tokens, append ``end_id``, and write the documents sorted by ``doc_id``.

    The dictionary is trained on at most ``sample_rows`` texts and ``sample_bytes``. The texts are shuffled once, to
    range-partition them by id. ``folder`` must not already contain a store.

    Rows are not deduplicated. A null or empty text is encoded as just ``end_id``. Rows with the same id are ordered by
    text hash, and null ids sort last. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest/*.parquet"):
        raise FileExistsError(f"{folder} already holds a token store.")
    uri = _resolve_uri(spark, folder)
    local_encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    get_encoder = shared(spark, local_encoder)
    id_bytes = local_encoder.id_type.itemsize

    def encode(texts: pa.Array) -> list[bytes]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return get_encoder().encode(texts)

    sample = sample_texts(docs, sample_rows, sample_bytes).select(
        "key", text_udf_column(encode, "binary").alias("ids")
    )
    dictionary = train_dictionary(
        sample.toArrow().sort_by("key")["ids"].to_pylist(), dictionary_bytes
    )
    digest = sha256(dictionary).hexdigest()
    with open_output(f"{uri}/{digest}.zdict") as file:
        file.write(dictionary)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        documents = chain.from_iterable(
            zip(chunk["doc_id"].to_pylist(), encode(chunk["text"])) for chunk in chunks
        )
        partition_id = TaskContext.get().partitionId()
        for shard_id, first_doc in enumerate(documents):
            name = f"shards/{partition_id:06d}-{shard_id:04d}-{uuid.uuid4().hex}.tok"
            index = write_shard(
                f"{uri}/{name}",
                chain([first_doc], documents),
                dictionary,
                id_bytes,
                compression_level,
                shard_bytes,
            )
            doc_ids = index["doc_id"][~index["unnamed"]].tolist() or [None]
            metadata = (
                [partition_id],
                [shard_id],
                [name],
                [len(index)],
                [int(index["n_tokens"].sum())],
            )
            columns = [
                *map(pa.array, metadata),
                pa.array(doc_ids[:1], pa.int64()),
                pa.array(doc_ids[-1:], pa.int64()),
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _SHARDS_SCHEMA.split(", ")]
            )

    # Use the input partition id as the last sort key so a heavily duplicated row can span several range partitions.
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    sorted_df = (
        input_df.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_df.select("doc_id", "text").mapInArrow(write_shards, _SHARDS_SCHEMA)
    start_offset = F.sum("n_tokens").over(Window.orderBy("part", "piece")) - F.col(
        "n_tokens"
    )
    manifest = shards.withColumns(
        {"start": start_offset, "dictionary_sha256": F.lit(digest)}
    ).drop("part", "piece")
    manifest.write.parquet(f"{folder}/manifest", mode="append")


def read_token_store(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (its token offset in the store), ``ids`` and ``stored_bytes``.

    With ``packed``, ``ids`` is a single binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    uri = _resolve_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input(f"{uri}/{manifest_row['file']}") as file:
                shard = ShardReader(
                    file, _read_dictionary(uri, manifest_row["dictionary_sha256"])
                )
                split_points = (
                    np.flatnonzero(np.diff(shard.index["start"] // _TOKENS_PER_BATCH))
                    + 1
                )
                for entries in np.split(shard.index, split_points):
                    yield _to_record_batch(
                        entries, shard.read(entries), manifest_row["start"], packed
                    )

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}, stored_bytes long"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, schema
    )


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """Return the token ids of the first document with ``doc_id``, or None. Reads only one shard index and one frame."""
    uri = _resolve_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    manifest_row = (
        manifest.filter(
            F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
        .orderBy("start")
        .first()
    )
    if manifest_row is None:
        return None
    with open_input(f"{uri}/{manifest_row.file}") as file:
        return ShardReader(
            file, _read_dictionary(uri, manifest_row.dictionary_sha256)
        ).find(doc_id)


def _to_record_batch(
    entries: np.ndarray, documents: list[np.ndarray], shard_start: int, packed: bool
) -> pa.RecordBatch:
    if packed:
        ids = pa.array(
            [document.astype("<u4").tobytes() for document in documents], pa.binary()
        )
    else:
        ids = pa.array(
            [document.astype(np.int32) for document in documents], pa.list_(pa.int32())
        )
    doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["unnamed"].copy())
    columns = (
        doc_ids,
        entries["start"] + shard_start,
        ids,
        entries["size"].astype(np.int64),
    )
    return pa.record_batch(list(columns), ["doc_id", "start", "ids", "stored_bytes"])


def _read_dictionary(uri: str, digest: str) -> bytes:
    with open_input(f"{uri}/{digest}.zdict") as file:
        return file.read()


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` against Spark's filesystem and return a fully qualified URI that PyArrow accepts."""
    fs, path = filesystem.resolve_path(spark, folder)
    return (
        fs.makeQualified(path)
        .toUri()
        .toASCIIString()
        .rstrip("/")
        .replace("s3a://", "s3://", 1)
    )
