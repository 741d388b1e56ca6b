"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory holds these tables, each as ``NAME.parquet``: ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id`` and the 0/1 columns ``quality`` and ``toxic``), ``benchmark`` (``item_id``, ``text``) and
``embeddings`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.llm import personal_data, secret_scan
from plyscope.llm.chosen_path import ChosenPathForest
from plyscope.llm.decontamination import benchmark_overlap
from plyscope.llm.divergence import audit_sources
from plyscope.llm.infill import InfillConfig, build_infill_examples
from plyscope.llm.licenses import scan_licenses
from plyscope.llm.mixing import round_robin_weights, plan_mix
from plyscope.llm.near_duplicates import duplicate_groups
from plyscope.llm.neighbours import build_index, find_nearest_neighbours
from plyscope.llm.quality import fit_quality_model, score_quality
from plyscope.llm.simhash import fingerprint_groups
from plyscope.llm.token_store import read_token_store, write_token_store
from plyscope.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from plyscope.sources.scratch import new_scratch_path

MIX_CONFIG = {
    "weights": round_robin_weights([3, 1, 2]),
    "volume": 1.5,
    "max_repeats": 2.0,
}
MAX_TOXIC_PROBABILITY = 0.5
MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by kind and a digest of unobfuscated PII, plus all spans including obfuscated ones."""
    spans_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _summarise_spans(
        spans_df,
        personal_data.PII_KINDS,
        F.filter("spans", lambda span: ~span.disguised),
        "n_disguised",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by kind and a digest of plaintext secrets, plus all spans including encoded ones.

    ``n_unscanned`` counts decompression bombs, which are not secrets themselves but may contain some.
    """
    secrets = F.filter("spans", lambda span: span.kind != secret_scan.UNSCANNED)
    spans_df = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents")
    ).withColumns(
        {
            "spans": secrets,
            "n_unscanned": (F.size("spans") - F.size(secrets)).cast("long"),
        }
    )
    plain_spans = F.filter("spans", lambda span: F.size(span.encodings) == 0)
    return _summarise_spans(
        spans_df, secret_scan.SECRET_KINDS, plain_spans, "n_encoded", "n_unscanned"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product, excluding itself, of each vector with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, mention and template labels, and best template coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union("mentions.label", "spans.label")), ","
        ).alias("labels"),
        "score",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a four-grade severity model (harmless to severe) on the ``toxic`` labels, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_severity(read_table(spark, data_dir, "documents"), labels, flag_grades=3)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), its grade, and whether it is rejected as ``toxic``."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.withColumns(
        {"toxic": F.col("p_toxic") >= MAX_TOXIC_PROBABILITY, "held_out": _is_held_out()}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the 20% held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking five-word shingle sets that are at least 85% similar."""
    return duplicate_groups(
        read_table(spark, data_dir, "documents"), ChosenPathForest(0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document with source weights 3, 1, 2, ..., 150% volume and upsampling capped at 2x."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in benchmark 13-grams, a digest of matched items, and a contamination flag."""
    return benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language and source, the divergence from every other source and the 50 most overrepresented terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"),
        min_documents=30,
        prior=5,
        top_terms=50,
    )


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points, and digests of the example and restored text."""
    config = InfillConfig(seed=42, percent=50, suffix_first_percent=80)
    return build_infill_examples(
        read_table(spark, data_dir, "documents"), config
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(config.restored(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component within Hamming distance 4."""
    groups = fingerprint_groups(
        read_table(spark, data_dir, "documents"), max_distance=4, width=4, seed=42
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return a summary of each."""
    return store_and_verify(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def store_and_verify(docs: DataFrame, store_dir: str) -> DataFrame:
    """Write a token store with the tokenizer in ``$TOKENIZER_DIR``; read back each document's position and checksum."""
    write_token_store(
        docs,
        store_dir,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_token_store(docs.sparkSession, store_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 as n_tokens",
        "crc32(ids) as ids_crc32",
        "stored_bytes",
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _summarise_spans(
    spans_df: DataFrame,
    kinds: tuple[str, ...],
    plain_spans: Column,
    non_plain_count_col: str,
    *keep: str,
) -> DataFrame:
    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.withColumn("plain", plain_spans).select(
        "doc_id",
        *map(count_kind, kinds),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias(non_plain_count_col),
        *keep,
    )
