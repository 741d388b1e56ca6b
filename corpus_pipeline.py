"""Prepare raw documents for training: filter toxicity, deduplicate, decontaminate, mix sources, and tokenize.

Each stage takes a session, the output of the previous stage, and the data directory containing the auxiliary tables
(see :mod:`plyscope.llm.queries`). Its result is materialized as Parquet under ``spark.checkpoint.dir``, so losing an
executor only requires recomputing tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from plyscope.llm.chosen_path import ChosenPathForest
from plyscope.llm.decontamination import decontaminate
from plyscope.llm.mixing import mix_sources
from plyscope.llm.near_duplicates import drop_near_duplicates
from plyscope.llm.queries import (
    MAX_TOXIC_PROBABILITY,
    MIX_CONFIG,
    read_table,
    store_and_verify,
    toxicity_model,
)
from plyscope.llm.toxicity import drop_toxic
from plyscope.sources.scratch import materialize, new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on labelled texts in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), MAX_TOXIC_PROBABILITY)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, ChosenPathForest(0.8), width=5)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove the overlapping passages from the rest."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count."""
    return mix_sources(docs, **MIX_CONFIG)


def as_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the mixed corpus to a new token store and return each document's location, length and checksum."""
    return store_and_verify(docs, store or new_scratch_path(spark, "tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token_output", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Token ids are written to ``store``, by default a scratch path."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"store": store} if stage is as_tokens else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs), name)
    return docs
