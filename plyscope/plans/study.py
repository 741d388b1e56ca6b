"""End-to-end study pipeline: archives to silver to gold to the rating report."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.operators.moves import build_gold_rows
from plyscope.operators.reports import rating_report_with_games
from plyscope.plans.ingest import ScoreSource, ingest_archives
from plyscope.schemas import GAME_KEY
from plyscope.sources.catalog import GOLD, INGESTED_SILVER
from plyscope.sources.table import Table, publish

# Checkpoint holding the current edition and its number of completed stages.
_PROGRESS_TABLE = Table({"edition": "int", "stages": "int"})


def run_study(
    spark: SparkSession,
    archives_path: str,
    scores: ScoreSource,
    output_path: str,
    edition: int = 1,
) -> DataFrame:
    """Write ``silver``, ``quarantine``, ``gold`` and ``rating_report`` under ``output_path``, and return the report.

    Rerunning the most recent ``edition`` skips its completed stages. Use a new edition when the inputs have changed.
    """
    last_completed_stage = dict(
        _PROGRESS_TABLE.read_or_empty(spark, f"{output_path}/progress").take(1)
    ).get(edition, -1)

    def run_stage(
        stage_number: int, action: Callable[[], object] = lambda: None
    ) -> None:
        if stage_number > last_completed_stage:
            action()
            progress = spark.range(0, 1, 1, 1).select(
                F.lit(edition).alias("edition"), F.lit(stage_number).alias("stages")
            )
            _PROGRESS_TABLE.replace(progress, f"{output_path}/progress")

    run_stage(0)
    run_stage(1, lambda: ingest_archives(spark, archives_path, scores, output_path))
    silver = INGESTED_SILVER.read(spark, f"{output_path}/silver")
    run_stage(
        2,
        lambda: GOLD.overwrite(
            build_gold_rows(silver, unique=True), f"{output_path}/gold"
        ),
    )
    gold = GOLD.having(silver.columns).read(spark, f"{output_path}/gold")
    silver_count = silver.count()
    gold_count = gold.count()
    if silver_count != gold_count:
        raise RuntimeError(
            f"Silver has {silver_count} rows but gold has {gold_count}; run a new edition."
        )
    run_stage(
        3,
        lambda: publish(
            rating_report_with_games(gold, GAME_KEY), f"{output_path}/rating_report"
        ),
    )
    return spark.read.parquet(f"{output_path}/rating_report")
