"""Build and publish reports from the silver table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plyscope.operators import audits, reports
from plyscope.operators.tallies import build_clock_counts, build_move_counts
from plyscope.plans.concurrency import run_concurrently
from plyscope.sources.catalog import read_delivered
from plyscope.sources.scratch import staged
from plyscope.sources.table import publish


def publish_reports(
    spark: SparkSession,
    silver_path: str,
    reports_path: str,
    clock_time_control: str = "BULLET",
) -> DataFrame:
    """Write two audit tables and seven error reports under ``reports_path``, overwriting earlier results.

    All reports are derived from two pre-aggregated tables of bounded size. The clock reports cover only
    ``clock_time_control``. Returns the counts underlying all reports, which are also written to ``report_counts``.
    """
    silver = read_delivered(spark, silver_path)

    def publish_tables(**tables: DataFrame) -> None:
        run_concurrently(
            spark,
            *(
                partial(publish, df, f"{reports_path}/{name}")
                for name, df in tables.items()
            ),
        )

    def materialize_on_driver(aggregated: DataFrame) -> DataFrame:
        return spark.createDataFrame(aggregated.toArrow(), aggregated.schema).coalesce(
            1
        )

    def publish_move_reports() -> DataFrame:
        move_counts = materialize_on_driver(
            reports.compact_move_counts(build_move_counts(silver))
        )
        publish_tables(
            error_rates_by_rating=reports.error_rates_by_rating(move_counts),
            error_rates_by_time_control=reports.error_rates_by_time_control(
                move_counts
            ),
            inaccuracy_rate_by_piece=reports.error_rates_by_piece(
                move_counts, ["Inaccuracy"]
            ),
            severity_by_sharpness=reports.severity_by_sharpness(move_counts),
        )
        return move_counts

    def publish_clock_reports(game_sizes: DataFrame) -> DataFrame:
        clock_counts = materialize_on_driver(
            reports.compact_clock_counts(
                build_clock_counts(silver, clock_time_control, game_sizes)
            )
        )
        publish_tables(
            error_rate_by_think_time=reports.error_rate_by_think_time(clock_counts),
            error_rate_by_time_ratio=reports.error_rate_by_time_ratio(clock_counts),
            severity_by_time_ratio=reports.severity_by_time_ratio(clock_counts),
        )
        return clock_counts

    def publish_audits(game_sizes: DataFrame) -> None:
        publish_tables(
            silver_totals=audits.compute_totals(game_sizes),
            duplicate_moves=audits.duplicate_moves(silver, game_sizes),
        )

    def publish_clock_reports_and_audits() -> DataFrame:
        with staged(spark, audits.count_rows_per_game(silver), "games") as game_sizes:
            return run_concurrently(
                spark,
                partial(publish_clock_reports, game_sizes),
                partial(publish_audits, game_sizes),
            )[0]

    return publish(
        reports.report_counts(
            *run_concurrently(
                spark, publish_move_reports, publish_clock_reports_and_audits
            )
        ),
        f"{reports_path}/report_counts",
    )
