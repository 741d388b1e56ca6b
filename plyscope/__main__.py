"""Run a job from the command line: ``python -m plyscope JOB ...``, or pass this file to ``spark-submit``."""

import argparse
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plyscope.models.pca import DEFAULT_COMPONENTS
from plyscope.operators.offsets import limit_games_per_archive
from plyscope.plans import (
    archives,
    batches,
    gold,
    ingest,
    models,
    reports,
    scoring,
    study,
    upkeep,
)
from plyscope.queries import get_query_registry
from plyscope.settings import RECOMMENDED_CONF
from plyscope.sources import catalog
from plyscope.sources.archives import Selection
from plyscope.sources.checkpoints import read_checkpoint_files
from plyscope.sources.engine import UciEngine
from plyscope.sources.indexed import IndexedArchives
from plyscope.sources.table import Table, publish, list_superseded_folders
from plyscope.streaming import reports as streaming_reports
from plyscope.streaming import tables as streaming_tables
from plyscope.streaming.archives import ingest_archives_incrementally
from plyscope.streaming.feeds import follow_silver
from plyscope.streaming.scores import (
    start_score_merge_from_log,
    make_table_backed_scores,
)

Options = argparse.Namespace

_QUERIES = get_query_registry()

_SILVER_STREAM_STARTERS = {
    "gold": streaming_tables.start_gold_refresh,
    "sharpness": streaming_reports.start_sharpness_counts,
    "think-time": streaming_reports.start_think_time_counts,
    "ratings": streaming_reports.start_rating_counts,
    "progress": streaming_reports.start_ingest_progress,
}

_ARGUMENTS = {
    "archives": {"help": "a PGN file, a folder of them, or a table of raw blocks"},
    "games": {"help": "a table of games, as 'split' writes it"},
    "scores": {
        "help": "the engine's log, or the score table that 'merge-scores' keeps"
    },
    "log": {"help": "the engine's log"},
    "index": {"help": "an offset index"},
    "silver": {"help": "a silver table"},
    "gold": {"help": "a gold table"},
    "inputs": {"nargs": "+", "help": "silver tables or folders of batch files"},
    "landing": {"help": "the folder in which Parquet files arrive"},
    "output": {"help": "the folder to write to"},
    "table": {"help": "any table that a job wrote"},
    "target": {"choices": _SILVER_STREAM_STARTERS, "help": "what to keep current"},
    "name": {"choices": _QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "a folder with the input tables"},
    "--save": {"metavar": "TABLE", "help": "store the whole result there"},
    "--max-games": {"type": int, "help": "take only the first games of each archive"},
    "--index": {
        "help": "where the offset index is or is to be stored (default: OUTPUT/index)"
    },
    "--checkpoints": {"help": "where progress is saved (default: OUTPUT/checkpoints)"},
    "--inherit": {
        "metavar": "ARCHIVES",
        "help": "a folder of PGN files with NAME.checkpoint.json files to start from",
    },
    "--resume": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "skip games below the checkpoints",
    },
    "--games-per-step": {
        "type": int,
        "default": ingest.GAMES_PER_STEP,
        "help": "save progress after so many games",
    },
    "--lowest": {
        "type": int,
        "default": 0,
        "help": "take only the games that start at this byte or later",
    },
    "--highest": {
        "type": int,
        "help": "take only the games that start at this byte or earlier",
    },
    "--compression": {
        "default": catalog.SILVER.compression,
        "help": "the Parquet codec of silver",
    },
    "--row-group-rows": {
        "type": int,
        "default": catalog.SILVER.row_group_rows,
        "help": "the most rows in a row group",
    },
    "--engine": {
        "required": True,
        "type": shlex.split,
        "help": "the command that starts a UCI engine on an executor",
    },
    "--search-with": {
        "dest": "engine",
        "type": shlex.split,
        "help": "a UCI engine to fill the gaps of the log",
    },
    "--score-table": {
        "help": "where to keep the best scores of the log between the runs of an engine"
    },
    "--depth": {"type": int, "default": scoring.DEFAULT_DEPTH, "help": "search depth"},
    "--threads": {
        "type": int,
        "default": UciEngine.threads,
        "help": "threads of each engine process",
    },
    "--hash-mb": {
        "type": int,
        "default": UciEngine.hash_mb,
        "help": "hash table of each engine process",
    },
    "--wdl": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "ask for win/draw/loss chances",
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "a further UCI option of the engine",
    },
    "--batch-games": {
        "type": int,
        "default": batches.GAMES_PER_BATCH,
        "help": "account for so many games at a time",
    },
    "--extend": {
        "action": "store_true",
        "help": "scan only what the archives have gained since they were indexed",
    },
    "--feed": {"help": "where every change is published (default: OUTPUT_changes)"},
    "--with-feed": {
        "action": "store_true",
        "help": "publish the changes to silver, for 'stream-silver' to follow",
    },
    "--partition-by": {
        "nargs": "*",
        "default": ["time_control"],
        "metavar": "COLUMN",
        "help": "columns to make folders of",
    },
    "--loads": {
        "type": int,
        "default": 1,
        "help": "merge a backlog in this many steps",
    },
    "--components": {
        "type": int,
        "default": DEFAULT_COMPONENTS,
        "help": "the number of principal components",
    },
    "--edition": {
        "type": int,
        "default": 1,
        "help": "finished stages of the same edition are reused",
    },
    "--interval": {
        "help": "keep running, with a batch this often ('5 minutes'); by default stop when up to date"
    },
}

_SEARCH_ARGS = "--depth", "--threads", "--hash-mb", "--wdl", "--option"
_ENGINE_ARGS = "--engine", *_SEARCH_ARGS
_SELECTION_ARGS = "--max-games", "--lowest", "--highest"
_LAYOUT_ARGS = "--compression", "--row-group-rows"

_JOBS: dict[Callable[[SparkSession, Options], object], Sequence[str]] = {}


def _register_job(*arg_names: str) -> Callable:
    def decorator(job_fn: Callable) -> Callable:
        _JOBS[job_fn] = (*arg_names, *_JOBS.get(job_fn, ()))
        return job_fn

    return decorator


@_register_job(
    "archives", "log", "output", *_SELECTION_ARGS, "--checkpoints", "--games-per-step"
)
@_register_job("--index", "--score-table", *_ENGINE_ARGS, *_LAYOUT_ARGS)
def _catch_up(spark: SparkSession, options: Options) -> None:
    """Incrementally ingest archives into silver, running an engine on positions missing from the score log."""
    ingest.ingest_incremental(
        spark,
        options.archives,
        _build_engine_scorer(options.log, options),
        options.output,
        options.checkpoints,
        _build_selection(options),
        options.games_per_step,
        _build_silver_layout(options),
        options.index,
    )


@_register_job("archives", "index", "--extend")
def _index(spark: SparkSession, options: Options) -> None:
    """Build or extend the index of game byte offsets."""
    if options.extend:
        IndexedArchives(spark, options.archives, options.index).update()
    else:
        archives.build_index(spark, options.archives, options.index)


@_register_job(
    "archives",
    "index",
    "scores",
    "output",
    *_SELECTION_ARGS,
    "--batch-games",
    "--games-per-step",
    *_LAYOUT_ARGS,
)
@_register_job("--search-with", "--score-table", *_SEARCH_ARGS)
def _ingest_indexed(spark: SparkSession, options: Options) -> None:
    """Ingest games by indexed offset in resumable batches, and report on each batch."""
    if options.engine:
        scores = _build_engine_scorer(options.scores, options)
    else:
        scores = catalog.read_scores(spark, options.scores)
    ingest_args = (
        options.batch_games,
        _build_selection(options),
        options.games_per_step,
        _build_silver_layout(options),
    )
    batches.ingest_indexed(
        spark, options.archives, options.index, scores, options.output, *ingest_args
    ).show()


@_register_job("archives", "index", "output", *_SELECTION_ARGS)
def _fetch(spark: SparkSession, options: Options) -> None:
    """Read the selected games by indexed offset and write their PGN text."""
    archives.fetch_games(
        spark,
        options.archives,
        options.index,
        options.output,
        _build_selection(options),
    )


@_register_job("index")
def _repair_index(spark: SparkSession, options: Options) -> None:
    """Truncate each archive's index to its valid prefix."""
    archives.repair_index(spark, options.index).filter("dropped_entries > 0").show()


@_register_job("archives", "output")
def _split(spark: SparkSession, options: Options) -> None:
    """Split archives into a table with the PGN text of each game."""
    archives.split_archives(spark, options.archives, options.output)


@_register_job("archives", "output")
def _summarise(spark: SparkSession, options: Options) -> None:
    """Write the event, players, result and length of every game."""
    archives.summarise_archives(spark, options.archives, options.output)


@_register_job("games", "log", "--max-games", *_ENGINE_ARGS)
def _score(spark: SparkSession, options: Options) -> None:
    """Run an engine on the positions missing from the score log."""
    scoring.score_positions(
        spark,
        _load_games(spark, options),
        options.log,
        _build_engine(options),
        options.depth,
    )


@_register_job("log", "output", "--loads")
def _merge_scores(spark: SparkSession, options: Options) -> None:
    """Upsert the score log into a table with the best score for each position."""
    upkeep.merge_scores(
        catalog.SCORE_LOG.read(spark, options.log), options.output, options.loads
    )


@_register_job("games", "log", "output", "--max-games")
def _validate(spark: SparkSession, options: Options) -> None:
    """Validate games and mark them as accepted or rejected, without writing silver."""
    score_log = catalog.SCORE_LOG.read(spark, options.log)
    ingest.validate_games(
        spark, _load_games(spark, options), score_log, options.output
    ).groupBy("status").count().show()


@_register_job("archives", "scores", "output", "--max-games", "--index", *_LAYOUT_ARGS)
def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest archives into silver, with one scored row per move."""
    scores = catalog.read_scores(spark, options.scores)
    layout = _build_silver_layout(options)
    ingest.ingest_archives(
        spark,
        options.archives,
        scores,
        options.output,
        options.max_games,
        options.index,
        layout,
    )


@_register_job("games", "output", "--max-games")
def _ingest_annotated(spark: SparkSession, options: Options) -> None:
    """Ingest games into silver using their evaluation annotations instead of an engine."""
    ingest.ingest_annotated(spark, _load_games(spark, options), options.output)


@_register_job(
    "games",
    "scores",
    "output",
    "--max-games",
    "--checkpoints",
    "--inherit",
    "--resume",
    "--games-per-step",
)
@_register_job(*_LAYOUT_ARGS)
def _resume(spark: SparkSession, options: Options) -> None:
    """Append unprocessed games to silver, checkpointing progress after each step."""
    ingest.resume_ingest(
        spark,
        _load_games(spark, options),
        catalog.read_scores(spark, options.scores),
        options.output,
        options.checkpoints or f"{options.output}/checkpoints",
        options.resume,
        read_checkpoint_files(spark, options.inherit) if options.inherit else None,
        options.games_per_step,
        _build_silver_layout(options),
    ).show()


@_register_job("inputs", "output", "--partition-by")
def _consolidate(spark: SparkSession, options: Options) -> None:
    """Compact small silver files into fewer, larger ones."""
    upkeep.consolidate_silver(
        spark, options.inputs, options.output, options.partition_by
    )


@_register_job("silver", "output", "--loads", "--feed")
def _merge_silver(spark: SparkSession, options: Options) -> None:
    """Upsert batch files into a table with the latest version of each move, and publish a change feed."""
    delivered_moves = catalog.read_delivered(spark, options.silver)
    upkeep.merge_silver(delivered_moves, options.output, options.loads, options.feed)


@_register_job("silver", "gold")
def _gold(spark: SparkSession, options: Options) -> None:
    """Label every move and add clock usage, sharpness and board tensor features."""
    gold.build_gold(spark, options.silver, options.gold)


@_register_job("silver", "output")
def _reports(spark: SparkSession, options: Options) -> None:
    """Audit silver and publish the seven error reports."""
    reports.publish_reports(spark, options.silver, options.output)


@_register_job("gold", "output", "--components")
def _pca(spark: SparkSession, options: Options) -> None:
    """Fit principal components on gold and project every move."""
    models.run_pca(spark, options.gold, options.output, options.components)
    spark.read.parquet(f"{options.output}/variance").show(options.components)


@_register_job("silver", "output")
def _embed(spark: SparkSession, options: Options) -> None:
    """Compute embeddings of moves and their boards using truncated SVD."""
    models.embed_boards(
        catalog.read_silver(spark, options.silver), options.output
    ).show()


@_register_job("silver", "output")
def _classify(spark: SparkSession, options: Options) -> None:
    """Predict an out-of-sample error probability for every move."""
    models.classify_errors(
        catalog.read_delivered(spark, options.silver), options.output
    )
    spark.read.parquet(f"{options.output}/quality").show()


@_register_job("silver", "output")
def _forecast(spark: SparkSession, options: Options) -> None:
    """Forecast how soon the next error will occur after each move."""
    models.forecast_errors(
        catalog.read_delivered(spark, options.silver), options.output
    )


@_register_job("archives", "scores", "output", "--edition")
def _study(spark: SparkSession, options: Options) -> None:
    """Run all stages from archives to the rating report."""
    scores = catalog.read_scores(spark, options.scores)
    study.run_study(
        spark, options.archives, scores, options.output, options.edition
    ).show(100)


@_register_job("landing", "scores", "output", "--interval")
def _stream_games(spark: SparkSession, options: Options) -> None:
    """Ingest games as they arrive."""
    games = catalog.GAMES.stream(spark, options.landing)
    scores = catalog.read_scores(spark, options.scores)
    streaming_tables.start_ingest(
        games, scores, options.output, options.interval
    ).awaitTermination()


@_register_job("archives", "scores", "output", "--with-feed")
def _stream_archives(spark: SparkSession, options: Options) -> None:
    """Ingest only the bytes newly appended to the archives, and update their index."""
    scores = catalog.read_scores(spark, options.scores)
    ingest_archives_incrementally(
        spark, options.archives, scores, options.output, options.with_feed
    )


@_register_job("log", "games", "output", "--interval", "--with-feed")
def _stream_scores(spark: SparkSession, options: Options) -> None:
    """Rescore the given games in silver as new entries arrive in the score log."""
    score_stream = catalog.SCORE_LOG.stream(spark, options.log)
    games = catalog.GAMES.read(spark, options.games)
    query = streaming_tables.start_rescoring(
        score_stream, games, options.output, options.interval, options.with_feed
    )
    query.awaitTermination()


@_register_job("log", "output", "--interval")
def _stream_score_table(spark: SparkSession, options: Options) -> None:
    """Incrementally update the best-score table, reading only new score log files."""
    start_score_merge_from_log(
        spark, options.log, options.output, options.interval
    ).awaitTermination()


@_register_job("target", "landing", "output", "--interval")
def _stream_silver(spark: SparkSession, options: Options) -> None:
    """Incrementally update gold or a report from new batch files or another job's silver change feed."""
    start_stream = _SILVER_STREAM_STARTERS[options.target]
    follow_silver(
        spark, options.landing, start_stream, options.output, options.interval
    ).awaitTermination()


@_register_job("name", "data_dir", "--save")
def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a data directory."""
    result = _QUERIES[options.name](spark, options.data_dir)
    (publish(result, options.save) if options.save else result).show(100)


@_register_job("table")
def _superseded(spark: SparkSession, options: Options) -> None:
    """List the folders of a table that are no longer read and may be expired."""
    for folder in list_superseded_folders(spark, options.table):
        print(folder)


def _load_games(spark: SparkSession, options: Options) -> DataFrame:
    games = catalog.GAMES.read(spark, options.games)
    return (
        games
        if options.max_games is None
        else limit_games_per_archive(games, options.max_games).drop("game_no")
    )


def _build_engine_scorer(log_path: str, options: Options) -> scoring.ScoreSource:
    if options.score_table:
        return make_table_backed_scores(
            log_path, options.score_table, _build_engine(options), options.depth
        )
    return scoring.make_on_demand_scores(
        log_path, _build_engine(options), options.depth
    )


def _build_engine(options: Options) -> UciEngine:
    return UciEngine(
        options.engine,
        options.threads,
        options.hash_mb,
        options.wdl,
        options=dict(options.option),
    )


def _build_selection(options: Options) -> Selection:
    return Selection(options.max_games, options.lowest, options.highest)


def _build_silver_layout(options: Options) -> Table:
    return catalog.make_silver_layout(options.compression, options.row_group_rows)


def _get_or_create_session() -> SparkSession:
    """Return the active session unchanged, or create one with recommended defaults for any unset config keys."""
    if spark := SparkSession.getActiveSession():
        return spark
    spark = SparkSession.builder.appName("plyscope").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit``, or in a local session."""
    parser = argparse.ArgumentParser(
        prog="plyscope", description="Move-quality analytics for chess archives."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job_fn, arg_names in _JOBS.items():
        subparser = subparsers.add_parser(
            job_fn.__name__[1:].replace("_", "-"),
            help=job_fn.__doc__,
            description=job_fn.__doc__,
        )
        subparser.set_defaults(run=job_fn)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)
    options.run(_get_or_create_session(), options)


if __name__ == "__main__":
    main()
