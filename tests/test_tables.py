"""Tests for table storage layout, idempotent reruns and behavior after failed writes."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from plyscope import schemas
from plyscope.operators import skew
from plyscope.operators.audits import profile_columns
from plyscope.plans import gold, upkeep
from plyscope.queries import sql
from plyscope.sources import table
from plyscope.sources.catalog import (
    DELIVERED_SILVER,
    load,
    get_table_path,
    read_delivered,
    read_gold,
    read_silver,
)
from plyscope.sources.scratch import new_scratch_path, staged
from plyscope.sources.table import Table
from tests.samples import make_arrow_table, make_df, make_silver_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    get_final_plan,
    settings,
    read_table_rows,
)

ID_TABLE = Table({"id": "bigint"})


def numbers(spark, path) -> list[int]:
    return sorted(row.id for row in ID_TABLE.read(spark, str(path)).collect())


def read_row_group_metadata(folder: Path, pattern: str) -> list[pq.RowGroupMetaData]:
    footers = [pq.read_metadata(path) for path in folder.glob(pattern)]
    return [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, tmp_path):
    path = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        ID_TABLE.read(spark, path)
    assert ID_TABLE.read_or_empty(spark, path).count() == 0

    spark.range(1).write.parquet(path)
    ID_TABLE.append(spark.range(1, 3), path)
    assert numbers(spark, path) == [0, 1, 2]
    files_before = list_parquet_files(path)
    ID_TABLE.replace(spark.range(5, 6), path)
    ID_TABLE.append(spark.range(6, 7), path)
    assert numbers(spark, path) == [5, 6]
    assert files_before < list_parquet_files(path)
    assert [
        Path(folder).name for folder in table.list_superseded_folders(spark, path)
    ] == ["batch=1"]


def test_append_writes_plain_parquet_and_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id, start in [(0, 0), (1, 2), (1, 4)]:
        ID_TABLE.append(spark.range(start, start + 2), str(tmp_path), batch_id)
    assert (
        sorted(pq.read_table(tmp_path)["id"].to_pylist())
        == numbers(spark, tmp_path)
        == [0, 1, 2, 3]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_overwrite_rejects_non_table_paths_and_own_input(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            ID_TABLE.overwrite(spark.range(1), str(path))
    stored_df = ID_TABLE.overwrite(spark.range(2), f"{tmp_path}/numbers")
    with pytest.raises(ValueError, match="both input and output"):
        ID_TABLE.overwrite(
            stored_df, f"{tmp_path}/numbers", read_from=[f"file://{tmp_path}/numbers/"]
        )
    assert (tmp_path / "notes.txt").read_text() == "mine" and stored_df.count() == 2


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    assert not table.table_exists(spark, str(tmp_path))
    uncommitted_dir = tmp_path / "_unfinished-0000aaaa"
    uncommitted_dir.mkdir()
    pq.write_table(pa.table({"id": [99]}), uncommitted_dir / "part-0.parquet")
    assert numbers(spark, tmp_path) == [] and not table.table_exists(
        spark, str(tmp_path)
    )

    ID_TABLE.replace(spark.range(2), str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="broken for the test"):
        failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
            F.raise_error("broken for the test")
        )
        ID_TABLE.replace(spark.range(100).withColumn("id", failing_col), str(tmp_path))
    assert numbers(spark, tmp_path) == [0, 1]


def test_staged_tables_use_checkpoint_dir_and_clean_up_only_their_own_files(spark):
    scratch_root = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    assert str(scratch_root) in (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with staged(spark, spark.range(3), "outer") as outer_df:
        with staged(spark, outer_df, "inner") as inner_df:
            inner_dir = Path(inner_df.inputFiles()[0].removeprefix("file://")).parent
            assert inner_dir.parent == scratch_root
        assert not inner_dir.exists() and outer_df.count() == 3


def test_read_silver_handles_null_typed_and_missing_columns(spark, tmp_path):
    full_table = make_arrow_table(
        "silver_moves", [make_silver_row(1), make_silver_row(2, piece_moved=None)]
    ).select(list(schemas.SILVER))
    pq.write_table(
        full_table.drop_columns("clock").append_column("clock", pa.nulls(2)),
        tmp_path / "a.parquet",
    )
    pq.write_table(full_table, tmp_path / "b.parquet")
    pq.write_table(full_table.drop_columns("clock"), tmp_path / "c.parquet")
    null_counts = {"clock": 4, "piece_moved": 3}
    expected = [
        {
            "column_name": name,
            "data_type": data_type,
            "row_count": 6,
            "null_count": null_counts.get(name, 0),
        }
        for name, data_type in schemas.SILVER.items()
    ]
    assert_same_rows(profile_columns(read_silver(spark, str(tmp_path))), expected)


def test_read_delivered_fills_missing_columns_in_legacy_files(spark, tmp_path):
    legacy_table = make_arrow_table(
        "silver_moves", [make_silver_row(game_offset=700)]
    ).rename_columns({"game_offset": "offset"})
    pq.write_table(
        legacy_table.drop_columns(list(schemas.DELIVERY_COLUMNS)),
        tmp_path / "batch.parquet",
    )
    os.utime(tmp_path / "batch.parquet", (86_400, 86_400))
    row = read_delivered(spark, str(tmp_path)).first()
    assert (row.game_offset, row.batch_file, row.written_at) == (
        700,
        "batch.parquet",
        datetime(1970, 1, 2),
    )


def test_consolidation_preserves_all_rows_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    input_paths = [get_table_path(awkward_data, "silver_moves")] * 2
    upkeep.consolidate_silver(spark, input_paths, str(tmp_path), partition_by=[])
    upkeep.consolidate_silver(spark, input_paths, str(tmp_path))
    assert_same_rows(
        read_silver(spark, str(tmp_path)),
        read_table_rows(awkward_data, "silver_moves") * 2,
        list(schemas.SILVER),
    )
    row_count = read_silver(spark, *input_paths).count()
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == len(pq.read_table(tmp_path))
        == row_count
    )
    partition_dirs = sorted(path.parent.name for path in tmp_path.glob("**/*.parquet"))
    assert partition_dirs == [f"time_control={code}" for code in range(6)]
    assert {
        group.column(0).compression
        for group in read_row_group_metadata(tmp_path, "**/*.parquet")
    } == {"ZSTD"}


def test_silver_row_group_size_is_capped(spark, tmp_path):
    single_row_df = make_df(spark, "silver_moves", [make_silver_row()])
    DELIVERED_SILVER.replace(
        single_row_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(100_001)))
        ),
        str(tmp_path),
    )
    assert sorted(
        group.num_rows for group in read_row_group_metadata(tmp_path, "*/*.parquet")
    ) == [1, 100_000]


def test_gold_layout(spark, sample_data, tmp_path):
    with settings(spark, {"shuffle.partitions": 1}):
        for _ in range(2):
            gold.build_gold(
                spark, get_table_path(sample_data, "silver_moves"), str(tmp_path)
            )

    gold_df = read_gold(spark, str(tmp_path))
    assert gold_df.dtypes == list(schemas.GOLD.items()) and len(gold_df.columns) == 25
    assert gold_df.count() == load(spark, sample_data, "silver_moves").count()
    rapid_df = gold_df.filter("time_control_type = 'RAPID'").select("eco")
    assert "PartitionFilters: [isnotnull(time_control_type" in get_final_plan(rapid_df)
    row_groups = read_row_group_metadata(tmp_path, "time_control_type=*/*.parquet")
    assert max(group.num_rows for group in row_groups) == 5_000
    assert {group.column(0).compression for group in row_groups} <= {"LZ4", "LZ4_RAW"}
    tensors = pq.read_table(tmp_path, columns=["fen_tensor"])["fen_tensor"]
    assert len(tensors) == spark.read.parquet(str(tmp_path)).count() == gold_df.count()
    assert tensors.type.value_type == pa.int8() and set(
        tensors.combine_chunks().value_lengths().to_pylist()
    ) == {768}

    duplicates_sql = f"SELECT * EXCLUDE (batch_files, score_versions) FROM ({sql.build_sql_query('duplicate_moves')})"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}_repeated_moves"), sample_data, duplicates_sql
    )


@pytest.mark.parametrize(
    ("source", "merge", "query"),
    [
        ("silver_moves", upkeep.merge_silver, "silver_upsert"),
        ("engine_scores", upkeep.merge_scores, "score_table_upsert"),
    ],
)
def test_merges_are_order_independent_and_idempotent(
    spark, awkward_data, tmp_path, source, merge, query
):
    rows = read_table_rows(awkward_data, source)
    random.Random(2).shuffle(rows)
    for part in (0, 1, 2, 1):
        merged_df = merge(make_df(spark, source, rows[part::3]), str(tmp_path))
    assert len(pq.read_table(max(tmp_path.glob("*-snapshot")))) == merged_df.count()
    silver_columns = [
        *schemas.MOVE_KEY,
        "move",
        "cp_score",
        "eval_delta",
        "winning_chance",
        "clock",
        "batch_file",
    ]
    assert_matches_sql(
        merged_df.select(silver_columns) if source == "silver_moves" else merged_df,
        awkward_data,
        sql.build_sql_query(query),
    )


@pytest.mark.parametrize(
    ("broadcast", "ranked_rows"), [(skew.MAX_BROADCAST_HASHES, 2), (0, 22)]
)
def test_upsert_ranks_only_duplicate_keys_when_within_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast, ranked_rows
):
    ranked_counts = []

    def best_rows_spy(df, *args):
        ranked_counts.append(df.count())
        return skew.best_rows(df, *args)

    monkeypatch.setattr(upkeep, "best_rows", best_rows_spy)
    monkeypatch.setattr(skew, "MAX_BROADCAST_HASHES", broadcast)
    unique_rows = [make_silver_row(game_offset=offset) for offset in range(20)]
    duplicate_rows = [
        make_silver_row(game_offset=99, batch_file=name) | {"fullmove_number": None}
        for name in "ab"
    ]
    merged_df = upkeep.merge_silver(
        make_df(spark, "silver_moves", unique_rows + duplicate_rows),
        f"{tmp_path}/silver",
    )
    assert_same_rows(merged_df, [*unique_rows, duplicate_rows[1]])
    assert ranked_counts == [ranked_rows]
