"""Test helpers for comparing Spark results with expected results from DuckDB or pure Python."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from plyscope.sources.table import Table


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, query: str):
    """Run a DuckDB query over the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), ordered=ordered)


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: Iterable[dict],
    columns: Sequence[str] = (),
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicates, on ``columns`` (default: all in ``actual``). Doubles use a tolerance."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    names = columns or (list(actual[0]) if actual else [])
    actual_rows, expected_rows = (
        [tuple(row[name] for name in names) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(names, actual_row))}\n!=\n{dict(zip(names, expected_row))}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` configuration values."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_write(table_name: str, occurrence: int = 1) -> Iterator[None]:
    """Simulate a job crash just before the n-th write to ``table_name``, where n is ``occurrence``."""
    path_matches = []

    def inject_crash(write):
        def write_or_crash(table, rows, path, *args, **kwargs):
            path_matches.append(path.endswith(f"/{table_name}"))
            if path_matches[-1] and sum(path_matches) == occurrence:
                raise SimulatedCrash("stopped for the test")
            return write(table, rows, path, *args, **kwargs)

        return write_or_crash

    patched_methods = {
        name: inject_crash(getattr(Table, name))
        for name in ("overwrite", "append", "replace")
    }
    with patch.multiple(Table, **patched_methods), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def list_parquet_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query executed in the block."""

    def get_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(200)
        )
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_id = max(get_executions(), default=-1)
    plans = []
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id > last_id
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]
