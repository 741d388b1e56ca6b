"""Parquet tables with a declared schema and three write modes.

- :meth:`Table.overwrite` writes a plain Parquet folder. Use it for results that a rerun can reproduce.
- :meth:`Table.append` adds a ``batch=N`` partition, so the table remains a plain Parquet folder.
- :meth:`Table.replace` is for tables that must survive an interrupted write. It adds an ``N-snapshot`` folder that
  supersedes all earlier folders. These are not deleted, and :func:`list_superseded_folders` lists them.

The last two write to a hidden staging folder and rename it on completion. A table supports one writer at a time. Table
metadata is encoded in the names of empty marker files such as ``_EDITION-...``, which Parquet readers ignore.
"""

import dataclasses
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from plyscope.sources import bucketing, filesystem

_WRITE_FOLDER_PATTERN = re.compile(r".*/(?:batch=(\d+)|(\d+)-snapshot)")

# Glob patterns for every entry that a table's folder can contain.
_MARKER_GLOBS = "_SUCCESS,_EDITION-*,_LARGEST_GAME-*"
_TABLE_ENTRIES_GLOB = f"{{part-*,*=*,*-snapshot,{_MARKER_GLOBS},_temporary,_unfinished-*,.*.crc,.spark-staging-*}}"


@dataclass(frozen=True)
class Table:
    """A table definition: its schema and file layout. The location is passed to each call.

    ``optional`` columns are written if the DataFrame has them, and read if the files do. ``fallbacks`` maps each
    column that is missing from some files to a default SQL expression. Appends and replacements are bucketed by the
    ``bucket_by`` column, with one bucket per shuffle partition of the session.
    """

    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    compression: str = "zstd"
    row_group_rows: int | None = None
    optional: Mapping[str, str] = field(default_factory=dict)
    fallbacks: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def having(self, column_names: Collection[str]) -> "Table":
        """Return a copy of this definition that includes the optional columns listed in ``column_names``."""
        optional_columns = {
            name: data_type
            for name, data_type in self.optional.items()
            if name in column_names
        }
        return dataclasses.replace(
            self, columns=optional_columns | self.columns, optional={}
        )

    def as_stored(self, spark: SparkSession, path: str) -> "Table":
        """Return this definition with the optional columns found in the files at ``path``."""
        return self.having(get_stored_columns(spark, path)) if self.optional else self

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current rows. Raise ``FileNotFoundError`` if the path does not exist."""
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"There is no table at {path}.")
        return self.read_or_empty(spark, path)

    def read_or_empty(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if nothing has been written yet."""
        return self.as_stored(spark, path).scan(
            spark, list_current_folders(spark, path)
        )

    def scan(
        self, spark: SparkSession, folders: Sequence[str], base_path: str | None = None
    ) -> DataFrame:
        """Read the given folders, which may be partitions of the table at ``base_path``."""
        if not folders:
            return spark.createDataFrame([], self.schema).filter(F.lit(False))
        bucket_counts = {
            folder: bucketing.get_stored_num_buckets(spark, folder)
            for folder in folders
            if self.bucket_by
        }
        if bucket_counts and all(bucket_counts.values()):
            dfs = (
                bucketing.read_bucketed(
                    spark, self.schema, folder, self.bucket_by, bucket_counts[folder]
                )
                for folder in folders
            )
            return reduce(DataFrame.union, dfs)
        options = (
            {"basePath": base_path} if base_path else self._lookup(spark, folders[0])
        )
        return self._filled(
            spark.read.schema(self.schema).options(**options).parquet(*folders)
        )

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the current rows, and any files added later, as a streaming DataFrame.

        Tables whose files get rewritten are rejected, because the stream would emit duplicate rows.
        """
        if has_snapshots(spark, path) or filesystem.exists(
            spark, get_journal_path(path)
        ):
            raise ValueError(
                f"{path} cannot be followed as a stream, because its job rewrites its files."
            )
        table = self.as_stored(spark, path)
        options = {"maxFilesPerTrigger": files_per_batch} | self._lookup(spark, path)
        return table._filled(
            spark.readStream.schema(table.schema).options(**options).parquet(path)
        )

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer configured with the table's columns and file layout."""
        writer = (
            rows.select(*self.having(rows.columns).columns)
            .write.format("parquet")
            .partitionBy(*self.partition_by)
        )
        row_group_options = (
            {"parquet.block.row.count.limit": self.row_group_rows}
            if self.row_group_rows
            else {}
        )
        return writer.options(compression=self.compression, **row_group_options)

    def overwrite(
        self, rows: DataFrame, path: str, read_from: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` using Spark's overwrite mode, and return the written rows.

        The path is rejected if it contains anything other than a table, or overlaps an input path in ``read_from``.
        """
        spark = rows.sparkSession
        num_unexpected = filesystem.count(spark, f"{path}/*") - filesystem.count(
            spark, f"{path}/{_TABLE_ENTRIES_GLOB}"
        )
        if num_unexpected > 0 or filesystem.is_file(spark, path):
            raise FileExistsError(
                f"{path} holds files that no job wrote; choose another output."
            )
        if any(filesystem.overlap(spark, path, source) for source in read_from):
            raise ValueError(f"{path} cannot be both input and output.")
        self.writer(rows).option("partitionOverwriteMode", "static").save(
            path, mode="overwrite"
        )
        filesystem.touch(spark, f"{path}/_EDITION-{uuid.uuid4().hex}")
        return self.having(rows.columns).scan(spark, [path])

    def append(
        self, rows: DataFrame, path: str, batch_id: int | None = None
    ) -> DataFrame:
        """Append ``rows`` and return the written rows. A streaming batch that is already committed is skipped."""
        write_id = (
            get_last_write_id(rows.sparkSession, path) + 1
            if batch_id is None
            else batch_id
        )
        return self._commit(rows, path, f"batch={write_id}")

    def append_by_task(self, rows: DataFrame, path: str) -> DataFrame:
        """Like :meth:`append`, but each task commits its file on completion, and the file is kept if other tasks fail."""
        folder = f"{path}/batch={get_last_write_id(rows.sparkSession, path) + 1}"
        self.writer(rows).option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        ).save(folder)
        return self.having(rows.columns).scan(rows.sparkSession, [folder])

    def replace(self, rows: DataFrame, path: str) -> DataFrame:
        """Write ``rows``, which may be read from the table itself, as a new snapshot, and return the written rows."""
        return self._commit(
            rows, path, f"{get_last_write_id(rows.sparkSession, path) + 1:06d}-snapshot"
        )

    def _commit(self, rows: DataFrame, path: str, folder_name: str) -> DataFrame:
        spark = rows.sparkSession
        folder = f"{path}/{folder_name}"
        if not filesystem.exists(spark, folder):
            with filesystem.appearing_whole(spark, folder) as staging_path:
                if self.bucket_by:
                    num_buckets = bucketing.get_default_num_buckets(spark)
                    writer = self.writer(rows.repartition(num_buckets, self.bucket_by))
                    bucketing.write_bucketed(
                        spark, writer, staging_path, self.bucket_by, num_buckets
                    )
                else:
                    self.writer(rows).save(staging_path)
        return self.having(rows.columns).scan(spark, [folder])

    def _lookup(self, spark: SparkSession, folder: str) -> dict[str, bool]:
        """Return reader options that enable partition discovery only if a subfolder is named after a table column."""
        return {
            "recursiveFileLookup": not filesystem.exists(
                spark, f"{folder}/{{{','.join(self.columns)}}}=*"
            )
        }

    def _filled(self, rows: DataFrame) -> DataFrame:
        fallback_exprs = {
            name: f"coalesce({name}, {fallback}) AS {name}"
            for name, fallback in self.fallbacks.items()
        }
        return rows.selectExpr(
            *(fallback_exprs.get(name, f"`{name}`") for name in self.columns)
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, using the DataFrame's own schema, and return the written rows."""
    return Table(dict(rows.dtypes)).overwrite(rows, path)


def get_stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from one of the table's files, or an empty list if it has no files."""
    file = next(
        filter(
            None,
            (
                filesystem.find_first_file(spark, folder)
                for folder in list_current_folders(spark, path)
            ),
        ),
        None,
    )
    return spark.read.parquet(file).columns if file else []


def list_current_folders(spark: SparkSession, path: str) -> list[str]:
    """List the latest snapshot and later batches, or the table root if it has no snapshots. Empty for a missing table."""
    if has_snapshots(spark, path):
        return [folder for _, folder in _list_writes(spark, path)][
            len(list_superseded_folders(spark, path)) :
        ]
    return (
        [path]
        if filesystem.is_file(spark, path) or filesystem.exists(spark, f"{path}/[!_.]*")
        else []
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at ``path``, ignoring uncommitted writes."""
    return bool(list_current_folders(spark, path))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders superseded by a newer snapshot. They can be expired once no running job reads them."""
    folders = [folder for _, folder in _list_writes(spark, path)]
    return folders[
        : max(
            (index for index, name in enumerate(folders) if name.endswith("-snapshot")),
            default=0,
        )
    ]


def has_snapshots(spark: SparkSession, path: str) -> bool:
    """Return whether the table has been written by :meth:`Table.replace`."""
    return filesystem.exists(spark, f"{path}/*-snapshot")


def get_last_write_id(spark: SparkSession, path: str) -> int:
    """Return the ID of the latest batch or snapshot, or 0 if there is none."""
    return max((write_id for write_id, _ in _list_writes(spark, path)), default=0)


def list_writes_after(spark: SparkSession, path: str, last_write_id: int) -> list[str]:
    """List the batch and snapshot folders with an ID greater than ``last_write_id``, in write order."""
    return [
        folder
        for write_id, folder in _list_writes(spark, path)
        if write_id > last_write_id
    ]


def edition(spark: SparkSession, path: str) -> str:
    """Return a version token that changes on every :meth:`Table.overwrite`, and on no other write."""
    return "".join(
        marker.rpartition("-")[2]
        for marker in filesystem.glob(spark, f"{path}/_EDITION-*")
    )


def get_journal_path(path: str) -> str:
    """Return the path of the write-ahead journal, where a stream stages new data before rewriting parts of a table."""
    return f"{path.rstrip('/')}_journal"


def _list_writes(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    matches = filter(
        None,
        map(
            _WRITE_FOLDER_PATTERN.fullmatch,
            filesystem.glob(spark, f"{path}/{{batch=*,*-snapshot}}"),
        ),
    )
    return sorted((int(match[1] or match[2]), match[0]) for match in matches)
