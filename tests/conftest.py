import os

import pytest
from pyspark.sql import SparkSession

from plyscope.sources import archives
from tests import samples

CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        # Without its native library, Hadoop spawns a process for each local file that it creates or renames.
        .config(
            "spark.driver.extraJavaOptions", "-Djdk.lang.Process.launchMechanism=VFORK"
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time to expose any dependence on local time.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return a data directory with a few hundred realistic games."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return a small data directory in which nearly every row is an edge case."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def bytes_read(tmp_path, monkeypatch):
    """Return a function that reports how many bytes tasks have read from PGN files since its last call."""
    log_path = tmp_path / "reads.log"
    original_open = archives._open
    log_path.touch()

    class ByteCountingReader:
        def __init__(self, uri):
            self.file = original_open(uri)

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            self.file.close()

        def read_at(self, size, offset):
            content = self.file.read_at(size, offset)
            with log_path.open("a") as log_file:
                print(len(content), file=log_file)
            return content

    def get_and_reset_byte_count() -> int:
        total = sum(map(int, log_path.read_text().split()))
        log_path.write_text("")
        return total

    monkeypatch.setattr(archives, "_open", ByteCountingReader)
    return get_and_reset_byte_count
