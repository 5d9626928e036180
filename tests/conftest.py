import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from meterline.session import build_session, temporary_settings
from meterline.streaming.runner import StreamOptions
from tests.awkward_dataset import build_edge_case_tables, write_dataset

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example covers a list of values and triggers a Spark job, so a few are enough.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")

# The tests run thousands of tiny jobs, whose runtime is dominated by checksum files, file listing and compilation.
_FAST_TEST_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "3g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in UTC+5:45, so any dependence on the session time zone shows up in hours and dates."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "meterline tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            **_FAST_TEST_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def ordinary_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        write_dataset(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_dataset(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def drain(tmp_path: Path) -> StreamOptions:
    return StreamOptions(tmp_path / "checkpoint", drain=True)


@pytest.fixture
def with_settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )
