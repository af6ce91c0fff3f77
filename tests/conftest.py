"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from crestline.operators.skew import ROWS_PER_TASK_SETTING
from crestline.session import build_session
from crestline.storage.files import Folder
from tests import markets


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler: it costs more than it saves on many tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Deliberately far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf: Callable[[str, str], None]) -> None:
    """Treat small groups as skewed so they span partitions, as large groups do on a cluster."""
    set_conf(ROWS_PER_TASK_SETTING, "10")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def count_reads(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Patch a class's ``read`` method to count rows scanned from DataFrames with a given column."""

    def track_reads(source_class: type, column: str) -> Accumulator:
        rows_scanned = spark.sparkContext.accumulator(0)
        original_read = source_class.read

        @udf("boolean")
        def count_row() -> bool:
            rows_scanned.add(1)
            return True

        def counting_read(*args) -> DataFrame:
            df = original_read(*args)
            return (
                df.filter(count_row.asNondeterministic()())
                if column in df.columns
                else df
            )

        monkeypatch.setattr(source_class, "read", counting_read)
        return rows_scanned

    return track_reads


@pytest.fixture(scope="session")
def sample_market() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return markets.write_market(
        tmp_path_factory.mktemp("awkward"), markets.generate_edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return markets.write_market(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def with_stops(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Run a job, injecting one failure just before each table write is committed.

    The job is restarted after every injected failure until it succeeds, and its result is returned.
    """

    def run_with_failures(job: Callable):
        injected_failures = set()
        original_create_text = Folder.create_text
        original_rename = Folder.rename

        def fail_once(*commit_key: str) -> None:
            if commit_key not in injected_failures:
                injected_failures.add(commit_key)
                raise InterruptedError("stopped by the test")

        def patched_create_text(folder: Folder, name: str, text: str) -> None:
            fail_once(folder.path, text.partition('"marker": ')[2].partition(",")[0])
            original_create_text(folder, name, text)

        def patched_rename(folder: Folder, name: str, new_name: str) -> None:
            if new_name.startswith("batch="):
                fail_once(folder.path, new_name)
            original_rename(folder, name, new_name)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", patched_create_text)
            patch.setattr(Folder, "rename", patched_rename)
            while True:
                try:
                    result = job()
                except Exception as error:
                    if "stopped by the test" not in str(error):
                        raise
                else:
                    assert injected_failures
                    return result

    return run_with_failures
