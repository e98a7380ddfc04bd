"""Shared fixtures for the Spark session and the test datasets."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from gavelcast.cli import build_parser
from gavelcast.session import build_session
from gavelcast.sources import workspace
from gavelcast.sources.versioned import CommitLog
from tests.tables import generate_edge_case_tables, write_tables

# Simulate terabyte-scale execution on a few thousand rows: disable broadcast joins and partition
# coalescing, and treat any large partition as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "gavelcast-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
            # Results must not depend on the time zone, so test with one that has a UTC offset and DST.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 4,000 lots."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset ten times the size of ``sample_dir``."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to a small generated dataset with many nulls, duplicates, ties and dirty values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 0)
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_SCALE_CONF:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def stop_at_commit():
    """Return a context manager that fails the n-th commit after its files are written and expects the job to raise."""

    @contextmanager
    def inject_commit_failure(commit_number: int):
        original_write = CommitLog.write
        commit_counter = count(1)

        def write_or_fail(*args):
            if next(commit_counter) == commit_number:
                raise RuntimeError("stopped by the test")
            original_write(*args)

        with patch.object(CommitLog, "write", write_or_fail), pytest.raises(
            Exception, match="stopped by the test"
        ):
            yield

    return inject_commit_failure


@pytest.fixture
def run_command(spark):
    """Run a CLI command in the test session without cleaning up the workspace shared with other tests."""

    def run(*args) -> None:
        options = build_parser().parse_args([str(arg) for arg in args])
        options.job(spark, options)

    return run
