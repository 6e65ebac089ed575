"""Shared fixtures: a Spark session, the sample inputs, and a small edge-case dataset."""

import os
from pathlib import Path

import pytest

from showledger.session import build_session
from showledger.sources.store import Store
from tests.odd_inputs import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving, far from the data's own, exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample inputs at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark, tmp_path_factory) -> Store:
    """Return an output store backed by an empty temporary directory."""
    return Store(spark, str(tmp_path_factory.mktemp("output")))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths, and return a session with automatic broadcast joins disabled."""
    for threshold in ("sizing.BROADCAST_BYTES", "sequences.HOT_GROUP_ROWS"):
        monkeypatch.setattr(f"showledger.operators.{threshold}", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
