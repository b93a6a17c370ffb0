"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from newsrisk.session import build_session
from tests.helpers import settings
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.stand_ins import EventRecorder


@pytest.fixture(scope="session")
def spark():
    overrides = {
        # Allow one retry per task to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(local_cores=4, settings=overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory; ``TEST_DATA_SCALE`` selects the scale factor subdirectory."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Generate the edge-case tables and return their directory; ``TEST_SEED`` sets the random seed."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        generate_edge_case_tables(int(os.environ.get("TEST_SEED", "1"))),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def notes(tmp_path) -> EventRecorder:
    return EventRecorder(tmp_path / "notes.jsonl")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
