"""Shared fixtures: a local Spark session and small tables with added edge-case rows."""

import pytest

from millwright.models.examples import prepare_examples
from millwright.session import create_session
from millwright.sources.tables import read_table
from tests.odd_rows import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of a test."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory containing the smallest-scale tables plus handcrafted edge-case rows."""
    folder = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(data_dir("sf0.001"), folder)
    return folder


@pytest.fixture(scope="session")
def examples(spark):
    """Return enough labelled examples to evaluate a model on a holdout set."""
    return prepare_examples(read_table(spark, data_dir("sf0.01"), "reading_history"))
