"""Shared fixtures for the Spark session and test tables."""

import pytest

from linkloom import scratch, settings
from linkloom.operators.graph import Graph
from tests.support import sessions, warehouse

FORCE_SHUFFLE_SETTINGS = {
    settings.ROWS_PER_TASK_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=warehouse.ROUGH,
        help="a folder under TEST_DATA_DIR, 'empty', or 'rough': sf0.001 with odd rows added",
    )
    parser.addoption(
        "--split-everything",
        action="store_true",
        help="take the paths meant for large data everywhere: salting, tiling, no broadcasts",
    )


@pytest.fixture(scope="session")
def spark(request):
    extra_conf = (
        FORCE_SHUFFLE_SETTINGS if request.config.getoption("--split-everything") else {}
    )
    session = sessions.create_test_session(extra_conf)
    with scratch.scope(session):
        yield session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    return warehouse.get_or_create_warehouse(
        request.config.getoption("--tables"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def duck(tables):
    return warehouse.connect(tables)


@pytest.fixture
def split_everything(spark):
    """Lower the thresholds so that a few dozen rows count as a large table or a hot key."""
    with settings.overridden(spark, FORCE_SHUFFLE_SETTINGS):
        yield


@pytest.fixture
def table(spark):
    """Build a small DataFrame from rows and a schema."""
    return lambda rows, schema: warehouse.create_dataframe(spark, rows, schema)


@pytest.fixture
def graph_of(table):
    """Build a graph from ``(src, dst)`` pairs."""
    return lambda edges: Graph.from_links(table(edges, "src bigint, dst bigint"))
