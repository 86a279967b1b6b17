"""A shared local Spark session, and fixtures that control size-based plan selection."""

import uuid

import pytest

from tablewright.runtime.frames import local_frame
from tablewright.runtime.session import build_session
from tests.odd_tables import write_dirty_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, to catch zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows=(): local_frame(spark, rows, schema)


@pytest.fixture
def partitioned(spark):
    """Disable automatic broadcast joins so that every table is treated as large."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture(params=["small", "partitioned"])
def either_plan(request):
    """Run a test once with the small-table plans and once with the large-table plans."""
    if request.param == "partitioned":
        request.getfixturevalue("partitioned")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the smallest sample tables with injected data quality issues."""
    return write_dirty_tables(tmp_path_factory.mktemp("odd"))
