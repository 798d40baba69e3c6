import os
from pathlib import Path

import pytest

from kibblefit.session import (
    AUTO_BROADCAST,
    HOT_KEY_ROWS,
    SORT_RANGE_ROWS,
    build_session,
)
from tests.support.sessions import settings
from tests.support.tables import edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    """Local Spark session with four cores and one retry per failed task."""
    session = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_folder):
    return str(sample_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_folder):
    return str(sample_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Tables with no rows; each CSV source is a single header-only file."""
    headers = {
        name: rows[:1]
        for name, rows in edge_case_rows().items()
        if name.endswith("csv_lines")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **headers)


@pytest.fixture(scope="session")
def blank_tables(spark, tmp_path_factory):
    """Tables with nulls in every nullable column; only the ID and, for feeds, ``sent_at`` are populated."""
    null_rows_by_table = {
        name: [
            {column: row.get(column) for column in (next(iter(row)), "sent_at")}
            for row in rows[:20]
        ]
        for name, rows in edge_case_rows().items()
        if not name.endswith("csv_lines")
    }
    return write_tables(tmp_path_factory.mktemp("blank"), **null_rows_by_table)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_scale_plans(spark):
    """Force large-scale query plans on small tables: no broadcast joins, hot-key splitting and many sort ranges."""
    with settings(
        spark, {AUTO_BROADCAST: "-1", HOT_KEY_ROWS: "10", SORT_RANGE_ROWS: "7"}
    ):
        yield
