import os
from datetime import date
from pathlib import Path

import pytest

from serieslake.session import build_session
from serieslake.sources.lake import Lake
from tests import odd_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A negative, fractional UTC offset with DST: results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def set_conf(spark):
    """Set Spark config values for one test. They are unset on teardown, not restored."""
    keys = []

    def set_value(key: str, value: str) -> None:
        keys.append(key)
        spark.conf.set(key, value)

    yield set_value
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on inline tables, returning dates as ISO strings and floats to six decimals."""

    def normalize_value(value: object) -> object:
        if isinstance(value, float):
            return round(value, 6)
        return value.isoformat()[:19] if isinstance(value, date) else value

    def run_query(query, *columns: str, **tables: list[tuple]) -> list[tuple]:
        result_df = query(spark, write_tables(tmp_path / "tables", tables)).select(
            *columns or "*"
        )
        rows = result_df.orderBy(*result_df.columns).toArrow().to_pylist()
        return [tuple(map(normalize_value, row.values())) for row in rows]

    return run_query


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), buckets=2)
