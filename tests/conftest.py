from __future__ import annotations

import os

import duckdb
import pytest

from millrace.schemas import INPUT_TABLES
from millrace.session import build_session
from millrace.storage.lake import Lake
from tests.odd_tables import write_tables


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built",
        help="comma-separated inputs for the tests of whole jobs: 'built' or 'built:SEED' for odd "
        "tables that the tests make, 'empty', or the name of a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, where the overhead of the JVM's optimising JIT outweighs the speedup.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    name, _, seed = request.param.partition(":")
    if name not in ("built", "empty"):
        return get_data_dir(name)
    output_dir = tmp_path_factory.mktemp(name)
    write_tables(output_dir, int(seed or 1), empty=name == "empty")
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset with enough realistic traffic to train a model."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "my lake"))
