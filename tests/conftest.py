import pytest

from quayline.session import session_builder
from quayline.sources.datasets import SCHEMAS
from quayline.sources.tables import Table
from tests.odd_data import generate_edge_case_datasets, write_datasets
from tests.support import data_folder, make_df

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # The tests run thousands of tiny jobs, where compilation and memory allocation cost more than execution.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = session_builder().master("local[*]").config(map=SETTINGS).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def dataset(spark):
    """Return a factory that builds a DataFrame from tuples using a raw dataset's schema."""
    return lambda name, rows: make_df(spark, rows, SCHEMAS[name])


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory that defines a table in the test's temporary directory."""
    return lambda name, *table_args: Table(spark, str(tmp_path / name), *table_args)


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    write_datasets(folder, generate_edge_case_datasets(seed=1))
    return folder


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    """Return a raw data directory, parametrized over the smallest sample and the edge-case datasets."""
    return odd_folder if request.param == "odd" else data_folder("sf0.001")
