import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    DATASET_KINDS,
    LARGE_DATA_CONF,
    get_sample_data_dir,
    write_dataset,
)
from waybill import settings
from waybill.session import build_session
from waybill.sources.catalog import Lakehouse
from waybill.sources.storage import CHECKPOINT_DIR


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": base_dir / "warehouse",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
        CHECKPOINT_DIR: base_dir / "shared",
    }
    session = build_session(
        "local[*]", {key: str(value) for key, value in config.items()}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def datasets(awkward_dir, empty_dir):
    """Return the directory and config overrides for each dataset that every query must handle."""
    return {
        "sample": (get_sample_data_dir("sf0.01"), {}),
        "awkward": (awkward_dir, {}),
        "awkward_as_if_large": (awkward_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }


@pytest.fixture(params=DATASET_KINDS)
def data_dir(request, spark, datasets):
    dataset_dir, overrides = datasets[request.param]
    with settings.overridden(spark, overrides):
        yield dataset_dir


@pytest.fixture(params=["as_if_small", "as_if_large"])
def either_route(request, spark):
    with settings.overridden(
        spark, LARGE_DATA_CONF if "large" in request.param else {}
    ):
        yield


@pytest.fixture
def lakehouse(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a dataset built from only the given tables."""
    return lambda query, **tables: query(
        spark, write_dataset(tmp_path / "dataset", tables)
    )
