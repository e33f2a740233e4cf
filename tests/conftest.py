import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesmart.operators.enrichment import Dimensions
from salesmart.schemas import CUSTOMER_SCHEMA, PRODUCT_SCHEMA
from salesmart.sources.database import Database
from salesmart.sources.staging import StagingArea
from salesmart.sources.warehouse import Warehouse
from tests.awkward_shop import generate_edge_case_tables
from tests.helpers import make_df, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession in a daylight saving time zone. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesmart-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # The tests run thousands of tiny jobs. These settings reduce repeated codegen and per-job overhead.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["typical", "awkward", "empty"])
def any_snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def dimensions(spark) -> Dimensions:
    """Dimension tables with the single customer and product referenced by `make_raw_row` and `make_fact_row`."""
    return Dimensions.of(
        make_df(
            spark,
            CUSTOMER_SCHEMA,
            [{"customer_id": 1, "customer_tier": "gold", "country": "NO"}],
        ),
        make_df(
            spark,
            PRODUCT_SCHEMA,
            [{"product_id": 1, "category": "books", "unit_cost": 12}],
        ),
    )


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, tmp_path / "staging")


@pytest.fixture
def parquet_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.in_folder(spark, tmp_path / "warehouse")


@pytest.fixture(params=["parquet", "database"])
def warehouse(request, spark, parquet_warehouse) -> Warehouse:
    return (
        parquet_warehouse
        if request.param == "parquet"
        else Warehouse.in_database(Database.embedded(spark))
    )
