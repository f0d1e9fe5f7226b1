import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.jobs.etl import EtlJob
from kerbside.plans.sandbox import new_database_name, create_trip_table
from kerbside.session import build_session
from kerbside.sources.workspace import Workspace
from tests.made_up import EdgeCaseGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={spark_dir / 'derby.log'}",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("kerbside tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def table(workspace: Workspace) -> str:
    """Create an empty trip table in the warehouse and return its name."""
    return create_trip_table(workspace)


@pytest.fixture
def job(tmp_path: Path, workspace: Workspace) -> EtlJob:
    return EtlJob(
        "test",
        str(tmp_path),
        str(tmp_path / "lake"),
        new_database_name(workspace),
        "trips",
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city_data(data_root: Path) -> str:
    """Return the path to four months of synthetic city data (about 30,000 metered trips)."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator().tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
