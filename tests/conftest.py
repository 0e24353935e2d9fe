from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from lakeferry.queries.inputs import Workspace
from lakeferry.session import session_builder
from tests.support import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with a non-UTC time zone to expose time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    charset = os.environ.get("TEST_CHARSET", "UTF-8")
    # These short jobs do not benefit from the optimizing JIT compiler, which would use several cores.
    java_options = f"-Dderby.system.home={base_dir} -Duser.timezone=UTC -Dfile.encoding={charset} -XX:TieredStopAtLevel=1"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=400m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.catalogImplementation": os.environ.get("TEST_CATALOG", "in-memory"),
        "spark.log.level": "OFF",
    }
    # Start outside the repo so Python workers cannot import this package, as on a cluster where it is not installed.
    with chdir(base_dir):
        session = (
            session_builder("tests")
            .master("local[*]")
            .config(map=spark_conf)
            .getOrCreate()
        )
    yield session
    session.stop()


@pytest.fixture
def work(spark: SparkSession) -> Workspace:
    return Workspace(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def any_dir(
    request: pytest.FixtureRequest,
    tmp_path_factory: pytest.TempPathFactory,
    sample_dir: str,
) -> str:
    """Return a directory of sample tables, synthetic edge-case tables or empty tables."""
    if request.param == "sample":
        return sample_dir
    data_dir = tmp_path_factory.mktemp(request.param)
    odd_tables.write(data_dir, like=sample_dir, empty=request.param == "empty")
    return str(data_dir)
