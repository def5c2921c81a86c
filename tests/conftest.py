import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from graftwatch.session import build_session
from tests.rough_data import write_dirty_copy
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A zone with DST transitions at midnight exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cohort_dir() -> str:
    """Return the path to a dataset of about 1,000 patients."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(cohort_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the cohort with nulls, duplicates and edge-case strings injected."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(cohort_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
