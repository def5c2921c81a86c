from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir(cohort_dir: str) -> str:
    """Return the path to a dataset of about 1,000 documents."""
    return cohort_dir


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(corpus_dir, "documents.parquet")).to_pylist()
    }


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
