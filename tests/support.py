"""Test data builders and assertion helpers. All patients and values are synthetic."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graftwatch.model import SCHEMAS

GENERAL_INFO_PATH = "Niere/General_information.csv"
VISITS_PATH = "Niere/Recipient_Information.csv"

_FACT_DEFAULTS = {
    "patient_id": "P1",
    "document_id": "1",
    "container_id": "0",
    "recorded_on": "07.01.2024",
    "status": 2,
    "file_path": GENERAL_INFO_PATH,
    "center": "HD",
    "organ": "Niere",
    "field_name": "Weight",
    "field_value": "70",
    "mandatory": "Ja",
    "entry_code": "1",
    "export_date": date(2024, 3, 31),
    "entry_label": "filled",
}
_SAMPLE_DEFAULTS = {
    "file_id": 1,
    "patient_id": "P1",
    "document_id": "1",
    "status": "2",
    "id_sample": "s1",
    "type_code": "1",
}


def make_fact(**changes) -> dict:
    return _FACT_DEFAULTS | changes


def transplant(patient_id: str | None, text: str | None, **changes) -> dict:
    return (
        make_fact(patient_id=patient_id, field_name="TxDate", field_value=text)
        | changes
    )


def visit(patient_id: str | None, text: str | None, **changes) -> dict:
    return (
        make_fact(
            patient_id=patient_id,
            file_path=VISITS_PATH,
            field_name="DateFU",
            field_value=text,
        )
        | changes
    )


def sample(**changes) -> dict:
    return _SAMPLE_DEFAULTS | changes


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "form_facts", rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_tuples(df)) == Counter(expected)


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode())
    return str(base_dir)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = collect_tuples(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        map(
            sc._jsc.sc().statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, sorted(stage_ids)),
        )
    )


def get_write_stage_memory(stages: list) -> int:
    """Return the highest peak execution memory (bytes used for sorting and hashing) of any write stage."""
    return max(stage.peakExecutionMemory() for stage in stages if stage.outputRecords())


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
