"""Test each query against its SQL definition on a full cohort that includes edge-case rows."""

import pytest

from graftwatch.cli import available_queries
from graftwatch.definitions import PACKAGE_DIR, load_sql_definition
from graftwatch.plans.ingest.facts import FormImport
from graftwatch.plans.ingest.persons import person_attributes
from graftwatch.sources.deliveries import LandedTables
from tests.support import assert_matches_sql

# Jobs whose result name differs from the job name.
RESULT_NAME_BY_QUERY = {
    "population_summary": "cohort_crosstab",
    "sample_upsert": "current_tubes",
    "facts_upsert": "newest_facts",
    "discarded_documents_purge": "deletion_log",
}
SQL_DEFINITION_NAMES = {path.stem for path in PACKAGE_DIR.rglob("*.sql")}
QUERIES = {
    name: query
    for name, query in available_queries().items()
    if RESULT_NAME_BY_QUERY.get(name, name) in SQL_DEFINITION_NAMES
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, rough_dir, no_broadcast, name):
    assert_matches_sql(
        QUERIES[name](spark, rough_dir),
        load_sql_definition(RESULT_NAME_BY_QUERY.get(name, name)),
        rough_dir,
    )


def test_form_import_matches_sql_definitions(spark, rough_dir):
    form_import = FormImport(LandedTables(spark, rough_dir))
    assert_matches_sql(
        form_import.facts(), load_sql_definition("imported_facts"), rough_dir
    )
    assert_matches_sql(
        person_attributes(form_import),
        load_sql_definition("person_attributes"),
        rough_dir,
    )
