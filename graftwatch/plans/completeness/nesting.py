"""Parent-child document hierarchies, such as a visit with its drug and infection records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.operators.hierarchy import find_roots, sum_subtrees
from graftwatch.plans.completeness.documents import field_set_aggregates

NO_CONTAINER = "0"


def resolve_document_roots(facts: DataFrame) -> DataFrame:
    """Return each document's root container and its depth in the hierarchy.

    ``outcome`` is ``top`` for a valid root, ``broken`` if the root references a missing container, or ``cycle``.
    """
    root = F.col("root")
    is_top_level = F.coalesce(root["parent"], F.lit(NO_CONTAINER)) == NO_CONTAINER
    outcome = (
        F.when(root.isNull(), "cycle").when(is_top_level, "top").otherwise("broken")
    )
    return find_roots(_build_container_links(facts), scope=["patient_id"]).select(
        "patient_id",
        F.col("node").alias("document_id"),
        root["node"].alias("root_id"),
        "depth",
        outcome.alias("outcome"),
    )


def compute_nested_completeness(facts: DataFrame) -> DataFrame:
    """Roll up mandatory and missing field counts over each document and its descendants."""
    measures = {
        "n_documents": F.lit(1),
        "n_fields": F.array_size("required"),
        "n_missing": F.array_size("open"),
    }
    links = _build_container_links(facts, *field_set_aggregates()).withColumns(measures)
    return sum_subtrees(links, list(measures), scope=["patient_id"]).withColumnRenamed(
        "node", "document_id"
    )


def _build_container_links(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one parent link per patient and document, using the maximum ``container_id`` if its facts conflict."""
    return (
        facts.filter(F.col("document_id").isNotNull())
        .groupBy(F.col("document_id").alias("node"), "patient_id")
        .agg(F.max("container_id").alias("parent"), *aggregates)
    )
