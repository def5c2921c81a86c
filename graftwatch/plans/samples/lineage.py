"""Use barcodes to trace aliquots to their primary tube and to cluster related patient ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.operators.components import build_star_edges, with_components
from graftwatch.operators.hierarchy import find_roots


def trace_aliquot_lineage(blood_samples: DataFrame) -> DataFrame:
    """Trace each tube to its root tube and flag whether both belong to the same patient.

    ``outcome`` is ``primary``, ``broken`` (the oldest known ancestor references a missing parent) or ``cycle``.
    """
    tubes = (
        blood_samples.filter(F.col("id_sample").isNotNull())
        .groupBy(F.col("id_sample").alias("node"))
        .agg(
            F.min("id_parent").alias("parent"), F.min("patient_id").alias("patient_id")
        )
    )
    root = F.col("root")
    outcome = (
        F.when(root.isNull(), "cycle")
        .when(root["parent"].isNull(), "primary")
        .otherwise("broken")
    )
    return find_roots(tubes).select(
        F.col("node").alias("id_sample"),
        "patient_id",
        root["node"].alias("root_sample"),
        "depth",
        outcome.alias("outcome"),
        (F.col("patient_id") == root["patient_id"]).alias("same_patient"),
    )


def cluster_patient_ids(samples: DataFrame) -> DataFrame:
    """Group patient ids into connected components by shared barcode, to reveal re-keyed patients and mix-ups."""
    patient_samples = samples.filter(F.col("patient_id").isNotNull())
    edges = build_star_edges(
        patient_samples.filter(F.col("id_sample").isNotNull()),
        ["id_sample", "kind"],
        "patient_id",
    )
    return with_components(
        patient_samples.select("patient_id").distinct(),
        "patient_id",
        edges,
        "cluster_id",
        "cluster_size",
    )
