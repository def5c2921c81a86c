"""Sampling of documents to audit against the patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.facts import is_final
from graftwatch.model import DOCUMENT_KEY
from graftwatch.operators.ranking import stratified_sample


def draw_audit_sample(
    facts: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of final documents, stratified by centre and organ.

    ``weight`` is the sampling weight: the number of documents that each sampled document represents.
    """
    documents = facts.filter(
        is_final() & F.col("patient_id").isNotNull() & F.col("document_id").isNotNull()
    )
    sample = stratified_sample(
        documents.select(*DOCUMENT_KEY), ["center", "organ"], sampling_interval, seed
    )
    return sample.select(
        *DOCUMENT_KEY,
        "stratum_size",
        (F.col("stratum_size") / F.col("n_drawn")).alias("weight")
    )
