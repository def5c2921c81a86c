"""Patient counts from HyperLogLog sketches, which can be merged across deliveries without rereading the facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_PRECISION = 14
"""A sketch has 2^14 registers: at most 16 kB, with a standard error below 1%."""


def patient_sketches(facts: DataFrame) -> DataFrame:
    """Build one sketch of the patient ids per centre and delivery."""
    return (
        facts.dropna(subset=["patient_id", "export_date"])
        .groupBy("center", "export_date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("patient_id"), SKETCH_PRECISION).alias("sketch")
        )
    )


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each centre's distinct patients, per delivery and cumulatively. Duplicate sketches have no effect."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("center").orderBy("export_date")
    )
    return (
        sketches.groupBy("center", "export_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "center",
            "export_date",
            F.hll_sketch_estimate("sketch").alias("patients_delivered"),
            F.hll_sketch_estimate(cumulative_sketch).alias("patients_so_far"),
        )
    )
