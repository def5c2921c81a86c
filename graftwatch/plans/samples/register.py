"""Build the sample register and the counts derived from it.

Samples join to the roster on patient id alone. A sample is counted once per centre and organ of its patient,
and once per sample type that its code maps to. Samples of unknown patients are not counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import sum_where
from graftwatch.functions.facts import is_final
from graftwatch.functions.text import parse_integer, first_match
from graftwatch.model import ENROLMENT_KEY, SAMPLE_FORMS, STATUS_CREATED
from graftwatch.operators.joins import broadcast_if_small, null_safe_join, join_skewed
from graftwatch.operators.reshape import crosstab
from graftwatch.sources.deliveries import Deliveries
from graftwatch.study import TRANSPLANT_COHORT, Study

# Substring that identifies the sample type field by name, and the fallback label for unknown types.
TYPE_FIELD_MARKER = "Probenart"
UNKNOWN_TYPE = "keine Angabe"

# Display label for each dimension that sample counts are grouped by.
DIMENSIONS = {"center": "Zentrum", "organ": "Organ"}

# Columns that identify a tube in the landed tables. Delivered files may contain other identifier columns.
IDENTIFIER_COLUMNS = ("id_sample", "id_parent")


def with_integer_status(samples: DataFrame) -> DataFrame:
    return samples.withColumn("status", parse_integer(F.col("status")))


def filter_active_samples(samples: DataFrame) -> DataFrame:
    """Return samples that have a parseable status and have not been discarded."""
    return with_integer_status(samples).filter(F.col("status") >= STATUS_CREATED)


def filter_final_samples(samples: DataFrame) -> DataFrame:
    return with_integer_status(samples).filter(is_final())


def get_sample_types(deliveries: Deliveries) -> DataFrame:
    """Return the distinct ``(kind, type_code, sample_type)`` rows from the sample code lists of all exports."""
    file_suffixes = [(f"{form}(C).csv", kind) for kind, form in SAMPLE_FORMS.items()]
    kind = first_match(F.col("file_path"), file_suffixes, F.endswith).alias("kind")
    code_list_files = deliveries.table("export_files").select("file_id", kind).dropna()
    codes = deliveries.table("code_lists").filter(
        F.col("field_name").contains(TYPE_FIELD_MARKER)
    )
    type_columns = [
        F.col("code").alias("type_code"),
        F.col("meaning").alias("sample_type"),
    ]
    return (
        codes.join(code_list_files, "file_id").select("kind", *type_columns).distinct()
    )


def build_patient_roster(facts: DataFrame) -> DataFrame:
    """Return the distinct patient, centre and organ combinations across the facts of all forms."""
    return facts.select(*ENROLMENT_KEY).distinct()


def build_sample_register(
    samples: DataFrame,
    types: DataFrame,
    roster: DataFrame,
    identifiers: Sequence[str] = IDENTIFIER_COLUMNS,
) -> DataFrame:
    """Deduplicate active samples and add centre, organ and decoded type, each null where unknown."""
    distinct_samples = (
        filter_active_samples(samples)
        .select(*_register_columns(identifiers))
        .distinct()
    )
    return _decode_sample_types(
        join_skewed(
            distinct_samples, roster, ["patient_id"], "left", key_source=samples
        ),
        types,
    )


def project_final_samples(
    samples: DataFrame, identifiers: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Return final samples with only the columns used to deduplicate unchanged redeliveries."""
    return filter_final_samples(samples).select(*_register_columns(identifiers))


def inventory(
    distinct_samples: DataFrame, types: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count samples per kind, centre, organ and type, keeping unknown centres and organs.

    Samples are pre-aggregated by patient and type before the roster join, so no patient is a hot key.
    """
    counts_per_patient = distinct_samples.groupBy(
        "kind", "patient_id", "type_code"
    ).count()
    enriched_counts = _decode_sample_types(
        null_safe_join(counts_per_patient, roster, ["patient_id"], "left"), types
    )
    sample_type = F.coalesce("sample_type", F.lit(UNKNOWN_TYPE)).alias("sample_type")
    return enriched_counts.groupBy("kind", "center", "organ", sample_type).agg(
        F.sum("count").alias("n")
    )


def count_matched_samples(
    samples: DataFrame,
    types: DataFrame,
    roster: DataFrame,
    identifiers: Sequence[str] = IDENTIFIER_COLUMNS,
) -> DataFrame:
    """Return the ``inventory`` of deduplicated final samples matched to both a centre and an organ."""
    return inventory(
        project_final_samples(samples, identifiers).distinct(), types, roster
    ).filter(has_center_and_organ())


def count_from_register(register: DataFrame) -> DataFrame:
    """Compute the same counts as ``count_matched_samples`` from an existing ``build_sample_register`` result."""
    matched_samples = register.filter(is_final() & has_center_and_organ()).fillna(
        {"sample_type": UNKNOWN_TYPE}
    )
    return matched_samples.groupBy("kind", "center", "organ", "sample_type").agg(
        F.count("*").alias("n")
    )


def has_center_and_organ() -> Column:
    return F.col("center").isNotNull() & F.col("organ").isNotNull()


def compute_marginals(counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_matched_samples`` separately by centre and by organ, in one long-format table."""
    return (
        counts.withColumnsRenamed(DIMENSIONS)
        .unpivot(
            ["kind", "sample_type", "n"],
            list(DIMENSIONS.values()),
            "dimension",
            "member",
        )
        .groupBy("kind", "sample_type", "dimension", "member")
        .agg(F.sum("n").alias("n"))
    )


def crosstab_type_by_organ(
    marginals: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Cross-tabulate sample type by organ, with totals, for each sample kind."""
    return crosstab(
        _filter_organ_marginals(marginals),
        "sample_type",
        "organ",
        study.organs,
        within=["kind"],
    )


def compute_totals(marginals: DataFrame) -> DataFrame:
    """Return the total count for each sample kind, including kinds with no samples."""
    sums = [
        sum_where(F.col("n"), F.col("kind") == kind).alias(kind)
        for kind in SAMPLE_FORMS
    ]
    return (
        _filter_organ_marginals(marginals)
        .agg(*sums)
        .unpivot([], list(SAMPLE_FORMS), "kind", "n")
    )


def _register_columns(identifiers: Sequence[str]) -> list[str]:
    return [
        "kind",
        "patient_id",
        "document_id",
        "container_id",
        "recorded_on",
        "status",
        *identifiers,
        "type_code",
    ]


def _decode_sample_types(samples: DataFrame, types: DataFrame) -> DataFrame:
    return null_safe_join(
        samples, broadcast_if_small(types), ["kind", "type_code"], "left"
    )


def _filter_organ_marginals(marginals: DataFrame) -> DataFrame:
    return marginals.filter(
        F.col("dimension") == DIMENSIONS["organ"]
    ).withColumnRenamed("member", "organ")
