"""Document change history across deliveries. Facts without an export date are ignored.

Facts are always aggregated to one row per key and delivery first, so the size of a window partition is
bounded by the number of deliveries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.dates import entry_date
from graftwatch.functions.facts import is_final
from graftwatch.model import BY_DOCUMENT, DOCUMENT_KEY
from graftwatch.operators.grouping import apply_per_key

FIELD_KEY = (*BY_DOCUMENT, "field_name")
CONTENT_COLUMNS = ("status", "field_name", "field_value", "entry_code")


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("export_date").isNotNull())


def build_value_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each document field, with version numbers and validity ranges.

    Conflicts within a delivery resolve to the maximum value. ``delivered_on`` lists every delivery of the
    field, including unchanged ones, so a late-arriving delivery can be merged into the middle of the history.
    """
    return apply_per_key(filter_dated_facts(facts), FIELD_KEY, _build_versions)


def _build_versions(facts: DataFrame) -> DataFrame:
    field_window = Window.partitionBy(*FIELD_KEY).orderBy("export_date")
    full_window = field_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.col("field_value")
    starts_version = F.lag("export_date").over(
        field_window
    ).isNull() | ~value.eqNullSafe(F.lag(value).over(field_window))
    return (
        facts.groupBy(*FIELD_KEY, "export_date")
        .agg(F.max(value).alias("field_value"))
        .withColumns(
            {
                "starts_version": starts_version,
                "delivered_on": F.collect_list("export_date").over(full_window),
            }
        )
        .filter("starts_version")
        .select(
            *DOCUMENT_KEY,
            "field_name",
            F.row_number().over(field_window).alias("version_no"),
            value,
            F.col("export_date").alias("valid_from"),
            F.lead("export_date").over(field_window).alias("valid_to"),
            "delivered_on",
        )
    )


def expand_value_history(history: DataFrame) -> DataFrame:
    """Expand the history to one row per field and delivery; the inverse of ``build_value_history``."""
    export_date = F.col("export_date")
    return (
        history.withColumn("export_date", F.explode("delivered_on"))
        .filter(
            (export_date >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (export_date < F.col("valid_to")))
        )
        .select(*FIELD_KEY, "field_value", export_date)
    )


def count_delivery_changes(facts: DataFrame) -> DataFrame:
    """Count the documents in each delivery that are new, changed or unchanged since their previous delivery.

    Documents are compared by a 128-bit fingerprint of their distinct facts. The fingerprint is
    order-independent and has a fixed size regardless of text length.
    """
    # xxhash64 skips nulls, so prefix each column with a null flag.
    hash_inputs = [
        expr for name in CONTENT_COLUMNS for expr in (F.isnull(name), F.col(name))
    ]
    hashes = {
        "hash_a": F.xxhash64(F.lit("a"), *hash_inputs),
        "hash_b": F.xxhash64(F.lit("b"), *hash_inputs),
    }
    hashed = filter_dated_facts(facts).select(
        *BY_DOCUMENT,
        "export_date",
        *(expr.alias(name) for name, expr in hashes.items()),
    )

    def compare_fingerprints(df: DataFrame) -> DataFrame:
        previous_fingerprint = F.lag("fingerprint").over(
            Window.partitionBy(*BY_DOCUMENT).orderBy("export_date")
        )
        return (
            df.distinct()
            .groupBy(*BY_DOCUMENT, "export_date")
            .agg(
                F.struct(*(F.bit_xor(name).alias(name) for name in hashes)).alias(
                    "fingerprint"
                )
            )
            .withColumn("unchanged", F.col("fingerprint") == previous_fingerprint)
        )

    return (
        apply_per_key(hashed, BY_DOCUMENT, compare_fingerprints)
        .groupBy("center", "export_date")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("unchanged").isNull()).alias("n_new"),
            F.count_if(~F.col("unchanged")).alias("n_changed"),
            F.count_if("unchanged").alias("n_unchanged"),
        )
    )


def summarize_document_finalisation(facts: DataFrame) -> DataFrame:
    """Count documents per centre and organ that arrive final, become final later, stay open or are reopened."""
    export_date = F.col("export_date")
    final = F.col("final")
    documents = (
        filter_dated_facts(facts)
        .groupBy(*BY_DOCUMENT, export_date)
        .agg(F.bool_or(is_final()).alias("final"))
        .groupBy(*BY_DOCUMENT)
        .agg(
            F.min(export_date).alias("first_date"),
            F.min(F.when(final, export_date)).alias("first_final"),
            F.max(F.when(~final, export_date)).alias("last_open"),
        )
    )
    days_to_final = F.datediff("first_final", "first_date")
    return documents.groupBy("center", "organ").agg(
        F.count("*").alias("n_documents"),
        F.count_if(days_to_final == 0).alias("n_final_at_once"),
        F.count_if(days_to_final > 0).alias("n_final_later"),
        F.count_if(days_to_final.isNull()).alias("n_never_final"),
        F.count_if(F.col("last_open") > F.col("first_final")).alias("n_reopened"),
        F.avg(F.when(days_to_final > 0, days_to_final)).alias("mean_days_to_final"),
    )


def compute_delivery_lag(facts: DataFrame, late_after_days: int = 120) -> DataFrame:
    """Compute the lag since data entry for each delivery's new documents, and count the late arrivals.

    Centres deliver roughly quarterly, so a document with a lag above ``late_after_days`` was omitted from
    an earlier delivery. Documents without a parseable entry date count only towards ``n_new``.
    """
    lag_days = F.datediff("export_date", "entered")
    return (
        filter_dated_facts(facts)
        .groupBy(*BY_DOCUMENT)
        .agg(
            F.min("export_date").alias("export_date"),
            F.min(entry_date(F.col("recorded_on"))).alias("entered"),
        )
        .groupBy("center", "export_date")
        .agg(
            F.count("*").alias("n_new"),
            F.count_if(lag_days > late_after_days).alias("n_late"),
            F.avg(lag_days).alias("mean_days"),
            F.max(lag_days).alias("max_days"),
        )
    )
