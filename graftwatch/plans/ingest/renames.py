"""Schema matching: map columns named differently across centres or deliveries to one data dictionary.

Two names are match candidates only if they never co-occur in a file of the same form. Candidates are compared
by name, value distribution and code list. Numbers are bucketed by magnitude, dates by month and other
strings by exact value, so sharing a data type is not in itself evidence of a match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.dates import entry_date, parse_form_date
from graftwatch.functions.names import clean_name
from graftwatch.functions.paths import PERSON_FILE
from graftwatch.functions.text import parse_number
from graftwatch.operators.joins import broadcast_if_small
from graftwatch.scratch import stage
from graftwatch.sources.deliveries import Deliveries
from graftwatch.sources.manifest import has_role
from graftwatch.sources.records import split_records

SIMILARITY_WEIGHTS = {
    "name_similarity": 0.4,
    "value_similarity": 0.6,
    "code_similarity": 0.6,
}
MIN_SCORE = 0.5
HALF_WEIGHT_VALUES = 5
"""Sample size at which value similarity gets half its full weight. The weight grows smoothly with sample size."""

DATE_WEIGHT = 0.8
"""Down-weights date overlap so it cannot decide a match alone, since most dates in a study fall in the same years."""

_FIELD_KEY = ["form", "field_name"]


def build_field_dictionary(deliveries: Deliveries) -> DataFrame:
    """Return one row per form and column name with its ``common_name``, plus similarity scores if the names differ."""
    files = deliveries.manifest.filter(has_role("values", "persons")).fillna(
        {"form": PERSON_FILE}
    )
    columns = files.select(
        "file_id",
        "form",
        "header",
        F.posexplode("header").alias("position", "field_name"),
    )
    histograms = stage(
        _build_histograms(split_records(deliveries.records(files), files), columns)
    )
    profiles = stage(_build_field_profiles(deliveries, columns, histograms))
    matches = _score_rename_candidates(profiles, histograms).filter(
        F.col("score") >= MIN_SCORE
    )
    renamed = matches.select("form", F.col("field_name").alias("common_name"))
    rank_window = Window.partitionBy(*_FIELD_KEY).orderBy(
        F.desc("score"), "common_name"
    )
    best_matches = (
        matches.join(renamed, ["form", "common_name"], "anti")
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
    )
    return profiles.join(best_matches, _FIELD_KEY, "left").select(
        *_FIELD_KEY,
        F.coalesce("common_name", "field_name").alias("common_name"),
        "field_type",
        "n_files",
        "n_values",
        *SIMILARITY_WEIGHTS,
        "score",
    )


def _build_field_profiles(
    deliveries: Deliveries, columns: DataFrame, histograms: DataFrame
) -> DataFrame:
    usage = (
        columns.filter(F.col("field_name").isNotNull())
        .groupBy(*_FIELD_KEY)
        .agg(
            F.array_size(F.collect_set("file_id")).cast("long").alias("n_files"),
            F.array_distinct(F.flatten(F.collect_set("header"))).alias("seen_with"),
        )
    )
    value_counts = histograms.groupBy(*_FIELD_KEY).agg(F.sum("n").alias("n_values"))
    forms = deliveries.manifest.select("file_id", "form")
    types = (
        deliveries.table("field_metadata").join(forms, "file_id").groupBy(*_FIELD_KEY)
    )
    codes = deliveries.table("code_lists").join(forms, "file_id").groupBy(*_FIELD_KEY)
    return (
        usage.join(value_counts, _FIELD_KEY, "left")
        .join(
            types.agg(F.mode("field_type", deterministic=True).alias("field_type")),
            _FIELD_KEY,
            "left",
        )
        .join(codes.agg(F.collect_set("meaning").alias("meanings")), _FIELD_KEY, "left")
        .fillna({"n_values": 0})
        .withColumn("trigrams", _trigrams(F.col("field_name")))
        .withColumn(
            "n_files_in_study", F.sum("n_files").over(Window.partitionBy("field_name"))
        )
    )


def _build_histograms(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Count each field's values per bucket: numbers by magnitude, dates by month and other strings by exact value."""
    value = F.col("value")
    cells = records.select(
        "file_id", F.posexplode("cells").alias("position", "value")
    ).filter(value.isNotNull())
    parsed_date = F.coalesce(parse_form_date(value), entry_date(value))
    bucket = F.coalesce(
        F.concat(F.lit("number "), F.rint(4 * F.asinh(parse_number(value)))),
        F.concat(F.lit("date "), F.trunc(parsed_date, "month")),
        F.concat(F.lit("text "), F.xxhash64(value)),
    )
    field_values = cells.join(
        broadcast_if_small(columns.drop("header")), ["file_id", "position"]
    )
    return field_values.groupBy(*_FIELD_KEY, bucket.alias("value_class")).agg(
        F.count("*").alias("n")
    )


def _with_value_similarity(pairs: DataFrame, histograms: DataFrame) -> DataFrame:
    """Add ``value_similarity``, the weighted histogram intersection of two fields; null if either has no values."""
    pair_key = [*_FIELD_KEY, "common_name"]
    candidate_histograms = histograms.withColumnsRenamed(
        {"field_name": "common_name", "n": "their_n"}
    )
    bucket_overlap = F.least(
        F.col("n") / F.col("n_values"), F.col("their_n") / F.col("their_values")
    )
    weight = F.when(F.col("value_class").startswith("date"), DATE_WEIGHT).otherwise(1.0)
    overlaps = (
        histograms.join(broadcast_if_small(pairs), _FIELD_KEY)
        .join(candidate_histograms, ["value_class", "form", "common_name"])
        .groupBy(*pair_key)
        .agg(F.round(F.sum(bucket_overlap * weight), 6).alias("overlap"))
    )
    similarity = F.when(
        F.least("n_values", "their_values") > 0, F.zeroifnull("overlap")
    )
    return pairs.join(overlaps, pair_key, "left").withColumn(
        "value_similarity", similarity
    )


def _score_rename_candidates(profiles: DataFrame, histograms: DataFrame) -> DataFrame:
    """Score each field name against the more frequent names in its form that never co-occur with it in a file."""
    alternatives = F.array_except(
        F.collect_set("field_name").over(Window.partitionBy("form")), "seen_with"
    )
    candidates = profiles.select(
        "form", F.col("field_name").alias("common_name"), F.struct("*").alias("other")
    )
    candidate = F.col("other")
    file_count_diff = candidate["n_files_in_study"] - F.col("n_files_in_study")
    is_preferred = (file_count_diff > 0) | (
        (file_count_diff == 0) & (F.col("common_name") < F.col("field_name"))
    )
    pairs = (
        profiles.withColumn("alternatives", alternatives)
        .withColumn("common_name", F.explode("alternatives"))
        .join(candidates, ["form", "common_name"])
        .filter(
            is_preferred
            & F.coalesce(F.col("field_type") == candidate["field_type"], F.lit(True))
        )
        .select(
            *_FIELD_KEY,
            "common_name",
            "n_values",
            candidate["n_values"].alias("their_values"),
            _overlap_coefficient(F.col("trigrams"), candidate["trigrams"]).alias(
                "name_similarity"
            ),
            _overlap_coefficient(F.col("meanings"), candidate["meanings"]).alias(
                "code_similarity"
            ),
        )
    )
    n_values = F.least("n_values", "their_values")
    weights = SIMILARITY_WEIGHTS | {
        "value_similarity": SIMILARITY_WEIGHTS["value_similarity"]
        * n_values
        / (n_values + HALF_WEIGHT_VALUES)
    }
    weighted_sum = sum(
        F.zeroifnull(F.col(name) * weight) for name, weight in weights.items()
    )
    total_weight = sum(
        F.col(name).isNotNull().cast("int") * weight for name, weight in weights.items()
    )
    scored = _with_value_similarity(stage(pairs), histograms)
    return scored.select(
        *_FIELD_KEY,
        "common_name",
        *SIMILARITY_WEIGHTS,
        F.try_divide(weighted_sum, total_weight).alias("score"),
    )


def _trigrams(name: Column) -> Column:
    padded = F.concat(F.lit("_"), clean_name(name), F.lit("_"))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))


def _overlap_coefficient(left: Column, right: Column) -> Column:
    """Divide the intersection size by the smaller set's size, so an added prefix or suffix is not penalised."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.least(F.array_size(left), F.array_size(right)),
    )
