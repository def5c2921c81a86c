"""Missing rates for required fields in finalised documents.

These reports count facts, so a document is counted once per delivery. All are derived from
``count_missing``, whose output size depends on the number of centres, forms and fields, not patients.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graftwatch.functions.aggregates import sum_where
from graftwatch.functions.dates import entry_date
from graftwatch.functions.facts import is_missing, is_required
from graftwatch.functions.paths import form_label
from graftwatch.functions.ratios import percentage, rounded_percentage
from graftwatch.operators.reshape import build_pivot_conditions
from graftwatch.operators.rows import with_columns_evaluated_once
from graftwatch.sources.manifest import with_form
from graftwatch.study import TRANSPLANT_COHORT, Study

FORM_FILE_KEY = ("center", "organ", "file_path")
FORM_FIELD_KEY = (*FORM_FILE_KEY, "field_name")


def count_missing(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Count required facts (``n_facts``) and how many of them are missing (``n_missing``) per key."""
    required = facts.filter(is_required())
    return required.groupBy(*keys).agg(
        F.count("*").alias("n_facts"), F.count_if(is_missing()).alias("n_missing")
    )


def roll_up_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``count_missing`` output to a coarser grain."""
    return counts.groupBy(*keys).agg(
        F.sum("n_facts").alias("n_facts"), F.sum("n_missing").alias("n_missing")
    )


def count_missing_by_form(facts: DataFrame, study: Study, *keys: str) -> DataFrame:
    """Count missing facts per key and ``form`` across all folders and spellings, resolving the form once per file."""
    return roll_up_counts(
        with_form(count_missing(facts, *keys, "file_path"), study), *keys, "form"
    )


def missing_pct() -> Column:
    return percentage(F.col("n_missing"), F.col("n_facts")).alias("missing_pct")


def completeness_columns() -> list[Column]:
    """Return the ``n_ok``, ``n_missing`` and ``missing_pct`` columns shared by most completeness reports."""
    return [
        (F.col("n_facts") - F.col("n_missing")).alias("n_ok"),
        F.col("n_missing"),
        missing_pct(),
    ]


def missing_by_form(counts: DataFrame) -> DataFrame:
    """Build the report per form file, with heat map labels, from counts at ``FORM_FILE_KEY`` grain or finer."""
    rounded_pct = rounded_percentage(
        F.col("n_missing"), F.col("n_facts"), places=0
    ).cast("int")
    return roll_up_counts(counts, *FORM_FILE_KEY).select(
        *FORM_FILE_KEY,
        _form_label(),
        *completeness_columns(),
        F.concat(rounded_pct, F.lit("%")).alias("pct_label"),
    )


def missing_by_field(counts: DataFrame) -> DataFrame:
    """Build the per-field report from ``count_missing`` output grouped by ``FORM_FIELD_KEY``."""
    return counts.select(*FORM_FIELD_KEY, _form_label(), *completeness_columns())


def missing_matrix(facts: DataFrame, study: Study = TRANSPLANT_COHORT) -> DataFrame:
    """Return the missing percentage per organ and form, pivoted by centre; null where a centre has no facts."""
    return missing_matrix_from_counts(count_missing(facts, *FORM_FILE_KEY), study)


def missing_matrix_from_counts(counts: DataFrame, study: Study) -> DataFrame:
    """Build the ``missing_matrix`` from ``count_missing`` output grouped by ``FORM_FILE_KEY``."""
    pct_columns = [
        percentage(
            sum_where(F.col("n_missing"), condition),
            sum_where(F.col("n_facts"), condition),
        ).alias(name)
        for name, condition in build_pivot_conditions("center", study.centers).items()
    ]
    return with_form(counts, study).groupBy("organ", "form").agg(*pct_columns)


def build_missing_totals_cube(
    facts: DataFrame, study: Study = TRANSPLANT_COHORT
) -> DataFrame:
    """Cube the counts by centre, organ and form. The ``all_`` flags distinguish subtotals from null values."""
    dimensions = ["center", "organ", "form"]
    grouping_flags = {
        f"all_{dimension}s": F.grouping(dimension) == 1 for dimension in dimensions
    }
    return (
        with_form(count_missing(facts, *FORM_FILE_KEY), study)
        .cube(*dimensions)
        .agg(
            *(flag.alias(name) for name, flag in grouping_flags.items()),
            F.sum("n_facts").alias("n_facts"),
            F.sum("n_missing").alias("n_missing"),
        )
        .select(*dimensions, *grouping_flags, *completeness_columns())
    )


def compute_completeness_trend(facts: DataFrame) -> DataFrame:
    """Return the missing rate per centre and data entry month, with previous-month and rolling three-month rates."""
    daily_counts = with_columns_evaluated_once(
        count_missing(facts, "center", "recorded_on"),
        day=entry_date(F.col("recorded_on")),
    )
    monthly_counts = roll_up_counts(
        daily_counts.filter(F.col("day").isNotNull()),
        "center",
        F.trunc("day", "month").alias("month_start"),
    )
    month_window = Window.partitionBy("center").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def missing_pct_over_months(start_offset: int, end_offset: int) -> Column:
        range_window = month_window.rangeBetween(start_offset, end_offset)
        return percentage(
            F.sum("n_missing").over(range_window), F.sum("n_facts").over(range_window)
        )

    return monthly_counts.select(
        "*",
        missing_pct(),
        missing_pct_over_months(-1, -1).alias("previous_pct"),
        missing_pct_over_months(-2, 0).alias("rolling_pct"),
    )


def find_top_missing_fields(
    facts: DataFrame, study: Study = TRANSPLANT_COHORT, top: int = 10
) -> DataFrame:
    """Return each centre's top fields by missing count, with their missing rate across all other centres."""
    counts = count_missing_by_form(facts, study, "center", "field_name")

    def sum_other_centers(column_name: str) -> Column:
        return F.sum(column_name).over(
            Window.partitionBy("form", "field_name")
        ) - F.col(column_name)

    rank_window = Window.partitionBy("center").orderBy(
        F.desc("n_missing"), F.asc_nulls_last("form"), "field_name"
    )
    return (
        counts.withColumn(
            "others_pct",
            percentage(sum_other_centers("n_missing"), sum_other_centers("n_facts")),
        )
        .filter(F.col("n_missing") > 0)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top)
        .select(
            "center",
            "rank_no",
            "form",
            "field_name",
            "n_missing",
            missing_pct(),
            "others_pct",
        )
    )


def _form_label() -> Column:
    return form_label(F.col("file_path")).alias("form_label")
