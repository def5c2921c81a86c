"""Dashboard page tables and long-format views of all saved metrics. Reads only saved reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from graftwatch.model import BLOOD_SAMPLE
from graftwatch.operators.rows import union_all
from graftwatch.plans.completeness.rates import missing_matrix_from_counts
from graftwatch.plans.followup.pages import build_organ_pages, build_scorecard
from graftwatch.plans.samples.register import DIMENSIONS, crosstab_type_by_organ
from graftwatch.sources.store import TableSet, get_result_set
from graftwatch.study import Study

PAGES_SET = "pages"

# Page table -> (section column, row label column).
PAGE_LABELS = {
    "population_summary": (None, "center"),
    "sample_crosstab": ("kind", "sample_type"),
    "followup_coverage": ("organ", "title"),
    "followup_scorecard": ("organ", "center"),
    "missing_matrix": ("organ", "form"),
}


def save_pages(
    spark: SparkSession, result_dir: str, cutoff: date, study: Study
) -> TableSet:
    """Overwrite the ``pages`` result set with the saved reports in wide format, and record the cut-off."""
    followup = get_result_set(spark, result_dir, "followup").read("report")
    by_form = get_result_set(spark, result_dir, "completeness").read("by_form")
    result_set = get_result_set(spark, result_dir, PAGES_SET)
    with result_set.begin(cutoff) as run:
        run.replace_all(
            population_summary=get_result_set(spark, result_dir, "population").read(
                "crosstab"
            ),
            sample_crosstab=crosstab_type_by_organ(
                get_result_set(spark, result_dir, "biosamples").read("counts"), study
            ),
            followup_coverage=build_organ_pages(followup),
            followup_scorecard=build_scorecard(followup, study.schedule),
            missing_matrix=missing_matrix_from_counts(
                by_form.withColumn("n_facts", F.col("n_ok") + F.col("n_missing")), study
            ),
        )
    return result_set


def page_cells(spark: SparkSession, result_dir: str) -> DataFrame:
    """Unpivot the saved pages to one row per numeric cell, with the formatted report date. Empty if none are saved."""
    result_set = get_result_set(spark, result_dir, PAGES_SET)
    schema = "table_name string, section string, row_label string, is_total boolean, column_name string, amount double"
    cells = spark.createDataFrame([], schema).limit(0)
    for name in result_set.names():
        table, (section, row_label) = result_set.read(name), PAGE_LABELS[name]
        numeric_columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]
        labelled = table.select(
            F.lit(name).alias("table_name"),
            (F.col(section) if section else F.lit(None))
            .cast("string")
            .alias("section"),
            F.col(row_label).alias("row_label"),
            (F.col("is_total") if "is_total" in table.columns else F.lit(False)).alias(
                "is_total"
            ),
            *(F.col(column).cast("double") for column in numeric_columns),
        )
        cells = cells.unionByName(
            labelled.unpivot(
                labelled.columns[:4], numeric_columns, "column_name", "amount"
            )
        )
    return cells.withColumn(
        "report_date",
        F.date_format(F.lit(result_set.cutoff()).cast("date"), "dd.MM.yyyy"),
    )


def report_figures(spark: SparkSession, result_dir: str) -> DataFrame:
    """Return the counts from the four saved reports as ``(metric, center, organ, item, amount, cut_off)``."""

    def read_metric(
        set_name: str,
        table: str,
        metric: Column | str,
        amount_column: str,
        **labels: Column
    ) -> DataFrame:
        result_set = get_result_set(spark, result_dir, set_name)
        cutoff = F.lit(result_set.cutoff()).cast("date")
        metric_rows = result_set.read(table).withColumns(
            {"metric": F.lit(metric), "amount": F.col(amount_column), **labels}
        )
        return metric_rows.withColumn("cut_off", cutoff)

    week, milestone, path = (
        F.col(name).cast("string") for name in ("week_start", "milestone", "file_path")
    )
    sample_metric = F.when(F.col("kind") == BLOOD_SAMPLE, "blood_samples").otherwise(
        "other_samples"
    )
    dimension_columns = {
        name: F.when(F.col("dimension") == label, F.col("member"))
        for name, label in DIMENSIONS.items()
    }
    metric_dfs = [
        read_metric("population", "cohort_counts", "enrolments", "n"),
        read_metric(
            "population", "enrolment_trend", "enrolled_so_far", "cumulative", item=week
        ),
        read_metric(
            "biosamples",
            "counts",
            sample_metric,
            "n",
            item=F.col("sample_type"),
            **dimension_columns,
        ),
        read_metric("followup", "report", "visits_actual", "actual", item=milestone),
        read_metric(
            "followup", "report", "visits_expected", "expected", item=milestone
        ),
        read_metric("completeness", "by_form", "fields_ok", "n_ok", item=path),
        read_metric(
            "completeness", "by_form", "fields_missing", "n_missing", item=path
        ),
    ]
    return union_all(metric_dfs).select(
        "metric", "center", "organ", "item", "amount", "cut_off"
    )
