from graftwatch.llm.sampling import stratified_bounded_sample
from tests.support import assert_rows, collect_tuples


def test_duplicates_do_not_reduce_stratum_sample_size(spark):
    rare_df = spark.range(100_000).selectExpr(
        "'rare' AS lang", "string(least(id, 29)) AS text"
    )
    common_df = spark.range(100_000).selectExpr(
        "'common' AS lang", "string(least(id, 999)) AS text"
    )
    df = rare_df.union(common_df)
    sample_df = stratified_bounded_sample(df, "lang", 50)
    assert_rows(sample_df.groupBy("lang").count(), [("rare", 30), ("common", 50)])
    assert_rows(
        sample_df, collect_tuples(stratified_bounded_sample(df.distinct(), "lang", 50))
    )
