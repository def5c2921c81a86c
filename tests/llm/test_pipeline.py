from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from graftwatch.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.test_simhash import reference_fingerprint, reference_clusters
from tests.support import assert_rows, make_df


def collect_stage_outputs(spark, docs, data_dir):
    """Run the pipeline and yield the collected output rows of each stage."""
    columns = docs.columns
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(apply_stage(spark, docs, data_dir))
        yield docs.collect()


def test_each_stage_produces_expected_output(spark, corpus_dir, corpus_rows):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered, deduplicated, pseudonymised, mixed, encoded = collect_stage_outputs(
        spark, docs, corpus_dir
    )

    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(row.doc_id) for row in filtered)
    assert (
        counts_after[1] >= 0.98 * counts_before[1]
        and counts_after[0] <= 0.1 * counts_before[0]
    )

    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in filtered}
    clusters = reference_clusters(fingerprints.values())
    min_id_by_cluster = {
        clusters[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(row.doc_id for row in pseudonymised)
        == sorted(min_id_by_cluster.values())
    )

    assert any("@mail" in row.text for row in deduplicated) and not any(
        "@mail" in row.text for row in pseudonymised
    )
    assert set(mixed) < set(pseudonymised) and max(Counter(mixed).values()) == 3
    expected = Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == expected
    assert_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "decoded_sha256"),
        expected.elements(),
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path):
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    # The dates are synthetic.
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (9, "1.2.1990 3.4.1991 5.6.1992", None, "0")]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    filtered, deduplicated, pseudonymised, mixed, encoded = collect_stage_outputs(
        spark, docs, tmp_path
    )
    assert (len(filtered), len(deduplicated), len(pseudonymised)) == (12, 9, 9) and len(
        encoded
    ) == len(mixed) > 0
    assert all(row.n_chars == (row.text and len(row.text)) for row in pseudonymised)
    assert list(collect_stage_outputs(spark, docs.limit(0), tmp_path)) == [[]] * 5
