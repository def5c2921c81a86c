"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See the underlying operators for how they handle malformed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.llm import mixing, pseudonyms, quality, queries, simhash
from graftwatch.scratch import create_temp_folder, transient_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return pseudonyms.pseudonymise(docs, queries.get_pseudonym_key(spark))
    text_length = F.zeroifnull(F.length("text"))
    with_length_offset = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    pseudonymised = pseudonyms.pseudonymise(
        with_length_offset, queries.get_pseudonym_key(spark)
    )
    return pseudonymised.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Repeated documents keep their id."""
    return mixing.apply_mix(
        docs, queries.build_mix_plan(mixing.compute_document_sizes(docs))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_pseudonyms", pseudonymise),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet in the shared folder."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    staging_dir = create_temp_folder(spark, "corpus")
    for name, apply_stage in STAGES:
        with transient_scratch():
            apply_stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
