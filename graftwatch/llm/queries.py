"""Corpus operators configured with production settings and applied to the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graftwatch.llm import (
    bpe,
    impact_search,
    katz,
    language,
    mixing,
    pseudonyms,
    quality,
    simhash,
)
from graftwatch.llm.columns import doc_id, is_held_out
from graftwatch.llm.repetition import evaluate_repetition
from graftwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from graftwatch.scratch import stage

log = logging.getLogger(__name__)

LANGUAGE_MODEL_ORDER = 3
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

PSEUDONYM_KEY_CONF = "spark.graftwatch.pseudonyms.secret"
PUBLIC_DEMO_KEY = "a public key for trial runs"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model (90% training split) and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = katz.train_model(docs.filter(~is_held_out(10)), LANGUAGE_MODEL_ORDER)
    return katz.score_documents(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repetition metrics and flag documents that have at least ten words and are within the limits."""
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return evaluate_repetition(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("within_limits")).alias("kept"),
        "covered_fraction",
        "longest_repeat",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantized to 8 fractional bits."""
    vectors = stage(
        impact_search.quantize_embeddings(
            read_corpus_table(spark, data_dir, "embeddings"), 256
        )
    )
    return impact_search.search_top_k(
        impact_search.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), 5
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and report the number and kinds of values replaced."""
    docs = read_corpus_table(spark, data_dir, "documents")
    replaced = docs.select(
        doc_id(),
        pseudonyms.replace_identifiers(F.col("text"), get_pseudonym_key(spark)).alias(
            "new"
        ),
    )
    return replaced.select(
        "doc_id",
        "new.text",
        F.size("new.kinds").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("new.kinds")), ",").alias("kinds"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages,
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string"),
    ).drop("url")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return tokenise_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with 20% of the labels held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality.quality_score(train_quality_model(docs, data_dir))
    scored = docs.select(
        doc_id(), is_held_out(5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix the same size as the corpus."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = mixing.with_copy_counts(sizes, build_mix_plan(sizes))
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = language.predict_language(
        language.train_identifier(docs.filter(~is_held_out(5)))
    )
    identified = docs.select(
        doc_id(), is_held_out(5).alias("held_out"), prediction.alias("found")
    )
    return identified.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on ``docs`` using the labels in ``data_dir``, excluding the held-out split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.train_classifier(docs, labels.filter(~is_held_out(5)))


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded bytes."""
    return bpe.encode_and_decode(docs, bpe.Tokenizer.from_file(RANK_FILE)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key. If unset, use a public demo key that lets anyone reverse the pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so these pseudonyms protect nothing", PSEUDONYM_KEY_CONF
        )
    return key or PUBLIC_DEMO_KEY
