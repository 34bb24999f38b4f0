"""Run the operators with their production settings on a folder of `<table>.parquet` files.

The input tables are `documents`, `labels` (document quality), `benchmark` and `embeddings`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    size,
    transform,
)

from tempolake.llm.decontamination import Decontaminator
from tempolake.llm.jaccard_join import JaccardJoin
from tempolake.llm.license_scan import scan_licenses
from tempolake.llm.mixing import plan_mix, word_count
from tempolake.llm.quality import SCORE_THRESHOLD, CompressionClassifier
from tempolake.llm.sharding import assign_shards
from tempolake.llm.span_dedup import SpanDeduplicator
from tempolake.llm.token_files import read_token_files, write_token_files
from tempolake.llm.top_k import ExactSearch, is_finite
from tempolake.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tempolake.operators.numbering import with_global_row_number
from tempolake.scratch import materialize, scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# License phrases whose exact matches are counted and located separately from all other matches.
BASE_PHRASES = ("mit license", "apache license", "general public license")
TOKENIZER_FILE = "byte_bpe_50k.json"
NEIGHBOURS = 20
QUERY_ID_STEP = 20
QUANTIZATION_STEPS = 64
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHARDS = 8


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on 75% of the labels."""
    docs = read_table(spark, folder, "documents")
    scored = quality_classifier(docs, read_table(spark, folder, "labels")).score(docs)
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted.alias("predicted")
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked using the rules or a model fit on labelled URLs."""
    classified = classify_urls(pages, UrlModel.fit(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text spans across the corpus, keeping the first occurrence of each."""
    return SpanDeduplicator().remove_repeats(read_table(spark, folder, "documents"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    return tokenize_and_read_back(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and the similarity score of its best match."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base_matches = F.filter(
        "matches", lambda hit: (hit.edits == 0) & hit.phrase.isin(*BASE_PHRASES)
    )
    similarities = transform("matches", lambda hit: 1 - hit.edits / length(hit.phrase))

    def format_labels(labels_col: str) -> Column:
        return array_join(array_sort(array_distinct(labels_col)), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "matches",
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other embeddings by quantized inner product for every 20th embedding."""
    quantized = transform(
        "embedding", lambda x: floor(QUANTIZATION_STEPS * x.cast("double"))
    )
    vectors = read_table(spark, folder, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return ExactSearch().top_k(queries, vectors, NEIGHBOURS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix of 1.5 times the corpus size."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    plan = plan_mix(
        doc_sizes, source_weights(doc_sizes), MIX_VOLUME, MAX_EPOCHS, col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains at least half of any benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs, benchmark)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 0.85."""
    join = JaccardJoin(shingle_words=4, threshold=0.85)
    return join.components(read_table(spark, folder, "documents"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def quality_classifier(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Train a classifier on the `quality` labels, excluding the ids held out for evaluation."""
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return CompressionClassifier.fit(docs, train_labels)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_global_row_number(sources, [asc_nulls_last("source")], "position")
    weight_idx = ((col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return numbered.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_idx].alias("weight")
    )


def tokenize_and_read_back(
    docs: DataFrame,
    output_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token files and return each stored document's offset, token count and checksum.

    `output_folder` defaults to a new folder in the cluster's shared scratch space, and
    `tokenizer_folder` defaults to the `TOKENIZER_DIR` environment variable.
    """
    output_folder = output_folder or scratch_folder(docs.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_folder, tokenizer_path)
    tokenized = read_token_files(docs.sparkSession, output_folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2).alias(
        "held_out"
    )
