"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
but the last return rows of `documents` with the schema unchanged.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tempolake.llm import queries
from tempolake.llm.decontamination import Decontaminator
from tempolake.llm.frames import scratch_tables
from tempolake.llm.jaccard_join import JaccardJoin
from tempolake.llm.mixing import mix
from tempolake.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels."""
    labels = queries.read_table(spark, data_dir, "labels")
    return queries.quality_classifier(docs, labels).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return Decontaminator().keep_clean(
        docs, queries.read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights."""
    return mix(
        docs, queries.source_weights(docs), queries.MIX_VOLUME, queries.MAX_EPOCHS
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files to the shared directory and return a summary row per document."""
    return queries.tokenize_and_read_back(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, and return one row per document in the token files.

    Each stage's output is written to the shared directory, so losing an executor only reruns its
    own tasks. Token files are written to `output_dir`, which defaults to the shared directory.
    """
    *selection_stages, (_, tokenize) = STAGES
    docs = queries.read_table(spark, data_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, data_dir))
        if output_dir:
            return queries.tokenize_and_read_back(docs, output_dir)
        return tokenize(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    tokenized_docs = run(build_session(), args.tables, args.output)
    tokenized_docs.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
