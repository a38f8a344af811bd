"""Converts a raw corpus to token ids: quality filtering, exact and near deduplication, decontamination, tokenisation.

Every stage is a function of (spark, docs, data_dir). ``data_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``. All stages but the last only filter rows and preserve any extra columns. Nulls, duplicate rows and
empty tables are handled as documented by each stage's operator.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import bpe, decontamination, exact_dedup, jaccard_join, quality
from gridlens.llm.corpus import read_corpus_table
from gridlens.llm.runtime import materialize
from gridlens.session import build_session
from gridlens.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents in ``data_dir`` and keep documents scoring at least 0.5."""
    return quality.filter_by_quality(
        docs, quality.train_corpus_quality_model(spark, data_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.75 on five-word shingles), keeping the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, decontamination.read_benchmark(spark, data_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded text, which matches that of the original."""
    return bpe.round_trip(docs, bpe.load_tokenizer()).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materialising each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, data_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, data_dir), scratch)
        return materialize(final_stage(spark, docs, data_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
