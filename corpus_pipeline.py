"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality,
    queries,
    secret_scan,
)
from tillroll.llm.tables import read_corpus_table
from tillroll.llm.tokenizing import read_tokenizer
from tillroll.session import build_session
from tillroll.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop low-quality documents."""
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No documents are dropped."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    tokenizer = read_tokenizer(queries.WORD_TOKENIZER)
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id", *queries.bpe_digests(), "token_ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.target)
