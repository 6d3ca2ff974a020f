"""Build training batches from raw documents: filter toxic content, deduplicate, redact secrets, tokenize and pack."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from crosswake.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from crosswake.llm.packing import pack_batches
from crosswake.llm.queries import (
    load_piece_model,
    build_secret_forest,
    build_toxicity_model,
)
from crosswake.llm.secret_scan import without_secrets
from crosswake.llm.sentence_pieces import encode
from crosswake.llm.simhash import drop_near_duplicates
from crosswake.llm.tables import read_table
from crosswake.llm.toxicity import drop_toxic
from crosswake.session import build_session
from crosswake.sources.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs, DigestIndex.temporary(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets without dropping any documents."""
    return without_secrets(docs, build_secret_forest(spark, sf_dir), path="source")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each sequence of token IDs to a batch and slot."""
    return pack_batches(encode(docs.select("doc_id", "text"), load_piece_model()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)
