"""Corpus tables, each stored as a Parquet file or directory ``<name>.parquet`` under a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswake.sources.folders import Folder

TABLES = (
    # doc_id, text, lang, source, n_chars
    "documents",
    # doc_id and toxic (0 or 1), for a subset of the documents
    "labels",
    # page_id, url, html
    "pages",
    # vec_id, embedding
    "embeddings",
)
# Optional training data: pages with html and main text, and findings in the ``train_secret_forest`` input schema.
LABELLED_PAGES = "labelled_pages"
LABELLED_FINDINGS = "labelled_findings"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
