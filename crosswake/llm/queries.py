"""Predefined queries over the corpus tables. Each takes a SparkSession and the directory containing the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from crosswake.llm.html_extraction import BlockModel, train_block_model
from crosswake.llm.language_id import train_language_model
from crosswake.llm.packing import pack_batches
from crosswake.llm.secret_scan import SecretForest, scan_secrets, train_secret_forest
from crosswake.llm.sentence_pieces import PieceModel, count_tokens, encode_and_decode
from crosswake.llm.simhash import mark_near_duplicates
from crosswake.llm.starter_findings import generate_starter_findings
from crosswake.llm.starter_pages import generate_starter_pages
from crosswake.llm.tables import (
    LABELLED_FINDINGS,
    LABELLED_PAGES,
    has_table,
    read_table,
)
from crosswake.llm.top_k import top_inner_products
from crosswake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from crosswake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on three quarters of the labels, holding out fold 2 of 4."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_in_fold(2, 4))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def build_block_model(spark: SparkSession, data_dir: str) -> BlockModel:
    """Train the content extractor on the labelled pages table, or on the starter pages if it is missing."""
    has_labels = has_table(spark, data_dir, LABELLED_PAGES)
    return train_block_model(
        read_table(spark, data_dir, LABELLED_PAGES)
        if has_labels
        else generate_starter_pages(spark)
    )


def build_secret_forest(spark: SparkSession, data_dir: str) -> SecretForest:
    """Train the secret classifier on the labelled findings table, or on the starter findings if it is missing."""
    has_labels = has_table(spark, data_dir, LABELLED_FINDINGS)
    return train_secret_forest(
        read_table(spark, data_dir, LABELLED_FINDINGS)
        if has_labels
        else generate_starter_findings(spark)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact-duplicate group, ignoring whitespace."""
    marked_df = mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), DigestIndex.temporary(spark)
    )
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its host's link graph reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing menus, ads, comments and other boilerplate."""
    model = build_block_model(spark, data_dir)
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", model.extract("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret candidates, their predictions and the SHA-256 of the redacted text."""
    forest = build_secret_forest(spark, data_dir)
    return scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    ).select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(F.filter("findings", lambda finding: finding["is_secret"])).alias(
            "n_secrets"
        ),
        "findings",
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus, flagging low-margin predictions."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_in_fold(0, 5)
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    return documents.withColumn("found", model.identify("text")).select(
        "doc_id",
        "held_out",
        F.col("found.closest").alias("lang_pred"),
        F.col("found.confidence").alias("score"),
        "found.margin",
        (F.col("found.language") != F.col("found.closest")).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    score = build_toxicity_model(spark, data_dir).score("text")
    documents = read_table(spark, data_dir, "documents")
    scored_df = documents.select(
        "doc_id", is_in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        load_piece_model(),
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to every token sequence in the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_batches(count_tokens(documents, load_piece_model()))


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every 20th ID, after quantizing to steps of 1/64."""
    scaled = F.transform("embedding", lambda component: component.cast("double") * 64)
    # Spark's floor returns an integer type, which would mask NaN and clamp huge values. Neither needs rounding.
    quantized = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x)).otherwise(x)
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    matches = top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return matches.withColumn("score", F.col("score").try_cast("bigint"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    marked_df = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return marked_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


QUERIES = (
    main_texts,
    url_verdicts,
    document_languages,
    toxicity_scores,
    exact_copies,
    near_copy_groups,
    secret_findings,
    piece_round_trips,
    batch_plan,
    best_matching_vectors,
)
