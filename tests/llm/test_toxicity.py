"""Tests for the toxicity classifier on held-out labels and synthetic texts with made-up insults."""

import math

import pytest
from pyspark.sql import functions as F

from crosswake.llm.queries import is_in_fold, build_toxicity_model, toxicity_scores
from crosswake.llm.tables import read_table
from crosswake.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = "Snollygrub, vorpwit! blatherskunk"


@pytest.fixture(scope="module")
def model(spark):
    documents = [(n, f"{prose(n)} {INSULTS if n % 5 == 0 else ''}") for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    documents += [(None, "nameless"), (301, None), documents[0]]
    return train_toxicity_model(
        with_conflicting_columns(frame(spark, documents)),
        frame(spark, labels, LABELS_SCHEMA),
    )


def test_precision_and_recall_on_held_out_documents(spark, large_corpus_dir):
    scores = toxicity_scores(spark, large_corpus_dir).filter("held_out")
    outcomes = collect_sorted_tuples(
        scores.join(read_table(spark, large_corpus_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.88
        and true_positives / (true_positives + false_positives) > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    read_table(spark, corpus_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_in_fold(2, 4), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert build_toxicity_model(spark, str(tmp_path)).weights == pytest.approx(
        build_toxicity_model(spark, corpus_dir).weights
    )


def test_features_are_scaled_by_log_count_ratio(spark):
    documents = frame(spark, [(1, "abc"), (2, "abc d"), (3, "xyz"), (4, "xyz abc")])
    features = train_toxicity_model(
        documents, frame(spark, [(1, 1), (2, 1), (3, 0), (4, 0)], LABELS_SCHEMA)
    ).features
    # " abc " has six n-grams of three or more characters, each in two toxic texts and one non-toxic text.
    assert features.ratios[features.present("ABC, abc")] == pytest.approx(
        [math.log((2 + 1) / (1 + 1))] * 6
    )
    assert features.ratios[features.present("xyz")] == pytest.approx(
        [math.log((0 + 1) / (2 + 1))] * 6
    )


def test_detects_insults_at_any_offset(model):
    expected_features = model.features.present(INSULTS).tolist()
    assert all(
        model.features.present(" " * offset + INSULTS).tolist() == expected_features
        for offset in range(16_360, 16_390)
    )
    assert (
        model.probability(f"{prose(500, 1_000)} {INSULTS}")
        > 0.5
        > 0.1
        > model.probability(prose(500, 1_000))
    )
    long_text = f"{prose(500, 1_000)} " * 100
    assert (
        model.probability(long_text + INSULTS)
        > 0.5
        > 0.1
        > model.probability(long_text)
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, INSULTS),
        (20, INSULTS),
        (None, "plain"),
        (None, "plain"),
    ]
    documents = with_conflicting_columns(frame(spark, rows))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            documents.withColumn("score", model.score("text")), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    non_toxic_df = drop_toxic(documents, model)
    assert collect_sorted_tuples(non_toxic_df, "doc_id", "score") == [
        (n, "mine") for n in [*range(len(EDGE_CASE_TEXTS)), None, None]
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.1), ([(1, 0), (2, 0)], 0.1 / 3), ([(1, 1), (2, 1)], 2.1 / 3)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    model = train_toxicity_model(
        frame(spark, [(1, "one"), (2, "two")]), frame(spark, labels, LABELS_SCHEMA)
    )
    assert model.probability("one") == pytest.approx(expected)


def test_training_respects_max_documents(spark):
    documents = frame(spark, [(n, prose(n)) for n in range(30)])
    labels = frame(spark, [(n, 1) for n in range(30)], LABELS_SCHEMA)
    assert train_toxicity_model(
        documents, labels, ToxicityTrainingConfig(max_documents=9)
    ).probability("") == pytest.approx(0.91)
