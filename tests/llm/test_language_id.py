"""Tests for language identification on held-out documents and synthetic texts."""

import pytest

from crosswake.llm.language_id import train_language_model
from crosswake.llm.queries import document_languages
from crosswake.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
NORTH, SOUTH = prose(1, 60), prose(2, 60)


def judged(spark, model, texts):
    predictions_df = frame(spark, enumerate(texts)).withColumn(
        "found", model.identify("text")
    )
    return [
        result for _, result in collect_sorted_tuples(predictions_df, "doc_id", "found")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, NORTH, "north"),
        (1, NORTH, "north"),
        (None, SOUTH, "south"),
        (3, prose(3), None),
    ]
    return train_language_model(
        with_conflicting_columns(
            frame(
                spark, [*rows, (4, None, "west"), (5, "123", "east")], DOCUMENTS_SCHEMA
            )
        )
    )


def test_accuracy_on_held_out_documents(spark, large_corpus_dir):
    predictions_df = document_languages(spark, large_corpus_dir).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, large_corpus_dir, "documents").select("doc_id", "lang"),
        "doc_id",
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.99 * len(rows)
    assert sum(row.rejected for row in rows) < 0.02 * len(rows) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_training_skips_rows_without_language_or_letters(model):
    assert model.dictionaries == {"north": NORTH.encode(), "south": SOUTH.encode()}


def test_low_margin_prediction_is_rejected_but_reports_closest_language(spark, model):
    confident, unknown = judged(spark, model, [SOUTH[:200].upper(), "Ελληνικά κείμενα"])
    assert (
        (confident.language, confident.closest) == ("south", "south")
        and confident.margin > 0.5
        and confident.confidence > 0.99
    )
    assert tuple(unknown) == ("und", "north", 0.0, 0.5)


def test_ties_resolve_to_most_frequent_language(spark):
    model = train_language_model(
        frame(
            spark,
            [(1, NORTH, "north"), (2, SOUTH, "south"), (3, prose(3), "south")],
            DOCUMENTS_SCHEMA,
        )
    )
    assert judged(spark, model, ["A."])[0].closest == "south"


def test_prediction_uses_full_text(spark, model):
    [prediction] = judged(spark, model, [f"{NORTH} " * 100 + f"{SOUTH} " * 400])
    assert prediction.language == "south"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = judged(spark, model, EDGE_CASE_TEXTS)
    assert [tuple(result) for result in predictions[:4]] == [
        ("und", "und", 0.0, 0.0)
    ] * 4
    assert all(result.closest in model.dictionaries for result in predictions[4:])


def test_empty_model_returns_undetermined(spark):
    assert (
        judged(
            spark, train_language_model(frame(spark, [], DOCUMENTS_SCHEMA)), [NORTH]
        )[0].closest
        == "und"
    )


def test_enforces_dictionary_size_and_language_limits(spark):
    documents = frame(
        spark, [(n, prose(n), f"lang{n % 3}") for n in range(60)], DOCUMENTS_SCHEMA
    )
    model = train_language_model(documents, passages_per_language=5, passage_chars=100)
    assert [len(content) for content in model.dictionaries.values()] == [504] * 3
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(documents, max_languages=2)
