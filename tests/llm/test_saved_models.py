"""Tests for saving and loading models. All texts and weights are synthetic."""

import pytest

from crosswake.llm.html_extraction import BlockModel
from crosswake.llm.language_id import LanguageModel
from crosswake.llm.saved_models import load_model, save_model
from crosswake.llm.secret_scan import SecretForest
from crosswake.llm.toxicity import train_toxicity_model
from tests.llm.corpus import frame, prose

MODELS = [
    BlockModel(
        {"block:p": 0.1 + 0.2, "part:menu": -1 / 3}, [[0.5, -1.0], [-2.0, 1e-17]]
    ),
    LanguageModel({"fr": "ça va\n🧿".encode(), "de": "grüß dich".encode()}),
    SecretForest(("if(f[0] <= 1.5D, 0, 1)", "1"), ("key", "word")),
]


@pytest.mark.parametrize("model", MODELS)
def test_round_trip_preserves_values_and_order(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "model"))
    assert repr(load_model(spark, str(tmp_path / "model"))) == repr(model)


@pytest.mark.parametrize("n_labels", [0, 20])
def test_round_trip_preserves_classifier_scores(spark, tmp_path, n_labels):
    texts = [prose(n, 20) + " vorpwit" * (n % 2) for n in range(30)]
    labels = frame(
        spark, [(n, n % 2) for n in range(n_labels)], "doc_id bigint, toxic int"
    )
    model = train_toxicity_model(frame(spark, enumerate(texts)), labels)
    save_model(spark, model, str(tmp_path))
    assert list(map(load_model(spark, str(tmp_path)).probability, texts)) == list(
        map(model.probability, texts)
    )


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    save_model(spark, MODELS[0], str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(spark, MODELS[1], str(tmp_path))
    assert load_model(spark, str(tmp_path)) == MODELS[0]


def test_load_rejects_unknown_model_type(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"weights": []}')
    with pytest.raises(ValueError, match="no known kind"):
        load_model(spark, str(tmp_path))
