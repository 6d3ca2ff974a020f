"""Persist a trained model as a single JSON file so that later corpus loads are scored by the same model."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from crosswake.llm.html_extraction import BlockModel
from crosswake.llm.language_id import LanguageModel
from crosswake.llm.secret_scan import SecretForest
from crosswake.llm.toxicity import NgramFeatures, ToxicityModel
from crosswake.sources.folders import Folder

Model = BlockModel | LanguageModel | SecretForest | ToxicityModel

_MODEL_FILE = "model.json"


def _to_json_value(value: bytes | np.ndarray) -> str | list:
    return value.decode() if isinstance(value, bytes) else value.tolist()


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model to a directory on any file system Spark can access. An existing model is never overwritten."""
    Folder(spark, path).publish_text(
        _MODEL_FILE,
        json.dumps({type(model).__name__: asdict(model)}, default=_to_json_value),
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. Only load trusted files: Spark executes the SQL in a ``SecretForest``."""
    match json.loads(Folder(spark, path).read_text(_MODEL_FILE)):
        case {"BlockModel": {"weights": weights, "transitions": transitions}}:
            return BlockModel(weights, transitions)
        case {"LanguageModel": {"dictionaries": dictionaries}}:
            return LanguageModel(
                {
                    language: passages.encode()
                    for language, passages in dictionaries.items()
                }
            )
        case {"SecretForest": {"trees": trees, "dictionary": dictionary}}:
            return SecretForest(tuple(trees), tuple(dictionary))
        case {
            "ToxicityModel": {
                "features": {"hashes": hashes, "ratios": ratios},
                "weights": weights,
                "bias": bias,
            }
        }:
            return ToxicityModel(
                NgramFeatures(np.array(hashes, np.int64), np.array(ratios)),
                np.array(weights),
                bias,
            )
    raise ValueError(f"{path} holds no known kind of model")
