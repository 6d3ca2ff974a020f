"""A toxicity classifier: logistic regression on character n-grams, scaled by their naive Bayes log-count ratios.

The model follows Wang and Manning (2012). An n-gram has three to ten characters, counts once per text and stays
within one word, optionally including its boundaries; case and punctuation are ignored. Spark counts the n-grams in
the training texts, and weights are fitted only for the discriminative ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.llm.fitting import minimise, sigmoid
from crosswake.llm.udfs import map_values, null_to_empty
from crosswake.sources.scratch import materialize_as_parquet

MAX_NGRAM_LENGTH = 10
TOXICITY_THRESHOLD = 0.3

_WORD_BOUNDARY = ord(" ")
_HASH_FACTOR = np.int64(-0x61C8864680B583EB)
_PREFILTER_BITS = 20
_CHUNK_CHARS = 16_384
# Features are scaled down from about this length, because long texts match many n-grams by chance. They are at most
# halved, so that a toxic passage is still detected in a text of any length.
_LONG_TEXT_CHARS = 2_500


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling, feature selection and regularization settings.

    At most ``max_documents`` labelled documents are used, sampled by a hash of their id. The model keeps the n-grams
    whose G statistic reaches ``min_evidence``, but no fewer than ``min_features`` and no more than ``max_features``.
    """

    max_documents: int = 20_000
    min_features: int = 1_000
    max_features: int = 20_000
    min_evidence: float = 20.0
    smoothing: float = 2.0
    ridge: float = 5.0


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the lowercased code points, replacing non-alphanumeric characters with a word boundary."""
    code_points = np.frombuffer(text.lower().encode("utf-32-le"), np.int32)
    lookup = np.bincount(code_points)
    present = np.flatnonzero(lookup).tolist()
    lookup[present] = [
        code_point if chr(code_point).isalnum() else _WORD_BOUNDARY
        for code_point in present
    ]
    return lookup[code_points]


def _iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of all n-grams in a text, including duplicates, in chunks of bounded size."""
    padded = f" {text} "
    for start in range(0, len(padded), _CHUNK_CHARS):
        code_points = _normalize_code_points(
            padded[start : start + _CHUNK_CHARS + MAX_NGRAM_LENGTH]
        )
        is_word_char = code_points != _WORD_BOUNDARY
        hashes = (code_points[:-1] * _HASH_FACTOR + code_points[1:]) * _HASH_FACTOR
        within_word = np.ones(len(hashes), bool)
        chunk_hashes = []
        for length in range(3, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_FACTOR
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
            chunk_hashes.append(hashes[within_word])
        yield np.concatenate(chunk_hashes)


def _distinct_ngram_hashes(text: str) -> np.ndarray:
    hashes = np.sort(np.concatenate(list(_iter_ngram_hashes(text))))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """The sorted ``hashes`` of the selected n-grams and their log-count ``ratios``."""

    hashes: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the leading bits of the selected hashes, which avoids a binary search for most n-grams."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _PREFILTER_BITS] = True
        return prefilter

    def present(self, text: str) -> np.ndarray:
        """Return the indices of the selected n-grams that occur in the text."""
        candidates = [
            hashes[self._sieve[hashes >> 64 - _PREFILTER_BITS]]
            for hashes in _iter_ngram_hashes(text)
        ]
        candidates = np.unique(np.concatenate(candidates))
        indices = np.searchsorted(self.hashes, candidates, side="right") - 1
        return indices[self.hashes[indices] == candidates].astype(np.int32)

    def values(self, indices: np.ndarray, n_chars: np.ndarray | int) -> np.ndarray:
        """Return the values of the features at ``indices``, normalized for text length."""
        return self.ratios[indices] / np.minimum(
            np.sqrt(1 + n_chars / _LONG_TEXT_CHARS), 2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model over ``features``."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        """Return the probability that a single text is toxic."""
        indices = self.features.present(text)
        return float(
            sigmoid(
                self.weights[indices] @ self.features.values(indices, len(text))
                + self.bias
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of each full text. Null is scored as an empty string, using only the bias."""
        return map_values(null_to_empty(text), self.probability, pa.float64())


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Near-duplicates usually share a MinHash. Keep one of each so the model does not overfit to their wording.
    words = F.split(F.lower("text"), r"\s+")
    shingles = F.arrays_zip(
        *(F.slice(words, start, F.size(words)) for start in range(1, 6))
    )
    min_hash = F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle)))
    sample = (
        labelled.groupBy("toxic", min_hash)
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )
    return materialize_as_parquet(sample, "toxicity-sample")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's document frequency per class, pre-aggregated over chunks of about 1 MB of text."""
    for batch in batches:
        for toxic in (0, 1):
            texts = batch["text"].filter(batch["toxic"].to_numpy() == toxic)
            chunk_ids = (
                np.cumsum([text.as_buffer().size for text in texts], dtype=np.int64)
                >> 20
            )
            for chunk_id in np.unique(chunk_ids):
                ngrams = np.concatenate(
                    [
                        _distinct_ngram_hashes(text)
                        for text in texts.filter(chunk_ids == chunk_id).to_pylist()
                    ]
                )
                ngrams, n_texts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "gram": ngrams,
                        "n_toxic": n_texts * toxic,
                        "n_clean": n_texts * (1 - toxic),
                    }
                )


def _select_features(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> NgramFeatures:
    toxic_prior = sample.agg(F.avg("toxic")).first()[0]
    if toxic_prior in (None, 0, 1):
        return NgramFeatures(np.zeros(0, np.int64), np.zeros(0))

    n_toxic = F.sum("n_toxic")
    n_clean = F.sum("n_clean")

    def compute_g_term(count: Column, class_prior: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (n_toxic + n_clean) / class_prior)
        ).otherwise(0.0)

    ratio = F.log(
        (n_toxic / toxic_prior + config.smoothing)
        / (n_clean / (1 - toxic_prior) + config.smoothing)
    )
    ngram_stats = materialize_as_parquet(
        sample.mapInArrow(_count_ngrams, "gram bigint, n_toxic bigint, n_clean bigint")
        .groupBy("gram")
        .agg(
            ratio.alias("ratio"),
            (
                compute_g_term(n_toxic, toxic_prior)
                + compute_g_term(n_clean, 1 - toxic_prior)
            ).alias("evidence"),
        ),
        "toxicity-grams",
    )
    ranked = ngram_stats.orderBy(F.desc("evidence"), "gram")
    selected = (
        ranked.filter(F.col("evidence") >= config.min_evidence)
        .limit(config.max_features)
        .toArrow()
    )
    if len(selected) < config.min_features:
        selected = ranked.limit(config.min_features).toArrow()
    selected = selected.sort_by("gram")
    return NgramFeatures(selected["gram"].to_numpy(), selected["ratio"].to_numpy())


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels and null ids are ignored, and a document with both labels counts as toxic. Unless both classes are
    present, the model predicts the smoothed fraction of toxic examples, which is 0.1 for an empty training set.
    """
    sample = _sample_training_data(documents, labels, config.max_documents)
    features = _select_features(sample, config)
    feature_indices = map_values(F.col("text"), features.present, pa.list_(pa.int32()))
    examples = sample.select(
        F.xxhash64("text").alias("order"), "toxic", F.length("text"), feature_indices
    ).toArrow()
    _, toxic, n_chars, indices = (
        column.combine_chunks() for column in examples.sort_by("order").columns
    )
    toxic, rows, indices = (
        toxic.to_numpy(),
        indices.value_parent_indices().to_numpy(),
        indices.flatten().to_numpy(),
    )
    values = features.values(indices, n_chars.to_numpy()[rows])
    n_features = len(features.hashes)
    if not n_features:
        return ToxicityModel(
            features,
            np.zeros(0),
            np.log((toxic.sum() + 0.1) / (len(toxic) - toxic.sum() + 0.9)),
        )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        logits = np.bincount(rows, weights[indices] * values, len(toxic)) + bias
        errors = sigmoid(logits) - toxic
        loss = (
            np.sum(np.logaddexp(0, logits) - toxic * logits)
            + config.ridge / 2 * weights @ weights
        )
        gradient = (
            np.bincount(indices, errors[rows] * values, n_features)
            + config.ridge * weights
        )
        return loss, np.append(gradient, errors.sum())

    fitted = minimise(compute_loss_and_gradient, n_features + 1)
    return ToxicityModel(features, fitted[:-1], fitted[-1])


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns; duplicates get the same result."""
    return documents.filter(model.score("text") < threshold)
