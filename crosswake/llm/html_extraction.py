"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over their leaf blocks.

Each block is labelled boilerplate (0) or content (1). Emission scores come from its features and transition scores
account for its neighbours, so a two-word paragraph inside an article is kept and a long notice between menus is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.llm.fitting import minimise
from crosswake.llm.html_blocks import extract_leaf_blocks
from crosswake.llm.udfs import map_values

MAX_CHAIN_BLOCKS = 40

_CHAINS_TYPE = pa.list_(
    pa.list_(pa.struct({"features": pa.list_(pa.string()), "label": pa.int32()}))
)


@dataclass(frozen=True)
class BlockModel:
    """A CRF block classifier, with feature weights for the content label and label-to-label transition scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def best_labels(self, block_features: list[list[str]]) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to boilerplate."""
        scores, backpointers = (0.0, 0.0), []
        for features in block_features:
            transitions = self.transitions if backpointers else [[0.0, 0.0], [0.0, 0.0]]
            candidates = [
                (scores[0] + transitions[0][label], scores[1] + transitions[1][label])
                for label in (0, 1)
            ]
            backpointers.append(
                [
                    int(from_content > from_boilerplate)
                    for from_boilerplate, from_content in candidates
                ]
            )
            scores = max(candidates[0]), max(candidates[1]) + sum(
                self.weights.get(name, 0.0) for name in features
            )

        labels, label = [], int(scores[1] > scores[0])
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        """Return the text of a page's content blocks, one per line."""
        blocks = extract_leaf_blocks(html)
        labels = self.best_labels([block.features for block in blocks])
        return "\n".join(
            block.text for block, label in zip(blocks, labels, strict=True) if label
        )

    def extract(self, html: Column | str) -> Column:
        """Extract each page's main text, or an empty string if the page is null or has no content.

        Pages are processed in full, even if they are very long or malformed.
        """
        return map_values(F.coalesce(html), self.main_text, pa.string())


def _build_labelled_chains(page: dict[str, str]) -> list[list[dict]]:
    content_lines = {" ".join(line.split()) for line in page["text"].split("\n")}
    blocks = [
        {"features": features, "label": int(text in content_lines)}
        for text, features in extract_leaf_blocks(page["html"])
    ]
    return [
        blocks[start : start + MAX_CHAIN_BLOCKS]
        for start in range(0, len(blocks), MAX_CHAIN_BLOCKS)
    ]


def forward_backward(
    content_scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on padded chains, one per row. ``mask`` is false at padding positions.

    Returns the sum of the log partition functions, each block's marginal probability of being content, and the
    expected transition counts.
    """
    emissions = np.stack([np.zeros_like(content_scores), content_scores], axis=-1)
    edge_scores = transitions + emissions[:, 1:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for t in range(1, content_scores.shape[1]):
        log_alpha = np.logaddexp(
            *(
                forward[:, t - 1, [label]] + edge_scores[:, t - 1, label]
                for label in (0, 1)
            )
        )
        forward[:, t] = np.where(mask[:, t, None], log_alpha, forward[:, t - 1])
    for t in reversed(range(1, content_scores.shape[1])):
        log_beta = np.logaddexp(
            *(
                edge_scores[:, t - 1, :, label] + backward[:, t, [label]]
                for label in (0, 1)
            )
        )
        backward[:, t - 1] = np.where(mask[:, t, None], log_beta, 0.0)

    log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
    content_probs = np.exp(forward[..., 1] + backward[..., 1] - log_partition[:, None])
    pair_log_probs = (
        forward[:, :-1, :, None]
        + edge_scores
        + backward[:, 1:, None, :]
        - log_partition[:, None, None, None]
    )
    return (
        log_partition.sum(),
        content_probs,
        np.exp(pair_log_probs[mask[:, 1:]]).sum(axis=0),
    )


def _fit(chains: pa.ListArray, l2_penalty: float) -> BlockModel:
    """Fit the CRF to labelled chains by L2-regularised maximum likelihood."""
    lengths, (features, labels) = (
        chains.value_lengths().to_numpy(),
        chains.flatten().flatten(),
    )
    encoded_features = features.flatten().dictionary_encode()
    block_indices = features.value_parent_indices().to_numpy()
    feature_indices = encoded_features.indices.to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    targets = np.zeros(mask.shape, int)
    targets[mask] = labels.to_numpy()
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    def loss_fn(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-4]
        transitions = parameters[-4:]
        content_scores = np.zeros(mask.shape)
        content_scores[mask] = np.bincount(block_indices, weights[feature_indices])
        log_partition, content_probs, expected_transitions = forward_backward(
            content_scores, mask, transitions.reshape(2, 2)
        )
        loss = (
            log_partition
            - np.sum(content_scores * targets)
            - transitions @ observed_transitions
        )
        feature_gradient = np.bincount(
            feature_indices, (content_probs - targets)[mask][block_indices]
        )
        gradient = np.concatenate(
            [feature_gradient, expected_transitions.ravel() - observed_transitions]
        )
        return (
            loss + l2_penalty / 2 * parameters @ parameters,
            gradient + l2_penalty * parameters,
        )

    fitted = minimise(loss_fn, len(encoded_features.dictionary) + 4, tolerance=1e-5)
    weights = dict(
        zip(encoded_features.dictionary.to_pylist(), fitted[:-4].tolist(), strict=True)
    )
    return BlockModel(weights, fitted[-4:].reshape(2, 2).tolist())


def train_block_model(
    pages: DataFrame, max_chains: int = 5_000, l2_penalty: float = 0.1
) -> BlockModel:
    """Train a model on pages with ``html`` and ground-truth main ``text``, which has one line per content block.

    Pages are split into chains of at most ``MAX_CHAIN_BLOCKS`` blocks, and up to ``max_chains`` chains are sampled by
    hash for fitting. Rows with a null in either column are skipped. A model trained on no blocks extracts no text.
    """
    labelled = pages.select("html", "text").dropna()
    chains = labelled.select(
        F.explode(
            map_values(F.struct("html", "text"), _build_labelled_chains, _CHAINS_TYPE)
        ).alias("chain")
    )
    chains = (
        chains.orderBy(F.xxhash64("chain"))
        .limit(max_chains)
        .toArrow()["chain"]
        .combine_chunks()
    )
    return (
        _fit(chains, l2_penalty)
        if len(chains)
        else BlockModel({}, [[0.0, 0.0], [0.0, 0.0]])
    )
