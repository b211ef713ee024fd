"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import fsum
from typing import NamedTuple

import numpy as np

from fraudmart.llm.optimize import minimize

# Longer sequences are chunked for training, so the whole batch is processed in few vectorized steps.
_TRAINING_SEQUENCE_LENGTH = 48
_MAX_ITERATIONS = 80
_MAX_SCORE = 200.0


class LabelledSequence(NamedTuple):
    """A training sequence with features, an edge type and a label for each position.

    ``ties`` holds the type of the edge that connects each position to the previous one.
    """

    features: Sequence[Sequence[str]]
    ties: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with a separate transition matrix for each edge type.

    Attributes:
        weights: each feature's contribution to the score of the positive label.
        transitions: transition scores, indexed as ``[edge_type][previous_label][label]``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    @classmethod
    def fit(
        cls, sequences: Iterable[LabelledSequence], tie_kinds: int, ridge: float = 0.5
    ) -> LinearChainCRF:
        """Maximize the L2-regularized conditional likelihood, with gradients from forward-backward."""
        chunks = [
            LabelledSequence(
                *(
                    field[start : start + _TRAINING_SEQUENCE_LENGTH]
                    for field in sequence
                )
            )
            for sequence in sequences
            for start in range(0, len(sequence.labels), _TRAINING_SEQUENCE_LENGTH)
        ]
        # The first position and the padding of each chunk use an extra edge type with zero scores.
        shape = (_TRAINING_SEQUENCE_LENGTH, len(chunks))
        edge_types = np.full(shape, tie_kinds)
        labels = np.zeros(shape, np.int64)
        vocab = sorted(
            {name for chunk in chunks for active in chunk.features for name in active}
        )
        name_to_id, cell_ids, feature_ids = (
            {name: idx for idx, name in enumerate(vocab)},
            [],
            [],
        )
        for chunk_idx, chunk in enumerate(chunks):
            edge_types[1 : len(chunk.ties), chunk_idx] = chunk.ties[1:]
            labels[: len(chunk.labels), chunk_idx] = chunk.labels
            for position, active in enumerate(chunk.features):
                cell_ids += [position * len(chunks) + chunk_idx] * len(active)
                feature_ids += sorted(name_to_id[name] for name in active)
        cell_ids, feature_ids = np.array(cell_ids, np.int64), np.array(
            feature_ids, np.int64
        )
        observed = (4 * edge_types + 2 * np.roll(labels, 1, axis=0) + labels).ravel()
        observed = np.bincount(observed, minlength=4 * tie_kinds)[: 4 * tie_kinds]
        transition_ids = (4 * edge_types[..., None] + np.arange(4)).ravel()

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[: len(vocab)]
            transitions = params[len(vocab) :]
            scores = np.bincount(cell_ids, weights[feature_ids], labels.size).reshape(
                shape
            )
            if (
                max(np.abs(scores).max(initial=0), np.abs(transitions).max())
                > _MAX_SCORE
            ):
                return np.inf, params
            potentials = np.exp(np.append(transitions, np.zeros(4))).reshape(-1, 2, 2)[
                edge_types
            ]
            potentials[..., 1] *= np.exp(scores)[..., None]
            log_partition, marginals = _forward_backward(potentials)
            residuals = (marginals[..., 1].sum(axis=2) - labels).ravel()
            expected = np.bincount(transition_ids, marginals.ravel(), 4 * tie_kinds)[
                : 4 * tie_kinds
            ]
            gradient = np.append(
                np.bincount(feature_ids, residuals[cell_ids], len(vocab)),
                expected - observed,
            )
            neg_log_likelihood = (
                log_partition - (scores * labels).sum() - transitions @ observed
            )
            return (
                neg_log_likelihood + ridge / 2 * params @ params,
                gradient + ridge * params,
            )

        params = minimize(
            loss_and_gradient, len(vocab) + 4 * tie_kinds, _MAX_ITERATIONS
        )
        return cls(
            dict(zip(vocab, params.tolist())),
            params[len(vocab) :].reshape(-1, 2, 2).tolist(),
        )

    def decode(
        self, features: Sequence[Sequence[str]], edge_types: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Unknown features are ignored."""
        if not features:
            return []
        get_weight = self.weights.get
        scores = [
            fsum([get_weight(name, 0.0) for name in active]) for active in features
        ]
        best_neg = 0.0
        best_pos = scores[0]
        backpointers = []
        for score, edge_type in zip(scores[1:], edge_types[1:]):
            (t00, t01), (t10, t11) = self.transitions[edge_type]
            backpointers.append(
                (best_pos + t10 > best_neg + t00, best_pos + t11 > best_neg + t01)
            )
            best_neg, best_pos = (
                max(best_neg + t00, best_pos + t10),
                max(best_neg + t01, best_pos + t11) + score,
            )
        labels = [best_pos > best_neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def _forward_backward(potentials: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the log partition function summed over sequences, and the pairwise marginals.

    ``potentials`` is indexed as ``[position, sequence, previous_label, label]``.
    """
    length, batch_size = potentials.shape[:2]
    forward = np.full((length + 1, batch_size, 2), 0.5)
    backward = np.ones((length + 1, batch_size, 2))
    scales = np.empty((length, batch_size, 1))
    for position, potential in enumerate(potentials):
        alpha = (
            forward[position, :, :1] * potential[:, 0]
            + forward[position, :, 1:] * potential[:, 1]
        )
        scales[position] = alpha[:, :1] + alpha[:, 1:]
        forward[position + 1] = alpha / scales[position]
    for position in reversed(range(length)):
        potential = potentials[position]
        beta = backward[position + 1] / scales[position]
        backward[position] = (
            potential[..., 0] * beta[:, :1] + potential[..., 1] * beta[:, 1:]
        )
    marginals = (
        forward[:-1, :, :, None] * potentials * (backward[1:] / scales)[:, :, None, :]
    )
    return float(np.log(scales).sum()), marginals
