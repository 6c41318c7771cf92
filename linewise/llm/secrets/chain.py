"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from linewise.llm.arrays import group_offsets

OUTSIDE, BEGIN, INSIDE = range(3)
_FORBIDDEN_SCORE = -30.0
_BATCH_TEXTS = 32
_LEARNING_RATE = 0.3
_FEATURE_KEEP_PROB = 0.8


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights`` indexed by (template, slot, tag) and ``transitions`` by (previous tag, next tag).

    Every text is implicitly padded with an ``OUTSIDE`` token at each end.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def tag_scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's emission score for each tag, given its slot in every feature template."""
        return sum(
            table.take(slots, axis=0) for table, slots in zip(self.weights, features)
        )

    def decode(self, scores: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each text, given the number of tokens in each.

        If a token's ``OUTSIDE`` margin exceeds any possible gain from neighbouring tags, it is ``OUTSIDE`` on
        the best path. Such tokens split the chain into independent segments, which Viterbi decodes in one batch.
        """
        candidates = np.flatnonzero(self._gain_bound(scores) >= 0)
        is_text_start = np.zeros(len(scores) + 1, bool)
        is_text_start[group_offsets(token_counts)] = True
        segment_starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | is_text_start[candidates]
        )
        lengths = np.diff(segment_starts, append=len(candidates))
        longest_first = np.argsort(-lengths, kind="stable")
        return self._viterbi(
            scores, candidates[segment_starts][longest_first], lengths[longest_first]
        )

    def _gain_bound(self, scores: np.ndarray) -> np.ndarray:
        """Upper-bound the score lost by retagging a token as ``OUTSIDE`` and a following ``INSIDE`` as ``BEGIN``."""
        transitions = self.transitions
        next_inside_gain = (
            np.roll(scores[:, INSIDE] - scores[:, BEGIN], -1)
            + (transitions[INSIDE] - transitions[BEGIN]).max()
        )
        bounds = []
        for tag in (BEGIN, INSIDE):
            entry_gain = (transitions[:, tag] - transitions[:, OUTSIDE]).max()
            exit_gain = (transitions[tag] - transitions[OUTSIDE])[
                [OUTSIDE, BEGIN]
            ].max()
            continuation_gain = (
                next_inside_gain
                + transitions[tag, INSIDE]
                - transitions[OUTSIDE, BEGIN]
            )
            bounds.append(
                scores[:, tag]
                - scores[:, OUTSIDE]
                + entry_gain
                + np.maximum(exit_gain, continuation_gain)
            )
        return np.maximum(*bounds)

    def _viterbi(
        self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        tags = np.full(len(scores), OUTSIDE)
        if not len(starts):
            return tags
        best_scores = self.transitions[OUTSIDE] + scores[starts]
        backpointers = []
        active_counts = np.searchsorted(-lengths, -np.arange(1, lengths[0]))
        for step, count in enumerate(active_counts, 1):
            path_scores = best_scores[:count, :, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=1))
            best_scores[:count] = (
                path_scores.max(axis=1) + scores[starts[:count] + step]
            )
        current_tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step in range(len(active_counts), 0, -1):
            count = active_counts[step - 1]
            tags[starts[:count] + step] = current_tags[:count]
            current_tags[:count] = backpointers[step - 1][
                np.arange(count), current_tags[:count]
            ]
        tags[starts] = current_tags
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    token_counts: np.ndarray,
    num_slots: int,
    epochs: int,
    seed: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the likelihood of the tags with mini-batch AdaGrad.

    ``features`` has one row of slots per template. Each step applies feature dropout so that the model
    does not rely on any single feature.
    """
    model = LinearChainCRF(np.zeros((len(features), num_slots, 3)), np.zeros((3, 3)))
    model.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    weights = model.weights.reshape(-1, 3)
    rng = np.random.default_rng(seed)
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones((3, 3))
    feature_ids = features.T + num_slots * np.arange(len(features))
    text_offsets = group_offsets(token_counts)
    length_order = np.argsort(token_counts, kind="stable")[
        np.count_nonzero(token_counts == 0) :
    ]
    batches = np.array_split(length_order, -(-len(length_order) // _BATCH_TEXTS))
    for batch_index in rng.permutation(epochs * len(batches)) % len(batches):
        text_indices = batches[batch_index]
        steps = np.arange(token_counts[text_indices].max() + 1)[:, None]
        is_token = steps < token_counts[text_indices]
        token_indices = (text_offsets[text_indices] + steps)[is_token]
        dropout_mask = (
            rng.random((len(token_indices), len(features), 1)) < _FEATURE_KEEP_PROB
        ) / _FEATURE_KEEP_PROB

        scores = np.zeros((*is_token.shape, 3))
        targets = np.zeros((*is_token.shape, 3))
        scores[~is_token], targets[~is_token, OUTSIDE] = [0, -np.inf, -np.inf], 1
        scores[is_token], targets[is_token] = (
            weights[feature_ids[token_indices]] * dropout_mask
        ).sum(axis=1), np.eye(3)[tags[token_indices]]
        marginals, expected_transitions = forward_backward(scores, model.transitions)
        observed_transitions = np.einsum(
            "sti,stj->ij", np.roll(targets, 1, axis=0), targets
        )

        active_ids, inverse_indices = np.unique(
            feature_ids[token_indices], return_inverse=True
        )
        errors = ((targets - marginals)[is_token][:, None, :] * dropout_mask).reshape(
            -1, 3
        )
        gradient = np.column_stack(
            [np.bincount(inverse_indices.ravel(), column) for column in errors.T]
        )
        weight_sq_grads[active_ids] += gradient**2
        weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_ids])
        )
        transition_sq_grads += (observed_transitions - expected_transitions) ** 2
        model.transitions[:] += (
            _LEARNING_RATE
            * (observed_transitions - expected_transitions)
            / np.sqrt(transition_sq_grads)
        )
    return LinearChainCRF(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tag marginals and expected transition counts for ``scores`` indexed by (step, text, tag)."""
    emission_factors = np.exp(scores - scores.max(axis=2, keepdims=True))
    transition_factors = np.exp(transitions)
    forward = np.zeros_like(emission_factors)
    backward = emission_factors.copy()
    forward[0, :, OUTSIDE] = 1
    for step in range(1, len(scores)):
        forward[step] = _normalise_rows(
            forward[step - 1] @ transition_factors * emission_factors[step - 1]
        )
        backward[-step - 1] = _normalise_rows(
            emission_factors[-step - 1] * (backward[-step] @ transition_factors.T)
        )
    joint = forward @ transition_factors * backward
    normaliser = joint.sum(axis=2, keepdims=True)
    return joint / normaliser, transition_factors * np.einsum(
        "sti,stj->ij", forward, backward / normaliser
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
