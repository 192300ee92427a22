"""A semi-Markov conditional random field.

A labelling segments a token sequence into entities of bounded length and single outside tokens. Its
score is the sum of each entity's span-level feature weights for that entity's label, plus a
transition weight for each pair of adjacent entities. Outside tokens score 0.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

from filequay.llm.texts import segment_ids, concat_ranges
from filequay.llm.training import minimize

OUTSIDE = -1

# A feature absent from the gold entities gets a weight only if it occurs in this many candidates.
MIN_FEATURE_COUNT = 40

L2_PENALTY = 1e-3


@dataclass(frozen=True)
class Segments:
    """Candidate entities sorted by start, each with a token range and a row of feature hashes."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A semi-Markov CRF model. ``weights`` has a column per label and a row per known feature.

    Each column of :attr:`Segments.features` also has a fallback row for rare and unseen values.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        rows = np.empty(features.shape, np.int32)
        for template, hashes in enumerate(features.T):
            indices = np.searchsorted(self.features, hashes)
            is_known = self.features.take(indices, mode="clip") == hashes
            rows[:, template] = np.where(
                is_known, indices, len(self.features) + template
            )
        return rows

    def best_labelling(
        self, candidates: Iterable[Segments]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, end, label)`` for each entity in the highest-scoring labelling.

        Uses Viterbi decoding over segments. A candidate is pruned only if no transitions could
        offset its score, so the result is exact. A path is a score and a linked list of entities.
        """
        by_score = itemgetter(0)
        max_gain = 2 * max(self.transitions.max(), 0)
        outside, paths_by_end = (0.0, None), {}
        for segments in candidates:
            scores = self.weights[self.rows_of(segments.features)].sum(axis=1)
            for index, label in np.argwhere(scores + max_gain > 0).tolist():
                start, end = int(segments.starts[index]), int(segments.ends[index])
                for prev_end in sorted(pos for pos in paths_by_end if pos < start):
                    outside = max(
                        outside, *paths_by_end.pop(prev_end).values(), key=by_score
                    )
                adjacent = [
                    (total + self.transitions[prev_label, label], backpointer)
                    for prev_label, (total, backpointer) in paths_by_end.get(
                        start, {}
                    ).items()
                ]
                total, backpointer = max([outside, *adjacent], key=by_score)
                path = total + scores[index, label], ((start, end, label), backpointer)
                best_by_label = paths_by_end.setdefault(end, {})
                best_by_label[label] = max(
                    best_by_label.get(label, path), path, key=by_score
                )

        active_paths = [
            path for paths in paths_by_end.values() for path in paths.values()
        ]
        entities, (_, backpointer) = [], max([outside, *active_paths], key=by_score)
        while backpointer:
            entity, backpointer = backpointer
            entities.append(entity)
        return entities[::-1]


def compute_marginals(
    seq_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's marginal probability per label, and the expected transition counts.

    Runs forward-backward on a batch of short sequences, with the outside label last. Shorter
    sequences are padded with outside tokens, which does not affect the result.
    """
    n = seq_ids.max() + 1
    length = ends.max()
    max_span = (ends - starts).max()
    n_labels = scores.shape[1]
    potentials = np.exp(scores)
    trans_potentials = np.exp(np.pad(transitions, (0, 1)))
    spans = np.zeros((length, max_span, n, n_labels + 1))
    spans[starts, ends - starts - 1, seq_ids, :n_labels] = potentials
    spans[:, 0, :, OUTSIDE] = 1

    alpha, beta, alpha_start, beta_start = np.zeros(
        (4, length + max_span + 1, n, n_labels + 1)
    )
    alpha[0, :, OUTSIDE], beta[length] = 1, 1
    for pos in range(length):
        alpha_start[pos] = alpha[pos] @ trans_potentials
        alpha[pos + 1 : pos + 1 + max_span] += alpha_start[pos] * spans[pos]
    for pos in reversed(range(length)):
        beta_start[pos] = (spans[pos] * beta[pos + 1 : pos + 1 + max_span]).sum(axis=0)
        beta[pos] = beta_start[pos] @ trans_potentials.T

    normalizers = alpha[length].sum(axis=1, keepdims=True)
    context_weights = (
        alpha_start[starts, seq_ids] * beta[ends, seq_ids] / normalizers[seq_ids]
    )
    counts = (
        np.tensordot(alpha / normalizers, beta_start, axes=([0, 1], [0, 1]))
        * trans_potentials
    )
    return potentials * context_weights[:, :n_labels], counts[:n_labels, :n_labels]


def fit_crf(
    segments: Segments,
    sequence_ids: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    steps: int,
) -> SemiMarkovCrf:
    """Fit a CRF by maximising the conditional likelihood of ``labels``.

    ``labels`` holds each candidate's gold label, or ``OUTSIDE``. ``sequence_ids`` maps each
    candidate to its short training sequence and must be in ascending order.
    """

    def get_frequent(hashes: np.ndarray, min_count: int) -> np.ndarray:
        distinct, counts = np.unique(hashes, return_counts=True)
        return distinct[counts >= min_count]

    common = [get_frequent(hashes, MIN_FEATURE_COUNT) for hashes in segments.features.T]
    features = np.union1d(
        np.concatenate(common), get_frequent(segments.features[labels != OUTSIDE], 2)
    )
    n_rows = len(features) + segments.features.shape[1]
    model = SemiMarkovCrf(
        features, np.zeros((n_rows, n_labels)), np.zeros((n_labels, n_labels))
    )
    all_rows = model.rows_of(segments.features)
    _, offsets, sizes = np.unique(sequence_ids, return_index=True, return_counts=True)

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        indices = concat_ranges(offsets[batch], sizes[batch])
        seq_ids = segment_ids(sizes[batch])
        rows = all_rows[indices]
        seq_starts = segments.starts[offsets[batch]][seq_ids]
        starts = segments.starts[indices] - seq_starts
        ends = segments.ends[indices] - seq_starts
        scores = sum(model.weights.take(template, axis=0) for template in rows.T)
        errors, trans_grad = compute_marginals(
            seq_ids, starts, ends, scores, model.transitions
        )

        gold = np.flatnonzero(labels[indices] != OUTSIDE)
        gold_labels = labels[indices[gold]]
        errors[gold, gold_labels] -= 1
        adjacent = (seq_ids[gold[1:]] == seq_ids[gold[:-1]]) & (
            starts[gold[1:]] == ends[gold[:-1]]
        )
        np.subtract.at(
            trans_grad, (gold_labels[:-1][adjacent], gold_labels[1:][adjacent]), 1
        )

        has_error = np.abs(errors).max(axis=1) > 1e-5
        weight_grad = np.column_stack(
            [
                np.bincount(
                    rows[has_error].ravel(), np.repeat(error, rows.shape[1]), n_rows
                )
                for error in errors[has_error].T
            ]
        )
        return [
            weight_grad / len(batch) + L2_PENALTY * model.weights,
            trans_grad / len(batch) + L2_PENALTY * model.transitions,
        ]

    parameters = [model.weights, model.transitions]
    minimize(
        parameters, compute_gradients, len(offsets), steps, batch_size=32, rate=0.15
    )
    # Round to multiples of 2**-16 so path scores sum exactly and a text's predicted spans do not
    # depend on which block it is in.
    return SemiMarkovCrf(
        features, *(np.round(values * 2**16) / 2**16 for values in parameters)
    )
