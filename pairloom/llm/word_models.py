"""Sparse bag-of-words models fitted on a bounded sample of labelled texts. The vocabulary size is never capped."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from pairloom.llm.logistic import fit_logistic

# Per-word L1 penalty: a base value plus a term proportional to the square root of the number of negative texts that
# contain the word. To get a nonzero weight, a word needs two positive texts that no other feature explains, and a
# common word needs far more than would occur by chance.
_BASE_PENALTY = 0.6
_PENALTY_PER_STD_ERROR = 0.5
_RIDGE = 0.1
_TOLERANCE = 0.01


@dataclass(frozen=True)
class WordPresenceMatrix:
    """Binary ``text_count`` x ``word_count`` document-term matrix in sparse COO format, sorted by word."""

    texts: np.ndarray
    words: np.ndarray
    text_count: int
    word_count: int

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words, text_values[self.texts], self.word_count).astype(
            float
        )

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, word_values[self.words], self.text_count).astype(
            float
        )

    def holders(self, word_id: int) -> np.ndarray:
        return self.texts[self._starts[word_id] : self._starts[word_id + 1]]

    @cached_property
    def _starts(self) -> np.ndarray:
        return self.words.searchsorted(np.arange(self.word_count + 1))


@dataclass(frozen=True)
class WordModel:
    """Logistic regression with one weight per word. ``dense_weights`` covers the other features, intercept last."""

    word_weights: np.ndarray
    dense_weights: np.ndarray

    def predict(
        self, presence: WordPresenceMatrix, dense_features: np.ndarray
    ) -> np.ndarray:
        return _probability(
            presence.per_text(self.word_weights)
            + _dense_log_odds(dense_features, self.dense_weights)
        )


def fit_word_model(
    presence: WordPresenceMatrix,
    dense_features: np.ndarray,
    target: np.ndarray,
    sample_weight: np.ndarray,
) -> WordModel:
    """Fit a non-negative lasso by coordinate descent (Friedman et al., 2010), weighting texts by ``sample_weight``.

    Words that only co-occur with predictive ones, such as stop words of the same language, keep a weight of 0. The
    model therefore has no more words than the sample has texts, and noise does not inflate scores of long documents.
    """
    penalty = _BASE_PENALTY + _PENALTY_PER_STD_ERROR * np.sqrt(
        presence.per_word(sample_weight * (1 - target))
    )
    weights = np.zeros(presence.word_count)
    dense_weights = None
    max_step = np.inf
    while True:
        word_log_odds = presence.per_text(weights)
        dense_weights = fit_logistic(
            dense_features, target, _RIDGE, sample_weight, word_log_odds, dense_weights
        )
        if max_step <= _TOLERANCE:
            return WordModel(weights, dense_weights)
        log_odds = word_log_odds + _dense_log_odds(dense_features, dense_weights)
        max_step = 0.0
        scaled_gradient = (
            presence.per_word(sample_weight * (target - _probability(log_odds)))
            / penalty
        )
        active_set = np.flatnonzero((weights > 0) | (scaled_gradient > 1))
        for word_id in active_set[
            np.argsort(-scaled_gradient[active_set], kind="stable")
        ]:
            text_ids = presence.holders(word_id)
            predicted = _probability(log_odds[text_ids])
            text_weights = sample_weight[text_ids]
            gradient = text_weights @ (target[text_ids] - predicted) - penalty[word_id]
            curvature = text_weights @ (predicted * (1 - predicted))
            # Damping the Newton step with log1p guarantees that the loss decreases.
            step = max(
                np.sign(gradient) * np.log1p(abs(gradient) / max(curvature, 1e-9)),
                -weights[word_id],
            )
            weights[word_id] += step
            log_odds[text_ids] += step
            max_step = max(max_step, abs(step))


def cluster_by_words(
    presence: WordPresenceMatrix,
    word_mask: np.ndarray,
    sample_weight: np.ndarray,
    num_clusters: int,
) -> np.ndarray:
    """Run spherical k-means on the words in ``word_mask`` and return the cluster id of each text.

    Texts with zero weight or none of those words get -1. Each cluster is seeded from the most common word among texts
    with zero similarity to all earlier clusters. Texts that remain dissimilar to every cluster go to the last one.
    """
    normalized_weight = (
        sample_weight
        / np.sqrt(np.maximum(presence.per_text(word_mask), 1))
        * (presence.per_text(word_mask) > 0)
    )

    def centroid_similarity(is_member: np.ndarray) -> np.ndarray:
        centroid = word_mask * presence.per_word(normalized_weight * is_member)
        return presence.per_text(centroid / (np.linalg.norm(centroid) or 1))

    scores = np.zeros((num_clusters, presence.text_count))
    for cluster_scores in scores:
        support = word_mask * presence.per_word(normalized_weight * ~scores.any(axis=0))
        if support.any():
            cluster_scores[:] = centroid_similarity(
                np.isin(
                    np.arange(presence.text_count), presence.holders(support.argmax())
                )
            )
    objective = -np.inf
    while (
        new_objective := normalized_weight @ scores.max(axis=0)
    ) > objective + _TOLERANCE:
        objective, assignments = new_objective, np.where(
            scores.any(axis=0), scores.argmax(axis=0), num_clusters - 1
        )
        scores = np.array(
            [
                centroid_similarity(assignments == cluster_id)
                for cluster_id in range(num_clusters)
            ]
        )
    return np.where(normalized_weight > 0, assignments, -1)


def group_near_duplicates(minhashes: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component, linking rows that agree on two MinHashes."""
    bands = [
        np.unique_inverse(first ^ second).inverse_indices
        for first, second in combinations(minhashes.T, 2)
    ]
    group_ids = np.arange(len(minhashes))
    prev_group_ids = None
    while not np.array_equal(group_ids, prev_group_ids):
        prev_group_ids = group_ids
        for band in bands:
            bucket_min = np.full(len(group_ids), len(group_ids))
            np.minimum.at(bucket_min, band, group_ids)
            group_ids = group_ids[bucket_min[band]]
    return group_ids


def _dense_log_odds(dense_features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return dense_features @ weights[:-1] + weights[-1]


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
