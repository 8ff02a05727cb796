"""Small logistic regression models, fitted on a bounded sample of labelled documents and applied as Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.llm.text import DOC_ID, TEXT, text_or_empty
from pairloom.workspace import materialize

TEXT_HASH = "text_hash"
_TOLERANCE = 1e-7
_MAX_LOG_ODDS = 30.0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, target_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct labelled texts, returning ``text``, ``text_hash`` and a ``targets`` array.

    Rows are sampled by hash. Each target is the fraction of a text's labels that are 1, or null if all are null.
    Texts are deduplicated so that duplicates neither get extra weight nor leak across a train/test split.
    """
    label_means = [
        F.avg(F.col(name).cast("double")).alias(f"target{n}")
        for n, name in enumerate(target_cols)
    ]
    doc_labels = (
        labels.dropna(subset=DOC_ID)
        .dropna("all", subset=target_cols)
        .groupBy(DOC_ID)
        .agg(*label_means)
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(max_rows)
    texts = documents.select(DOC_ID, text_or_empty().alias(TEXT)).withColumn(
        TEXT_HASH, F.xxhash64(TEXT)
    )

    labelled_df = texts.drop(TEXT).join(F.broadcast(sampled_labels), DOC_ID).distinct()
    target_means = F.array(*(F.avg(name) for name in doc_labels.columns[1:]))
    deduplicated_df = labelled_df.groupBy(TEXT_HASH).agg(
        F.min(DOC_ID).alias(DOC_ID), target_means.alias("targets")
    )
    sample_df = materialize(deduplicated_df.orderBy(TEXT_HASH).limit(max_rows))
    return (
        texts.join(F.broadcast(sample_df), [DOC_ID, TEXT_HASH]).drop(DOC_ID).distinct()
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
    offsets: np.ndarray | float = 0.0,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method. Return the weights followed by the intercept.

    Targets may be fractional. Rows are weighted by ``sample_weight``, and ``offsets`` are added to their log-odds. The
    intercept is lightly penalised too, so a single-class or empty sample still gives a finite model.
    """
    design_matrix = np.column_stack([features, np.ones(len(targets))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights + offsets
        return (
            np.sum(sample_weight * (np.logaddexp(0, log_odds) - targets * log_odds))
            + penalties @ weights**2 / 2
        )

    weights = (
        np.zeros(design_matrix.shape[1]) if initial_weights is None else initial_weights
    )
    while True:
        probabilities = 0.5 + 0.5 * np.tanh((design_matrix @ weights + offsets) / 2)
        gradient = (
            design_matrix.T @ (sample_weight * (probabilities - targets))
            + penalties * weights
        )
        hessian = (
            design_matrix.T * sample_weight * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            gradient @ step > _TOLERANCE
            and compute_loss(weights - step) >= current_loss
        ):
            step /= 2
        if gradient @ step <= _TOLERANCE:
            return weights
        weights = weights - step


def sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1
        + F.exp(
            -F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))
        )
    )
