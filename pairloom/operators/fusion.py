"""Fuse several scaled scores into one similarity: the first principal component of their standardized log-odds.

Fitting takes one aggregation for the means and covariances, and an eigendecomposition of a matrix with one row per
score. Applying the model is plain column arithmetic.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import quoted
from pairloom.functions.scaling import clipped_logit
from pairloom.operators.moments import compute_moments
from pairloom.sources.files import SharedPath
from pairloom.workspace import create_small_table

SIMILARITY = "sim_score"

_ZERO_LOADING = 1e-9


@dataclass(frozen=True)
class FusionModel:
    """Each score's log-odds mean, sample standard deviation (0 for a constant score) and PCA loading."""

    names: list[str]
    means: list[float]
    stddevs: list[float]
    loadings: list[float]
    explained_share: float
    edges: int

    def standardize(self, edges: DataFrame) -> DataFrame:
        """Add each score's standardized log-odds as ``<name>_z``."""
        return self._add(
            edges,
            {
                f"{name}_z": z_score
                for name, z_score in zip(self.names, self._standardized())
            },
        )

    def transform(self, edges: DataFrame, keep_z: bool = False) -> DataFrame:
        """Add ``sim_score`` and, if ``keep_z`` is set, the standardized columns it is computed from."""
        similarity = sum(
            z_score * loading
            for z_score, loading in zip(self._standardized(), self.loadings)
        )
        return self._add(
            self.standardize(edges) if keep_z else edges, {SIMILARITY: similarity}
        )

    def _standardized(self) -> list[Column]:
        logit_stats = zip(logit_columns(self.names), self.means, self.stddevs)
        return [
            (logit - mean) / stddev if stddev else F.lit(0.0)
            for logit, mean, stddev in logit_stats
        ]

    def _add(self, edges: DataFrame, columns: dict[str, Column]) -> DataFrame:
        if conflicts := {name.lower() for name in self.names} & {
            name.lower() for name in columns
        }:
            raise ValueError(
                f"fusion would overwrite the score {', '.join(sorted(conflicts))}"
            )
        return edges.withColumns(columns)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row of fitted parameters per score, or no rows if there were too few edges to fit."""
        rows = zip(
            self.names,
            self.means,
            self.stddevs,
            self.loadings,
            [self.explained_share] * len(self.names),
        )
        schema = "score string, logit_mean double, logit_stddev double, loading double, explained_share double"
        return create_small_table(spark, list(rows) if self.edges > 1 else [], schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file, which must not already exist."""
        SharedPath(spark, path).publish_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FusionModel":
        return cls(**json.loads(SharedPath(spark, path).read_text()))


def logit_columns(names: Sequence[str]) -> list[Column]:
    """Return the clipped log-odds of the named scaled scores."""
    return [clipped_logit(F.col(quoted(name))) for name in names]


def add_logits(edges: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each scaled score's clipped log-odds as ``<name>_logit``."""
    return edges.withColumns(
        {f"{name}_logit": logit for name, logit in zip(names, logit_columns(names))}
    )


def fit_fusion(
    edges: DataFrame, names: Sequence[str], weight_col: str | None = None
) -> FusionModel:
    """Fit a fusion model on the named scores. ``weight_col`` holds the number of edges each row represents.

    The component's sign is chosen so that the sum of its loadings is positive or, if that sum is 0, so that the
    first nonzero loading is positive.
    """
    num_scores = len(names)
    columns = [f"logit{i}" for i in range(num_scores)]
    logits = edges.select(*logit_columns(names), weight_col or F.lit(1)).toDF(
        *columns, "weight"
    )
    count, means, covariance = compute_moments(logits, columns, weight_col and "weight")
    stddevs = np.sqrt(np.diag(covariance))
    varying = np.flatnonzero(stddevs)
    loadings = np.zeros(num_scores)
    explained_share = 0.0
    if len(varying):
        correlation = covariance[np.ix_(varying, varying)] / np.outer(
            stddevs[varying], stddevs[varying]
        )
        variances, components = np.linalg.eigh(correlation)
        component = components[:, -1]
        sign_ref = next(
            value
            for value in (component.sum(), *component)
            if abs(value) > _ZERO_LOADING
        )
        loadings[varying], explained_share = component * np.sign(sign_ref), float(
            variances[-1] / len(varying)
        )
    return FusionModel(
        list(names),
        means.tolist(),
        stddevs.tolist(),
        loadings.tolist(),
        explained_share,
        count,
    )


def fuse_scores(edges: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fit on ``edges`` and add ``sim_score``, which is 0 if there are fewer than two edges or no score varies."""
    return fit_fusion(edges, names).transform(edges)
