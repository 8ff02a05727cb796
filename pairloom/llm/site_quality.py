"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

A classifier estimates the probability that each document is good. Each path's rate of good documents is modelled as
varying around its host's rate, and each host's around the global rate. The variances are estimated over the corpus by
the method of moments, and control how far a sparse site is shrunk towards its parent. The site's rate then replaces
the classifier's prior. All site statistics are grouped sums, so even large hosts are aggregated before the shuffle.
"""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.arrays import array_literal, dot
from pairloom.functions.scaling import clipped_logit
from pairloom.llm.logistic import TEXT_HASH, fit_logistic, labelled_sample, sigmoid
from pairloom.llm.text import DOC_ID, let, text_or_empty, words
from pairloom.operators.lookup import lookup
from pairloom.sources.files import SharedPath
from pairloom.workspace import materialize

# Minimum and maximum weight of the parent-level prior, as an equivalent number of documents.
PRIOR_STRENGTH_RANGE = (1.0, 1e6)

_FEATURES = 9
_PENALTY = 1.0


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model over ``text_features``, with the rate of good documents in its training set."""

    weights: list[float]
    intercept: float
    base_rate: float

    def log_odds(self, text: Column) -> Column:
        return (
            dot(text_features(text), array_literal(np.array(self.weights)))
            + self.intercept
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a single JSON file, which must not already exist."""
        SharedPath(spark, path).publish_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        return cls(**json.loads(SharedPath(spark, path).read_text()))


def text_features(text: Column) -> Column:
    """Build language-agnostic features that separate prose from lists and all-caps, symbol-heavy or repetitive text."""

    def build_features(tokens: Column) -> Column:
        n_words = F.greatest(F.size(tokens), F.lit(1))

        def log_match_rate(pattern: str) -> Column:
            return F.log1p(F.regexp_count(text, F.lit(pattern)) / n_words)

        lines = F.split(text, "\n")
        return F.array(
            F.log(n_words),
            F.log1p(F.length(text) / n_words),
            F.size(F.array_distinct(tokens)) / n_words,
            F.size(
                F.filter(tokens, lambda word, index: word == F.get(tokens, index - 1))
            )
            / n_words,
            F.size(F.filter(tokens, lambda word: F.length(word).between(2, 3)))
            / n_words,
            F.size(F.array_distinct(lines)) / F.size(lines),
            log_match_rate(r"\p{Lu}{2,}"),
            log_match_rate(r"\p{N}+"),
            log_match_rate(r"[^\p{L}\p{M}\p{N}\s.,'-]+"),
        )

    return let(words(text), build_features)


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and first path segment for ``score_quality``. Both are null for a malformed URL."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.split_part(path, F.lit("/"), F.lit(2))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 30_000,
) -> QualityClassifier:
    """Fit on at most ``max_labelled`` distinct texts that ``labels`` marks as good (1) or bad (0) by ``doc_id``.

    Null labels are skipped and conflicting labels are averaged. With no labels, the model predicts 0.5 for every text.
    """
    sample = labelled_sample(documents, labels, [label], max_labelled)
    rows = sorted(
        sample.select(
            TEXT_HASH, F.col("targets")[0], text_features(text_or_empty())
        ).collect()
    )
    if not rows:
        return QualityClassifier([0.0] * _FEATURES, 0.0, 0.5)
    _, targets, features = (np.array(column) for column in zip(*rows))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    *standardized_weights, intercept = fit_logistic(
        (features - mean) / std, targets, _PENALTY
    )
    weights = standardized_weights / std
    base_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    return QualityClassifier(
        weights.tolist(), float(intercept - weights @ mean), float(base_rate)
    )


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``host``, ``path``, the ``with_site_priors`` columns and scores.

    ``text_probability`` is the classifier's prediction, ``quality`` is the posterior under the site's prior, and
    ``kept`` is true if ``quality`` is at least ``threshold``. Null hosts and paths are grouped as separate sites.
    """
    scored = documents.select(
        DOC_ID, host, path, sigmoid(classifier.log_odds(text_or_empty()))
    )
    with_priors = with_site_priors(
        materialize(scored.toDF(DOC_ID, "host", "path", "text_probability"))
    )
    base_log_odds = math.log(classifier.base_rate / (1 - classifier.base_rate))
    quality = sigmoid(
        clipped_logit(F.col("text_probability"))
        - base_log_odds
        + clipped_logit(F.col("path_prior"))
    )
    return with_priors.withColumns({"quality": quality, "kept": quality >= threshold})


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a DataFrame with ``host``, ``path`` and ``text_probability``.

    ``host_prior`` is the posterior mean of the host's rate given its other paths. ``path_prior`` is the posterior mean
    of the path's rate given ``host_prior`` and the path's other documents. Both are leave-one-out estimates, so no
    evidence is counted twice and a document's own score is excluded from its prior.
    """
    size = F.col("size")
    good = F.col("good")
    probability = F.col("text_probability")
    with_site = scored.withColumn("site", F.struct("host", "path"))
    sums = (
        F.count("*").alias("size"),
        F.sum(probability).alias("good"),
        F.sum(probability**2).alias("squares"),
    )
    paths = materialize(
        with_site.groupBy("site").agg(*sums).withColumn("host", F.struct("site.host"))
    )
    params = _variance_components(paths)

    # Between-path variance caps a path's weight in its host's estimate, however many documents the path has.
    weight = size * params.path_strength / (size + params.path_strength)
    paths = paths.withColumns({"weight": weight, "evidence": weight * good / size})
    hosts = paths.groupBy("host").agg(
        F.sum("weight").alias("host_weight"), F.sum("evidence").alias("host_evidence")
    )
    other_evidence, other_weight = (
        F.col(f"host_{name}") - F.col(name) for name in ("evidence", "weight")
    )
    host_prior = _shrink_to_prior(
        other_evidence, other_weight, F.lit(params.mean), params.host_strength
    ).alias("host_prior")
    sites = materialize(
        lookup(paths, materialize(hosts), "host").select(
            "site", "size", "good", host_prior
        )
    )

    path_prior = _shrink_to_prior(
        good - probability, size - 1, F.col("host_prior"), params.path_strength
    )
    return lookup(with_site, sites, "site").select(
        *scored.columns, "host_prior", path_prior.alias("path_prior")
    )


def _shrink_to_prior(
    evidence: Column, weight: Column, prior: Column, strength: float
) -> Column:
    return (evidence + strength * prior) / (weight + strength)


@dataclass(frozen=True)
class _PriorParameters:
    mean: float
    host_strength: float
    path_strength: float


def _variance_components(paths: DataFrame) -> _PriorParameters:
    """Estimate the global rate and the host and path prior strengths with an unbalanced nested ANOVA."""
    size = F.col("size").cast("double")
    good = F.col("good")
    host_terms = {
        "size": size,
        "good": good,
        "squares": F.col("squares"),
        "paths": F.lit(1),
    }
    host_terms |= {"path_fit": good**2 / size, "path_mass": size**2}
    hosts = paths.groupBy("host").agg(
        *(F.sum(value).alias(name) for name, value in host_terms.items())
    )
    global_terms = {name: F.col(name) for name in host_terms} | {
        "hosts": F.lit(1),
        "host_fit": good**2 / size,
    }
    global_terms |= {"host_mass": size**2, "nested_mass": F.col("path_mass") / size}
    totals = hosts.agg(
        *(F.sum(value).alias(name) for name, value in global_terms.items())
    ).first()
    if not totals.size:
        return _PriorParameters(0.5, PRIOR_STRENGTH_RANGE[1], PRIOR_STRENGTH_RANGE[1])

    def nonnegative_ratio(numerator: float, denominator: float) -> float:
        return max(numerator, 0.0) / denominator if denominator > 1e-9 else 0.0

    mean = totals.good / totals.size
    within_var = nonnegative_ratio(
        totals.squares - totals.path_fit, totals.size - totals.paths
    ) or mean * (1 - mean)
    path_excess = (
        totals.path_fit - totals.host_fit - (totals.paths - totals.hosts) * within_var
    )
    between_path_var = nonnegative_ratio(path_excess, totals.size - totals.nested_mass)
    host_excess = totals.host_fit - totals.good * mean - (totals.hosts - 1) * within_var
    host_excess -= (
        totals.nested_mass - totals.path_mass / totals.size
    ) * between_path_var
    between_host_var = nonnegative_ratio(
        host_excess, totals.size - totals.host_mass / totals.size
    )

    def prior_strength(between_var: float) -> float:
        return float(
            np.clip(
                within_var / between_var if between_var else math.inf,
                *PRIOR_STRENGTH_RANGE,
            )
        )

    return _PriorParameters(
        mean, prior_strength(between_host_var), prior_strength(between_path_var)
    )
