"""Multi-label toxicity classification with a classifier chain (Read et al. 2009).

Each category has a linear model over a document's words and the probabilities of the preceding categories. Training
uses out-of-fold predictions for those probabilities, so later models weight them by how well they generalize to
unseen text. Word features are binary, because a few abusive words make even a long document toxic.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.arrays import from_matrix
from pairloom.llm.logistic import TEXT_HASH, labelled_sample
from pairloom.llm.text import let, text_or_empty, words
from pairloom.llm.word_models import (
    WordPresenceMatrix,
    WordModel,
    fit_word_model,
    cluster_by_words,
    group_near_duplicates,
)
from pairloom.operators.lookup import unique_column_name
from pairloom.sources.files import SharedPath
from pairloom.workspace import materialize, release

_SHINGLE_WORDS = 5
_MINHASHES = 4
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class CategoryClassifier:
    """Model for one category: word weights, a weight for each preceding category's probability, and an intercept."""

    category: str
    word_weights: dict[str, float]
    earlier_weights: list[float]
    intercept: float

    def weights(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word weights and dense weights of a ``WordModel`` over ``vocabulary``."""
        word_weights = [self.word_weights.get(word, 0.0) for word in vocabulary]
        return np.array(word_weights), np.array([*self.earlier_weights, self.intercept])


@dataclass(frozen=True)
class ToxicityChain:
    """A chain of fitted category classifiers, applied in order."""

    links: list[CategoryClassifier]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``<category>_probability`` for each category, and ``is_toxic``, true if any exceeds ``threshold``.

        Scores full texts in a single pass with no shuffle. A null or wordless text scores the same as a text with no
        predictive words, and duplicate rows get identical scores.
        """
        vocabulary = sorted(
            {word for classifier in self.links for word in classifier.word_weights}
        )
        weights = [classifier.weights(vocabulary) for classifier in self.links]
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (pa.array(vocabulary, pa.string()), weights)
        )

        @F.arrow_udf("array<double>")
        def run_chain(texts: pa.Array) -> pa.Array:
            return from_matrix(_predict_chain(texts, *broadcast_model.value))

        scores_col = unique_column_name("chain", documents)
        probability_cols = {
            f"{classifier.category}_probability": F.col(scores_col)[i]
            for i, classifier in enumerate(self.links)
        }
        scored_df = documents.withColumn(scores_col, run_chain(_lowercase_words()))
        return scored_df.withColumns(
            probability_cols | {"is_toxic": F.array_max(scores_col) > threshold}
        ).drop(scores_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain to a single JSON file. ``path`` must not already exist."""
        SharedPath(spark, path).publish_text(
            json.dumps(list(map(asdict, self.links)), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        return cls(
            [
                CategoryClassifier(**params)
                for params in json.loads(SharedPath(spark, path).read_text())
            ]
        )


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_labelled: int = 30_000,
    kinds: int = 0,
) -> ToxicityChain:
    """Fit a classifier chain in the order of ``categories``, which are 0/1 columns of ``labels`` keyed by ``doc_id``.

    Labels often consist of a single flag. In that case, ``kinds`` prepends that many subtypes of the last category,
    named ``kind_1`` and so on, found by clustering its positive texts on their predictive words. This needs no word
    list and works in any language. A text with no predictive words has an unknown subtype.

    Training uses at most ``max_labelled`` distinct texts, with all words that are positively associated with a
    category; only that sparse matrix is collected to the driver. Near-duplicate texts share a total sample weight of
    one and are assigned to the same fold. A null label excludes the text from that category's model, and conflicting
    labels are averaged. With no labels, every probability is 0.5 and nothing is flagged.
    """
    if not categories or folds < 2 or kinds < 0:
        raise ValueError(
            "a chain needs a category and at least two folds, and kinds cannot be negative"
        )
    sample_df = labelled_sample(documents, labels, categories, max_labelled)
    features = let(
        _lowercase_words(),
        lambda tokens: F.struct(
            F.array_distinct(tokens).alias("words"), _minhash_signature(tokens)
        ),
    )
    features_df = materialize(
        sample_df.select(TEXT_HASH, "targets", F.inline(F.array(features)))
    )
    rows = features_df.drop("words").toArrow().sort_by(TEXT_HASH)
    targets = (
        pc.list_flatten(rows["targets"]).to_numpy().reshape(len(rows), len(categories))
    )
    group_ids = group_near_duplicates(
        pc.list_flatten(rows["minhashes"]).to_numpy().reshape(len(rows), _MINHASHES)
    )
    sample_weight = 1 / np.bincount(group_ids)[group_ids]
    fold_ids = rows[TEXT_HASH].to_numpy()[group_ids] % folds
    vocabulary, presence = _select_vocabulary(
        features_df, rows[TEXT_HASH], targets, sample_weight
    )
    release(features_df)

    if kinds:
        categories = [*(f"kind_{i + 1}" for i in range(kinds)), *categories]
        targets = np.column_stack(
            [_subtype_targets(presence, targets[:, -1], sample_weight, kinds), targets]
        )
    return ToxicityChain(
        fit_category_classifiers(
            categories, vocabulary, presence, targets, fold_ids, sample_weight
        )
    )


def fit_category_classifiers(
    categories: Sequence[str],
    vocabulary: Sequence[str],
    presence: WordPresenceMatrix,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
) -> list[CategoryClassifier]:
    """Fit one classifier per column of ``targets``. NaN marks a missing label."""
    classifiers = []
    chain_features = np.empty((len(targets), 0))
    for category, labels in zip(categories, targets.T):
        target = np.nan_to_num(labels)
        label_weight = sample_weight * ~np.isnan(labels)
        model = fit_word_model(presence, chain_features, target, label_weight)
        nonzero_weights = {
            vocabulary[word_id]: float(model.word_weights[word_id])
            for word_id in np.flatnonzero(model.word_weights)
        }
        classifiers.append(
            CategoryClassifier(
                category,
                nonzero_weights,
                model.dense_weights[:-1].tolist(),
                float(model.dense_weights[-1]),
            )
        )
        if len(classifiers) == len(categories):
            break

        out_of_fold = np.empty(len(target))
        for fold in np.unique(fold_ids):
            is_held_out = fold_ids == fold
            fold_model = fit_word_model(
                presence, chain_features, target, label_weight * ~is_held_out
            )
            out_of_fold[is_held_out] = fold_model.predict(presence, chain_features)[
                is_held_out
            ]
        chain_features = np.column_stack([chain_features, out_of_fold])
    return classifiers


def _predict_chain(
    texts: pa.ListArray,
    vocabulary: pa.Array,
    weights: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    vocab_indices = pc.index_in(texts.flatten(), vocabulary.cast(texts.type.value_type))
    text_ids = np.repeat(np.arange(len(texts)), texts.value_lengths())[
        np.asarray(vocab_indices.is_valid())
    ]
    word_ids, text_ids = np.divmod(
        np.unique(np.int64(vocab_indices.drop_null()) * len(texts) + text_ids),
        len(texts),
    )
    presence = WordPresenceMatrix(text_ids, word_ids, len(texts), len(vocabulary))
    probabilities = np.empty((len(texts), 0))
    for model_weights in weights:
        probabilities = np.column_stack(
            [probabilities, WordModel(*model_weights).predict(presence, probabilities)]
        )
    return probabilities


def _lowercase_words() -> Column:
    return words(F.lower(text_or_empty()), _ALPHANUMERIC_PATTERN)


def _minhash_signature(tokens: Column) -> Column:
    """Return the MinHash signature of a text's five-word shingles, with one value per seed."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(tokens) - _SHINGLE_WORDS + 1, F.lit(1))
    )
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, _SHINGLE_WORDS))
    )

    def min_hash_per_seed(hashes: Column) -> Column:
        seeds = F.lit(list(range(_MINHASHES)))
        return F.transform(
            seeds,
            lambda seed: F.array_min(
                F.transform(hashes, lambda value: F.xxhash64(seed, value))
            ),
        )

    return let(shingles, min_hash_per_seed).alias("minhashes")


def _select_vocabulary(
    sample_df: DataFrame,
    text_hashes: pa.ChunkedArray,
    targets: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[list[str], WordPresenceMatrix]:
    """Select the vocabulary and build its presence matrix.

    A word is kept if it occurs in at least two texts and its positive rate for some category exceeds the base rate by
    more than one standard error.
    """
    label_weights = sample_weight[:, None] * ~np.isnan(targets)
    base_rates = np.nansum(label_weights * targets, axis=0) / np.maximum(
        label_weights.sum(axis=0), 1e-9
    )
    columns = {
        TEXT_HASH: text_hashes,
        "row": np.arange(len(text_hashes), dtype=np.int32),
    }
    is_associated = F.lit(False)
    for i, (weight, rate) in enumerate(zip(label_weights.T, base_rates)):
        columns |= {
            f"excess{i}": weight * np.nan_to_num(targets[:, i] - rate),
            f"variance{i}": weight * rate * (1 - rate),
        }
        is_associated |= (
            F.round(F.sum(f"excess{i}") - F.sqrt(F.sum(f"variance{i}")), 9) > 0
        )
    words_df = sample_df.join(
        F.broadcast(sample_df.sparkSession.createDataFrame(pa.table(columns))),
        TEXT_HASH,
    )
    words_df = words_df.select(*columns, F.explode("words").alias("word"))
    vocabulary_df = materialize(
        words_df.groupBy("word")
        .agg((is_associated & (F.count("*") > 1)).alias("leans"))
        .filter("leans")
    )
    postings = (
        words_df.join(vocabulary_df, "word")
        .groupBy("word")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    postings = postings.toArrow().sort_by("word")
    text_ids, word_ids = (
        func(postings["rows"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    return postings["word"].to_pylist(), WordPresenceMatrix(
        text_ids, word_ids, len(text_hashes), len(postings)
    )


def _subtype_targets(
    presence: WordPresenceMatrix,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    kinds: int,
) -> np.ndarray:
    """Return one target column per subtype: a text's label for its own subtype, 0 for the rest, NaN if unknown."""
    target = np.nan_to_num(labels)
    label_weight = sample_weight * ~np.isnan(labels)
    has_weight = (
        fit_word_model(
            presence, np.empty((len(target), 0)), target, label_weight
        ).word_weights
        > 0
    )
    is_predictive = has_weight & (
        presence.per_word(label_weight * (2 * target - 1)) > 0
    )
    subtype = cluster_by_words(presence, is_predictive, label_weight * target, kinds)[
        :, None
    ]
    return np.where(
        (subtype < 0) & (labels[:, None] > 0),
        np.nan,
        labels[:, None] * (subtype == np.arange(kinds)),
    )
