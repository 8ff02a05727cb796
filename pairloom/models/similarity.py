"""Predict the fused similarity of two nodes from per-node features, without using their co-occurrence count.

A node's features are its sparse vector of scores with its known neighbours, and the embedding of its description. The
model is a ridge regression on the two vectors' mean scores, their interactions, and the embeddings' cosine similarity.
Each endpoint's entry for the other endpoint is excluded to prevent target leakage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import EMBEDDING, NODE, X, Y
from pairloom.functions.arrays import cosine, weighted_sum
from pairloom.functions.scaling import clipped_logit
from pairloom.operators.cooccurrence import symmetrize_pairs
from pairloom.operators.dictionary import encode
from pairloom.operators.fusion import SIMILARITY
from pairloom.operators.lookup import join_pair_endpoints
from pairloom.operators.vectors import SIZE, vector_blocks, vectors_to_edges
from pairloom.sources.files import SharedPath, published_folder
from pairloom.workspace import run_concurrently, materialize

PREDICTED = "predicted_score"

_RIDGE = 0.005
_TABLES = ("dictionary", "vectors", "embeddings")
_REGRESSION = "regression"


@dataclass(frozen=True)
class SimilarityModel:
    """Node features keyed by the encoded IDs in ``dictionary``, and the regression model if one could be fitted."""

    dictionary: DataFrame
    vectors: DataFrame
    embeddings: DataFrame
    regression: LinearRegressionModel | None

    @classmethod
    def train(
        cls,
        edges: DataFrame,
        score_names: Sequence[str],
        dictionary: DataFrame,
        embeddings: DataFrame,
        path: str,
    ) -> "SimilarityModel":
        """Train on encoded ``edges`` with the given scores and ``sim_score``, and save the model to a new directory.

        ``embeddings`` is keyed by the original ``node_id``, and need not cover all nodes.
        """
        spark = edges.sparkSession
        vectors = vector_blocks(
            symmetrize_pairs(edges), dictionary.count(), score_names
        )
        known_embeddings = embeddings.select(NODE, EMBEDDING).join(
            dictionary.toDF(NODE, "number"), NODE, "left_semi"
        )
        tables = (
            dictionary,
            vectors,
            encode(known_embeddings, dictionary, NODE, skewed=False),
        )
        with published_folder(spark, path) as staging:
            run_concurrently(
                spark,
                *(
                    partial(df.write.parquet, f"{staging}/{name}")
                    for name, df in zip(_TABLES, tables)
                ),
            )
            examples = materialize(
                cls.load(spark, staging)._with_features(edges.select(X, Y, SIMILARITY))
            )
            if examples.agg(F.max(SIMILARITY) > F.min(SIMILARITY)).first()[0]:
                model = LinearRegression(
                    labelCol=SIMILARITY, predictionCol=PREDICTED, regParam=_RIDGE
                ).fit(examples)
                model.save(f"{staging}/{_REGRESSION}")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SimilarityModel":
        regression_path = SharedPath(spark, path) / _REGRESSION
        regression = (
            LinearRegressionModel.load(str(regression_path))
            if regression_path.exists()
            else None
        )
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES), regression
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_score`` to pairs of encoded node IDs. The score is 0 if no regression was fitted."""
        if self.regression is None:
            return pairs.withColumn(PREDICTED, F.lit(0.0))
        return self.regression.transform(self._with_features(pairs)).select(
            *pairs.columns, PREDICTED
        )

    @cached_property
    def _width(self) -> int:
        """The number of scores per neighbour."""
        return (self.vectors.agg(F.max(SIZE)).first()[0] or 0) // max(
            self.dictionary.count(), 1
        ) or 1

    def _with_features(self, pairs: DataFrame) -> DataFrame:
        scores = [F.col("scores")[i] for i in range(self._width)]
        terms = F.array(F.lit(1.0), *scores, *map(clipped_logit, scores))
        entries = vectors_to_edges(self.vectors, self._width).select(
            X, Y, terms.alias("own")
        )
        size = 2 * self._width + 1
        totals = entries.groupBy(F.col(X).alias(NODE)).agg(
            weighted_sum("own", "1", size).alias("totals")
        )
        nodes = materialize(
            totals.join(self.embeddings, NODE, "full").select(
                NODE, F.struct("totals", EMBEDDING)
            )
        )
        joined = join_pair_endpoints(
            pairs, nodes.toDF(X, "x"), nodes.toDF(Y, "y")
        ).join(entries, [X, Y], "left")

        def summarize(endpoint: str) -> Column:
            """Return a has-neighbours flag, log degree, and mean scores and log-odds, excluding the pair's own edge."""
            degree, *sums = (
                F.col(endpoint)["totals"][i] - F.nvl(F.col("own")[i], F.lit(0.0))
                for i in range(size)
            )
            values = (
                (degree > 0).cast("double"),
                F.log1p(degree),
                *(F.try_divide(total, degree) for total in sums),
            )
            return F.array(*(F.nvl(value, F.lit(0.0)) for value in values))

        cosine_similarity = F.nvl(
            cosine(F.col("x")[EMBEDDING], F.col("y")[EMBEDDING]), F.lit(0.0)
        )
        summarized = joined.withColumns(
            {"likeness": cosine_similarity, "x": summarize("x"), "y": summarize("y")}
        )
        interactions = (
            F.zip_with("x", "y", combine)
            for combine in (lambda a, b: F.least(a, b), lambda a, b: a * b)
        )
        features = array_to_vector(
            F.concat("x", "y", *interactions, F.array("likeness"))
        )
        return summarized.select(*pairs.columns, features.alias("features"))


def evaluate_predictions(
    predictions: DataFrame, held_out_col: str
) -> dict[str, float | None]:
    """Return the held-out mean squared error of the model and of a baseline that predicts the training mean."""
    train_mean = (
        predictions.filter(~F.col(held_out_col)).agg(F.avg(SIMILARITY)).scalar()
    )
    errors = (
        F.avg((F.col(SIMILARITY) - prediction) ** 2)
        for prediction in (F.col(PREDICTED), train_mean)
    )
    metrics = predictions.filter(held_out_col).agg(F.count("*"), *errors)
    return (
        metrics.toDF("held_out_rows", "mean_squared_error", "baseline_error")
        .first()
        .asDict()
    )
