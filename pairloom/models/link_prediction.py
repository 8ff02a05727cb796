"""Supervised link prediction: learn a relation, such as "drug treats condition", from curated links."""

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import X, Y
from pairloom.functions.scores import DEFAULT_SCORES
from pairloom.sources.files import SharedPath
from pairloom.workspace import materialize

LABEL = "label"
HELD_OUT = "held_out"
PROBABILITY = "probability"
FEATURES = ("fx", "fy", "fxy", *(score.raw_name for score in DEFAULT_SCORES))


@dataclass(frozen=True)
class LinkPredictions:
    """All examples with their predicted ``probability``, and evaluation metrics (``quality``) on the held-out set."""

    pairs: DataFrame
    quality: dict[str, float | None]


def predict_links(examples: DataFrame, output_dir: str) -> LinkPredictions:
    """Train a logistic regression of ``label`` on the pairs not ``held_out``, then score all pairs.

    The features are the counts and raw scores. The model is saved to ``<output_dir>/model``, and its metrics to
    ``<output_dir>/quality.json``. If either class is missing from the training set, no model is trained or saved,
    and every pair is scored with the training set's positive rate.
    """
    spark = examples.sparkSession
    examples = materialize(examples.withColumn("target", F.col(LABEL).cast("double")))
    training = examples.filter(~F.col(HELD_OUT))
    prior = training.agg(F.avg("target")).first()[0] or 0.0
    if 0 < prior < 1:
        model = _build_pipeline().fit(training)
        model.save(f"{output_dir}/model")
        scored = materialize(apply_link_model(model, examples))
    else:
        scored = examples.withColumn(PROBABILITY, F.lit(prior))
    metrics = _evaluate_predictions(scored.filter(HELD_OUT), prior)
    SharedPath(spark, f"{output_dir}/quality.json").publish_text(
        json.dumps(metrics, indent=2)
    )
    return LinkPredictions(scored.select(X, Y, LABEL, HELD_OUT, PROBABILITY), metrics)


def apply_link_model(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add the predicted link ``probability`` to pairs that have counts and raw scores."""
    return model.transform(pairs).select(
        *pairs.columns, vector_to_array(F.col("chances"))[1].alias(PROBABILITY)
    )


def _build_pipeline() -> Pipeline:
    # Counts and scores span many orders of magnitude; the small offset keeps the logarithm of a zero score finite.
    log_features = {f"log_{name}": f"ln({name} + 1e-6)" for name in FEATURES}
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in log_features.items()
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            VectorAssembler(inputCols=list(log_features), outputCol="features"),
            LogisticRegression(
                labelCol="target", probabilityCol="chances", regParam=1e-3, maxIter=50
            ),
        ]
    )


def _evaluate_predictions(held_out: DataFrame, prior: float) -> dict[str, float | None]:
    target = F.col("target")
    metrics = held_out.agg(
        F.count("*").alias("rows"),
        F.count_if(LABEL).alias("true_labels"),
        F.avg((F.col(PROBABILITY) - target) ** 2).alias("squared_error"),
        F.avg((prior - target) ** 2).alias("squared_error_of_training_share"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=PROBABILITY, labelCol="target"
    )
    auc = (
        evaluator.evaluate(held_out) if 0 < metrics.true_labels < metrics.rows else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
