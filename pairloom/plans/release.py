"""Prepare counts for external sharing: suppress rare nodes and pairs, and add noise to all other counts.

Each published count is sampled from a Poisson distribution whose mean is the true count. The sample depends only on a
secret seed and on what is counted, so reruns are deterministic and two releases cannot be averaged to remove the
noise. This masks small groups but does not guarantee differential privacy.
"""

from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import COHORT, FREQUENCY, NODE, X, Y
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.lookup import join_pair_endpoints
from pairloom.sources.files import published_folder
from pairloom.workspace import run_concurrently

PUBLISHED_COUNT = "published_count"

_DRAW_DIGITS = 13
# A uniform draw with _DRAW_DIGITS hex digits always maps to a value within this many standard deviations of the mean.
_TAIL_STDDEVS = 14


@dataclass(frozen=True)
class CountRelease:
    """The noisy ``published_count`` of the cohort, each node and each pair. Stores neither true counts nor the seed."""

    cohort: DataFrame
    nodes: DataFrame
    pairs: DataFrame

    @classmethod
    def of(
        cls, counts: Cooccurrence, seed: int | str, max_withheld: int = 10
    ) -> "CountRelease":
        """Build a release of the nodes and pairs whose true count exceeds ``max_withheld``. Keep ``seed`` secret."""
        counts.require_one_cohort()
        cohort = counts.nodes.agg(F.coalesce(F.max(COHORT), F.lit(0)).alias(COHORT))
        return cls(
            cohort.select(_add_poisson_noise(seed, COHORT)),
            counts.nodes.filter(F.col(FREQUENCY) > max_withheld).select(
                NODE, _add_poisson_noise(seed, FREQUENCY, NODE)
            ),
            counts.observed(max_withheld + 1).select(
                X, Y, _add_poisson_noise(seed, "fxy", X, Y)
            ),
        )

    def save(self, folder: str) -> "CountRelease":
        """Write the tables atomically to a new folder and return the saved release."""
        spark, tables = self.cohort.sparkSession, vars(self).items()
        with published_folder(spark, folder) as staging_dir:
            run_concurrently(
                spark,
                *(
                    partial(table.write.parquet, f"{staging_dir}/{name}")
                    for name, table in tables
                ),
            )
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CountRelease":
        return cls(
            *(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls))
        )

    def pair_counts(self) -> DataFrame:
        """Return each published pair with its four published counts."""
        endpoint_counts = self.nodes.toDF(X, "published_fx"), self.nodes.toDF(
            Y, "published_fy"
        )
        pairs = join_pair_endpoints(
            self.pairs.toDF(X, Y, "published_fxy"), *endpoint_counts
        )
        pairs = pairs.withColumn("published_n", self.cohort.scalar())
        return pairs.select(
            X, Y, *(f"published_{count_col}" for count_col in ("fx", "fy", "fxy", "n"))
        )


def _add_poisson_noise(seed: int | str, count_col: str, *key_cols: str) -> Column:
    digest = F.sha2(F.to_json(F.struct(F.lit(str(seed)).alias("seed"), *key_cols)), 256)
    uniform_draw = (
        F.conv(F.left(digest, F.lit(_DRAW_DIGITS)), 16, 10).cast("double") + 0.5
    ) / 16**_DRAW_DIGITS

    @F.arrow_udf("long")
    def poisson_quantiles_udf(means: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array(poisson_quantiles(np.asarray(means), np.asarray(draws)))

    return poisson_quantiles_udf(count_col, uniform_draw).alias(PUBLISHED_COUNT)


def poisson_quantiles(means: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Evaluate the Poisson inverse CDF element-wise at ``probabilities`` for integer ``means``."""
    quantiles = np.zeros(len(means), np.int64)
    sort_order = np.argsort(means)
    unique_means, group_starts = np.unique(means[sort_order], return_index=True)
    for mean, indices in zip(
        unique_means.tolist(), np.split(sort_order, group_starts[1:])
    ):
        if mean:
            half_width = int(_TAIL_STDDEVS * (mean**0.5 + 1))
            support = np.arange(max(0, mean - half_width), mean + half_width)
            log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
            cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
            quantiles[indices] = support[
                cumulative.searchsorted(probabilities[indices] * cumulative[-1])
            ]
    return quantiles
