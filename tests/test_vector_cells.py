"""Test that approximate nearest neighbor search scales by using larger cells rather than more shuffles per vector."""

import numpy as np
import pyarrow as pa

from pairloom.analysis import vector_index
from pairloom.columns import NODE
from pairloom.functions.arrays import from_matrix


def test_reaches_target_recall_on_50k_random_vectors_with_bounded_shuffles(
    spark, monkeypatch
):
    recorded_trials = []
    original_signs = vector_index._signs

    def signs_spy(trials):
        recorded_trials.extend(trials)
        return original_signs(trials)

    monkeypatch.setattr(vector_index, "_signs", signs_spy)
    vectors = np.random.default_rng(0).normal(size=(50_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = spark.createDataFrame(
        pa.table({NODE: range(50_000), "embedding": from_matrix(vectors)})
    )
    neighbors_pdf = (
        vector_index.approximate_neighbors(embeddings_df, 10)
        .where(f"{NODE} % 50 = 0")
        .orderBy(NODE, "place")
        .toPandas()
    )

    tenth_best_cosine = np.array(
        [np.partition(vectors @ vector, -11)[-11] for vector in vectors[::50]]
    )
    assert (
        np.mean(
            neighbors_pdf.cosine.to_numpy().reshape(1_000, 10)
            >= tenth_best_cosine[:, None] - 1e-8
        )
        >= 0.9
    )
    assert len(recorded_trials) <= 26
