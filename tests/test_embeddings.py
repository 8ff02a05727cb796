"""Tests for batched text encoding, hosted encoder requests and nearest-neighbor search."""

import io
import json
import urllib.error
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pairloom import BigramEncoder, Cooccurrence, HostedEncoder, embed_descriptions
from pairloom.analysis import vector_index
from pairloom.analysis.vector_index import approximate_neighbors
from pairloom.columns import DESCRIPTION, NODE
from pairloom.functions.arrays import from_matrix
from pairloom.operators import baskets, neighbors, sparse_search
from pairloom.queries import embeddings, terms
from pairloom.workspace import create_small_table
from tests.comparison import assert_same_table, run_sql

# Fake endpoint; no test opens a network connection.
HOSTED_ENCODER = HostedEncoder(
    "https://embeddings.invalid/v1", "some-model", 2, first_pause_seconds=0
)


def make_numbered_texts(spark, count):
    return spark.range(0, count, 1, 1).select(
        F.col("id").alias(NODE), F.col("id").cast("string").alias(DESCRIPTION)
    )


def make_encoder(encode_fn):
    encode_fn.dimension = 2
    return encode_fn


def fake_embedding_service():
    """Return a stub that embeds each text as [numeric value, batch size] and lists results in reverse order."""

    def handle_request(request, timeout):
        texts = json.loads(request.data)["input"]
        data = [
            {"index": index, "embedding": [float(text), len(texts)]}
            for index, text in enumerate(texts)
        ]
        return io.StringIO(json.dumps({"data": data[::-1]}))

    return handle_request


@pytest.mark.parametrize(
    ("count", "batches"),
    [(0, set()), (1, {1}), (1024, {1024}), (1025, {1024, 1}), (2500, {1024, 452})],
)
def test_texts_are_sent_in_full_batches_and_mapped_back_to_nodes(spark, count, batches):
    encoder = replace(HOSTED_ENCODER, open_url=fake_embedding_service())
    rows = embed_descriptions(
        make_numbered_texts(spark, count), encoder, tasks=1
    ).collect()
    assert sorted((row[NODE], row.embedding[0]) for row in rows) == [
        (node, node) for node in range(count)
    ]
    assert {row.embedding[1] for row in rows} == batches


@pytest.mark.parametrize(
    ("reply", "message"),
    [
        (lambda texts: [[0.0, 0.0]] * 2, "2 vectors for 3 texts"),
        (lambda texts: [[0.0]] * 3, r"length \[1\], not 2"),
    ],
)
def test_malformed_response_fails_the_job(spark, reply, message):
    with pytest.raises(PythonException, match=message):
        embed_descriptions(
            make_numbered_texts(spark, 3), make_encoder(reply), tasks=1
        ).collect()


def test_single_input_partition_is_encoded_by_multiple_tasks(spark):
    embedded = embed_descriptions(make_numbered_texts(spark, 500), BigramEncoder())
    assert embedded.select(F.spark_partition_id()).distinct().count() >= 4


def make_recording_encoder(log_path, fails_on=None, model="made-up model"):
    """Return an encoder for numeric strings that appends each input batch to the file at ``log_path``."""
    log_path.touch()

    def encode(texts):
        with log_path.open("a") as log_file:
            log_file.write(" ".join(texts) + "\n")
        if fails_on in texts:
            raise OSError("the service went away")
        return [[float(text), 0.0] for text in texts]

    encode.model = model
    return make_encoder(encode)


def read_recorded_inputs(log_path):
    return sorted(map(int, log_path.read_text().split()))


def has_expected_embeddings(embedded, count):
    rows = embedded.collect()
    return len(rows) == count and all(
        row.embedding == [float(row[DESCRIPTION]), 0] for row in rows
    )


def test_duplicate_texts_are_encoded_once(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    nodes = make_numbered_texts(spark, 900).withColumn(
        DESCRIPTION, F.floor(F.sqrt(NODE)).cast("string")
    )
    assert has_expected_embeddings(
        embed_descriptions(
            nodes, make_recording_encoder(tmp_path / "bill"), batch_size=4, tasks=2
        ),
        900,
    )
    assert read_recorded_inputs(tmp_path / "bill") == list(range(30))


def test_skewed_text_is_balanced_across_tasks(spark, like_a_cluster):
    nodes = make_numbered_texts(spark, 9_000).withColumn(
        DESCRIPTION, F.greatest(NODE, F.lit(6_000)).cast("string")
    )
    partition_counts = (
        embed_descriptions(nodes, BigramEncoder(), tasks=4)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts.agg(F.sum("count"), F.max("count") < 3_500).first() == (
        9_000,
        True,
    )


def test_retry_repeats_only_failed_batch_and_later_run_encodes_only_new_texts(
    spark, tmp_path
):
    def embed(count, log_name, tasks=1, **encoder_kwargs):
        encoder = make_recording_encoder(tmp_path / log_name, **encoder_kwargs)
        return embed_descriptions(
            make_numbered_texts(spark, count), encoder, 10, tasks, f"{tmp_path}/replies"
        )

    # Build both plans before any response is cached, to simulate two attempts of the same task.
    failing_df = embed(100, "first", fails_on="50")
    retry_df = embed(100, "second")
    with pytest.raises(PythonException, match="went away"):
        failing_df.collect()
    assert has_expected_embeddings(retry_df, 100)
    first = read_recorded_inputs(tmp_path / "first")
    second = read_recorded_inputs(tmp_path / "second")
    assert (len(first), len(second), len({*first, *second})) == (50, 60, 100)

    assert has_expected_embeddings(
        embed(103, "later", tasks=3), 103
    ) and read_recorded_inputs(tmp_path / "later") == [100, 101, 102]
    assert has_expected_embeddings(
        embed(5, "other", model="another model"), 5
    ) and read_recorded_inputs(tmp_path / "other") == list(range(5))


def test_bigram_vectors_do_not_depend_on_batching():
    texts = ["ab", "", "c", "abab \U0001d6fc"]
    batch_vectors = BigramEncoder()(texts)
    assert batch_vectors.tolist() == [
        BigramEncoder()([text])[0].tolist() for text in texts
    ]
    assert batch_vectors[0, (31 * ord("a") + ord("b")) % 64] == 1
    assert np.linalg.norm(batch_vectors, axis=1) == pytest.approx([1, 0, 0, 1])


@pytest.mark.parametrize(
    ("header", "sent"),
    [("Authorization", "Bearer made-up-key"), ("Api-key", "made-up-key")],
)
def test_hosted_requests_include_api_key_and_skip_empty_texts(
    monkeypatch, header, sent
):
    # Dummy API key, not a real credential.
    monkeypatch.setenv("EMBEDDING_KEY", "made-up-key")
    requests = []

    def record_request(request, timeout):
        requests.append((request.get_header(header), json.loads(request.data)))
        return fake_embedding_service()(request, timeout)

    encoder = replace(
        HOSTED_ENCODER,
        key_variable="EMBEDDING_KEY",
        key_header=header,
        open_url=record_request,
    )
    assert encoder(["5", "", "6"]) == [[5, 2], [0, 0], [6, 2]]
    assert requests == [(sent, {"model": "some-model", "input": ["5", "6"]})]


@pytest.mark.parametrize(
    ("statuses", "succeeds"), [([429, 503], True), ([401], False), ([429] * 6, False)]
)
def test_hosted_requests_retry_only_transient_errors_up_to_limit(statuses, succeeds):
    remaining_statuses = list(statuses)

    def flaky_open_url(request, timeout):
        if remaining_statuses:
            raise urllib.error.HTTPError(
                request.full_url, remaining_statuses.pop(), "refused", {}, None
            )
        return fake_embedding_service()(request, timeout)

    if succeeds:
        assert replace(HOSTED_ENCODER, open_url=flaky_open_url)(["1"]) == [[1, 1]]
    else:
        with pytest.raises(urllib.error.HTTPError):
            replace(HOSTED_ENCODER, open_url=flaky_open_url)(["1"])
    assert not remaining_statuses


def test_dense_search_is_exact_across_many_tiles(spark, made_up_folder, monkeypatch):
    monkeypatch.setattr(neighbors, "TILE_VALUES", 200)
    actual = embeddings.description_neighbors(spark, made_up_folder).toArrow()
    assert_same_table(
        actual, run_sql(embeddings.DESCRIPTION_NEIGHBORS_SQL, made_up_folder)
    )


@pytest.mark.parametrize(
    ("block_size", "tile_rows"),
    [(1024, 2), (6, 30)],
    ids=["no giants", "folded giants"],
)
def test_sparse_search_is_exact_across_many_tiles(
    spark, made_up_folder, monkeypatch, block_size, tile_rows
):
    monkeypatch.setattr(baskets, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(Cooccurrence, "_pairs_in_giants", None)
    monkeypatch.setattr(sparse_search, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(sparse_search, "SLAB_ROWS", 7)
    monkeypatch.setattr(sparse_search, "SLAB_COLUMNS", 8)
    actual = terms.profile_neighbors(spark, made_up_folder).toArrow()
    assert_same_table(actual, run_sql(terms.PROFILE_NEIGHBORS_SQL, made_up_folder))


@pytest.mark.parametrize("shape", ["noise", "one crowded cluster"])
def test_approximate_search_meets_recall_target_across_many_cells(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(vector_index, "CELL_VECTORS", 100)
    vectors = np.random.default_rng(0).normal(size=(1200, 16))
    if shape == "one crowded cluster":
        vectors[:400] = vectors[0] + 0.1 * vectors[:400]
    df = create_small_table(
        spark,
        list(enumerate(vectors.tolist())),
        "node_id bigint, embedding array<double>",
    )
    actual = approximate_neighbors(df, 5).orderBy(NODE, "place").toPandas()

    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    fifth_best = np.sort(vectors @ vectors.T, axis=1)[:, -6, None]
    assert (
        np.mean(actual.cosine.to_numpy().reshape(1200, 5) >= fifth_best - 1e-8) >= 0.9
    )


def test_approximate_search_on_random_vectors_needs_fewer_comparisons_than_brute_force(
    spark, monkeypatch
):
    num_comparisons = spark.sparkContext.accumulator(0)
    original_compare = vector_index._compare_in_leaves

    def counting_compare(vectors, leaves):
        num_comparisons.add(leaves.size * leaves.shape[1])
        return original_compare(vectors, leaves)

    monkeypatch.setattr(vector_index, "_compare_in_leaves", counting_compare)
    vectors = np.random.default_rng(0).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({NODE: range(20_000), "embedding": from_matrix(vectors)})
    )
    actual = (
        approximate_neighbors(df, 10)
        .where(f"{NODE} % 50 = 0")
        .orderBy(NODE, "place")
        .toPandas()
    )
    tenth_best = np.sort(vectors[::50] @ vectors.T, axis=1)[:, -11, None]
    recall = np.mean(actual.cosine.to_numpy().reshape(400, 10) >= tenth_best - 1e-8)
    assert recall >= 0.9 and num_comparisons.value < 20_000**2 / 2
