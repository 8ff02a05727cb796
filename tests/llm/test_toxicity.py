"""Test the classifier chain on held-out texts. The texts and their "toxic" words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.llm.logistic import fit_logistic, labelled_sample
from pairloom.llm.toxicity import (
    CategoryClassifier,
    ToxicityChain,
    fit_category_classifiers,
    fit_toxicity_chain,
)
from pairloom.llm.word_models import WordPresenceMatrix, fit_word_model
from pairloom.sources.tables import Tables
from pairloom.workspace import create_small_table
from tests.llm import brute_force
from tests.llm.corpus import make_documents, edge_case_texts, generate_text

TOXIC_WORDS = {"insult": ["grobnik", "snarfle", "dÖlp"], "threat": ["zapyu", "krunchu"]}


def test_detects_each_category_in_held_out_texts_of_any_length(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        flags = [int(rng.random() < 0.2) for _ in TOXIC_WORDS]
        toxic_words = [
            rng.choice(words).upper() + "!"
            for words, flag in zip(TOXIC_WORDS.values(), flags)
            if flag
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, 20_000 if doc_id >= 595 else 40),
                        *toxic_words,
                    ]
                ),
            )
        )
        labels.append((doc_id, *flags, max(flags)))
    documents = make_documents(spark, rows)
    categories = [*TOXIC_WORDS, "toxic"]
    train_labels = create_small_table(
        spark, labels[:450], "doc_id long, insult int, threat int, toxic int"
    )

    chain = fit_toxicity_chain(documents, train_labels, categories)
    scored = chain.score(documents.where("doc_id >= 450")).orderBy("doc_id").collect()
    assert [
        (row.doc_id, *(round(row[f"{name}_probability"]) for name in categories))
        for row in scored
    ] == labels[450:]
    assert [row.is_toxic for row in scored] == [
        bool(label[-1]) for label in labels[450:]
    ]
    assert [len(classifier.earlier_weights) for classifier in chain.links] == [
        0,
        1,
        2,
    ] and min(chain.links[2].earlier_weights) > 1


def test_held_out_predictions_match_labels_on_sample_dataset(spark, data_root):
    tables = Tables.in_folder(spark, str(data_root / "sf0.1"))
    documents = tables.read("documents")
    labels = tables.read("labels")
    held_out = F.col("doc_id") % 3 == 0
    scored = fit_toxicity_chain(documents, labels.where(~held_out), ["toxic"]).score(
        documents.where(held_out)
    )
    flag_rate = dict(
        scored.join(labels, "doc_id")
        .groupBy("toxic")
        .agg(F.avg(F.col("is_toxic").cast("int")))
        .collect()
    )
    assert flag_rate[0] < 0.01 and flag_rate[1] > 0.75


def test_learns_toxicity_subtypes_for_every_language(spark, data_root):
    tables = Tables.in_folder(spark, str(data_root / "sf0.1"))
    documents = tables.read("documents")
    labels = tables.read("labels")
    held_out = F.col("doc_id") % 5 == 0
    scored = fit_toxicity_chain(
        documents, labels.where(~held_out), ["toxic"], kinds=4
    ).score(documents)
    pdf = (
        scored.join(labels, "doc_id")
        .drop("text")
        .withColumn("held_out", held_out)
        .toPandas()
    )
    pdf["of_a_kind"] = pdf.filter(like="kind_").max(axis=1) > 0.5
    assert (
        len(recall_by_lang := pdf[pdf.toxic == 1].groupby("lang").of_a_kind.mean()) == 4
        and min(recall_by_lang) > 0.7
    )
    flag_rate = pdf[pdf.held_out].groupby("toxic").is_toxic.mean()
    assert flag_rate[0] < 0.01 and flag_rate[1] > 0.85


def test_learns_large_toxic_vocabulary(spark):
    doc_id = F.col("id")
    filler = F.transform(
        F.lit(list(range(20))),
        lambda index: F.pmod(F.xxhash64(doc_id, index), 3_000).cast("string"),
    )
    is_toxic = F.pmod(F.xxhash64(doc_id), 3) == 0
    toxic_word = F.when(
        is_toxic, F.concat(F.lit("grob"), F.pmod(F.xxhash64(-doc_id - 1), 1_000))
    )
    df = spark.range(36_000).select(
        doc_id, F.concat_ws(" ", filler, toxic_word), is_toxic.cast("int")
    )
    df = df.toDF("doc_id", "text", "toxic")
    chain = fit_toxicity_chain(df, df.where("doc_id < 30000"), ["toxic"])
    held_out_rates = (
        chain.score(df.where("doc_id >= 30000"))
        .groupBy("toxic")
        .agg(F.avg(F.col("is_toxic").cast("int")))
    )
    flag_rate = dict(held_out_rates.collect())
    assert flag_rate[0] == 0 and flag_rate[1] > 0.98


def test_near_duplicates_of_toxic_text_do_not_give_benign_words_weight(spark):
    benign_text = " ".join(f"word{index}" for index in range(200))
    near_duplicates = [f"{benign_text} grobnik edit{index}" for index in range(80)]
    other_texts = [
        f"{generate_text(index, 40)} {'' if index % 10 else 'grobnik'}"
        for index in range(300)
    ]
    df = make_documents(spark, list(enumerate(near_duplicates + other_texts)))
    df = df.withColumn("toxic", F.contains("text", F.lit("grobnik")))
    assert list(fit_toxicity_chain(df, df, ["toxic"]).links[0].word_weights) == [
        "grobnik"
    ]


def test_sparse_fit_converges_to_penalised_loss_minimum():
    rng = np.random.default_rng(1)
    presence = rng.random((800, 30)) < 0.1
    dense = rng.random((800, 1))
    sample_weights = rng.uniform(0.2, 1, 800)
    target = (
        rng.random(800)
        < 1 / (1 + np.exp(3 - 4 * presence[:, :5].sum(axis=1) - dense[:, 0]))
    ).astype(float)
    word_indices, text_indices = np.nonzero(presence.T)
    model = fit_word_model(
        WordPresenceMatrix(text_indices, word_indices, 800, 30),
        dense,
        target,
        sample_weights,
    )

    log_odds = (
        presence @ model.word_weights
        + dense @ model.dense_weights[:1]
        + model.dense_weights[1]
    )
    gradient = sample_weights * (target - 1 / (1 + np.exp(-log_odds))) @ presence
    net_gradient = (
        gradient - 0.6 - 0.5 * np.sqrt(sample_weights * (1 - target) @ presence)
    )
    assert (
        all(model.word_weights[:5] > 2)
        and all(net_gradient < 0.2)
        and all(abs(net_gradient[model.word_weights > 0]) < 0.2)
    )


def test_scores_match_brute_force_for_edge_case_and_duplicate_rows(spark):
    first = CategoryClassifier("a", {"tick": 3.0, "école": 2.0, "x²": 1.0}, [], -2.0)
    chain = ToxicityChain(
        [first, CategoryClassifier("b", {"words": 0.5, "tick": 0.25}, [4.0], -3.0)]
    )
    rows = chain.score(
        make_documents(spark, [(1, text) for text in edge_case_texts() * 2])
    ).collect()
    assert (
        len(rows) == 2 * len(edge_case_texts())
        and len({row.b_probability for row in rows}) == 5
    )
    for row in rows:
        assert (row.a_probability, row.b_probability) == pytest.approx(
            brute_force.classifier_chain_probabilities(chain.links, row.text)
        )


def test_downstream_classifier_ignores_overfitted_upstream_predictions():
    # Each word appears only in the positive texts of one fold, so it has no predictive value in other folds.
    fold_ids = np.arange(600) % 3
    is_positive = np.arange(600) % 2 == 0
    word_indices, text_indices = np.nonzero(
        [is_positive & (fold_ids == fold) for fold in range(3)]
    )
    targets = np.column_stack([is_positive, is_positive]).astype(float)
    first, second = fit_category_classifiers(
        ["a", "b"],
        ["x", "y", "z"],
        WordPresenceMatrix(text_indices, word_indices, 600, 3),
        targets,
        fold_ids,
    )
    assert min(first.word_weights.values()) > 5
    assert second.earlier_weights[0] == pytest.approx(0, abs=0.1)


def test_reloaded_chain_passes_probabilities_to_downstream_classifiers(spark, tmp_path):
    chain = ToxicityChain(
        [
            CategoryClassifier("a", {"x": 3.0, "y": -1.0}, [], -2.0),
            CategoryClassifier("b", {}, [4.0], -2.0),
        ]
    )
    chain.save(spark, f"{tmp_path}/chain.json")
    row = (
        ToxicityChain.load(spark, f"{tmp_path}/chain.json")
        .score(make_documents(spark, [(1, "X x, y z")]))
        .first()
    )
    assert (row.a_probability, row.b_probability, row.is_toxic) == (0.5, 0.5, False)


def test_labelled_sample_is_bounded_and_deduplicated_by_text(spark):
    documents = make_documents(
        spark,
        [
            (1, "same"),
            (2, "same"),
            (2, "same"),
            (3, None),
            (4, "unlabelled"),
            (None, "x"),
        ],
    )
    labels = create_small_table(
        spark,
        [(1, 1), (2, 0), (3, 1), (3, None), (4, None), (None, 1)],
        "doc_id long, toxic int",
    )
    sample = labelled_sample(documents, labels, ["toxic"], 10)
    assert sorted(sample.select("text", "targets").collect()) == [
        ("", [1.0]),
        ("same", [0.5]),
    ]
    assert labelled_sample(documents, labels, ["toxic"], 1).count() == 1


def test_logistic_fit_recovers_known_weights_and_handles_single_class():
    features = np.random.default_rng(0).normal(size=(500, 2))
    targets = 1 / (1 + np.exp(1 - features @ [2, -3]))
    assert fit_logistic(features, targets, 1e-6) == pytest.approx([2, -3, -1], abs=0.01)
    assert -20 < fit_logistic(features, np.zeros(500), 1.0)[-1] < -5
