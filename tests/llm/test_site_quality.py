"""Test the quality classifier on held-out documents and the weighting of site priors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairloom.llm import site_quality
from pairloom.llm.site_quality import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
    url_host_and_path,
    with_site_priors,
)
from pairloom.sources.tables import Tables
from pairloom.workspace import create_small_table


def compute_priors(spark, rows):
    return with_site_priors(
        create_small_table(
            spark, rows, "host string, path int, text_probability double"
        )
    ).toPandas()


def simulate_sites(host_spread, path_spread):
    """Return binary document scores for many synthetic sites, and the true rate of each path."""
    rng = np.random.default_rng(3)
    rows = []
    rates = {}
    for host in map(str, range(80)):
        host_rate = 0.5 + host_spread * rng.uniform(-1, 1)
        for path in range(5):
            rates[host, path] = host_rate + path_spread * rng.uniform(-1, 1)
            rows += [
                (host, path, float(rng.random() < rates[host, path]))
                for _ in range(rng.integers(1, 14))
            ]
    return rows, rates


def test_held_out_predictions_match_labels(spark, data_root, tmp_path):
    tables = Tables.in_folder(spark, str(data_root / "sf0.01"))
    documents = tables.read("documents")
    labels = tables.read("labels")
    held_out = F.col("doc_id") % 3 == 0
    fit_quality_classifier(documents, labels.where(~held_out)).save(
        spark, f"{tmp_path}/model.json"
    )
    scored = score_quality(
        documents,
        QualityClassifier.load(spark, f"{tmp_path}/model.json"),
        "source",
        "lang",
    )
    predictions = labels.where(held_out).join(scored.select("doc_id", "kept"), "doc_id")
    keep_rate = dict(
        predictions.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.25


def test_priors_have_lower_error_than_site_mean_or_global_mean(spark):
    rows, rates = simulate_sites(host_spread=0.35, path_spread=0.12)
    outliers = [
        *(("busy", path, 0.0) for path in range(20) for _ in range(10)),
        ("sparse", 0, 0.0),
        ("sparse", 1, 0.0),
    ]
    priors = compute_priors(spark, [*rows, *outliers, (None, None, 1.0)])
    global_rate = priors.text_probability.mean()
    by_host = priors.groupby("host").path_prior.mean()
    assert (
        by_host["busy"] < 0.05 < by_host["sparse"] - 0.2
        and by_host["sparse"] < global_rate
    )
    assert priors[priors.host.isna()].path_prior.item() == pytest.approx(global_rate)

    priors = priors[priors.host.str.isdigit().eq(True)]
    true_rates = np.array([rates[site] for site in zip(priors.host, priors.path)])
    site_rate = priors.groupby(["host", "path"]).text_probability.transform("mean")
    prior_mse, *baseline_mses = (
        np.mean((estimate - true_rates) ** 2)
        for estimate in (priors.path_prior, site_rate, global_rate)
    )
    assert prior_mse < 0.5 * min(baseline_mses)


def test_priors_shrink_to_global_rate_when_sites_differ_only_by_noise(spark):
    priors = compute_priors(spark, simulate_sites(host_spread=0, path_spread=0)[0])
    assert priors.path_prior.std() < 0.03


def test_extracts_host_and_first_path_segment_from_url(spark):
    urls = create_small_table(
        spark,
        [("https://Docs.Site.test/en/a/b?c",), ("not a url",), (None,)],
        "url string",
    )
    assert urls.select(*url_host_and_path(F.col("url"))).collect() == [
        ("docs.site.test", "en"),
        (None, None),
        (None, None),
    ]


class LengthClassifier:
    """Stub classifier with a 60% training base rate that scores longer texts higher."""

    base_rate = 0.6

    def log_odds(self, text):
        return (F.length(text) - 5) / 2


def test_posterior_follows_bayes_rule_and_host_prior_decides_borderline_text(
    spark, monkeypatch
):
    monkeypatch.setattr(site_quality, "PRIOR_STRENGTH_RANGE", (2, 2))
    lengths = {
        ("good", "a"): [12, 11, 5],
        ("good", "b"): [12] * 6,
        ("spam", "a"): [0, 1, 5],
        ("spam", None): [1] * 4,
    }
    rows = [
        (1, "x" * length or None, *site)
        for site, site_lengths in lengths.items()
        for length in site_lengths
    ]
    documents = create_small_table(
        spark, rows, "doc_id long, text string, source string, lang string"
    )
    scored = score_quality(documents, LengthClassifier(), "source", "lang").collect()

    probs_by_site = {
        site: 1 / (1 + np.exp((5 - np.array(site_lengths)) / 2))
        for site, site_lengths in lengths.items()
    }
    global_rate = np.concatenate(list(probs_by_site.values())).mean()
    assert sorted(row.text_probability for row in scored) == pytest.approx(
        sorted(np.hstack(list(probs_by_site.values())))
    )
    for row in scored:
        [sibling_probs] = (
            probs
            for (host, path), probs in probs_by_site.items()
            if host == row.host and path != row.path
        )
        weight = 2 * len(sibling_probs) / (len(sibling_probs) + 2)
        path_probs = probs_by_site[row.host, row.path]
        host_prior = (weight * sibling_probs.mean() + 2 * global_rate) / (weight + 2)
        prior = (path_probs.sum() - row.text_probability + 2 * host_prior) / (
            len(path_probs) - 1 + 2
        )
        good = prior * row.text_probability / 0.6
        bad = (1 - prior) * (1 - row.text_probability) / 0.4
        assert (row.host_prior, row.path_prior, row.quality) == pytest.approx(
            (host_prior, prior, good / (good + bad))
        )
    assert {row.host: row.kept for row in scored if row.text_probability == 0.5} == {
        "good": True,
        "spam": False,
    }
