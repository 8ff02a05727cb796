"""Test each built-in corpus query against brute-force and SQL references, on synthetic edge cases and the provided tables."""

from bisect import bisect_left
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1, sha256
from inspect import getmembers, getmodule, isfunction
from itertools import cycle
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import Row
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pairloom.functions.hashing import uniform
from pairloom.llm import queries
from pairloom.llm.text import document_key
from pairloom.llm.toxicity import fit_toxicity_chain
from tests.comparison import assert_same_table, run_sql
from tests.llm import brute_force
from tests.llm.corpus import read_rows

QUERIES = [
    func
    for name, func in getmembers(queries, isfunction)
    if getmodule(func) is queries and name[0] != "_"
]


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_rows(corpus, "documents"))
    )


@pytest.fixture(scope="module")
def report(spark, corpus):
    """Yield a function that returns a query's result as an Arrow table.

    The queries run concurrently because each one leaves most cores idle on small tables.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(lambda func: func(spark, corpus).toArrow(), query)
            for query in QUERIES
        }
        yield lambda query: futures[query].result()


def index_by_id(table, *columns):
    rows = list(
        zip(*table.select([table.column_names[0], *columns]).to_pydict().values())
    )
    assert len(rows) == len({row[0] for row in rows}), "an id appears twice"
    return {row[0]: row[1:] for row in rows}


@pytest.mark.parametrize(
    "name", ["line_frequency_quality", "warc_round_trip", "repeated_passages"]
)
def test_query_matches_reference_sql(report, corpus, name):
    assert_same_table(
        report(getattr(queries, name)),
        run_sql(getattr(queries, f"{name.upper()}_SQL"), corpus),
    )


def test_quality_metrics(report, texts):
    expected = {
        doc_id: brute_force.quality_metrics(text) for doc_id, text in texts.items()
    }
    actual = index_by_id(
        report(queries.line_frequency_quality), *brute_force.quality_metrics(""), "kept"
    )
    assert {key: row[:-1] for key, row in actual.items()} == {
        key: (*row.values(),) for key, row in expected.items()
    }
    outcome_counts = Counter(row[-2:] for row in actual.values())
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, True] > 9 * outcome_counts[False, False]
    )


def test_quality_filter_decisions(report, corpus, texts):
    rows = read_rows(corpus, "documents")
    removed_chars = brute_force.count_removed_chars(
        [(row["doc_id"], row["text"], row["source"]) for row in rows]
    )
    expected = {
        doc_id: (
            removed_chars.get(doc_id, 0),
            not brute_force.quality_metrics(text)["base_failed"]
            and 2 * removed_chars[doc_id] <= len(text),
        )
        for doc_id, text in texts.items()
    }
    assert (
        index_by_id(report(queries.line_frequency_quality), "n_removed_chars", "kept")
        == expected
    )


def test_packed_tokens(report, texts, tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.TOKENIZER_FILE))
    expected, start = {}, 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected[doc_id] = (start, len(ids), crc32(ids))
        start += len(ids)
    assert (
        index_by_id(report(queries.packed_tokens), "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_simhash_groups(report, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.hamming_components(fingerprints, 3)
    expected = {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        index_by_id(report(queries.simhash_groups), "fingerprint", "component_id")
        == expected
    )


def test_hilbert_sharding(report, texts):
    sharded = report(queries.hilbert_sharding)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {
        doc_id: (len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in encoded.items()
    }
    assert index_by_id(sharded, "size", "text_crc32", "law", "grown_shard") == expected

    assignments = sorted(index_by_id(sharded, "shard", "slot", "curve_index").values())
    splits = enumerate(np.array_split(range(len(texts)), 8))
    assert [assignment[:2] for assignment in assignments] == [
        (shard, slot) for shard, split in splits for slot in range(len(split))
    ]
    assert np.all(np.diff([index for _, _, index in assignments]) >= 0)


def test_curve_index_decodes_to_metadata_quantiles(report, corpus):
    rows = read_rows(corpus, "documents")
    metadata = [
        (row["source"], row["lang"], len((row["text"] or "").encode())) for row in rows
    ]
    sort_keys = [
        [(value is not None, value) for value in row_values] for row_values in metadata
    ]
    axes = list(map(sorted, zip(*sort_keys)))
    indices = index_by_id(report(queries.hilbert_sharding), "curve_index")
    for row, row_keys in zip(rows, sort_keys):
        cell = [
            int(bisect_left(axis, key) / len(rows) * 256)
            for axis, key in zip(axes, row_keys)
        ]
        assert (
            brute_force.hilbert_point(*indices[row["doc_id"]], axes=3, bits=8) == cell
        )


def test_warc_round_trip(report, corpus):
    payloads = dict(
        sorted(
            (row["page_id"], (row["html"] or "").encode())
            for row in read_rows(corpus, "pages")
        )
    )
    last_page_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = {}
    for page_id, payload in payloads.items():
        record_fields = (
            ("response", None)
            if last_page_ids.get(payload, page_id) == page_id
            else ("revisit", last_page_ids[payload])
        )
        expected[page_id] = (len(payload), sha1(payload).hexdigest(), *record_fields)
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    assert index_by_id(report(queries.warc_round_trip), *columns) == expected


def test_pareto_mix(report, texts):
    rows = [Row(**values) for values in report(queries.pareto_mix).to_pylist()]
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (k, len(brute_force.words(v))) for k, v in texts.items()
    ]

    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = brute_force.mix_targets(
        sizes, dict(zip(sources, cycle([5, 2, 1]))), sum(sizes.values())
    )
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )


def test_pareto_mix_samples_top_ranked_documents_by_odds_ratio(spark, report, corpus):
    draws_df = spark.read.parquet(f"{corpus}/documents.parquet").select(
        "doc_id", uniform(0, document_key()).alias("draw")
    )
    mixed_pdf = (
        report(queries.pareto_mix)
        .to_pandas()
        .merge(draws_df.toPandas())
        .query("size > 0")
    )
    for _, group in mixed_pdf.groupby("source", dropna=False):
        sizes, (full_copies, remainder) = group["size"].to_numpy(), divmod(
            group.target.iloc[0], group.source_size.iloc[0]
        )
        inclusion, sampled = brute_force.pareto_sample(
            sizes, np.log1p(sizes), group.draw.to_numpy(), remainder
        )
        assert group.inclusion.to_numpy() == pytest.approx(inclusion, abs=1e-6)
        assert group.copies.tolist() == (full_copies + sampled).tolist()


def test_toxicity_chain(spark, report, corpus, texts):
    documents, labels = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    links = fit_toxicity_chain(
        documents.repartition(3), labels, ["toxic"], kinds=4
    ).links
    actual = index_by_id(
        report(queries.toxicity_chain),
        *(f"{link.category}_probability" for link in links),
        "is_toxic",
    )
    expected = {
        doc_id: brute_force.classifier_chain_probabilities(links, text)
        for doc_id, text in texts.items()
    }
    assert actual == {
        doc_id: pytest.approx((*probs, max(probs) > 0.5))
        for doc_id, probs in expected.items()
    }


def test_site_quality(report, corpus, texts):
    predictions = index_by_id(report(queries.site_quality), "kept")
    labels = [row for row in read_rows(corpus, "labels") if row["quality"] is not None]
    assert predictions.keys() == texts.keys()
    assert (
        np.mean([predictions[row["doc_id"]][0] == row["quality"] for row in labels])
        > 0.9
    )


def test_repeated_passages(report, texts):
    expected = {}
    for (doc_id, text), kept_words in zip(
        texts.items(), brute_force.without_repeats(texts.values(), 20)
    ):
        n_words = len(brute_force.words(text))
        expected[doc_id] = (
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
    assert (
        index_by_id(
            report(queries.repeated_passages), "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )


def test_benchmark_contamination(report, corpus, texts):
    items = [(row["item_id"], row["text"]) for row in read_rows(corpus, "benchmark")]
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            texts, brute_force.contamination(texts.values(), items)
        )
    }
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert index_by_id(report(queries.benchmark_contamination), *columns) == expected


def checksum(text):
    return sha256(text.encode()).hexdigest()


def test_sentence_piece_round_trip(report, texts, tokenizer_folder):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_folder / queries.PIECE_MODEL_FILE)
    )
    expected = {
        doc_id: (
            len(ids),
            checksum(",".join(map(str, ids))),
            checksum(processor.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, processor.encode([text or "" for text in texts.values()])
        )
    }
    assert (
        index_by_id(
            report(queries.sentence_piece_round_trip),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_tokenizer_alignment(report, texts, tokenizer_folder):
    document_groups = list(
        map(brute_force.make_token_grouper(tokenizer_folder), texts.values())
    )
    expected = {}
    for doc_id, groups, support in zip(
        texts, document_groups, brute_force.link_support(document_groups)
    ):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        expected[doc_id] = (
            *token_counts,
            len(groups),
            *support,
            serialized and checksum(serialized),
        )
    columns = (
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    assert index_by_id(report(queries.tokenizer_alignment), *columns) == expected
