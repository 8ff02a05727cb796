"""Find benchmark questions and answers in training documents using an Aho-Corasick automaton.

The automaton contains every word n-gram of every benchmark item. Each document is normalised and
scanned once, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pairloom.llm.ranges import with_prefix_sums
from pairloom.llm.spans import (
    SPANS_DDL,
    SPANS_ARROW_TYPE,
    to_char_spans,
    merge_spans,
    word_bounds,
)
from pairloom.llm.tasks import batch_by_size
from pairloom.llm.text import utf8_bytes
from pairloom.llm.word_automaton import OTHER, WordAutomaton
from pairloom.operators.lookup import lookup, unique_column_name
from pairloom.workspace import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces. Byte offsets are preserved.
_NORMALIZE = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())

_BYTES_PER_STEP = 4 << 20
_HITS = f"struct<item_ids: array<string>, word_spans: {SPANS_DDL}>"
_SCAN = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "word_spans": SPANS_ARROW_TYPE,
        "spans": SPANS_ARROW_TYPE,
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_states: int = 32_000_000,
) -> DataFrame:
    """Annotate each document with the benchmark passages it contains.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an answer. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each field is split into overlapping n-grams
    of ``window`` words; a shorter field yields a single n-gram, and a null field or one without words yields none.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a matched n-gram), ``contaminated``, ``item_ids`` (the
    matched items as sorted strings; an item with a null id counts towards ``n_hit`` but is not listed) and ``spans``
    (the matched passages as character offsets into the original text).

    The automaton is broadcast, so its size is checked first: each benchmark word adds at most ``window`` states of
    13 bytes. The default allows about 20 MB of benchmark text. A larger benchmark is split into parts; each extra part
    costs one more scan, of which only the matches are materialized. Splitting does not change the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    key_col = unique_column_name("key", documents)
    matches_col = unique_column_name("found", documents)
    first_part, *extra_parts = _split_benchmark(
        benchmark, fields, max(1, max_states // window)
    )
    df = documents.withColumn(matches_col, F.lit(None).cast(_HITS))
    if extra_parts:
        keyed_df = documents.withColumn(key_col, F.sha1(utf8_bytes()))
        df = lookup(
            keyed_df,
            _find_matches(documents, extra_parts, window).toDF(key_col, matches_col),
            key_col,
            "left",
        ).drop(key_col)
    output_cols = {
        name: F.col(matches_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    scanned_df = df.withColumn(
        matches_col, _scan_column(first_part, window, F.col(matches_col))
    )
    return scanned_df.withColumns(
        output_cols | {"contaminated": output_cols["n_hit"] > 0}
    ).drop(matches_col)


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_words: int
) -> list[DataFrame]:
    """Split the distinct ``item_id`` and ``text`` rows into parts that exceed ``max_words`` by at most one row."""
    texts = F.explode(F.array(*(utf8_bytes(field) for field in fields)))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    word_count = F.regexp_count(
        F.col("text").cast("string"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    )
    # Count very long words as several words, which also bounds the bytes collected to the driver.
    item_size = F.greatest(word_count, F.floor(F.length("text") / 16) + 1)
    total_size = items.agg(F.sum(item_size)).first()[0] or 0
    if total_size <= max_words:
        return [items]
    offsets_df = materialize(
        with_prefix_sums(items, ["item_id", "text"], {"before": item_size})
    )
    starts = range(0, total_size, max_words)
    return [
        offsets_df.where(F.col("before").between(start, start + max_words - 1)).drop(
            "before"
        )
        for start in starts
    ]


def _find_matches(
    documents: DataFrame, parts: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return the digest, matched item ids and word spans of each text that matches any of the benchmark ``parts``."""
    scans = (
        documents.select(
            F.sha1(utf8_bytes()), _scan_column(items, window, F.lit(None).cast(_HITS))
        )
        for items in parts
    )
    match_dfs = [
        materialize(scan.toDF("key", "found").where("found.n_hit > 0").distinct())
        for scan in scans
    ]
    agg_exprs = (
        F.flatten(F.collect_list(f"found.{name}")).alias(name)
        for name in ("item_ids", "word_spans")
    )
    return materialize(
        reduce(DataFrame.union, match_dfs).groupBy("key").agg(F.struct(*agg_exprs))
    )


def _scan_column(items: DataFrame, window: int, prior_matches: Column) -> Column:
    benchmark_broadcast = items.sparkSession.sparkContext.broadcast(
        _compile_benchmark(items.toArrow(), window)
    )

    @F.arrow_udf(from_arrow_type(_SCAN))
    def scan(texts: pa.Array, matches: pa.Array) -> pa.Array:
        rows = ((text.as_py(), prior.as_py()) for text, prior in zip(texts, matches))
        batches = batch_by_size(rows, lambda row: len(row[0]), _BYTES_PER_STEP)
        return pa.array(
            [
                result
                for batch in batches
                for result in _scan(*zip(*batch), **benchmark_broadcast.value)
            ],
            _SCAN,
        )

    return scan(utf8_bytes(), prior_matches)


class _TokenizedTexts:
    """The normalised words of a batch of texts, with each word's byte offsets in the concatenated texts."""

    def __init__(self, texts: Sequence[bytes]):
        normalized = b" ".join(texts).translate(_NORMALIZE)
        self.starts, self.ends = word_bounds(normalized)
        self.text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.text_bounds = self.starts.searchsorted(self.text_offsets)
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, b" ")),
        ]
        self.spellings = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        )


def _compile_benchmark(items: pa.Table, window: int) -> dict:
    """Build the ``vocabulary``, ``automaton``, ``owners`` (item indices per n-gram) and ``item_ids`` as plain arrays."""
    words = _TokenizedTexts(items["text"].to_pylist())
    encoded = words.spellings.dictionary_encode()
    word_counts = np.diff(words.text_bounds)
    word_to_item = np.repeat(np.arange(len(word_counts)), word_counts)
    ngram_lengths = np.minimum(word_counts, window)[word_to_item]
    ngram_starts = np.flatnonzero(
        np.arange(len(word_to_item)) + ngram_lengths
        <= words.text_bounds[word_to_item + 1]
    )
    automaton, ngram_ids = WordAutomaton.of(
        np.asarray(encoded.indices) + 1, ngram_starts, ngram_lengths[ngram_starts]
    )

    order = np.argsort(ngram_ids)
    offsets = ngram_ids[order].searchsorted(np.arange(len(automaton.terminals) + 1))
    owners = pa.LargeListArray.from_arrays(
        offsets, np.int32(word_to_item[ngram_starts[order]])
    )
    item_ids = items["item_id"].combine_chunks()
    return {
        "vocabulary": encoded.dictionary,
        "automaton": vars(automaton),
        "owners": owners,
        "item_ids": item_ids,
    }


def _scan(
    texts: Sequence[bytes],
    prior_matches: Sequence[dict | None],
    vocabulary: pa.Array,
    automaton: dict,
    owners: pa.Array,
    item_ids: pa.Array,
) -> Iterator[dict]:
    """Yield the automaton's matches in each text, merged with ``prior_matches`` from other benchmark parts."""
    words = _TokenizedTexts(texts)
    symbols = (
        np.asarray(pc.index_in(words.spellings, vocabulary).fill_null(OTHER - 1)) + 1
    )
    match_ends, ngram_ids = WordAutomaton(**automaton).find(
        np.insert(symbols, words.text_bounds[1:], OTHER)
    )
    order = np.argsort(match_ends)
    text_starts = words.text_bounds + np.arange(len(texts) + 1)

    for text_index, match_indices in enumerate(
        np.split(order, match_ends[order].searchsorted(text_starts[1:-1]))
    ):
        word_start, word_end = words.text_bounds[text_index : text_index + 2]
        result = {
            "n_words": word_end - word_start,
            "n_hit": 0,
            "item_ids": [],
            "word_spans": [],
            "spans": [],
        }
        if len(match_indices) or prior_matches[text_index]:
            prior, local_ends = (
                prior_matches[text_index] or result,
                match_ends[match_indices] - text_starts[text_index],
            )
            starts, stops = merge_spans(
                [
                    *(local_ends - automaton["lengths"][ngram_ids[match_indices]]),
                    *(span["start"] for span in prior["word_spans"]),
                ],
                [*local_ends, *(span["end"] for span in prior["word_spans"])],
            )
            matched_ids = item_ids.take(
                owners.take(np.unique(ngram_ids[match_indices])).flatten().unique()
            ).drop_null()
            byte_offsets = np.array(
                [words.starts[word_start + starts], words.ends[word_start + stops - 1]]
            )
            result |= {
                "n_hit": (stops - starts).sum(),
                "item_ids": sorted({*prior["item_ids"], *matched_ids.to_pylist()}),
                "word_spans": [
                    {"start": start, "end": end}
                    for start, end in zip(starts.tolist(), stops.tolist())
                ],
                "spans": to_char_spans(
                    texts[text_index], *byte_offsets - words.text_offsets[text_index]
                ),
            }
        yield result
