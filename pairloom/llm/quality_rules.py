"""Quality rules: remove boilerplate lines repeated across a host's documents, and reject documents that lose too much.

Menus, cookie notices and footers recur on many pages of a site, whereas content does not. Only built-in Spark
functions are used. Lines are counted by hash, and each text is matched to its removed lines in a single join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.llm.text import (
    TEXT,
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    words,
)
from pairloom.operators.lookup import lookup, unique_column_name
from pairloom.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
SHINGLE_WORDS = 5
SKETCH_SIZE = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document-level checks and per-host boilerplate detection.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated three-word
    windows. A line is removed if it appears in more than ``max_line_documents`` of the host's documents or, to cover
    small hosts, in at least ``min_line_documents`` and more than ``max_line_share`` of them. A document is depleted if
    this removes more than ``max_removed_share`` of its characters.

    Versions of the same page, whose five-word shingles have an estimated Jaccard similarity of at least
    ``copy_similarity``, count as one document. A line is never removed if more than that share of the documents
    containing it are versions of the same page.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 20
    min_line_documents: int = 3
    max_line_share: float = 0.1
    max_removed_share: float = 0.5
    copy_similarity: float = 0.8


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Remove boilerplate lines from each document's ``text``, and add quality metrics and a ``kept`` flag.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are computed on the original
    text, and ``base_failed`` flags text that is too short or repetitive. ``n_removed_lines`` and ``n_removed_chars``
    count the removed boilerplate, and ``depleted`` flags excessive removal. A document is kept if neither flag is set.

    Exact and near duplicates count as one document, so a page crawled many times is not mistaken for boilerplate;
    choosing among duplicates is left to deduplication. Rows with a null host are grouped as one host. Lines without a
    letter or digit are never removed. Null text stays null and fails the minimum word count.
    """
    key_col = unique_column_name("key", documents)
    host = F.col(host) if isinstance(host, str) else host
    keyed = documents.withColumn(
        key_col, document_key().withField("host", F.xxhash64(host))
    )
    boilerplate = _find_boilerplate_lines(
        materialize(
            _document_digests(keyed.select(F.col(key_col).alias("document"), TEXT))
        ),
        rules,
    )

    removal_col = unique_column_name("removal", documents)
    metrics_col = unique_column_name("measures", documents)
    removals = boilerplate.groupBy("document").agg(
        F.map_from_entries(F.collect_set(F.struct("number", "chars")))
    )
    # Compute metrics before the join so that callers who only need the flags avoid shuffling the text. Exploding a
    # single-element array stops Spark from inlining the whole expression into every filter on a metric.
    with_metrics = keyed.withColumn(
        metrics_col, F.explode(F.array(text_metrics(text_or_empty())))
    )
    # The removals table grows with the corpus, so use a sort-merge join and never broadcast it.
    joined = with_metrics.join(
        removals.toDF(key_col, removal_col).hint("merge"), key_col, "left"
    )

    metrics = F.col(metrics_col)
    removed_lines = F.col(removal_col)
    removed_chars = F.coalesce(
        F.aggregate(F.map_values(removed_lines), F.lit(0), lambda acc, x: acc + x),
        F.lit(0),
    )
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    depleted = removed_chars > rules.max_removed_share * metrics["chars"]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    output_columns = {
        TEXT: _remove_lines(F.col(TEXT), F.map_keys(removed_lines)),
        **{name: metrics[name] for name in metric_names},
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(
            F.array_size(F.map_keys(removed_lines)), F.lit(0)
        ).cast("long"),
        "n_removed_chars": removed_chars.cast("long"),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined.withColumns(output_columns).drop(key_col, removal_col, metrics_col)


def normalized_line(line: Column) -> Column:
    """Lowercase a line, collapse separators to one space and replace numbers with 0, so that dated footers match."""
    spaced = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(F.regexp_replace(spaced, r"\p{N}+", "0"))


def text_metrics(text: Column) -> Column:
    """Return a struct of document-level quality metrics for ``text``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "chars": F.length(text),
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": F.when(
                F.size(tokens) > REPEAT_WINDOW, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), compute_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting makes equal windows adjacent. Integers sort fastest, so windows are sorted by hash first, and only those
    with a duplicate hash are expanded to words and compared exactly.
    """

    def pack_hash_and_start(start: Column) -> Column:
        window = (tokens[start + offset] for offset in range(REPEAT_WINDOW))
        return F.shiftleft(F.hash(*window).cast("long"), 32).bitwiseOR(start)

    def expand_window(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.slice(tokens, start + 1, REPEAT_WINDOW).alias("window"),
            start.alias("start"),
        )

    codes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_keys(codes, lambda code: F.shiftright(code, 32))
    starts = _filter_duplicate_keys(
        F.transform(candidates, expand_window), lambda entry: entry["window"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda i: F.sequence(i, i + REPEAT_WINDOW - 1))
            )
        )
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must also order them by ``key``."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _document_digests(documents: DataFrame) -> DataFrame:
    """Compute each document's ``lines`` (hashes and lengths) and bottom-k MinHash ``sketch`` of its word shingles."""

    def line_digest(line: Column) -> Column:
        line_hash = let(
            normalized_line(line),
            lambda normalized: F.when(normalized != "", F.xxhash64(normalized)),
        )
        return F.struct(line_hash.alias("line"), F.length(line).alias("chars"))

    def build_sketch(tokens: Column) -> Column:
        def shingle_hash(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(tokens, start + offset) for offset in range(SHINGLE_WORDS))
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - SHINGLE_WORDS, F.lit(0))
        )
        return F.slice(
            F.sort_array(F.array_distinct(F.transform(starts, shingle_hash))),
            1,
            SKETCH_SIZE,
        )

    lines = F.transform(F.split(TEXT, "\n"), line_digest).alias("lines")
    return documents.select(
        "document", lines, let(words(text_or_empty()), build_sketch).alias("sketch")
    )


def _find_boilerplate_lines(digests: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``number`` and ``chars`` of each boilerplate line to remove from each ``document``.

    Lines are first counted by distinct text. Only those above the thresholds are recounted by page, with near
    duplicates grouped together.
    """
    lines = digests.select("document", F.posexplode("lines").alias("number", "digest"))
    lines = lines.select("document", "document.host", "number", "digest.*")
    line_key = ["host", "line"]
    text_count = F.count_distinct("document.text_hash")

    def exceeds_thresholds(doc_count: Column) -> Column:
        is_large_share = (doc_count >= rules.min_line_documents) & (
            doc_count > rules.max_line_share * F.col("host_size")
        )
        return (doc_count > rules.max_line_documents) | is_large_share

    counts = (
        lines.dropna(subset="line").groupBy(*line_key).agg(text_count.alias("texts"))
    )
    shared_lines = materialize(
        counts.filter(
            F.col("texts")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_sizes = materialize(lines.groupBy("host").agg(text_count.alias("host_size")))
    candidates = materialize(
        lookup(shared_lines, host_sizes, "host").filter(
            exceeds_thresholds(F.col("texts"))
        )
    )
    occurrences = materialize(
        lookup(lines, candidates, line_key, spread_by=["document"]).distinct()
    )

    by_page = occurrences.join(
        _group_page_versions(occurrences, digests, rules.copy_similarity), "document"
    ).groupBy(*candidates.columns, "page")
    page_counts = by_page.agg(text_count.alias("copies")).groupBy(candidates.columns)
    page_counts = page_counts.agg(
        F.count("*").alias("pages"), F.max("copies").alias("copies")
    )
    is_content = F.col("copies") > rules.copy_similarity * F.col("texts")
    confirmed = materialize(
        page_counts.filter(exceeds_thresholds(F.col("pages")) & ~is_content).select(
            line_key
        )
    )
    return lookup(occurrences, confirmed, line_key, "semi", ["document"])


def _group_page_versions(
    occurrences: DataFrame, digests: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign each ``document`` with a candidate line to a ``page``, identified by the text hash of one of its versions.

    Each document is compared with a single reference: of the documents containing its longest candidate line, the one
    with the most candidate text. Among near duplicates, this is the least edited version.
    """
    longest_line = F.min_by("line", F.struct(-F.col("chars"), "number")).alias(
        "longest"
    )
    totals = occurrences.groupBy("document").agg(
        F.sum("chars").alias("suspect_chars"), longest_line
    )
    reference_doc = F.min(F.struct(-F.col("suspect_chars"), "document"))[
        "document"
    ].alias("document")
    sketches = materialize(
        totals.join(digests.select("document", "sketch").distinct(), "document")
    )
    references = (
        occurrences.join(sketches.select("document", "suspect_chars"), "document")
        .groupBy("host", "line")
        .agg(reference_doc)
    )
    references = references.join(sketches, "document").select(
        "host", "line", F.struct("document.text_hash", "sketch")
    )

    probes = sketches.select("document", "document.host", "longest", "sketch")
    pairs = lookup(
        probes,
        materialize(references.toDF("host", "longest", "model")),
        ["host", "longest"],
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "model.sketch")), 1, SKETCH_SIZE
    )
    common_hashes = F.array_intersect(
        union_sketch, F.array_intersect("sketch", "model.sketch")
    )
    page = F.when(
        F.size(common_hashes) >= min_similarity * F.size(union_sketch),
        F.col("model.text_hash"),
    )
    return pairs.select(
        "document", F.coalesce(page, "document.text_hash").alias("page")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
    )
