"""Predefined corpus queries. Each applies one operator to a full table in a folder and returns a per-row report.

Reports contain counts and checksums instead of texts and files, so runs are cheap to compare. Where a report can be
expressed in SQL, the equivalent DuckDB query follows the function as ``<NAME>_SQL``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm import recipe
from pairloom.llm.decontamination import find_contamination
from pairloom.llm.quality_rules import apply_quality_rules
from pairloom.llm.repeated_passages import remove_repeated_passages
from pairloom.llm.sentence_pieces import encode_pieces
from pairloom.llm.sharding import CURVE_INDEX, hilbert_shards
from pairloom.llm.simhash import FINGERPRINT, near_duplicate_groups
from pairloom.llm.site_quality import fit_quality_classifier, score_quality
from pairloom.llm.text import DOC_ID, text_or_empty, utf8_bytes, words
from pairloom.llm.token_alignment import DOCUMENT, align_tokenizers
from pairloom.llm.token_packing import read_packed_tokens, write_packed_tokens
from pairloom.llm.toxicity import fit_toxicity_chain
from pairloom.llm.warc import read_warc, write_warc
from pairloom.sources.tables import Tables
from pairloom.workspace import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, folder: str, *metadata: str) -> DataFrame:
    return Tables.in_folder(spark, folder).read("documents", DOC_ID, "text", *metadata)


def _tokenizer(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def line_frequency_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, the amount of per-source boilerplate removed, and whether it is kept."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(
        _read_documents(spark, folder, "source"), host="source"
    )
    return evaluated.select(
        DOC_ID,
        *metric_names,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_chars"
    )


# This query computes exact page similarity while the operator estimates it, so results can differ near the threshold.
LINE_FREQUENCY_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w
    FROM documents),
windows AS (SELECT doc_id, unnest(range(1, len(w) - 1)) AS i, unnest([w[j:j + 2] FOR j IN range(1, len(w) - 1)]) AS run
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT i + shift) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS shifts(shift) GROUP BY ALL),
lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', ' ', 'g'), '\pN+', '0', 'g')) AS normal,
        count(DISTINCT content) OVER (PARTITION BY source) AS host_size
    FROM (
        SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS number
        FROM documents)),
widespread AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS texts FROM lines
    QUALIFY normal <> '' AND (texts > 20 OR texts >= 3 AND texts > 0.1::DOUBLE * host_size)),
shingled AS (
    SELECT doc_id, list_distinct([hash(w[j:j + 4]) FOR j IN range(1, greatest(len(w) - 3, 2))]) AS shingles FROM split),
weighed AS (SELECT *, sum(length(line)) OVER (PARTITION BY doc_id) AS shared_chars FROM widespread),
compared AS (
    SELECT doc_id, content, first(content) OVER fullest AS model, first(doc_id) OVER fullest AS model_id
    FROM weighed WINDOW fullest AS (PARTITION BY source, normal ORDER BY shared_chars DESC, doc_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length(line) DESC, number) = 1),
pages AS (
    SELECT compared.doc_id, len(list_intersect(a.shingles, b.shingles)) AS common,
        if(common >= 0.8 * (len(a.shingles) + len(b.shingles) - common), model, content) AS page
    FROM compared JOIN shingled a USING (doc_id) JOIN shingled b ON b.doc_id = model_id),
boilerplate AS (
    SELECT source, normal, true AS removed FROM (
        SELECT source, normal, host_size, texts, count(DISTINCT content) AS copies
        FROM widespread JOIN pages USING (doc_id) GROUP BY source, normal, host_size, texts, page)
    GROUP BY source, normal, host_size, texts
    HAVING (count(*) > 20 OR count(*) >= 3 AND count(*) > 0.1::DOUBLE * host_size) AND max(copies) <= 0.8 * texts),
counted AS (
    SELECT doc_id, line, removed
    FROM lines a LEFT JOIN boilerplate b ON a.source IS NOT DISTINCT FROM b.source AND a.normal = b.normal),
losses AS (
    SELECT doc_id, count(*) FILTER (removed) AS lost_lines, sum(length(line)) FILTER (removed) AS lost_chars,
        count(line) FILTER (filled) - count(DISTINCT line) FILTER (filled) AS duplicates
    FROM (SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS filled FROM counted) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(lost_chars, 0) <= length(body) AS kept,
    coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_chars, 0)::BIGINT AS n_removed_chars
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)"""


def packed_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and report each one's offset and checksum."""
    tokenizer = _tokenizer(tokenizer_folder, TOKENIZER_FILE)
    path = new_scratch_path(spark, "tokens")
    write_packed_tokens(
        _read_documents(spark, folder), path, tokenizer, end_id=0, parse_special=True
    )
    stored = read_packed_tokens(spark, path, as_bytes=True)
    return stored.select(DOC_ID, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn(FINGERPRINT, F.lpad(F.lower(F.hex(FINGERPRINT)), 16, "0"))


def hilbert_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of equal row count along a Hilbert curve over source, language and size."""
    digests = {"size": recipe.stored_size(), "text_crc32": F.crc32(utf8_bytes())}
    rows = (
        _read_documents(spark, folder, "source", "lang")
        .withColumns(digests)
        .drop("text")
    )
    sharded = hilbert_shards(
        rows,
        ["source", "lang", "size"],
        recipe.SHARDS,
        ties=[DOC_ID, "text_crc32", "size"],
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        DOC_ID,
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        CURVE_INDEX,
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and report each page's record."""
    path = new_scratch_path(spark, "warc")
    write_warc(
        Tables.in_folder(spark, folder).read("pages", "page_id", "url", "html"), path
    )
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id FROM pages)"""


def pareto_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a source mix of the same size as the corpus."""
    mixed = recipe.standard_mix(_read_documents(spark, folder, "source"))
    return mixed.select(
        DOC_ID,
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being high quality, using source as the host and language as the path."""
    documents = _read_documents(spark, folder, "source", "lang")
    classifier = fit_quality_classifier(
        documents, Tables.in_folder(spark, folder).read("labels", DOC_ID, "quality")
    )
    return score_quality(documents, classifier, host="source", path="lang")


def toxicity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's probabilities for four learned abuse categories and overall toxicity, plus its flag."""
    documents = _read_documents(spark, folder)
    labels = Tables.in_folder(spark, folder).read("labels", DOC_ID, "toxic")
    return (
        fit_toxicity_chain(documents, labels, ["toxic"], kinds=4)
        .score(documents)
        .drop("text")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count of words removed as duplicate 20-word windows, and a checksum of the rest."""
    cleaned = remove_repeated_passages(_read_documents(spark, folder), window=20)
    checksum = F.sha2(F.array_join(words(text_or_empty()), " "), 256)
    return cleaned.select(DOC_ID, "n_words", "n_removed", checksum.alias("kept_sha256"))


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (SELECT doc_id, len(w) AS total, unnest(range(len(w))) AS i, unnest(w) AS word FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) run
    FROM words),
judged AS (
    SELECT *, i + 20 <= total AND row_number() OVER (PARTITION BY run ORDER BY doc_id, i) > 1 AS later FROM windows),
kept AS (
    SELECT doc_id, count(*) AS staying, string_agg(word, ' ' ORDER BY i) AS body
    FROM (FROM judged QUALIFY NOT bool_or(later) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING)) GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, n_words - coalesce(staying, 0) AS n_removed, sha256(coalesce(body, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match 10-word benchmark windows, and a checksum of the matched items."""
    benchmark = Tables.in_folder(spark, folder).read("benchmark", "item_id", "text")
    contamination = find_contamination(
        _read_documents(spark, folder), benchmark, window=10
    )
    item_count = F.size("item_ids").cast("long").alias("n_items")
    checksum = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        DOC_ID, "n_words", "n_hit", item_count, checksum, "contaminated"
    )


def sentence_piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    model = _tokenizer(tokenizer_folder, PIECE_MODEL_FILE)
    decoded = encode_pieces(_read_documents(spark, folder), model, round_trip=True)
    return decoded.select(
        DOC_ID,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's token alignment between two tokenizers, and the corpus-wide support for its links."""
    tokenizer_paths = (
        _tokenizer(tokenizer_folder, name)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    alignment = align_tokenizers(_read_documents(spark, folder), *tokenizer_paths)
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    support = alignment.support()
    report = (
        alignment.spelled()
        .withColumn("groups_sha256", checksum)
        .drop("groups")
        .join(support, DOCUMENT, "left")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return report.fillna(0, count_cols).select(DOC_ID, *count_cols, "groups_sha256")
