"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from functools import cache, reduce
from itertools import accumulate, combinations, groupby, product
from operator import itemgetter

import numpy as np
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sliding_windows(sequence, length):
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    repeated = {
        i + j
        for i, ngram in enumerate(sliding_windows(tokens, 3))
        if counts[ngram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def simhash(text):
    tokens = words(ascii_lower(text))
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in sliding_windows(tokens, 3) or [tokens]
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints, radius):
    """Map each ID to the minimum ID in its connected component, given a mapping of IDs to unsigned fingerprints."""
    groups = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {key: min(group) for key, group in groups.items()}


def without_repeats(texts, ngram_size):
    """Return each text's words after removing previously seen n-grams. The order of ``texts`` determines precedence."""
    seen, result = set(), []
    for tokens in map(words, texts):
        removed = set()
        for start, ngram in enumerate(sliding_windows(tokens, ngram_size)):
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        result.append([word for i, word in enumerate(tokens) if i not in removed])
    return result


def contamination(texts, benchmark_items, ngram_size=10):
    """Yield each text's word count, matched word count and the sorted IDs of the matching ``(id, text)`` items."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(tokenize(text), ngram_size) or [
            tuple(tokenize(text))
        ]:
            ngram_index.setdefault(ngram, set()).add(str(item_id))
    ngram_index.pop((), None)
    sizes = set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        matches = [
            (i, ngram)
            for size in sizes
            for i, ngram in enumerate(sliding_windows(tokens, size))
            if ngram in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(tokens), len(matched_positions), sorted(
            set().union(*(ngram_index[ngram] for _, ngram in matches))
        )


def mix_targets(sizes, weights, total, max_copies=3):
    """Allocate ``total`` by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = total - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def runs(sequence, min_length=12):
    """Return all periodic runs as ``(start, length, period)``, sorted by start and period, by testing every shift."""
    vocab = {}
    encoded = np.array([vocab.setdefault(word, len(vocab)) for word in sequence])
    period_by_span = {}
    for period in range(1, len(encoded) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(encoded[period:] == encoded[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(sequence, periodic_runs):
    dropped = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped]


def make_token_grouper(tokenizer_folder):
    """Return a function that splits a text into ``(A IDs, B IDs)`` groups at boundaries shared by both tokenizers."""
    tokenizer_a = Tokenizer.from_file(str(tokenizer_folder / "byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_folder / "piece_bpe_32k.model")
    )

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )

    def group_ids(token_ids, end_offsets, boundaries):
        indexed_ids = zip(np.searchsorted(boundaries, end_offsets), token_ids)
        return [
            [token_id for _, token_id in group]
            for _, group in groupby(indexed_ids, itemgetter(0))
        ]

    def align_tokens(text):
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text or "")
        b_tokens = [
            piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids
        ]
        if b"".join(b_tokens) != f" {text}".encode():
            return []
        a_ends, b_ends = (
            list(accumulate(map(len, tokens)))
            for tokens in (a_encoding.tokens, b_tokens)
        )
        boundaries = sorted(set(a_ends) & set(b_ends))
        return list(
            zip(
                group_ids(a_encoding.ids, a_ends, boundaries),
                group_ids(b_ids, b_ends, boundaries),
                strict=True,
            )
        )

    return align_tokens


def link_support(documents):
    """Yield each document's link count, best-pair link count and summed document frequency of its links' pairs."""
    link_counts = [Counter() for _ in documents]
    for doc_links, groups in zip(link_counts, documents):
        for a_ids, b_ids in groups:
            for (a, a_count), (b, b_count) in product(
                Counter(a_ids).items(), Counter(b_ids).items()
            ):
                doc_links[a, b] += a_count * b_count
    doc_freq = Counter(pair for doc_links in link_counts for pair in doc_links)
    max_doc_freq = Counter()
    for (a, _), freq in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], freq)
    for doc_links in link_counts:
        num_best_links = sum(
            count
            for pair, count in doc_links.items()
            if doc_freq[pair] == max_doc_freq[pair[0]]
        )
        yield doc_links.total(), num_best_links, sum(
            count * doc_freq[pair] for pair, count in doc_links.items()
        )


def classifier_chain_probabilities(classifiers, text):
    """Return the probability that each classifier in the chain predicts for ``text``."""
    unique_words = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    probabilities = []
    for classifier in classifiers:
        log_odds = classifier.intercept + sum(
            classifier.word_weights.get(word, 0) for word in unique_words
        )
        probabilities.append(
            1
            / (
                1
                + math.exp(
                    -log_odds - math.sumprod(classifier.earlier_weights, probabilities)
                )
            )
        )
    return probabilities


def count_removed_chars(rows):
    """Count the boilerplate characters removed from each ``(doc_id, text, source)`` row by the default line rules."""

    def normalize(line):
        return regex.sub(
            r"\p{N}+", "0", regex.sub(r"[^\p{L}\p{M}\p{N}]+", " ", line.lower())
        ).strip(" ")

    @cache
    def sketch(text):
        shingles = sliding_windows(words(text), 5) or [words(text)]
        # Spark hashes an array element by element, seeding each hash with the previous one; the result is signed.
        hashes = {
            reduce(lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42)
            ^ 2**63
            for shingle in shingles
        }
        return set(sorted(hashes)[:32])

    removed_chars = {}
    for source in {row[2] for row in rows}:
        texts = {
            doc_id: text
            for doc_id, text, doc_source in rows
            if doc_source == source and text is not None
        }
        lines = {
            doc_id: [(normalize(line), len(line)) for line in text.split("\n")]
            for doc_id, text in texts.items()
        }
        docs_by_line, threshold = defaultdict(set), min(
            20, max(2, 0.1 * len(set(texts.values())))
        )
        for doc_id, doc_lines in lines.items():
            for line, _ in doc_lines:
                docs_by_line[line].add(doc_id)
        candidates = {
            line
            for line, ids in docs_by_line.items()
            if line and len({texts[n] for n in ids}) > threshold
        }
        doc_candidates = {
            doc_id: [entry for entry in doc_lines if entry[0] in candidates]
            for doc_id, doc_lines in lines.items()
        }

        canonical_texts = {}
        for doc_id in filter(doc_candidates.get, doc_candidates):
            longest_line, _ = max(doc_candidates[doc_id], key=itemgetter(1))
            reference = texts[
                min(
                    docs_by_line[longest_line],
                    key=lambda n: (-sum(chars for _, chars in doc_candidates[n]), n),
                )
            ]
            union_sketch = set(sorted(sketch(reference) | sketch(texts[doc_id]))[:32])
            is_near_duplicate = len(
                union_sketch & sketch(reference) & sketch(texts[doc_id])
            ) >= 0.8 * len(union_sketch)
            canonical_texts[texts[doc_id]] = (
                reference if is_near_duplicate else texts[doc_id]
            )
        cluster_sizes = {
            line: Counter(
                map(canonical_texts.get, {texts[n] for n in docs_by_line[line]})
            )
            for line in candidates
        }
        boilerplate = {
            line
            for line, sizes in cluster_sizes.items()
            if len(sizes) > threshold and max(sizes.values()) <= 0.8 * sizes.total()
        }
        removed_chars |= {
            doc_id: sum(chars for line, chars in doc_lines if line in boilerplate)
            for doc_id, doc_lines in doc_candidates.items()
        }
    return removed_chars


def hilbert_point(index, axes, bits):
    """Decode a Hilbert curve index into cell coordinates by inverting the library's transform."""
    gray = index ^ index >> 1
    point = [
        sum((gray >> level * axes + i & 1) << level for level in range(bits))
        for i in reversed(range(axes))
    ]
    for level, axis in product(range(1, bits), reversed(range(axes))):
        low_mask = (1 << level) - 1
        if point[axis] >> level & 1:
            point[0] ^= low_mask
        else:
            swap_mask = (point[0] ^ point[axis]) & low_mask
            point[0], point[axis] = point[0] ^ swap_mask, point[axis] ^ swap_mask
    return point


def pareto_sample(sizes, weights, draws, target_words):
    """Return the inclusion probabilities, found by bisection, and a mask of documents in the Pareto order sample."""
    low, high = 0.0, 1 / weights.min()
    for _ in range(100):
        inclusion = np.minimum(weights * (scale := (low + high) / 2), 1)
        low, high = (scale, high) if inclusion @ sizes < target_words else (low, scale)
    order = np.argsort(draws / (1 - draws) * (1 - inclusion) / inclusion)
    abs_errors = np.abs(np.append(0, sizes[order].cumsum()) - target_words)
    return inclusion, np.isin(np.arange(len(sizes)), order[: abs_errors.argmin()])
