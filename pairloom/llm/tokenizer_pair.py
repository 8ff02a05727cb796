"""Apply a byte-level BPE tokenizer (side A) and a SentencePiece model (side B) to the same ranges of text."""

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairloom.llm.chunks import IDS, ChunkedTexts, ChunkCache
from pairloom.llm.fragments import TEXT_START, UNFAITHFUL, Fragment
from pairloom.llm.piece_model import PieceModel
from pairloom.llm.tokenizing import PieceEncoder, is_plain_byte_level

# Bytes that can start a Unicode whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(
    np.arange(256), list(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
)


class TokenizerPair:
    """Aligns the tokens of both tokenizers. A *context* is a span of whole words that begins with a space.

    Both sides tokenize each word independently, so a worker aligns each word once and caches its groups.
    """

    def __init__(self, a_definition: str, b_definition: bytes):
        self._a = PieceEncoder(a_definition)
        self._b = PieceModel(b_definition)
        if not (
            is_plain_byte_level(json.loads(a_definition)) and self._b.splits_at_markers
        ):
            raise ValueError(
                "side A must be a plain byte-level BPE, and no piece of side B may span two words"
            )
        self._b_spellings, self._b_bytes = pa.array(self._b.spellings), np.array(
            list(map(len, self._b.spellings))
        )
        self._memory = ChunkCache(self._align_words)

    def fragments(
        self, contexts: list[bytes], starts: list[int], ends: list[int]
    ) -> Iterator[Fragment]:
        """Return one fragment per context, containing the tokens whose end offset is in ``(start, end]``."""
        codes, code_ends = self._memory.encode(ChunkedTexts.of(contexts, word_starts))
        return map(
            self._fragment,
            map(len, contexts),
            starts,
            ends,
            np.split(codes.view(np.int32), code_ends[:-1]),
        )

    def _fragment(
        self, context_size: int, start: int, end: int, closed: np.ndarray
    ) -> Fragment:
        if closed.min(initial=0) < 0:
            return UNFAITHFUL
        if start == 0 and end >= context_size:
            return Fragment.of_groups(closed)
        tokens = []
        for side, token_bytes in enumerate((self._a.token_bytes, self._b_bytes)):
            ids = closed[closed & 1 == side] >> 1
            token_ends = token_bytes[ids].cumsum()
            in_range = slice(*token_ends.searchsorted([start, end], side="right"))
            tokens += ids[in_range], token_ends[in_range]
        return Fragment.of(*tokens)

    def _align_words(self, uncached_words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's closed groups, or a negative sentinel if side B normalises it. Side A is lossless."""
        b_lists = pa.array(
            self._b.encode([word[1:] for word in uncached_words.to_pylist()]), IDS
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                b_lists.offsets, self._b_spellings.take(b_lists.values)
            ),
            b"",
        )
        lossless = pc.equal(decoded, uncached_words)
        words = uncached_words.filter(lossless).to_pylist()
        b_lists = b_lists.filter(lossless)
        (a_ids, a_ends), b_ids = self._a.encode([b"", *words]), np.asarray(
            b_lists.flatten()
        )

        combined = Fragment.of(
            a_ids,
            self._a.token_bytes[a_ids].cumsum(),
            b_ids,
            self._b_bytes[b_ids].cumsum(),
        )
        closed = np.append((TEXT_START + combined).closed, np.int32(-1)).view(np.uint32)
        offsets = np.append(a_ends + np.asarray(b_lists.offsets), len(closed)).astype(
            np.int32
        )
        lossless = np.asarray(lossless)
        return pa.ListArray.from_arrays(offsets, closed).take(
            np.where(lossless, lossless.cumsum() - 1, len(words))
        )


def word_starts(text: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(text)`` marking each single space that precedes a non-space character."""
    byte_values = np.frombuffer(text, np.uint8)
    is_start = np.zeros(len(text) + 1, bool)
    spaces = np.flatnonzero(byte_values[1:-1] == ord(" ")) + 1
    is_start[spaces] = (byte_values[spaces - 1] != ord(" ")) & ~_MAY_BE_SPACE[
        byte_values[spaces + 1]
    ]
    return is_start


def byte_ranges(text: bytes, range_bytes: int) -> list[tuple[bytes, int, int]]:
    """Split ``text`` every ``range_bytes`` bytes, returning each range's context and its start and end offsets in it.

    ``text`` must begin with a space. A range can end anywhere, even inside a character. A word longer than a range is
    split only once, so that no word is tokenized more than twice.
    """
    word_offsets = np.append(0, np.flatnonzero(word_starts(text)))
    starts = np.arange(0, len(text), range_bytes)
    word_idx, range_idx = np.unique(
        word_offsets.searchsorted(starts, side="right") - 1, return_index=True
    )
    context_starts = word_offsets[word_idx].tolist()
    word_ends = np.append(word_offsets[1:], len(text))
    context_ends = [*word_ends[word_idx[1:]], len(text)]
    bounds = pairwise([*starts[range_idx].tolist(), len(text)])
    return [
        (text[lo:hi], start - lo, end - lo)
        for lo, hi, (start, end) in zip(context_starts, context_ends, bounds)
    ]
