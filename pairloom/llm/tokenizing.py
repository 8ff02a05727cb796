"""Batch-encode texts with a ``tokenizers`` tokenizer, caching the token ids of previously seen chunks."""

import json
from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pairloom.llm.chunks import IDS, ChunkedTexts, ChunkCache

_PIECES_PER_RUN = 64

_ALPHANUMERIC, _PUNCTUATION, _SPACE, _OTHER = range(4)
_CLASSES = dict.fromkeys(ascii_letters + digits, _ALPHANUMERIC) | dict.fromkeys(
    punctuation, _PUNCTUATION
)
_CLASSES[" "] = _SPACE
_BYTE_CLASSES = bytes(_CLASSES.get(chr(byte), _OTHER) for byte in range(256))


class PieceEncoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special tokens in the input are treated as plain text unless ``parse_special`` is set.

    A byte-level tokenizer never merges across the start of a space-prefixed word or the end of a run of letters.
    Texts are split at those boundaries, and each distinct piece is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, parse_special: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = is_plain_byte_level(json.loads(tokenizer_json))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._parsed = [
            token.content.encode() for token in added_tokens if parse_special
        ]
        self._memory = ChunkCache(self._encode_pieces)

        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # Each character of a byte-level token represents one byte of input text.
        self.token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text. Texts must be valid UTF-8."""
        if not self._can_cut or any(
            token in text for token in self._parsed for text in texts
        ):
            ids = self._encode_whole(texts, parse_special=bool(self._parsed))
            return np.asarray(ids.flatten()), np.asarray(ids.offsets)[1:]
        return self._memory.encode(ChunkedTexts.of(texts, _safe_split_mask))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in concatenated runs for a 2x speedup. A run ends wherever adjacent pieces could merge."""
        lengths = np.asarray(pc.binary_length(pieces))
        joined = b"".join(pieces.to_pylist())
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        is_run_boundary = ~_safe_split_mask(joined)[offsets]
        # A space is only a safe split point because of the word after it, which a single-space piece doesn't have.
        is_run_boundary[:-1] |= np.asarray(pc.equal(pieces, b" "))
        is_run_boundary[::_PIECES_PER_RUN] = True
        ids = self._encode_whole(
            joined[start:end]
            for start, end in pairwise(offsets[is_run_boundary].tolist())
        ).flatten()

        token_offsets = np.concatenate(
            [[0], np.cumsum(self.token_bytes[np.asarray(ids)])]
        )
        piece_bounds = np.searchsorted(token_offsets, offsets, side="right") - 1
        if not np.array_equal(token_offsets[piece_bounds], offsets):
            raise ValueError("the tokens of a piece of text do not add up to its bytes")
        return pa.ListArray.from_arrays(piece_bounds.astype(np.int32), ids)

    def _encode_whole(
        self, texts: Iterable[bytes], parse_special: bool = False
    ) -> pa.ListArray:
        """Encode one text per call so that the tokenizer only uses the core allocated to the task."""
        self._tokenizer.encode_special_tokens = not parse_special
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array((encode([text.decode()])[0].ids for text in texts), IDS)


def is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer is a byte-level BPE that uses the standard split regex and leaves input unmodified."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _safe_split_mask(text: bytes) -> np.ndarray:
    """Return a mask of the offsets, 0 to ``len(text)``, where the byte-level split regex always starts a match."""
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    mask = np.zeros(len(text) + 1, bool)
    mask[1:-1] = (prev_class == _ALPHANUMERIC) & (
        (next_class == _PUNCTUATION) | (next_class == _SPACE)
    )
    mask[1:-1] |= (prev_class == _PUNCTUATION) & (next_class == _SPACE)
    mask[:-2] |= (prev_class == _SPACE) & (next_class <= _PUNCTUATION)
    return mask
