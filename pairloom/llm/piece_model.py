"""SentencePiece model wrapper that exposes text normalisation and word segmentation as separate steps."""

from functools import cached_property

import numpy as np
from sentencepiece import SentencePieceProcessor

from pairloom.llm.chunks import ChunkedTexts

# The character that represents a space in normalised text.
WORD_BOUNDARY_MARKER = "▁"

# A model file is a protobuf message, so appended values override earlier ones. These bytes set field 3, the
# normaliser spec, to disable the character map (2), the added leading space (3) and whitespace removal (4).
_NO_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class PieceModel:
    """Split texts into ``chunks`` that can be segmented independently and still yield the same ids as SentencePiece.

    A chunk is a run of word boundary markers plus the following word. If any piece in the vocabulary has a marker
    after a non-marker character, pieces can span word boundaries, so each text is treated as a single chunk.
    """

    def __init__(self, model_proto: bytes):
        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZER_SPEC
        )
        self._pieces = self._whole.id_to_piece(list(range(len(self._whole))))
        self.splits_at_markers = WORD_BOUNDARY_MARKER in self._pieces and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._pieces
        )

    def chunks(self, texts: list[bytes]) -> ChunkedTexts:
        return ChunkedTexts.of(
            [self._whole.normalize(text) for text in texts], self._word_starts
        )

    def segment(self, chunks: list[bytes]) -> list[list[int]]:
        return self._segmenter.encode(chunks, num_threads=1)

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        return self._whole.encode(texts, num_threads=1)

    def decode(self, ids: np.ndarray) -> str:
        return self._whole.decode(ids.tolist())

    @cached_property
    def spellings(self) -> list[bytes]:
        """The text bytes of each token, indexed by token id."""
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if self._whole.is_byte(token_id)
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]

    def _word_starts(self, normalized: bytes) -> np.ndarray:
        starts = np.zeros(len(normalized) + 1, bool)
        marker = WORD_BOUNDARY_MARKER.encode()
        if self.splits_at_markers and len(normalized) >= len(marker):
            text = np.frombuffer(normalized, np.uint8)
            starts[:-3] = (
                (text[:-2] == marker[0])
                & (text[1:-1] == marker[1])
                & (text[2:] == marker[2])
            )
            starts[3:] &= ~starts[:-3]
        return starts
