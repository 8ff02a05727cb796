"""Text encoders for the embedding jobs."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

import numpy as np

# Retryable HTTP status codes: timeouts, rate limiting and server errors.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


class Encoder(Protocol):
    """Encodes each text in a list as a vector of length ``dimension``, preserving order.

    Each task uses its own unpickled copy, so an encoder can lazily load a model or open a client on its first call.
    To have its results cached, it also needs a ``model`` attribute: a name that changes whenever its output would.
    """

    dimension: int

    def __call__(self, texts: list[str]) -> Sequence[Sequence[float]]: ...


def encode_and_validate(encoder: Encoder, texts: list[str]) -> np.ndarray:
    """Encode ``texts`` as a matrix, raising ``ValueError`` if the number or dimension of the vectors is wrong."""
    vectors = encoder(texts)
    if len(vectors) != len(texts):
        raise ValueError(
            f"the encoder returned {len(vectors)} vectors for {len(texts)} texts"
        )
    lengths = {len(vector) for vector in vectors}
    if lengths != {encoder.dimension}:
        raise ValueError(
            f"the encoder returned vectors of length {sorted(lengths)}, not {encoder.dimension}"
        )
    return np.asarray(vectors, dtype=np.float64)


@dataclass(frozen=True)
class BigramEncoder:
    """Encodes texts as L2-normalized, hashed character bigram counts. Needs no model; captures spelling only."""

    dimension: int = 64
    model: ClassVar[str] = "hashed-bigrams"

    def __call__(self, texts: list[str]) -> np.ndarray:
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), dtype="<u4"
        ).astype(np.int64)
        text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        bins = (
            text_ids[1:] * self.dimension
            + (31 * code_points[:-1] + code_points[1:]) % self.dimension
        )
        counts = np.bincount(
            bins[text_ids[1:] == text_ids[:-1]], minlength=len(texts) * self.dimension
        )
        counts = counts.reshape(len(texts), self.dimension)
        return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class HostedEncoder:
    """Calls an embedding service that accepts ``{"model", "input"}`` and returns ``{"data": [{"embedding"}, ...]}``.

    Each executor reads the API key from the environment variable named by ``key_variable``, so the key is never
    serialized with a task. It is sent as a bearer token, or as is if ``key_header`` names another header. These
    services reject empty strings, so empty texts are omitted from the request and encoded as zero vectors.
    """

    url: str
    model: str
    dimension: int
    key_variable: str | None = None
    key_header: str = "Authorization"
    attempts: int = 6
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 120.0
    open_url: Callable[..., Any] = urllib.request.urlopen

    def __call__(self, texts: list[str]) -> list[list[float]]:
        non_empty_texts = [text for text in texts if text]
        items = (
            self._post({"model": self.model, "input": non_empty_texts})["data"]
            if non_empty_texts
            else []
        )
        if len(items) != len(non_empty_texts):
            raise ValueError(
                f"{self.url} returned {len(items)} vectors for {len(non_empty_texts)} texts"
            )
        sorted_items = iter(sorted(items, key=lambda item: item.get("index", 0)))
        return [
            next(sorted_items)["embedding"] if text else [0.0] * self.dimension
            for text in texts
        ]

    def _post(self, body: dict) -> dict:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            api_key = os.environ[self.key_variable]
            headers[self.key_header] = (
                f"Bearer {api_key}" if self.key_header == "Authorization" else api_key
            )
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in TRANSIENT_STATUSES
                ):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> dict:
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return json.load(response)
