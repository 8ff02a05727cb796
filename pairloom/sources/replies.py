"""A persistent cache of encoder responses, committed per batch so that retries and later runs avoid re-encoding."""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import EMBEDDING
from pairloom.functions.arrays import from_matrix, to_matrix
from pairloom.functions.encoders import Encoder, encode_and_validate
from pairloom.sources import task_files
from pairloom.sources.files import SharedPath

TEXT_HASH = "text_hash"
# Spark's readers ignore directories whose names start with an underscore.
_STAGING_DIR = "_drafts"


def text_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))


@dataclass(frozen=True)
class RecordedEncoder:
    """An encoder that caches each response as a Parquet file of ``text_hash`` and ``embedding`` before returning it.

    The file name is a hash of the batch's texts. A retried task requests the same batches, so completed ones are cache
    hits.
    """

    encoder: Encoder
    folder: str

    @classmethod
    def in_folder(
        cls, spark: SparkSession, encoder: Encoder, folder: str
    ) -> "RecordedEncoder":
        """Cache responses in a subdirectory of ``folder`` keyed by the encoder's ``model`` and dimension."""
        if not getattr(encoder, "model", None):
            raise ValueError(
                "replies can be kept only for an encoder that names its model"
            )
        cache_dir = (
            SharedPath(spark, folder)
            / f"{sha256(encoder.model.encode()).hexdigest()[:32]}-{encoder.dimension}"
        )
        (cache_dir / _STAGING_DIR).make_folder()
        return cls(encoder, cache_dir.uri)

    @property
    def dimension(self) -> int:
        return self.encoder.dimension

    def __call__(self, texts: list[str]) -> np.ndarray:
        hashes = [sha256(text.encode()).digest() for text in texts]
        cache_file = f"{self.folder}/{sha256(b''.join(hashes)).hexdigest()}.parquet"
        if task_files.exists(cache_file):
            with task_files.open_file(cache_file) as source:
                return to_matrix(pq.ParquetFile(source).read([EMBEDDING])[EMBEDDING])
        vectors = encode_and_validate(self.encoder, texts)
        with task_files.create_file(
            cache_file, f"{self.folder}/{_STAGING_DIR}"
        ) as sink:
            pq.write_table(
                pa.table({TEXT_HASH: hashes, EMBEDDING: from_matrix(vectors)}), sink
            )
        return vectors

    def replies(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot of the responses cached so far. Overlapping runs can produce duplicate rows for a text."""
        return spark.read.schema(
            f"{TEXT_HASH} binary, {EMBEDDING} array<double>"
        ).parquet(self.folder)
