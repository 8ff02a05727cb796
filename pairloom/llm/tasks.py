"""Helpers for code that runs inside Spark tasks: size-bounded batching and retry-safe file output."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.sources.files import OwnFolder, SharedPath, published_folder
from pairloom.sources.task_files import create_file
from pairloom.workspace import MAX_TASKS

MANIFEST = "manifest"
_ROWS_PER_CONVERSION = 256


def slice_by_size(
    batch: pa.RecordBatch, sizes: ArrayLike, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into consecutive slices whose total ``sizes`` exceed ``limit`` by at most one row."""
    sizes = np.asarray(sizes, np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dicts, converting them to Python objects in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CONVERSION):
            yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()


def batch_by_size(
    items: Iterable, size_fn: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Group ``items`` into consecutive lists whose total size exceeds ``limit`` by at most one item."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


class WorkerSingleton:
    """An object built lazily once per Python worker from plain broadcast ``arguments``, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


@dataclass(frozen=True)
class TaskOutput:
    """Task output locations: ``folder`` holds completed files, and ``attempts`` stages in-progress writes."""

    folder: str
    attempts: str

    def create(self, name: str) -> AbstractContextManager[pa.NativeFile]:
        """Write to a temporary file, then rename it.

        All attempts of a task must write identical bytes, because a later attempt overwrites an earlier one.
        """
        return create_file(f"{self.folder}/{name}", self.attempts)

    def commit(self, files: DataFrame) -> None:
        """Write the manifest, with one row per file. Spark commits the rows of only one attempt per task."""
        files.write.json(f"{self.folder}/{MANIFEST}")


@contextmanager
def task_output(spark: SparkSession, path: str) -> Iterator[TaskOutput]:
    """Yield a staging folder for tasks and publish it at ``path`` once complete. ``path`` must not already exist."""
    with published_folder(spark, path) as staging_path:
        attempts = OwnFolder(spark, staging_path, "_attempts")
        attempts.make_folder()
        yield TaskOutput(SharedPath(spark, staging_path).uri, attempts.uri)
        attempts.remove()


def read_manifest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a committed folder's manifest, add each ``file``'s ``uri``, and repartition to about one file per task."""
    folder = SharedPath(spark, path)
    files = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(str(folder / MANIFEST))
    )
    with_uri = files.withColumn("uri", F.concat(F.lit(f"{folder.uri}/"), "file"))
    return with_uri.repartitionByRange(min(max(files.count(), 1), MAX_TASKS), "file")
