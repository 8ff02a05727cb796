"""Intermediate tables in the cluster's shared folder, and helpers to size and overlap Spark jobs.

A result that is read more than once is written as Parquet under ``spark.checkpoint.dir``. That cuts its lineage,
survives the loss of any executor, and tells the planner its true size. Joins with such tables therefore need
no hints: Spark broadcasts one only if it is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles
it. Results that must outlive the application go to the output folder instead.
"""

import logging
import math
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairloom.sources.files import OwnFolder, SharedPath

OUTPUT_SETTING = "spark.pairloom.output.dir"
MIN_TASKS = 2
MAX_TASKS = 100_000
ROWS_PER_SORT = 2_000_000

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def _warehouse_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _is_local_path_on_cluster(spark: SparkSession, path: str) -> bool:
    return path.startswith("file:") and not re.fullmatch(
        r"local(\[.*])?", spark.sparkContext.master
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: the checkpoint folder or, if none is set, one in the warehouse."""
    if (
        configured := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured
    fallback = _warehouse_path(spark, "pairloom-scratch")
    if _is_local_path_on_cluster(spark, fallback):
        raise ValueError(
            f"set spark.checkpoint.dir to a folder that all executors share; {fallback} is a local one"
        )
    return fallback


def new_output_path(spark: SparkSession, label: str) -> str:
    """An unused, lasting path ``<output folder>/<label>/<UTC time>-<suffix>``, which is also logged.

    The output folder is the setting ``spark.pairloom.output.dir``, by default ``pairloom-output`` in the warehouse or,
    on a cluster whose warehouse is a local folder, in the shared folder.
    """
    path = f"{_output_folder(spark, label)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    logging.getLogger(__package__).info("saving %s to %s", label, path)
    return path


def latest_output_path(spark: SparkSession, label: str) -> str:
    """Where this or an earlier application last saved ``label``."""
    runs = _output_folder(spark, label)
    names = [name for name in runs.children() if name[0].isdigit()]
    if not names:
        raise FileNotFoundError(f"nothing has been saved under {runs}")
    return str(runs / names[-1])


def _output_folder(spark: SparkSession, label: str) -> SharedPath:
    folder = spark.conf.get(OUTPUT_SETTING, None)
    if not folder and _is_local_path_on_cluster(
        spark, folder := _warehouse_path(spark, "pairloom-output")
    ):
        folder = f"{shared_folder(spark).rstrip('/')}/pairloom-output"
    return SharedPath(spark, folder) / label


def _get_or_create_run_folder(spark: SparkSession) -> str:
    shared = shared_folder(spark)
    with _run_folders_lock:
        if shared not in _run_folders:
            folder = OwnFolder(spark, shared, "pairloom")
            folder.remove_at_exit()
            _run_folders[shared] = str(folder)
        return _run_folders[shared]


def _new_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    return OwnFolder(
        spark, _scratch_scope.get() or _get_or_create_run_folder(spark), label
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder, removed when the application or the enclosing scope ends."""
    return str(_new_scratch_folder(spark, label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables written inside the block when it ends, as long-running jobs must."""
    folder = OwnFolder(spark, _get_or_create_run_folder(spark), "scope")
    token = _scratch_scope.set(str(folder))
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to a path that must not exist, and return the written table."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and return it as a stored table."""
    return _materialize_to_folder(
        frame, _new_scratch_folder(frame.sparkSession, "table")
    )


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize what ``step`` returns, and remove the intermediate tables that it wrote on the way."""
    folder = _new_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _materialize_to_folder(step(), folder)


def _materialize_to_folder(frame: DataFrame, folder: OwnFolder) -> DataFrame:
    table = write_and_read(frame, str(folder))
    _materialized_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Remove the files of tables that ``materialize`` returned and that nothing reads any more; ignore other frames."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            folder.remove()


class LoopState:
    """The stored state of a loop, which takes the space of two steps however long the loop runs."""

    def __init__(self) -> None:
        self._tables: list[DataFrame] = []

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize the next state, and then remove the one before."""
        superseded, self._tables = self._tables, [materialize(frame)]
        release(*superseded)
        return self._tables[0]


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """A table from a few computed rows. Going through Arrow spares Spark from starting Python workers for them."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions at the same time, and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [action.result() for action in running]


def computed_once(method: Callable[[Any], Any]) -> property:
    """A cached property that concurrent actions share: one computes it, and the others wait."""

    def get(owner: Any) -> Any:
        held = vars(owner)
        with held.setdefault(f"_{method.__name__}_lock", threading.Lock()):
            if method.__name__ not in held:
                held[method.__name__] = method(owner)
            return held[method.__name__]

    return property(get, doc=method.__doc__)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent tables at the same time."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def task_count(spark: SparkSession, work: float, per_task: float) -> int:
    """Tasks for a step that multiplies its input, where Spark's sizing by input bytes would pick too few.

    No task gets more than ``per_task`` units of work, and all cores are used unless tasks would be tiny.
    """
    needed = work / per_task
    return min(
        MAX_TASKS,
        math.ceil(
            max(
                MIN_TASKS,
                needed,
                min(spark.sparkContext.defaultParallelism, 100 * needed),
            )
        ),
    )


def sort_task_count(spark: SparkSession, rows: float) -> int:
    """Tasks for a step that holds its ``rows`` in memory, so that a task's share does not grow with the table."""
    return task_count(spark, rows, ROWS_PER_SORT)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
