"""Parquet state tables for incremental jobs, with atomic multi-table commits.

Data files are immutable. A commit writes the changed rows to new directories, then publishes a small manifest listing
each table's directories. Readers use the latest manifest, so a failed job leaves the last committed state visible, and
commit cost scales with the size of the changes rather than the table. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairloom.operators.lookup import (
    estimate_size_bytes,
    hashable_columns,
    unique_column_name,
)
from pairloom.sources.files import OwnFolder, SharedPath
from pairloom.sources.keyed import write_keyed
from pairloom.workspace import MAX_TASKS, run_concurrently, task_count

Upsert = Callable[[DataFrame], DataFrame]

FOLDERS_PER_COMPACTION = 8
READABLE_VERSIONS = 24
BUCKET_BYTES = 64 << 20


def sum_counts_upsert(key: Sequence[str], count_col: str) -> Upsert:
    """Return an upsert rule that sums ``count_col`` per key and drops keys whose total is 0."""
    return (
        lambda df: df.groupBy(*key)
        .agg(F.sum(count_col).alias(count_col))
        .filter(F.col(count_col) != 0)
    )


def keep_latest_upsert(key: Sequence[str], version: str) -> Upsert:
    """Return an upsert rule that keeps the row with the highest ``version`` for each key.

    Rows are sorted by ``key``, which is several times faster if its first column has high cardinality.
    """

    def keep_latest(rows: DataFrame) -> DataFrame:
        order_cols = [
            version,
            *(column for column in rows.columns if column not in (*key, version)),
        ]
        window = Window.partitionBy(*key).orderBy(*map(F.desc, order_cols))
        rank_col = unique_column_name("age", rows)
        return (
            rows.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )

    return keep_latest


class StateStore:
    """Versioned tables under ``folder``. ``upserts`` maps keyed tables to upsert rules; the others are append-only.

    ``sorted_by`` maps a table to its lookup key, of one or more columns. Rows are range-partitioned by the last key
    column to enable data skipping, and directories larger than ``BUCKET_BYTES`` are bucketed by the key. A DataFrame
    read from the store stays valid for at least ``READABLE_VERSIONS`` further commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        upserts: Mapping[str, Upsert] | None = None,
        sorted_by: Mapping[str, str | Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self._upserts = upserts or {}
        self.keys = {
            name: [key] if isinstance(key, str) else list(key)
            for name, key in (sorted_by or {}).items()
        }
        self._manifests = SharedPath(spark, self.folder) / "manifests"
        [self._manifest] = self._published(slice(-1, None)) or [
            {"version": 0, "batch": -1, "tables": {}}
        ]
        self._written: dict[str, OwnFolder] = {}
        self._recent: deque[set[str]] = deque(maxlen=READABLE_VERSIONS + 1)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the micro-batch with this id is already committed."""
        return batch is not None and batch <= self._manifest["batch"]

    def has_table(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last commit, or an empty DataFrame with the schema of ``like`` if it doesn't exist."""
        rows = self.written_rows(name, like)
        has_multiple_parts = (
            name in self._manifest["tables"]
            and len(self._manifest["tables"][name]["parts"]) > 1
        )
        return self._upserted(name, rows) if has_multiple_parts else rows

    def written_rows(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's raw rows without applying its upsert rule, for callers that first filter to a few keys."""
        if name in self._manifest["tables"]:
            return self._scan(**self._manifest["tables"][name])
        if like is None:
            raise LookupError(f"{self.folder} has no table {name} yet")
        return like.limit(0)

    def by_layout(
        self, name: str, like: DataFrame | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Split ``written_rows`` into a DataFrame of the unbucketed parts and the paths of the bucketed parts."""
        table = self._manifest["tables"].get(name, {"parts": []})
        unbucketed = [part for part in table["parts"] if not part.get("bucketed")]
        rows = (
            self._scan(table["schema"], unbucketed)
            if unbucketed
            else self.written_rows(name, like).limit(0)
        )
        return rows, [
            self._path(part) for part in table["parts"] if part.get("bucketed")
        ]

    def commit(
        self,
        changes: Mapping[str, DataFrame] | None = None,
        replacements: Mapping[str, DataFrame] | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically upsert or append ``changes`` (at most one row per key) and overwrite with ``replacements``."""
        writes = {
            name: partial(self._add, name, rows, True)
            for name, rows in (changes or {}).items()
        }
        writes |= {
            name: partial(self._add, name, rows, False)
            for name, rows in (replacements or {}).items()
        }
        manifest = {
            "version": self.version + 1,
            "batch": self._manifest["batch"] if batch is None else batch,
            "tables": self._manifest["tables"]
            | dict(zip(writes, run_concurrently(self.spark, *writes.values()))),
        }
        (self._manifests / f"{manifest['version']:012d}.json").publish_text(
            json.dumps(manifest)
        )
        self._manifest = manifest
        self._remove_superseded()

    def expired_folders(self) -> list[str]:
        """Return the data directories referenced only by expired versions, which are safe to delete at any time.

        An instance deletes only directories it wrote itself, so these accumulate if each load runs in a new process.
        """
        expired = set().union(
            *map(_referenced_folders, self._published(slice(-READABLE_VERSIONS - 1)))
        )
        expired = expired.difference(
            *map(
                _referenced_folders,
                self._published(slice(-READABLE_VERSIONS - 1, None)),
            )
        )
        data_dir = SharedPath(self.spark, self.folder) / "data"
        return [str(data_dir / name) for name in data_dir.children() if name in expired]

    def _published(self, versions: slice) -> list[dict]:
        names = [name for name in self._manifests.children() if name.endswith(".json")]
        return [
            json.loads((self._manifests / name).read_text()) for name in names[versions]
        ]

    def _add(self, name: str, rows: DataFrame, keep_existing: bool) -> dict:
        """Write ``rows``, compact each full tier into the next, and return the table's new manifest entry."""
        existing = self._manifest["tables"].get(name) if keep_existing else None
        schema = rows.schema.jsonValue()
        if (
            existing
            and StructType.fromJson(existing["schema"]).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"rows of type {rows.schema.simpleString()} do not fit the stored table {name}"
            )
        parts = [*(existing["parts"] if existing else []), self._write(name, rows, 0)]
        while (
            sum(part["tier"] == parts[-1]["tier"] for part in parts)
            >= FOLDERS_PER_COMPACTION
        ):
            to_merge = parts[-FOLDERS_PER_COMPACTION:]
            compacted = self._write(
                name,
                self._upserted(name, self._scan(schema, to_merge)),
                to_merge[0]["tier"] + 1,
            )
            parts[-FOLDERS_PER_COMPACTION:] = [compacted]
        return {"schema": schema, "parts": parts}

    def _write(self, name: str, rows: DataFrame, tier: int) -> dict:
        folder = self._new_folder(name)
        key = self.keys.get(name)
        # If the size estimate suggests bucketing, first write the rows unsorted to measure their actual size.
        is_range_partitioned = key and estimate_size_bytes(rows) <= BUCKET_BYTES
        (_range_partition(rows, key) if is_range_partitioned else rows).write.parquet(
            str(folder)
        )
        if not key or (
            (size_bytes := folder.size()) <= BUCKET_BYTES and is_range_partitioned
        ):
            return {"folder": folder.name, "tier": tier}
        staged_df = self.spark.read.schema(rows.schema).parquet(str(folder))
        final_dir = self._new_folder(name)
        part = {"folder": final_dir.name, "tier": tier}
        if size_bytes <= BUCKET_BYTES:
            _range_partition(staged_df, key).write.parquet(str(final_dir))
        else:
            # Each bucket is written or scanned by a single task, so use enough buckets to occupy all cores.
            write_keyed(
                staged_df,
                str(final_dir),
                key,
                min(task_count(self.spark, size_bytes, BUCKET_BYTES), MAX_TASKS),
            )
            part["bucketed"] = True
        self._written.pop(folder.name).remove()
        return part

    def _new_folder(self, name: str) -> OwnFolder:
        folder = OwnFolder(self.spark, f"{self.folder}/data", name)
        self._written[folder.name] = folder
        return folder

    def _path(self, part: dict) -> str:
        return f"{self.folder}/data/{part['folder']}"

    def _scan(self, schema: dict, parts: list[dict]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *map(self._path, parts)
        )

    def _upserted(self, name: str, rows: DataFrame) -> DataFrame:
        return self._upserts[name](rows) if name in self._upserts else rows

    def _remove_superseded(self) -> None:
        """Delete this instance's directories that no recent version references. Those from earlier runs are kept."""
        self._recent.append(_referenced_folders(self._manifest))
        for name in set(self._written).difference(*self._recent):
            self._written.pop(name).remove()


def _range_partition(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    # Use the row hash as a tiebreaker so that a hot key can be split across range partitions.
    return rows.orderBy(key[-1], F.xxhash64(*hashable_columns(rows)))


def _referenced_folders(manifest: dict) -> set[str]:
    return {
        part["folder"]
        for table in manifest["tables"].values()
        for part in table["parts"]
    }
