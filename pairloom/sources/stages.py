"""Checkpoint stage results to durable storage, so that a restarted job resumes where it stopped."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.sources.files import SharedPath, published_folder

_INPUTS_FILE = "inputs.json"
_RESULT_DIR = "result"


def fingerprint(rows: DataFrame) -> str:
    """Compute a checksum of a table without nulls in one scan, independent of row order and file layout."""
    row_hash = F.xxhash64("*").cast("decimal(20, 0)")
    row_count, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{rows.schema.simpleString()}:{row_count}:{hash_sum}"


@dataclass(frozen=True)
class Stages:
    """Stage checkpoints under ``folder``, each keyed by the stage name and all the ``inputs`` it depends on.

    A checkpoint becomes visible only once complete and is never modified or deleted; different inputs map to a
    different path. If ``folder`` is None, stages are computed without checkpointing.
    """

    spark: SparkSession
    folder: str | None
    inputs: dict[str, Any]

    def given(self, **inputs: Any) -> "Stages":
        """Return a copy with ``inputs`` added to the checkpoint key. Values must be JSON-serializable."""
        return replace(self, inputs=self.inputs | inputs)

    def run[T](
        self,
        name: str,
        compute: Callable[[], T],
        save: Callable[[T, str], None],
        load: Callable[[SparkSession, str], T],
    ) -> T:
        """Load a stage's result, first computing and saving it if no checkpoint exists."""
        if self.folder is None:
            return compute()
        inputs_json = json.dumps(self.inputs, sort_keys=True, indent=2)
        stage_dir = (
            SharedPath(self.spark, self.folder)
            / f"{name}-{sha256(inputs_json.encode()).hexdigest()[:32]}"
        )
        if stage_dir.exists():
            logging.getLogger(__package__).info("reusing %s from %s", name, stage_dir)
        else:
            with published_folder(self.spark, str(stage_dir)) as staging_dir:
                save(compute(), f"{staging_dir}/{_RESULT_DIR}")
                (SharedPath(self.spark, staging_dir) / _INPUTS_FILE).publish_text(
                    inputs_json
                )
        return load(self.spark, str(stage_dir / _RESULT_DIR))
