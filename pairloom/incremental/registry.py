"""An append-only dictionary of surrogate keys, so that stored edges and vectors that reference them stay valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.incremental.history import touched_in
from pairloom.operators.dictionary import build_dictionary, encode
from pairloom.sources.state import StateStore
from pairloom.workspace import materialize, scratch_scope


class NodeRegistry:
    """Assigns a sequential surrogate key to each new id in ``column``, and can store dictionary-encoded rows."""

    def __init__(self, spark: SparkSession, folder: str, column: str = NODE):
        self.store = StateStore(
            spark, folder, sorted_by={"dictionary": f"src_{column}"}
        )
        self.column = column

    def extend(self, df: DataFrame) -> None:
        """Assign surrogate keys to the ids in ``df`` that are not yet in the dictionary."""
        with scratch_scope(self.store.spark):
            _, new_entries = self._known_and_added(df)
            if not (self.store.version and new_entries.isEmpty()):
                self.store.commit({"dictionary": new_entries})

    def merge(self, df: DataFrame, batch: int | None = None) -> None:
        """Register new ids and append the encoded rows with non-null ids in one commit. Skip a committed ``batch``."""
        if self.store.has_batch(batch):
            return
        with scratch_scope(self.store.spark):
            existing_entries, new_entries = self._known_and_added(df)
            encoded_df = encode(
                df.dropna(subset=[self.column]),
                existing_entries.union(new_entries),
                self.column,
            )
            self.store.commit(
                {"dictionary": new_entries, "encoded": encoded_df}, batch=batch
            )

    def dictionary(self) -> DataFrame:
        return self.store.read("dictionary")

    def encoded(self) -> DataFrame:
        return self.store.read("encoded")

    def _known_and_added(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing dictionary entries for the ids in ``df``, and new entries for the unmatched ids."""
        source_col = f"src_{self.column}"
        ids = materialize(df.select(self.column).distinct())
        lookup_df = ids.toDF(source_col).withColumn(
            f"tgt_{self.column}", F.lit(0).cast("long")
        )
        existing_entries = materialize(touched_in(self.store, "dictionary", lookup_df))
        new_ids = ids.join(
            existing_entries, F.col(self.column) == F.col(source_col), "left"
        ).filter(F.col(source_col).isNull())
        return existing_entries, build_dictionary(
            new_ids,
            self.column,
            first=self.store.read("dictionary", lookup_df).count() + 1,
        )
