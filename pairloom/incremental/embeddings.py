"""An incremental embedding table that encodes only new or changed descriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairloom.columns import DESCRIPTION, EMBEDDING, NODE
from pairloom.functions.encoders import Encoder
from pairloom.operators.embeddings import embed_descriptions
from pairloom.sources.state import StateStore, keep_latest_upsert
from pairloom.workspace import materialize, scratch_scope

STATUS = "status"


def latest_descriptions(mentions: DataFrame, arrival_col: str) -> DataFrame:
    """Return each node's latest non-null description by ``arrival_col``, breaking ties by ascending text."""
    recency_rank = F.row_number().over(
        Window.partitionBy(NODE).orderBy(F.desc(arrival_col), DESCRIPTION)
    )
    non_null_df = mentions.select(NODE, DESCRIPTION, arrival_col).dropna(
        subset=[NODE, DESCRIPTION]
    )
    return (
        non_null_df.withColumn("recency", recency_rank)
        .filter(F.col("recency") == 1)
        .select(NODE, DESCRIPTION)
    )


class StoredEmbeddings:
    """Persisted node descriptions and their embeddings. Use a separate folder for each encoder."""

    def __init__(self, spark: SparkSession, folder: str, encoder: Encoder):
        self.store = StateStore(
            spark, folder, {"embeddings": keep_latest_upsert([NODE], "version")}
        )
        self._encoder = encoder

    def refresh(self, descriptions: DataFrame) -> DataFrame:
        """Upsert one description per node and return the stored table with each row's ``status`` in this refresh."""
        version = self.store.version + 1
        with scratch_scope(self.store.spark):
            existing_df = self.store.read("embeddings", like=descriptions).select(
                NODE, F.col(DESCRIPTION).alias("stored")
            )
            status = F.when(F.col("stored").isNull(), "inserted").when(
                F.col("stored") != F.col(DESCRIPTION), "updated"
            )
            status_df = descriptions.join(existing_df, NODE, "left").select(
                NODE, DESCRIPTION, status.alias(STATUS)
            )
            changed_df = materialize(
                status_df.dropna().withColumn("version", F.lit(version))
            )
            if not (self.store.version and changed_df.isEmpty()):
                self.store.commit(
                    {"embeddings": embed_descriptions(changed_df, self._encoder)}
                )
        status = F.when(F.col("version") == version, F.col(STATUS)).otherwise(
            "unchanged"
        )
        return self.store.read("embeddings").select(
            NODE, DESCRIPTION, status.alias(STATUS), EMBEDDING
        )
