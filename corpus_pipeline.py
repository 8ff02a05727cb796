"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mix and shard them.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. Its output is materialized as Parquet on the cluster's shared storage and read back by the next
stage, so losing an executor only requires rerunning its active tasks.

All stages process texts of any length without truncation and return an empty DataFrame with the usual columns for empty
input. Extra columns pass through unchanged regardless of their names, except those a stage is documented to set.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm import recipe
from pairloom.llm.decontamination import find_contamination
from pairloom.llm.mixing import explode_copies
from pairloom.llm.quality_rules import apply_quality_rules
from pairloom.llm.sharding import hilbert_shards, write_shards
from pairloom.llm.simhash import drop_near_duplicates
from pairloom.llm.text import TEXT, apply_preserving_columns
from pairloom.session import build_session
from pairloom.sources.files import SharedPath
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize_step, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, empty, short, repetitive or mostly boilerplate texts.

    Duplicates and near-duplicates count once toward a line's document frequency and are not deduplicated here. Rows
    with a null source are treated as one host. If ``n_chars`` exists, it is set to the length of the cleaned text.
    """
    valid_df = apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, host="source").filter("kept")
    )
    return (
        valid_df.withColumn("n_chars", F.length(TEXT).cast("long"))
        if "n_chars" in docs.columns
        else valid_df
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHashes connected within Hamming distance 3.

    Only one row is kept among exact duplicates or rows with the same id; null ids sort last. Null texts and texts with
    no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows are evaluated independently, so duplicates are all kept or all dropped. Null and empty texts are kept.
    """
    benchmark = Tables.in_folder(spark, sf_dir).read("benchmark", "item_id", TEXT)
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting zero to three copies of each document.

    A null source is treated as its own source. Null texts and texts with no words are dropped, and duplicate rows get
    the same number of copies.
    """
    return apply_preserving_columns(
        docs, lambda df: explode_copies(recipe.standard_mix(df))
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a Hilbert ``curve_index`` over source, language and size, plus ``shard`` and ``slot`` columns.

    Existing columns with these names are overwritten. No rows are dropped: nulls sort first in each dimension, ties are
    broken by id and text, and duplicate rows get adjacent slots.
    """
    return hilbert_shards(docs, ["source", "lang", recipe.stored_size()], recipe.SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each intermediate output once the next stage finishes."""
    docs = Tables.in_folder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder that gets one subfolder per shard")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    SharedPath(spark, args.output).require_absent()
    write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
