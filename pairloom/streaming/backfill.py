"""Backfill a streaming job by replaying the rows of stored tables, unchanged, in ingestion order."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairloom.sources.clinical import LOADED_AT
from pairloom.sources.files import SharedPath
from pairloom.sources.tables import Tables
from pairloom.streaming.jobs import Result, StreamingJob
from pairloom.streaming.sources import SCHEMAS, streaming_tables
from pairloom.workspace import run_concurrently


def backfill(
    job_factory: Callable[[Tables, str], StreamingJob[Result]],
    tables: Tables,
    table_names: Sequence[str],
    folder: str,
    num_batches: int = 3,
) -> Result:
    """Run the job built by ``job_factory`` over the named tables' historical rows, in batches of roughly equal size.

    ``folder`` must be new. The job reads from ``<folder>/arrivals`` and stores its state in ``<folder>/result``.
    It can be resumed from there to process files that arrive later, just as it is resumed here for each batch.
    """
    spark = tables.spark
    root = SharedPath(spark, folder)
    schemas = {name: StructType.fromDDL(SCHEMAS[name]) for name in table_names}
    history_dfs = {
        name: tables.read(name, *schema.names).to(schema)
        for name, schema in schemas.items()
    }
    load_day = F.unix_date(F.to_date(LOADED_AT))
    load_days_df = reduce(
        DataFrame.union,
        (df.select(load_day.alias("day")) for df in history_dfs.values()),
    )
    cutoffs = load_days_df.approxQuantile(
        "day", [index / num_batches for index in range(1, num_batches)], 0.01
    )
    batch_id = F.coalesce(
        sum(((load_day > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)), F.lit(0)
    )

    writers = {
        name: df.withColumn("batch", batch_id).write.partitionBy("batch")
        for name, df in history_dfs.items()
    }
    run_concurrently(
        spark,
        *(
            partial(writer.parquet, f"{root}/waiting/{name}")
            for name, writer in writers.items()
        ),
    )
    for index in range(num_batches):
        for name, df in history_dfs.items():
            staging_dir = root / f"waiting/{name}/batch={index}"
            input_dir = root / f"arrivals/{name}/history-{index}"
            if staging_dir.exists():
                (root / f"arrivals/{name}").make_folder()
                staging_dir.move_to(input_dir)
            elif index == 0:
                # Write an empty file so the job creates its tables even when there is no historical data.
                df.limit(0).write.parquet(str(input_dir))
        result = job_factory(
            streaming_tables(spark, f"{root}/arrivals"), f"{root}/result"
        ).catch_up()
    return result
