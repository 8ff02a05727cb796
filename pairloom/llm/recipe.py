"""Settings shared by the predefined corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.llm.mixing import SIZE, SOURCE, mix_sources
from pairloom.llm.text import utf8_bytes
from pairloom.operators.ordering import add_row_numbers

SHARDS = 8
SOURCE_WEIGHT_CYCLE = [5.0, 2.0, 1.0]


def standard_mix(documents: DataFrame) -> DataFrame:
    """Mix sources with weights 5, 2, 1, 5, ... in name order (nulls last), favouring longer documents when sampling."""
    sources = add_row_numbers(
        documents.select(SOURCE).distinct(),
        [F.col(SOURCE).asc_nulls_last()],
        "number",
        first=0,
    )
    weight = F.lit(SOURCE_WEIGHT_CYCLE)[
        (F.col("number") % len(SOURCE_WEIGHT_CYCLE)).cast("int")
    ]
    return mix_sources(
        documents,
        sources.select(SOURCE, weight.alias("weight")),
        preference=F.log1p(SIZE),
    )


def stored_size() -> Column:
    """Return the size of the text in bytes, including its trailing separator."""
    return F.length(utf8_bytes()).cast("long") + 1
