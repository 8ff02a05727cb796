"""Mix sources to target weights by Pareto order sampling (Rosén, "On sampling with probability proportional to size").

A source whose target is 2.4 times its size contributes two full copies of every document. The remaining 0.4 is sampled
without replacement, with inclusion probabilities proportional to each document's preference. Documents are ranked by
random odds divided by inclusion odds and selected in rank order until the sample reaches its fixed size. Unlike
Bernoulli sampling, this meets the target to within half a document. Only built-in Spark functions are used, and the
document text is not shuffled unless the sources table is too large to broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.hashing import uniform
from pairloom.llm.ranges import with_prefix_sums
from pairloom.llm.text import document_key, text_or_empty, word_count
from pairloom.operators.lookup import lookup, unique_column_name
from pairloom.workspace import materialize, create_small_table

SOURCE = "source"
SIZE = "size"
PREFERENCE_RANGE = (1e-6, 1e6)

# Decimal sums do not depend on summation order, so results are bit-for-bit reproducible across runs.
_DECIMAL_TYPE = "decimal(28, 9)"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    preference: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix. Pass the result to ``explode_copies`` to build the mix.

    ``weights`` is a mapping from ``source`` values to weights, or a DataFrame with ``source`` and ``weight`` columns.
    Null is treated as a regular source, and sources without a positive weight contribute nothing. The total budget is
    ``total_share`` times the corpus word count. Each source is capped at ``max_copies`` times its own word count, and
    any excess is redistributed to the other sources by weight.

    ``preference`` may reference ``size``. It defaults to 1 if omitted or null, and is clipped to ``PREFERENCE_RANGE``.

    Also adds ``size`` (word count), the source's ``source_size`` and ``target``, ``inclusion`` (the probability of one
    extra copy beyond the full ones) and ``taken`` (copies times size). Documents without words get zero copies. Rows
    with the same source, id, text and preference tie in rank, so either all or none of them are sampled.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be at least 1"
        )
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_small_table(
            documents.sparkSession, rows, f"{SOURCE} string, weight double"
        )
    stratum_col, unit_col, plan_col = (
        unique_column_name(name, documents) for name in ("stratum", "unit", "plan")
    )
    sized = documents.withColumn(SIZE, word_count(text_or_empty()))
    sized = sized.withColumns(
        {stratum_col: F.struct(SOURCE), unit_col: _sampling_unit(preference, seed)}
    )

    units = materialize(
        sized.select(F.col(stratum_col).alias("stratum"), SIZE, f"{unit_col}.*")
    )
    sources = materialize(
        _with_inclusion_scale(
            units, materialize(_source_targets(units, weights, total_share, max_copies))
        )
    )
    sources = materialize(
        sources.join(_rank_cutoffs(units, sources), "stratum", "left")
    )
    with_plan = lookup(
        sized,
        sources.select("stratum", F.struct("*")).toDF(stratum_col, plan_col),
        stratum_col,
        spread_by=[unit_col],
    )

    unit = F.col(unit_col)
    plan = F.col(plan_col)
    size = F.col(SIZE)
    inclusion = _inclusion_probability(unit["preference"], plan["scale"])
    is_sampled = F.coalesce(
        _rank(unit["draw"], inclusion) <= plan["last_rank"], inclusion == 1
    )
    copies = F.when(size > 0, plan["whole_copies"] + is_sampled.cast("int")).otherwise(
        0
    )
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "inclusion": F.when(size > 0, inclusion).otherwise(0.0),
        "copies": copies,
        "taken": copies * size,
    }
    return with_plan.withColumns(output_columns).drop(stratum_col, unit_col, plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _sampling_unit(preference: Column | None, seed: int) -> Column:
    lower_bound, upper_bound = (F.lit(bound) for bound in PREFERENCE_RANGE)
    filled = (
        F.lit(1.0)
        if preference is None
        else F.coalesce(F.nanvl(preference.cast("double"), F.lit(1.0)), F.lit(1.0))
    )
    clipped = F.least(F.greatest(filled, lower_bound), upper_bound)
    return F.struct(
        clipped.alias("preference"), uniform(seed, document_key()).alias("draw")
    )


def _inclusion_probability(preference: Column, scale: Column) -> Column:
    return F.least(preference * scale, F.lit(1.0))


def _rank(draw: Column, inclusion: Column) -> Column:
    """Return random odds divided by inclusion odds: 0 if ``inclusion`` is 1, and null if it is 0."""
    return F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)


def _water_filling_levels(bins: DataFrame, amounts: DataFrame | Column) -> DataFrame:
    """Solve for each stratum's ``level`` such that ``min(level, height) * width`` sums to ``amount`` over its bins.

    Treating the k lowest bins as saturated and the rest as uncapped gives a lower bound on the level, which is exact
    for some k. The solution is therefore the maximum of these bounds, computed in one sorted pass.
    """
    width = F.col("width").cast(_DECIMAL_TYPE)
    volume = (F.col("height") * F.col("width")).cast(_DECIMAL_TYPE)
    by_height = bins.groupBy("stratum", "height").agg(
        F.sum(width).alias("width"), F.sum(volume).alias("volume")
    )
    totals = by_height.groupBy("stratum").agg(F.sum("width").alias("all_width"))
    totals = (
        totals.join(amounts, "stratum")
        if isinstance(amounts, DataFrame)
        else totals.withColumn("amount", amounts)
    )
    totals = materialize(totals)
    sum_columns = {"full_width": F.col("width"), "full_volume": F.col("volume")}
    splits = lookup(
        with_prefix_sums(by_height, ["height"], sum_columns, ["stratum"]),
        totals,
        "stratum",
        spread_by=["height"],
    )
    unsaturated_width = (F.col("all_width") - F.col("full_width")).cast("double")
    level = F.try_divide(
        F.col("amount") - F.col("full_volume").cast("double"), unsaturated_width
    )
    return splits.groupBy("stratum").agg(F.max(level).alias("level"))


def _source_targets(
    units: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count, split into ``whole_copies`` and the remaining ``sample_size``."""
    size = F.col("source_size")
    weight = F.col("weight")
    positive_weights = (
        weights.filter(weight > 0)
        .groupBy(F.struct(SOURCE).alias("stratum"))
        .agg(F.max(weight).alias("weight"))
    )
    sizes = units.groupBy("stratum").agg(F.sum(SIZE).alias("source_size"))
    sources = materialize(sizes.join(positive_weights, "stratum", "left"))

    bins = sources.filter(weight > 0).select(
        F.lit(0), max_copies * size / weight, weight
    )
    budget = sources.agg(F.sum(size) * total_share).scalar()
    level = (
        _water_filling_levels(bins.toDF("stratum", "height", "width"), budget)
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )

    target = F.least(F.coalesce(weight * level, F.lit(0.0)), max_copies * size).cast(
        "double"
    )
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    target_columns = {
        "target": target,
        "whole_copies": whole_copies,
        "sample_size": target - whole_copies * size,
    }
    return sources.withColumns(target_columns).drop("weight")


def _with_inclusion_scale(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ``scale`` that maps preferences to probabilities so that the expected word count is ``sample_size``."""
    preference = F.col("preference")
    bins = units.filter(F.col(SIZE) > 0).select(
        "stratum", 1 / preference, preference * F.col(SIZE)
    )
    amounts = sources.select("stratum", F.col("sample_size").alias("amount"))
    scales = _water_filling_levels(
        bins.toDF("stratum", "height", "width"), amounts
    ).toDF("stratum", "scale")
    return sources.join(scales, "stratum", "left").fillna({"scale": 0.0})


def _rank_cutoffs(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the rank cutoff that brings each source's sample closest to its ``sample_size``."""
    sampling_params = sources.filter(F.col("scale") > 0).select(
        "stratum", "scale", "sample_size"
    )
    rank = _rank(
        F.col("draw"), _inclusion_probability(F.col("preference"), F.col("scale"))
    ).alias("rank")
    by_rank = lookup(units.filter(F.col(SIZE) > 0), sampling_params, "stratum").groupBy(
        "stratum", "sample_size", rank
    )
    cumulative = with_prefix_sums(
        by_rank.agg(F.sum(SIZE).alias(SIZE)),
        ["rank"],
        {"ahead": F.col(SIZE)},
        ["stratum"],
    )
    selected = cumulative.filter(
        F.col("ahead") + F.col(SIZE) / 2 <= F.col("sample_size")
    )
    return selected.groupBy("stratum").agg(F.max("rank").alias("last_rank"))
