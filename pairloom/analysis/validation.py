"""Validation of mined edges: supporting occurrences, stability across folds, and precision against curated links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.analysis.local_structure import top_neighbors
from pairloom.columns import COHORT, FREQUENCY, NODE, OCCURRENCE, X, Y
from pairloom.functions.hashing import every_bucket
from pairloom.functions.scores import Score
from pairloom.operators.cooccurrence import GIANTS, Cooccurrence, count_cooccurrence
from pairloom.operators.incidence import deduplicate, from_facts
from pairloom.operators.lookup import lookup
from pairloom.operators.pruning import prune_pair_counts
from pairloom.operators.ranking import PLACE, top_per_group, top_edges_per_score
from pairloom.workspace import materialize, materialize_all

FOLD = "fold"


def sample_edge_evidence(edges: DataFrame, incidence: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` occurrences by id that contain both nodes of each edge, for manual review.

    Incidence rows are joined to the edges rather than expanded into pairs, so pass pruned edges. Each edge is joined on
    its less frequent endpoint, which limits the fan-out of very common nodes.
    """
    deduplicated = materialize(deduplicate(incidence))
    edges, frequencies = materialize_all(
        edges.select(X, Y), deduplicated.groupBy(NODE).count()
    )
    with_counts = lookup(
        lookup(edges, frequencies.toDF(X, "fx"), X),
        frequencies.toDF(Y, "fy"),
        Y,
        count_in=edges,
    )
    endpoints = F.when(F.col("fx") <= F.col("fy"), F.array(X, Y)).otherwise(
        F.array(Y, X)
    )
    oriented = materialize(
        with_counts.select(X, Y, endpoints[0].alias(NODE), endpoints[1].alias("other"))
    )
    evidence = lookup(deduplicated, oriented, NODE).join(
        deduplicated.toDF("other", OCCURRENCE), ["other", OCCURRENCE], "left_semi"
    )
    return top_per_group(
        evidence.select(X, Y, OCCURRENCE), [X, Y], None, [OCCURRENCE], n
    )


def neighbor_stability(
    incidence: DataFrame, score: Score, n: int, folds: int
) -> DataFrame:
    """Return each node's top ``n`` neighbours, with the number of leave-one-fold-out samples that retain each one.

    Occurrences are hashed into ``folds`` and counted once. Each sample's counts are the totals minus one fold's counts.
    """
    digest = F.conv(
        F.substring(F.md5(F.col(OCCURRENCE).cast("string")), 1, 8), 16, 10
    ).cast("long")
    by_fold = count_cooccurrence(
        from_facts(incidence).withColumn(FOLD, (digest % folds).cast("int")), by=[FOLD]
    )
    total = by_fold.pooled()
    top_overall, top_per_sample = (
        top_neighbors(
            prune_pair_counts(counts, n, [score], symmetric=True, observed_only=True),
            score,
            n,
            counts.by,
        )
        for counts in (total, _leave_one_fold_out_counts(total, by_fold, folds))
    )
    retention_counts = top_per_sample.groupBy(X, Y).agg(
        F.count("*").alias("recounts_kept")
    )
    return top_overall.join(retention_counts, [X, Y], "left").fillna(
        {"recounts_kept": 0}
    )


def _leave_one_fold_out_counts(
    total: Cooccurrence, by_fold: Cooccurrence, folds: int
) -> Cooccurrence:
    bitsets = total.giant_sets
    left_out = F.col("left_out")

    def subtract_fold(
        total_df: DataFrame, fold_df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        fold_df = fold_df.select(FOLD, *keys, F.struct("*").alias("left_out"))
        df = total_df.withColumn(FOLD, every_bucket(folds)).join(
            fold_df, [FOLD, *keys], "left"
        )
        df = df.withColumn(
            count_col, F.col(count_col) - F.coalesce(left_out[count_col], F.lit(0))
        )
        if GIANTS in total_df.columns:
            df = df.withColumn(
                GIANTS,
                bitsets.without(
                    F.col(GIANTS), F.coalesce(left_out[GIANTS], bitsets.empty())
                ),
            )
        return df.drop("left_out").filter(F.col(count_col) > 0)

    node_counts = subtract_fold(total.nodes, by_fold.nodes, [NODE], FREQUENCY)
    pair_counts = subtract_fold(total.listed, by_fold.listed, [X, Y], "fxy")
    cohort_sizes = subtract_fold(total.cohorts(), by_fold.cohorts(), [], COHORT)
    return Cooccurrence(
        node_counts, pair_counts, (FOLD,), total.giant_count
    ).with_cohort_size(cohort_sizes)


def precision_by_score(
    labeled: DataFrame, scores: Sequence[Score], depths: Sequence[int]
) -> DataFrame:
    """Compute precision@k per raw score and ``depth``: the fraction of nodes' top neighbours with a true ``label``.

    Curated links are incomplete, so only ``x`` nodes with at least one true label are evaluated.
    """
    labeled = materialize(labeled)
    covered = labeled.join(labeled.filter("label").select(X).distinct(), X, "left_semi")
    ranked = top_edges_per_score(
        covered, [score.raw_name for score in scores], max(depths)
    )
    top_k = ranked.withColumn("depth", F.explode(F.lit(list(depths)))).filter(
        F.col(PLACE) <= F.col("depth")
    )
    score_name = F.lit([score.name for score in scores])[F.col("score_index")].alias(
        "score"
    )
    counts = top_k.groupBy(score_name, "depth").agg(
        F.count("*").alias("edges"), F.count_if("label").alias("curated")
    )
    return counts.withColumn("precision", F.col("curated") / F.col("edges"))
