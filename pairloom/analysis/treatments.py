"""Associations between conditions and the drugs or procedures that may treat them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import COHORT, NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import JLH, excess_over_chance
from pairloom.operators.baskets import Baskets, pack_baskets
from pairloom.operators.lookup import lookup, join_pair_endpoints
from pairloom.operators.ranking import top_per_group
from pairloom.operators.scoring import add_scores
from pairloom.sources.clinical import (
    CONCEPT,
    CONDITIONS,
    DRUGS,
    FACT_TABLES,
    PROCEDURES,
    SOURCE_TABLE,
    concept_links,
    person_incidence,
)
from pairloom.sources.tables import Tables
from pairloom.workspace import materialize, materialize_all

CONDITION = "condition_concept_id"
TREATMENT = "treatment_concept_id"
TREATMENT_TABLES = {"drug": DRUGS, "procedure": PROCEDURES}


def typical_treatments(tables: Tables, n: int) -> DataFrame:
    """Return the ``n`` most over-represented treatments among each condition's patients, per treatment ``kind``.

    A concept's role is determined by its source table. Only condition-treatment pairs are generated.
    """
    roles = {
        table.name: F.when(F.col(SOURCE_TABLE) == table.name, F.col(NODE))
        for table in FACT_TABLES
    }
    baskets = pack_baskets(
        person_incidence(tables, SOURCE_TABLE), [OCCURRENCE], NODE, roles
    ).stored()

    def count(kind: str) -> DataFrame:
        return _bipartite_pair_counts(
            baskets, TREATMENT_TABLES[kind].name, CONDITIONS.name
        ).withColumn("kind", F.lit(kind))

    above_chance = (
        count("drug")
        .union(count("procedure"))
        .filter((F.col(X) != F.col(Y)) & (excess_over_chance() > 0))
    )
    scored = above_chance.select(Y, "kind", X, "fxy", JLH.of().alias(JLH.raw_name))
    scored = scored.withColumnsRenamed({Y: CONDITION, X: TREATMENT, "fxy": "persons"})
    return top_per_group(scored, [CONDITION, "kind"], JLH.raw_name, [TREATMENT], n)


def drug_condition_pairs(tables: Tables) -> DataFrame:
    """Return the counts and raw scores for each co-occurring drug ``x`` and condition ``y``.

    A concept's role is determined by its vocabulary domain. Only drug-condition pairs are generated. ``label`` is true
    if a curated link states that the drug may treat the condition.
    """
    domains = tables.read("concept", CONCEPT, "domain_id").withColumnRenamed(
        CONCEPT, NODE
    )
    roles = {
        table.name: F.when(F.col("domain_id") == table.domain, F.col(NODE))
        for table in (DRUGS, CONDITIONS)
    }
    baskets = pack_baskets(
        lookup(person_incidence(tables), domains, NODE, "left"),
        [OCCURRENCE],
        NODE,
        roles,
    ).stored()
    pairs = _bipartite_pair_counts(baskets, DRUGS.name, CONDITIONS.name)
    curated = (
        concept_links(tables, "May treat").toDF(X, Y).withColumn("label", F.lit(True))
    )
    return add_scores(pairs.join(curated, [X, Y], "left").fillna({"label": False}))


def _bipartite_pair_counts(baskets: Baskets, left: str, right: str) -> DataFrame:
    """Compute the four pair counts for each ``x`` in the ``left`` array and ``y`` in the same basket's ``right``."""
    x_counts, y_counts = materialize_all(
        *(baskets.members(NODE, role).groupBy(NODE).count() for role in (left, right))
    )
    pairs = (
        baskets.pairs_between(left, right)
        .groupBy("x", "y")
        .agg(F.count("*").alias("fxy"))
    )
    counts = join_pair_endpoints(
        materialize(pairs.toDF(X, Y, "fxy")),
        x_counts.toDF(X, "fx"),
        y_counts.toDF(Y, "fy"),
    )
    return counts.select(
        X,
        Y,
        "fx",
        "fy",
        "fxy",
        F.lit(baskets.groups().count()).cast("long").alias(COHORT),
    )
