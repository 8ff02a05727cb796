"""Association queries over alternative nodes, occurrences and cohorts: visits, time, sites, hierarchies and baskets."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.analysis import (
    hierarchy,
    local_structure,
    subgroups,
    temporal,
    treatments,
)
from pairloom.columns import COHORT, NODE, OCCURRENCE, X, Y
from pairloom.functions.scores import CHI_SQUARED, JLH, NGD
from pairloom.operators.cooccurrence import Cooccurrence, count_cooccurrence
from pairloom.operators.incidence import drop_unmapped, from_facts
from pairloom.operators.pruning import top_edges
from pairloom.operators.ranking import PLACE
from pairloom.operators.scoring import (
    add_scores,
    build_scored_edges,
    build_unpruned_edges,
)
from pairloom.queries import sql
from pairloom.queries.inputs import rename_concept_columns
from pairloom.sources import clinical
from pairloom.sources.clinical import (
    DATE,
    SITE,
    UNMAPPED,
    dated_incidence,
    person_incidence,
)
from pairloom.sources.tables import Tables


def visit_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Score concept pairs that co-occur within a single visit rather than anywhere in a person's record."""
    counts = count_cooccurrence(
        clinical.visit_incidence(Tables.in_folder(spark, folder))
    )
    return rename_concept_columns(
        build_unpruned_edges(counts, observed_only=True, keep=["fxy"])
    )


VISIT_EDGES_SQL = sql.build_statement(
    sql.FACTS,
    "incidence AS (SELECT DISTINCT node, visit AS occurrence FROM fact_rows WHERE node <> 0 AND visit IS NOT NULL)",
    sql.INFERRED_COHORT,
    sql.COUNTS,
    sql.scaled_ctes("observed"),
    f"SELECT x AS x_concept_id, y AS y_concept_id, fxy, {sql.SCORE_COLUMNS} FROM scaled",
)


def time_window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each concept pair, count the persons with both recorded within 30 days and with both at any time."""
    pairs = temporal.pairs_within_days(
        dated_incidence(Tables.in_folder(spark, folder)), DATE, 30
    )
    return rename_concept_columns(
        pairs.withColumnsRenamed({"near": "near_persons", "ever": "ever_persons"})
    )


TIME_WINDOW_PAIRS_SQL = sql.build_statement(
    sql.FACTS,
    "dated AS (SELECT DISTINCT person_id, node, day FROM facts WHERE day IS NOT NULL)",
    """SELECT a.node AS x_concept_id, b.node AS y_concept_id,
        count(DISTINCT person_id) FILTER (abs(a.day - b.day) <= 30) AS near_persons,
        count(DISTINCT person_id) AS ever_persons
    FROM dated a JOIN dated b USING (person_id) WHERE a.node < b.node GROUP BY ALL HAVING near_persons > 0""",
)


def onset_order_edges(spark: SparkSession, folder: str) -> DataFrame:
    """For each concept pair, return how often each is recorded first and the median days between their onsets."""
    return rename_concept_columns(
        temporal.onset_order(dated_incidence(Tables.in_folder(spark, folder)), DATE)
    )


ONSET_ORDER_EDGES_SQL = sql.build_statement(
    sql.FACTS,
    "onsets AS (SELECT person_id, node, min(day) AS day FROM facts WHERE day IS NOT NULL GROUP BY person_id, node)",
    """SELECT a.node AS x_concept_id, b.node AS y_concept_id, count(*) FILTER (a.day < b.day) AS x_first,
        count(*) FILTER (a.day > b.day) AS y_first, count(*) FILTER (a.day = b.day) AS same_day,
        median(b.day - a.day)::DOUBLE AS median_gap_days
    FROM onsets a JOIN onsets b USING (person_id) WHERE a.node < b.node GROUP BY ALL""",
)


def yearly_edge_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each concept pair's NGD per calendar year and its year-over-year change."""
    return rename_concept_columns(
        temporal.yearly_drift(dated_incidence(Tables.in_folder(spark, folder)), DATE)
    )


YEARLY_EDGE_DRIFT_SQL = sql.build_statement(
    sql.FACTS,
    "incidence AS (SELECT DISTINCT year(day) AS part, node, person_id AS occurrence FROM facts WHERE day IS NOT NULL)",
    "cohort AS (SELECT part, count(DISTINCT occurrence) AS n FROM incidence GROUP BY part)",
    sql.COUNTS_BY_PART,
    f"yearly AS (SELECT *, {sql.NGD} AS ngd_raw FROM observed)",
    """SELECT a.part::INTEGER AS fact_year, a.x AS x_concept_id, a.y AS y_concept_id, a.fxy, a.ngd_raw,
        a.ngd_raw - b.ngd_raw AS ngd_change
    FROM yearly a LEFT JOIN yearly b ON a.x = b.x AND a.y = b.y AND a.part = b.part + 1""",
)


def _site_counts(spark: SparkSession, folder: str) -> Cooccurrence:
    tables = Tables.in_folder(spark, folder)
    members = clinical.site_members(tables).toDF(OCCURRENCE, SITE)
    return subgroups.subgroup_counts(person_incidence(tables), members, SITE)


def site_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Build one graph per care site, each with its own cohort size and score scaling."""
    return rename_concept_columns(
        build_scored_edges(
            _site_counts(spark, folder).observed(), by=[SITE], keep=["fxy", COHORT]
        )
    )


_SITES_SQL = f"""{sql.FACTS},
members AS (
    SELECT DISTINCT care_site_id AS part, person_id FROM person WHERE care_site_id IS NOT NULL AND person_id IS NOT NULL
),
incidence AS (SELECT DISTINCT part, node, person_id AS occurrence FROM facts JOIN members USING (person_id)),
cohort AS (SELECT part, count(*) AS n FROM members GROUP BY part),
{sql.COUNTS_BY_PART}"""

SITE_EDGES_SQL = sql.build_statement(
    _SITES_SQL,
    sql.scaled_ctes("observed", within="PARTITION BY part"),
    f"""SELECT part AS care_site_id, x AS x_concept_id, y AS y_concept_id, fxy, n AS cohort_size, {sql.SCORE_COLUMNS}
    FROM scaled""",
)


def site_top_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each concept's top three edges by any score per care site, including pairs that never co-occur."""
    return rename_concept_columns(top_edges(_site_counts(spark, folder), 3))


SITE_TOP_EDGES_SQL = sql.build_statement(
    _SITES_SQL,
    """site_pairs AS (
        SELECT a.part, a.node AS x, b.node AS y, a.f AS fx, b.f AS fy, coalesce(fxy, 0) AS fxy, n
        FROM nodes a JOIN nodes b ON a.part = b.part AND a.node < b.node JOIN cohort ON cohort.part = a.part
        LEFT JOIN joint ON joint.part = a.part AND joint.x = a.node AND joint.y = b.node)""",
    sql.scaled_ctes("site_pairs", within="PARTITION BY part"),
    f"""SELECT part AS care_site_id, x AS x_concept_id, y AS y_concept_id, {sql.SCORE_COLUMNS},
        least({sql.format_per_score(sql.place("part, x", "{}", "y"))}) AS best_rank
    FROM scaled QUALIFY best_rank <= 3""",
)


def site_significant_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most overrepresented concepts per care site, by JLH score against the full roster."""
    tables = Tables.in_folder(spark, folder)
    members = clinical.site_members(tables).toDF(OCCURRENCE, SITE)
    top_concepts = subgroups.distinctive_nodes(
        person_incidence(tables), clinical.read_roster_rows(tables), members, SITE, 20
    )
    report = top_concepts.select(SITE, NODE, "fxy", "fx", JLH.raw_name, PLACE)
    return rename_concept_columns(
        report.withColumnsRenamed({"fxy": "site_persons", "fx": "cohort_persons"})
    )


SITE_SIGNIFICANT_CONCEPTS_SQL = sql.build_statement(
    _SITES_SQL,
    """overall AS (
        SELECT node, count(DISTINCT person_id) AS fx FROM facts SEMI JOIN person USING (person_id) GROUP BY node)""",
    """shares AS (
        SELECT part, node, f AS fxy, fx, cohort.n AS fy, (SELECT count(DISTINCT person_id) FROM person) AS n
        FROM nodes JOIN overall USING (node) JOIN cohort USING (part))""",
    f"""SELECT part AS care_site_id, node AS concept_id, fxy AS site_persons, fx AS cohort_persons,
        {sql.JLH} AS jlh_raw, {sql.place("part", "jlh_raw", "node")} AS place
    FROM shares WHERE fxy * n > fx * fy QUALIFY place <= 20""",
)


def adjusted_odds_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute crude and Mantel-Haenszel odds ratios for frequent concept pairs, stratified by gender and birth decade."""
    tables = Tables.in_folder(spark, folder)
    strata = clinical.demographic_strata(tables).toDF(OCCURRENCE, "stratum")
    return rename_concept_columns(
        subgroups.odds_ratios(person_incidence(tables), strata, "stratum", min_count=5)
    )


ADJUSTED_ODDS_EDGES_SQL = sql.build_statement(
    sql.FACTS,
    """members AS (
        SELECT person_id, dense_rank() OVER (ORDER BY min(gender_concept_id), floor(min(year_of_birth) / 10)) AS part
        FROM person WHERE person_id IS NOT NULL GROUP BY person_id)""",
    "incidence AS (SELECT DISTINCT part, node, person_id AS occurrence FROM facts JOIN members USING (person_id))",
    "cohort AS (SELECT part, count(*) AS n FROM members GROUP BY part)",
    sql.COUNTS_BY_PART,
    """common AS (
        SELECT x, y, unnest((SELECT list(part) FROM cohort)) AS part FROM joint GROUP BY x, y HAVING sum(fxy) >= 5)""",
    """cells AS (
        SELECT x, y, n, coalesce(fxy, 0) AS a, coalesce(p.f, 0) - a AS b, coalesce(q.f, 0) - a AS c, n - a - b - c AS d
        FROM common JOIN cohort USING (part) LEFT JOIN joint USING (part, x, y)
        LEFT JOIN nodes p ON p.part = common.part AND p.node = x
        LEFT JOIN nodes q ON q.part = common.part AND q.node = y)""",
    """SELECT x AS x_concept_id, y AS y_concept_id, sum(a)::BIGINT AS fxy,
        sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
    FROM cells GROUP BY x, y""",
)


def condition_treatment_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten drugs and top ten procedures for each condition, ranked by JLH score."""
    return treatments.typical_treatments(Tables.in_folder(spark, folder), 10)


CONDITION_TREATMENT_EDGES_SQL = sql.build_statement(
    sql.FACTS,
    """roles AS (
        SELECT *, count(*) OVER (PARTITION BY kind, node) AS f
        FROM (SELECT DISTINCT person_id, lower(domain) AS kind, node FROM facts))""",
    """pairs AS (
        SELECT c.node AS y, t.kind, t.node AS x, t.f AS fx, c.f AS fy, count(*) AS fxy,
            (SELECT count(DISTINCT person_id) FROM facts) AS n
        FROM roles c JOIN roles t USING (person_id)
        WHERE c.kind = 'condition' AND t.kind <> 'condition' AND c.node <> t.node GROUP BY 1, 2, 3, 4, 5)""",
    f"""SELECT y AS condition_concept_id, kind, x AS treatment_concept_id, fxy AS persons, {sql.JLH} AS jlh_raw,
        {sql.place("y, kind", "jlh_raw", "x")} AS place
    FROM pairs WHERE fxy * n > fx * fy QUALIFY place <= 10""",
)


def ancestor_rollup_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Score associations at every level of the concept hierarchy, so that rare codes roll up into their ancestors."""
    tables = Tables.in_folder(spark, folder)
    parent_links = drop_unmapped(
        drop_unmapped(clinical.concept_links(tables, "Is a"), "source", UNMAPPED),
        "target",
        UNMAPPED,
    )
    pairs = hierarchy.rollup_pair_counts(person_incidence(tables), parent_links)
    return rename_concept_columns(add_scores(pairs, [CHI_SQUARED]).drop(COHORT))


ANCESTOR_ROLLUP_EDGES_SQL = sql.build_statement(
    sql.FACTS,
    """parents AS (
        SELECT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
        WHERE relationship_id = 'Is a' AND concept_id_1 <> 0 AND concept_id_2 <> 0)""",
    """lineage(node, ancestor) AS (
        SELECT * FROM parents UNION SELECT node, parent FROM lineage JOIN parents ON child = ancestor)""",
    """incidence AS (
        SELECT DISTINCT unnest([node, coalesce(ancestor, node)]) AS node, person_id AS occurrence
        FROM facts LEFT JOIN lineage USING (node))""",
    sql.INFERRED_COHORT,
    sql.COUNTS,
    f"""SELECT x AS x_concept_id, y AS y_concept_id, fx, fy, fxy, {sql.CHI_SQUARED} AS chi_squared_raw
    FROM observed ANTI JOIN lineage ON x = least(node, ancestor) AND y = greatest(node, ancestor)""",
)


def standard_concept_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Score associations after mapping deprecated codes to their successors, so that no concept's counts are split."""
    tables = Tables.in_folder(spark, folder)
    mapped = hierarchy.map_to_successors(
        person_incidence(tables), clinical.concept_links(tables, "Maps to")
    )
    counts = count_cooccurrence(drop_unmapped(mapped, NODE, UNMAPPED))
    return rename_concept_columns(
        add_scores(counts.observed(), [CHI_SQUARED, NGD]).drop(COHORT)
    )


STANDARD_CONCEPT_EDGES_SQL = sql.build_statement(
    sql.FACTS,
    """incidence AS (
        SELECT DISTINCT coalesce(concept_id_2, facts.node) AS node, person_id AS occurrence
        FROM facts LEFT JOIN concept_relationship ON concept_id_1 = facts.node AND relationship_id = 'Maps to'
        WHERE concept_id_2 IS DISTINCT FROM 0)""",
    sql.INFERRED_COHORT,
    sql.COUNTS,
    f"""SELECT x AS x_concept_id, y AS y_concept_id, fx, fy, fxy, {sql.CHI_SQUARED} AS chi_squared_raw,
        {sql.NGD} AS ngd_raw
    FROM observed""",
)


def basket_top_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top five co-purchased products by chi-squared or NGD."""
    baskets = from_facts(
        Tables.in_folder(spark, folder).read("lineitem"), "l_partkey", "l_orderkey"
    )
    top_neighbors = local_structure.top_neighbors_by_any_score(
        count_cooccurrence(baskets), [CHI_SQUARED, NGD], 5
    )
    return top_neighbors.withColumnsRenamed({X: "x_partkey", Y: "y_partkey"})


BASKET_TOP_EDGES_SQL = sql.build_statement(
    """incidence AS (
        SELECT DISTINCT l_partkey AS node, l_orderkey AS occurrence FROM lineitem WHERE l_partkey IS NOT NULL)""",
    sql.INFERRED_COHORT,
    sql.COUNTS,
    sql.scaled_ctes("observed_both_ways"),
    sql.kept(5, ["chi_squared_raw", "ngd_raw"], "raw"),
    "SELECT x AS x_partkey, y AS y_partkey, fxy, chi_squared_raw, ngd_raw, best_rank FROM kept",
)
