"""Graph analytics queries over the concept and term graphs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.columns import COUNTS, NODE, X, Y
from pairloom.functions.scores import MUTUAL_INFORMATION, NGD, normalized_distance
from pairloom.graph import (
    communities,
    connectivity,
    cores,
    links,
    neighborhoods,
    pagerank,
    paths,
    taxonomy,
)
from pairloom.graph.messages import Graph
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.scoring import add_scores
from pairloom.queries import sql
from pairloom.queries.inputs import (
    rename_concept_columns,
    rename_term_columns,
    concept_counts,
    term_counts,
)

# Minimum co-occurrence count and lift for a pair to become a link, unless a query specifies otherwise.
LINK_MEETINGS = 3
LINK_LIFT = 2


def _build_links(counts: Cooccurrence) -> DataFrame:
    return links.filter_by_lift(counts, LINK_MEETINGS, LINK_LIFT)


def _build_link_graph(counts: Cooccurrence, weight: Column | None = None) -> Graph:
    return Graph.of(_build_links(counts), weight)


def _fill_unlinked_nodes(metrics: DataFrame, counts: Cooccurrence) -> DataFrame:
    """Return one row per node, filling the metrics of isolated nodes with zeros."""
    return counts.nodes.select(NODE).join(metrics, NODE, "left").fillna(0)


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of concepts linked by a Jaccard similarity of at least 0.1."""
    counts = concept_counts(spark, folder)
    overlap_links = links.filter_by_overlap(counts, min_count=2, one_in=10)
    return rename_concept_columns(
        connectivity.connected_components(counts.nodes, overlap_links)
    )


GRAPH_COMPONENTS_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    "links AS (SELECT x, y FROM observed_both_ways WHERE fxy >= 2 AND 10 * fxy >= fx + fy - fxy)",
    "reach(node, other) AS (SELECT node, node FROM nodes UNION SELECT node, y FROM reach JOIN links ON x = other)",
    "SELECT node AS concept_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY node",
)


def graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank of each linked concept, weighting links by person count."""
    return rename_concept_columns(
        pagerank.pagerank(
            _build_link_graph(concept_counts(spark, folder), F.col("fxy"))
        )
    )


_LINKED_SQL = """
linked AS (SELECT x AS node, fx, count(*) AS degree, sum(fxy)::BIGINT AS strength FROM links GROUP BY x, fx)"""

# Power iteration starting from ``restarts``; 150 iterations suffice because 0.85 ** 150 < 1e-10.
_VISITS_SQL = """
visits(step, seed, node, share) AS (
    SELECT 0, seed, node, restart FROM restarts
    UNION ALL
    SELECT step + 1, v.seed, y, 0.15 * restart + 0.85 * sum(share * fxy / strength)
    FROM visits v JOIN linked USING (node) JOIN links ON x = v.node JOIN restarts r ON r.seed = v.seed AND r.node = y
    WHERE step < 150 GROUP BY step, v.seed, y, restart
)"""

GRAPH_PAGERANK_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    sql.LINKS,
    _LINKED_SQL,
    "restarts AS (SELECT 0 AS seed, node, 1 / count(*) OVER () AS restart FROM linked)",
    _VISITS_SQL,
    """SELECT node AS concept_id, degree, strength, share AS pagerank
    FROM linked JOIN visits USING (node) WHERE step = 150""",
)


def seeded_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank seeded from each of the three most frequent linked concepts."""
    counts = concept_counts(spark, folder)
    seeds = links.most_frequent_nodes(_build_links(counts), 3)
    return rename_concept_columns(
        pagerank.personalized_pagerank(_build_link_graph(counts, F.col("fxy")), seeds)
    )


SEEDED_RELEVANCE_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    sql.LINKS,
    _LINKED_SQL,
    """restarts AS (
        SELECT *, (seed = node)::DOUBLE AS restart
        FROM (SELECT unnest((SELECT list(node ORDER BY fx DESC, node)[:3] FROM linked)) AS seed, node FROM linked))""",
    _VISITS_SQL,
    "SELECT seed AS seed_id, node AS concept_id, share AS relevance FROM visits WHERE step = 150",
)


def graph_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of related conditions, drugs and procedures."""
    return rename_concept_columns(
        communities.detect_communities(
            _build_link_graph(concept_counts(spark, folder), F.col("fxy"))
        )
    )


def graph_path_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest paths from the five most frequent linked concepts, in hops and in normalized distance."""
    counts = concept_counts(spark, folder)
    graph = _build_link_graph(counts, normalized_distance(*map(F.col, COUNTS)))
    return rename_concept_columns(
        paths.shortest_path_distances(
            graph, links.most_frequent_nodes(_build_links(counts), 5)
        )
    )


GRAPH_PATH_DISTANCES_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    sql.LINKS,
    _LINKED_SQL,
    f"moves AS (SELECT * FROM (SELECT x, y, {sql.DISTANCE} AS length FROM links UNION SELECT x, x, 0 FROM links))",
    """reached(step, source, node, distance, moving) AS (
        (SELECT 0, node, node, 0::DOUBLE, true FROM linked ORDER BY fx DESC, node LIMIT 5)
        UNION ALL
        SELECT step + 1, source, y, min(distance + length),
            bool_or(min(distance + length) IS DISTINCT FROM min(distance) FILTER (x = y)) OVER ()
        FROM reached JOIN moves ON x = node WHERE moving GROUP BY step, source, y)""",
    """SELECT source AS source_id, node AS concept_id, min(step)::BIGINT AS hops, min(distance) AS distance
    FROM reached GROUP BY source, node""",
)


def graph_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's k-core number, which separates the dense core of the graph from its periphery."""
    counts = term_counts(spark, folder)
    return _fill_unlinked_nodes(cores.core_numbers(_build_link_graph(counts)), counts)


def graph_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each term's triangle count and local clustering coefficient.

    These distinguish terms within a single topic from terms that bridge topics.
    """
    counts = term_counts(spark, folder)
    return _fill_unlinked_nodes(
        neighborhoods.triangles(_build_link_graph(counts)), counts
    )


GRAPH_TRIANGLES_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.LINKS,
    _LINKED_SQL,
    """closed AS (
        SELECT a.x AS node, count(*) AS found
        FROM links a JOIN links b ON a.x = b.x AND a.y < b.y JOIN links c ON c.x = a.y AND c.y = b.y GROUP BY a.x)""",
    """SELECT node AS node_id, coalesce(linked.degree, 0) AS degree, coalesce(found, 0) AS triangles,
        coalesce(2 * found / (linked.degree * (linked.degree - 1)), 0) AS clustering
    FROM nodes LEFT JOIN linked USING (node) LEFT JOIN closed USING (node)""",
)


def direct_concept_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Prune concept links explained by a third concept, such as a link between two drugs for the same condition."""
    score_col = MUTUAL_INFORMATION.raw_name
    scored = add_scores(
        _build_links(concept_counts(spark, folder)), [MUTUAL_INFORMATION]
    )
    return rename_concept_columns(
        neighborhoods.prune_indirect_links(
            scored.select(X, Y, "fxy", score_col), score_col, tolerance=0.15
        )
    )


DIRECT_CONCEPT_EDGES_SQL = sql.build_statement(
    sql.CONCEPT_COUNTS,
    sql.LINKS,
    f"scored AS (SELECT x, y, fxy, {sql.MUTUAL_INFORMATION} AS bits FROM links)",
    """SELECT x AS x_concept_id, y AS y_concept_id, fxy, bits AS mutual_information_raw FROM scored e
    WHERE x < y AND NOT EXISTS (
        FROM scored a JOIN scored b ON a.y = b.x
        WHERE a.x = e.x AND b.y = e.y AND e.bits < 0.85 * least(a.bits, b.bits))""",
)


def graph_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum spanning forest, weighted by NGD, of the term pairs that share at least two documents."""
    edges = add_scores(term_counts(spark, folder).observed(min_count=2), [NGD])
    return rename_term_columns(
        connectivity.maximum_spanning_forest(
            edges.select(X, Y, "fxy", NGD.raw_name), NGD.raw_name
        )
    )


def indirect_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each term's top ten new links by Adamic-Adar score, among terms it never co-occurs with."""
    counts = term_counts(spark, folder)
    candidates = neighborhoods.predict_links(
        _build_link_graph(counts), counts, min_bridges=2, n=10
    )
    return candidates.withColumnsRenamed({X: NODE, Y: "candidate_id"})


INDIRECT_LINKS_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.LINKS,
    _LINKED_SQL,
    """bridged AS (
        SELECT a.y AS x, b.y AS y, count(*) AS bridges, sum(1 / ln(degree)) AS score
        FROM linked JOIN links a ON a.x = node JOIN links b ON b.x = node WHERE a.y <> b.y GROUP BY a.y, b.y)""",
    f"""SELECT x AS node_id, y AS candidate_id, bridges, score, {sql.place("x", "score", "y")} AS place
    FROM bridged ANTI JOIN joint USING (x, y) WHERE bridges >= 2 QUALIFY place <= 10""",
)


def term_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each term's direct parents by subsumption: more frequent terms found in at least 80% of its documents."""
    return taxonomy.direct_parents(
        taxonomy.subsumption_edges(
            _build_links(term_counts(spark, folder)), Fraction(4, 5)
        )
    )


TERM_HIERARCHY_SQL = sql.build_statement(
    sql.TERM_COUNTS,
    sql.LINKS,
    "steps AS (SELECT x, y, fxy / fx AS coverage FROM links WHERE fy > fx AND 5 * fxy >= 4 * fx)",
    """chains(x, y, length) AS (
        SELECT x, y, 1::BIGINT FROM steps
        UNION SELECT chains.x, steps.y, length + 1 FROM chains JOIN steps ON steps.x = chains.y)""",
    """SELECT x AS node_id, y AS parent_id, coverage, depth, ancestors
    FROM steps JOIN (SELECT x, max(length) AS depth, count(DISTINCT y) AS ancestors FROM chains GROUP BY x) USING (x)
    ANTI JOIN (FROM chains WHERE length > 1) USING (x, y)""",
)
