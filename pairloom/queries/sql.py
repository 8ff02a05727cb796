"""Common table expressions (CTEs) for the queries' reference SQL.

They favor direct definitions over performance and share no code with the Spark jobs they are compared against.
"""

from collections.abc import Mapping, Sequence


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


BEFORE_CUTOFF = "loaded_at < TIMESTAMP '2024-01-01'"

FACTS = """
fact_rows AS (
    SELECT 'condition_occurrence' AS source_table, 'Condition' AS domain, condition_occurrence_id AS record,
        person_id, condition_concept_id AS node, condition_start_date AS day, visit_occurrence_id AS visit, loaded_at
    FROM condition_occurrence
    UNION ALL
    SELECT 'drug_exposure', 'Drug', drug_exposure_id,
        person_id, drug_concept_id, drug_exposure_start_date, visit_occurrence_id, loaded_at
    FROM drug_exposure
    UNION ALL
    SELECT 'procedure_occurrence', 'Procedure', procedure_occurrence_id,
        person_id, procedure_concept_id, procedure_date, visit_occurrence_id, loaded_at
    FROM procedure_occurrence
),
facts AS (SELECT * FROM fact_rows WHERE person_id IS NOT NULL AND node <> 0)"""

CONCEPT_INCIDENCE = (
    FACTS + ",\nincidence AS (SELECT DISTINCT node, person_id AS occurrence FROM facts)"
)


def term_incidence_cte(condition: str = "true") -> str:
    """Build the ``incidence`` CTE from the term mentions that satisfy ``condition``."""
    return f"""
incidence AS (
    SELECT DISTINCT node_id AS node, occurrence_id AS occurrence FROM term_mentions
    WHERE node_id IS NOT NULL AND occurrence_id IS NOT NULL AND {condition}
)"""


TERM_INCIDENCE = term_incidence_cte()

INFERRED_COHORT = "cohort AS (SELECT count(DISTINCT occurrence) AS n FROM incidence)"
ROSTER_COHORT = "cohort AS (SELECT count(DISTINCT person_id) AS n FROM person)"

COUNTS = """
nodes AS (SELECT node, count(*) AS f, row_number() OVER (ORDER BY node) AS number FROM incidence GROUP BY node),
joint AS (
    SELECT a.node AS x, b.node AS y, count(*) AS fxy
    FROM incidence a JOIN incidence b ON a.occurrence = b.occurrence AND a.node <> b.node GROUP BY ALL
),
observed_both_ways AS (
    SELECT x, y, a.f AS fx, b.f AS fy, fxy, (SELECT n FROM cohort) AS n
    FROM joint JOIN nodes a ON a.node = x JOIN nodes b ON b.node = y
),
all_both_ways AS (
    SELECT a.node AS x, b.node AS y, a.f AS fx, b.f AS fy, coalesce(fxy, 0) AS fxy, (SELECT n FROM cohort) AS n
    FROM nodes a JOIN nodes b ON a.node <> b.node LEFT JOIN joint ON joint.x = a.node AND joint.y = b.node
),
observed AS (SELECT * FROM observed_both_ways WHERE x < y),
all_pairs AS (SELECT * FROM all_both_ways WHERE x < y)"""

TERM_COUNTS = ",\n".join([TERM_INCIDENCE, INFERRED_COHORT, COUNTS])
CONCEPT_COUNTS = ",\n".join([CONCEPT_INCIDENCE, INFERRED_COHORT, COUNTS])
COHORT_COUNTS = ",\n".join([CONCEPT_INCIDENCE, ROSTER_COHORT, COUNTS])

# Requires ``incidence`` and ``cohort`` CTEs with a ``part`` column.
COUNTS_BY_PART = """
nodes AS (SELECT part, node, count(*) AS f FROM incidence GROUP BY ALL),
joint AS (
    SELECT a.part, a.node AS x, b.node AS y, count(*) AS fxy
    FROM incidence a JOIN incidence b ON a.part = b.part AND a.occurrence = b.occurrence AND a.node < b.node
    GROUP BY ALL
),
observed AS (
    SELECT joint.*, a.f AS fx, b.f AS fy, n FROM joint JOIN cohort USING (part)
    JOIN nodes a ON a.part = joint.part AND a.node = x JOIN nodes b ON b.part = joint.part AND b.node = y
)"""

LINKS = "links AS (SELECT * FROM observed_both_ways WHERE fxy >= 3 AND fxy * n >= 2 * fx * fy)"


def sum_over_cells(template: str) -> str:
    """Sum ``template`` over the 2x2 contingency table, with cell count ``o``, row total ``r`` and column total ``c``."""
    cells = [
        ("fxy", "fx", "fy"),
        ("(fx - fxy)", "fx", "(n - fy)"),
        ("(fy - fxy)", "(n - fx)", "fy"),
        ("(n - fx - fy + fxy)", "(n - fx)", "(n - fy)"),
    ]
    return " + ".join(
        template.format(o=observed, r=row_total, c=col_total)
        for observed, row_total, col_total in cells
    )


CHI_SQUARED = sum_over_cells(
    "if({r} * {c} > 0, pow({o} - {r} * {c} / n, 2) / ({r} * {c} / n), 0)"
)
MUTUAL_INFORMATION = f"greatest(0, {sum_over_cells('if({o} > 0, {o} / n * log2({o} * n / ({r} * {c})), 0)')})"
DISTANCE = "ln(greatest(fx, fy) / fxy) / ln(n / least(fx, fy))"
NGD = f"if(fxy > 0 AND least(fx, fy) < n, 1 / (1 + {DISTANCE}), 0)"
JLH = "greatest(0, (fxy / fy - fx / n) * (fxy / fy) / (fx / n))"
SCORES = {
    "chi_squared": CHI_SQUARED,
    "mutual_information": MUTUAL_INFORMATION,
    "ngd": NGD,
    "jlh": JLH,
}


def format_per_score(template: str, names: Sequence[str] = tuple(SCORES)) -> str:
    """Format ``template`` with each score name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


SCORE_COLUMNS = format_per_score("{}")


def scaled_ctes(
    source: str, scores: Mapping[str, str] = SCORES, within: str = ""
) -> str:
    """Build the ``raw`` CTE, which adds raw scores to ``source``, and ``scaled``, which also adds scaled scores."""
    raw_columns = ", ".join(
        f"{formula} AS {name}_raw" for name, formula in scores.items()
    )
    template = (
        "if({0}_raw = 0, 0, ln(1 + {0}_raw) / max(ln(1 + {0}_raw)) OVER ("
        + within
        + ")) AS {0}"
    )
    return f"raw AS (SELECT *, {raw_columns} FROM {source}),\nscaled AS (SELECT *, {format_per_score(template, list(scores))} FROM raw)"


def place(partition_by: str, score: str, tiebreaker: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC NULLS LAST, {tiebreaker})"


def kept(
    top_n: int, names: Sequence[str] = tuple(SCORES), source: str = "scaled"
) -> str:
    """Build the ``ranked`` CTE, which adds a rank per score, and ``kept``, which filters to best rank <= ``top_n``."""
    return f"""
ranked AS (SELECT *, {format_per_score(place("x", "{0}", "y") + " AS {0}_rank", names)} FROM {source}),
kept AS (SELECT *, least({format_per_score("{}_rank", names)}) AS best_rank FROM ranked WHERE best_rank <= {top_n})"""


def fusion_ctes(
    fit_source: str,
    transform_source: str | None = None,
    names: Sequence[str] = tuple(SCORES),
) -> str:
    """Build the CTEs ending in ``fused``, which adds ``sim_score`` to ``transform_source`` (default: ``fit_source``).

    The first principal component is computed by repeatedly squaring the correlation matrix.
    """

    def build_logits_sql(source: str) -> str:
        return f"""
        SELECT x, y, name, ln(p / (1 - p)) AS logit FROM (
            SELECT x, y, unnest([{format_per_score("'{}'", names)}]) AS name,
                least(greatest(coalesce(unnest([{format_per_score("{}", names)}]), 0), 1e-6), 1 - 1e-6) AS p
            FROM {source})"""

    return f"""
logits AS ({build_logits_sql(fit_source)}),
spread AS (
    SELECT name, avg(logit) AS mean, if(min(logit) < max(logit), stddev_samp(logit), 0) AS deviation, count(*) AS edges
    FROM logits GROUP BY name
),
z AS (
    SELECT x, y, name, if(deviation > 0, (logit - mean) / deviation, 0) AS z
    FROM ({build_logits_sql(transform_source or fit_source)}) LEFT JOIN spread USING (name)
),
varying AS (SELECT * FROM logits WHERE name IN (SELECT name FROM spread WHERE deviation > 0)),
correlations AS (
    SELECT a.name AS i, b.name AS j, corr(a.logit, b.logit) AS v FROM varying a JOIN varying b USING (x, y) GROUP BY ALL
),
powers(step, i, j, v) AS (
    SELECT 0, * FROM correlations
    UNION ALL
    SELECT a.step + 1, a.i, b.j, sum(a.v * b.v) / max(sum(a.v * b.v)) OVER ()
    FROM powers a JOIN powers b ON a.j = b.i WHERE a.step < 20 GROUP BY a.step, a.i, b.j
),
direction AS (
    SELECT i AS name, v / sqrt(sum(v * v) OVER ()) AS v FROM powers
    WHERE step = 20 AND j = (SELECT arg_max(j, v) FROM powers WHERE step = 20 AND i = j)
),
loadings AS (
    SELECT name, v * sign(if(abs(sum(v) OVER ()) > 1e-9, sum(v) OVER (),
        first(v) OVER (ORDER BY abs(v) <= 1e-9, list_position([{format_per_score("'{}'", names)}], name)))) AS loading
    FROM direction
),
fused AS (
    SELECT * FROM {transform_source or fit_source} JOIN (
        SELECT x, y, coalesce(sum(z * loading), 0) AS sim_score FROM z LEFT JOIN loadings USING (name) GROUP BY ALL
    ) USING (x, y)
)"""


TERM_SCORES = ",\n".join([TERM_COUNTS, scaled_ctes("all_pairs")])
COHORT_SCORES = ",\n".join([COHORT_COUNTS, scaled_ctes("all_pairs")])
TERM_GRAPH = ",\n".join([TERM_SCORES, kept(5), fusion_ctes("kept")])

VECTORS = f"""
vectors AS (
    SELECT x AS node, count(*) AS kept_edges, (4 * (SELECT count(*) FROM nodes))::INTEGER AS vector_size,
        flatten(list(range(4 * number - 4, 4 * number) ORDER BY number))::INTEGER[] AS vector_indices,
        flatten(list([{SCORE_COLUMNS}] ORDER BY number)) AS vector_values
    FROM kept JOIN nodes ON nodes.node = y GROUP BY x
)"""

DESCRIPTIONS = """
descriptions AS (
    SELECT node_id AS node, min(node_description) AS node_description FROM term_mentions
    WHERE node_id IS NOT NULL AND node_description IS NOT NULL GROUP BY node_id
)"""

# SQL equivalent of the bigram encoder, applied to the ``descriptions`` CTE.
EMBEDDED = """
points AS (SELECT *, [unicode(c) FOR c IN regexp_extract_all(node_description, '(?s).')] AS points FROM descriptions),
slots AS (SELECT *, [(31 * points[i] + points[i + 1]) % 64 FOR i IN range(1, len(points))] AS slots FROM points),
tallies AS (SELECT *, [len([s FOR s IN slots IF s = j]) FOR j IN range(64)] AS tally FROM slots),
lengths AS (SELECT *, sqrt(list_sum([t * t FOR t IN tally])) AS length FROM tallies),
embedded AS (
    SELECT node, node_description, length, [t / greatest(length, 1) FOR t IN tally] AS embedding FROM lengths
)"""
