"""Helpers for building and inspecting small test DataFrames."""

from pairloom.columns import NODE, OCCURRENCE, X, Y
from pairloom.workspace import create_small_table


def make_incidence(spark, rows, id_type="bigint"):
    return create_small_table(spark, rows, f"{NODE} {id_type}, {OCCURRENCE} {id_type}")


def make_links(spark, weights):
    """Create an edge DataFrame from a mapping of node pairs to weights."""
    rows = [(*pair, weight) for pair, weight in weights.items()]
    return create_small_table(spark, rows, f"{X} bigint, {Y} bigint, w double")


def by_pair(frame):
    """Collect ``frame`` into a dict that maps its first two columns to the remaining values."""
    rows = frame.collect()
    values_by_pair = {row[:2]: row[2] if len(row) == 3 else row[2:] for row in rows}
    assert len(values_by_pair) == len(rows), "a pair appears twice"
    return values_by_pair


def get_physical_plan(frame):
    """Return the physical plan as a string. After an action on ``frame``, this is the final executed plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_operator_metrics(frame, operator, metric):
    """Return the value of ``metric`` for each plan node named ``operator``. Call after an action on ``frame``."""

    def walk(node):
        if node.nodeName() == operator:
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(frame._jdf.queryExecution().executedPlan()))
