"""Column names shared by the operators.

A *node* is an entity to be associated with others (a concept, a term, a product). An *occurrence* is the unit in which
nodes co-occur (a person, a document, an order). Each node pair has four counts: ``fx`` and ``fy`` are the numbers of
occurrences that contain each node, ``fxy`` is the number that contain both, and ``cohort_size`` is the total.
"""

NODE = "node_id"
OCCURRENCE = "occurrence_id"
DESCRIPTION = "node_description"
NEIGHBOR = "neighbor_id"
EMBEDDING = "embedding"
FREQUENCY = "frequency"
COHORT = "cohort_size"
X = "x_node_id"
Y = "y_node_id"
COUNTS = ("fx", "fy", "fxy", COHORT)


def quoted(name: str) -> str:
    """Escape and backtick-quote ``name``, so that it is a valid column reference even with special characters."""
    return f"`{name.replace('`', '``')}`"
