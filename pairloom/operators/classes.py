"""Count the pairs between equivalence classes of nodes without enumerating all node pairs.

Both functions take one row per node, with ``node_id`` and ``class``, and return classes ``x`` and ``y`` with their
count in ``pairs``. A class pair can appear in several rows, whose counts must be summed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairloom.columns import NODE
from pairloom.functions.statistics import choose_two
from pairloom.operators.baskets import generate_all_pairs
from pairloom.operators.ordering import add_row_numbers

CLASS = "class"
BLOCK_CLASSES = 1_024
RUN_NODES = 256


def count_class_pairs(nodes: DataFrame) -> DataFrame:
    """Count the node pairs for each pair of classes ``x <= y``."""
    class_sizes = nodes.groupBy(CLASS).agg(F.count("*").alias("size"))
    cross_class = generate_all_pairs(
        class_sizes, F.struct(CLASS, "size"), class_sizes.count(), BLOCK_CLASSES
    )
    cross_class = cross_class.select(
        f"x.{CLASS}", f"y.{CLASS}", F.col("x.size") * F.col("y.size")
    )
    return cross_class.union(
        class_sizes.select(CLASS, CLASS, choose_two(F.col("size")))
    ).toDF("x", "y", "pairs")


def count_ordered_class_pairs(nodes: DataFrame) -> DataFrame:
    """Count the node pairs whose smaller id is in class ``x`` and whose larger id is in class ``y``.

    Nodes are sorted by id and split into short runs. Pairs within a run are enumerated; pairs across runs are counted
    from the cumulative number of nodes of each class in earlier runs.
    """
    runs = add_row_numbers(nodes, [NODE], "number", first=0).withColumn(
        "run", F.expr(f"number div {RUN_NODES}")
    )
    sorted_runs = runs.groupBy("run").agg(
        F.sort_array(F.collect_list(F.struct("number", CLASS)))[CLASS].alias("classes")
    )
    exploded = sorted_runs.select(
        "classes", F.posexplode("classes").alias("position", "y")
    )
    intra_run = exploded.select(
        F.explode(F.slice("classes", 1, F.col("position"))).alias("x"), "y", F.lit(1)
    )

    # Forward-fill each class's cumulative count, from just after a run containing the class through the next such run.
    run_sizes = runs.groupBy("run", CLASS).agg(F.count("*").alias("size"))
    class_window = Window.partitionBy(CLASS).orderBy("run")
    last_run = (runs.count() - 1) // RUN_NODES
    spans = run_sizes.select(
        CLASS,
        F.sum("size").over(class_window),
        "run",
        F.lead("run", 1, last_run).over(class_window),
    )
    spans = spans.toDF("x", "before", "after", "until").filter("after < until")
    prior_counts = spans.select(
        "x", "before", F.explode(F.sequence(F.col("after") + 1, "until")).alias("run")
    )
    cross_run = prior_counts.join(run_sizes, "run").select(
        "x", CLASS, F.col("before") * F.col("size")
    )
    return intra_run.union(cross_run).toDF("x", "y", "pairs")
