"""Count node frequencies and pairwise co-occurrences.

Two kinds of pair are too numerous to store and are derived from the node table instead: pairs that never co-occur, and
pairs that co-occur only in a *giant*, one of the largest occurrences, such as a placeholder id. Each node records the
giants that contain it. Jobs that need a row for each of these *unlisted* pairs generate them as a final step.
"""

import math
from collections.abc import Sequence
from contextvars import Context, copy_context
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pairloom.columns import COHORT, COUNTS, FREQUENCY, NODE, OCCURRENCE, X, Y
from pairloom.functions.bitsets import WORD_BITS, BitSets
from pairloom.operators.baskets import MEMBERS, PAIRS_PER_TASK, Baskets, pack_baskets
from pairloom.operators.classes import (
    CLASS,
    count_class_pairs,
    count_ordered_class_pairs,
)
from pairloom.operators.dictionary import encode
from pairloom.operators.incidence import from_facts
from pairloom.operators.lookup import lookup, join_pair_endpoints, will_be_broadcast
from pairloom.operators.pair_generator import generate_pairs
from pairloom.workspace import computed_once, materialize, materialize_all, task_count

GIANTS = "giants"
GIANT = "giant"
SHARED = "shared_giants"
# Large occurrences beyond this limit are counted like ordinary ones, because each bitset word widens every node row.
MAX_GIANTS = 32 * WORD_BITS
STRANGER_BLOCK_SIZE = 256


class CohortTooSmallError(ValueError):
    """Raised when the number of occurrences containing either node of a pair exceeds the declared cohort size."""


@dataclass(frozen=True)
class Cooccurrence:
    """The counts that all scores are computed from, for a single cohort or one cohort per value of the ``by`` columns.

    ``nodes`` has ``node_id``, ``frequency``, ``cohort_size`` and, if ``giant_count`` is not 0, a bitset of the cohort's
    ``giants`` that contain the node. ``listed`` has ``x_node_id < y_node_id`` and ``fxy``, counted excluding the
    giants. The methods return *pair-count tables*, which have both ids and the four complete counts. ``saved_counts``
    holds ``listed_counts`` when it was loaded rather than computed.
    """

    nodes: DataFrame
    listed: DataFrame
    by: tuple[str, ...] = ()
    giant_count: int = 0
    saved_counts: DataFrame | None = None
    # Lazily materialized data must live as long as these counts, not just the scratch scope in which it is first used.
    _made_in: Context = field(default_factory=copy_context, repr=False, compare=False)

    @cached_property
    def node_count(self) -> int:
        return self.nodes.count()

    @cached_property
    def most_listed(self) -> int:
        """The maximum number of listed pairs in any cohort."""
        return self.listed.groupBy(*self.by).count().agg(F.max("count")).first()[0] or 0

    @cached_property
    def class_sizes(self) -> list[Row]:
        """Four statistics per frequency ``magnitude`` (integer base-2 logarithm), each the maximum across cohorts.

        These are the number of ``nodes``, the number of distinct ``frequencies``, the size of the ``largest`` frequency
        class, and ``levels``: the sum over classes of the maximum number of giants that contain one node.
        """
        max_giants = F.max(self.giant_sets.size(self.giant_bits())).alias("top")
        classes = self.nodes.groupBy(*self.by, FREQUENCY).agg(
            F.count("*").alias("size"), max_giants
        )
        aggs = {
            "nodes": F.sum("size"),
            "frequencies": F.count("*"),
            "largest": F.max("size"),
            "levels": F.sum("top"),
        }
        per_cohort = classes.groupBy(
            *self.by, F.log2(FREQUENCY).cast("int").alias("magnitude")
        )
        per_cohort = per_cohort.agg(*(expr.alias(name) for name, expr in aggs.items()))
        return (
            per_cohort.groupBy("magnitude")
            .agg(*(F.max(name).alias(name) for name in aggs))
            .collect()
        )

    @property
    def pair_columns(self) -> list[str]:
        return [*self.by, X, Y, *COUNTS]

    @property
    def giant_sets(self) -> BitSets:
        return BitSets(self.giant_count)

    def giant_bits(self) -> Column:
        """Return the bitset column of ``nodes`` that records which giants contain each node."""
        return (F.col(GIANTS) if self.giant_count else self.giant_sets.empty()).alias(
            GIANTS
        )

    @computed_once
    def listed_counts(self) -> DataFrame:
        """The pair-count table of the listed pairs, with their number of ``shared_giants`` and the first ``giant``.

        Reading it never shuffles the pairs: if the node table is too large to broadcast, the join is materialized once.
        """
        if self.saved_counts is not None:
            return self.saved_counts
        pair_counts = self._with_counts(self.listed)
        return (
            pair_counts
            if will_be_broadcast(self.nodes)
            else self._made_in.copy().run(materialize, pair_counts)
        )

    def observed(self, min_count: int = 1) -> DataFrame:
        """Return the pair-count table of the pairs that co-occur at least ``min_count`` times."""
        listed = self.listed_counts.filter(F.col("fxy") >= min_count)
        if self.giant_count < max(min_count, 1):
            return listed.select(self.pair_columns)
        remaining_pairs = listed.filter(F.col(SHARED) < max(min_count, 1)).select(
            self.pair_columns
        )
        return self._pairs_in_giants(max(min_count, 1)).union(remaining_pairs)

    def all_pairs(self) -> DataFrame:
        """Return the pair-count table of all pairs ``x < y``; ``fxy`` is 0 for pairs that never co-occur."""
        self.require_one_cohort()
        num_blocks = max(1, math.ceil(self.node_count / STRANGER_BLOCK_SIZE))
        num_tasks = task_count(
            self.nodes.sparkSession, self.node_count**2, PAIRS_PER_TASK
        )
        return self._from_ends(
            generate_pairs(
                self.nodes, self._node(), self.listed, [], num_blocks, num_tasks
            )
        )

    def pairs_where(self, condition: Column) -> DataFrame:
        """Return the rows of ``all_pairs`` that satisfy ``condition``, which must be symmetric in ``fx`` and ``fy``.

        The condition is evaluated on node classes first, so only the unlisted pairs in the result are generated.
        """
        self.require_one_cohort()
        nodes = self._classified()
        class_pairs = (
            count_class_pairs(nodes)
            .filter("pairs > 0")
            .withColumns(self._unlisted_counts())
        )
        matching_classes = materialize(class_pairs.filter(condition).select("x", "y"))
        y_nodes = materialize(lookup(nodes.toDF("second", "y"), matching_classes, "y"))
        pairs = lookup(nodes.toDF("first", "x"), y_nodes, "x").filter(
            "x < y OR first < second"
        )
        canonical_pairs = pairs.select(
            F.least("first", "second").alias(X), F.greatest("first", "second").alias(Y)
        )
        unlisted = self.complete(
            canonical_pairs.join(self.listed, [X, Y], "left_anti").withColumn(
                "fxy", F.lit(0)
            )
        )
        return (
            self.listed_counts.select(self.pair_columns)
            .union(unlisted)
            .filter(condition)
        )

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Add the four counts to arbitrary pairs ``x < y`` of these nodes.

        If there is one ``by`` column and ``pairs`` lacks it, each pair gets a row per cohort that contains both nodes.
        """
        if not self._lacks_cohort(pairs):
            return self.complete(
                pairs.join(self.listed, [*self.by, X, Y], "left").fillna({"fxy": 0})
            )
        # A pair's rows are in different files, so partial aggregation before the shuffle would only widen them.
        listed = self.listed.repartition(X, Y).groupBy(X, Y).agg(self._by_cohort("fxy"))
        return self.complete(pairs.join(listed, [X, Y], "left"))

    def complete(self, pairs: DataFrame) -> DataFrame:
        """Build a pair-count table from pairs whose ``fxy`` is the value in ``listed``, or 0 if they are unlisted.

        If ``pairs`` lacks the single ``by`` column, ``fxy`` must be a map keyed by the cohorts that list the pair.
        """
        pairs = pairs if will_be_broadcast(self.nodes) else materialize(pairs)
        if self._lacks_cohort(pairs):
            return self._in_each_cohort(pairs)
        return self._with_counts(pairs).drop(SHARED, GIANT)

    def profiles(
        self, directed: bool = False, observed_only: bool = False
    ) -> DataFrame:
        """Group all pairs ``x < y`` by their four counts, with the number of pairs in each group as ``pairs``.

        This allows exact statistics over all pairs while reading far fewer rows. Unless ``directed``, pairs that never
        co-occur are reported with ``fx <= fy``, which is cheaper to compute.
        """
        self.require_one_cohort()
        nodes = self._classified()
        implied = self._unlisted_counts()

        # Subtract each listed pair from the profile it would have if unlisted, and add it to its actual profile.
        deltas_expr = f"inline(array(struct(bigint({SHARED}) AS fxy, -1L AS pairs), struct(fxy, 1L AS pairs)))"
        rows = self.listed_counts.selectExpr("fx", "fy", COHORT, deltas_expr).select(
            *COUNTS, "pairs"
        )
        if self.giant_count:
            giant_nodes = nodes.filter(self.giant_sets.size(F.col(CLASS)[GIANTS]) > 0)
            rows = rows.union(
                count_ordered_class_pairs(giant_nodes)
                .filter(implied["fxy"] > 0)
                .select(*implied.values(), "pairs")
            )
        if observed_only:
            rows = rows.filter("fxy > 0")
        else:
            class_pairs = (
                count_ordered_class_pairs(nodes)
                if directed
                else count_class_pairs(nodes)
            )
            rows = rows.union(
                class_pairs.filter(implied["fxy"] == 0).select(
                    *implied.values(), "pairs"
                )
            )
        if not directed:
            frequency_exprs = (
                "if(fxy = 0, least(fx, fy), fx) AS fx",
                "if(fxy = 0, greatest(fx, fy), fy) AS fy",
            )
            rows = rows.selectExpr(*frequency_exprs, "fxy", COHORT, "pairs")
        return (
            rows.groupBy(*COUNTS).agg(F.sum("pairs").alias("pairs")).filter("pairs > 0")
        )

    def with_cohort_size(self, size: int | DataFrame) -> "Cooccurrence":
        """Override the cohort size, for a cohort that includes occurrences without nodes, such as a roster.

        With ``by`` columns, ``size`` is a DataFrame of those columns and ``cohort_size``.
        """
        if isinstance(size, DataFrame):
            nodes = materialize(
                self.nodes.drop(COHORT).join(size, list(self.by), "left")
            )
            return replace(self, nodes=nodes, saved_counts=None)
        cohort_size = F.lit(size).cast("long")
        saved_counts = (
            None
            if self.saved_counts is None
            else self.saved_counts.withColumn(COHORT, cohort_size)
        )
        return replace(
            self,
            nodes=self.nodes.withColumn(COHORT, cohort_size),
            saved_counts=saved_counts,
        )

    def encoded(self, dictionary: DataFrame) -> "Cooccurrence":
        """Encode the node ids with ``dictionary``, which must be order-preserving."""
        nodes = materialize(encode(self.nodes, dictionary, NODE, skewed=False))
        return Cooccurrence(
            nodes, encode(self.listed, dictionary, X, Y), self.by, self.giant_count
        )

    def checked(self) -> "Cooccurrence":
        """Validate that no pair covers more occurrences than the cohort size, and return these counts."""
        if self.nodes.filter(2 * F.col(FREQUENCY) > F.col(COHORT)).isEmpty():
            return self
        max_union_size = F.max(F.col("fx") + F.col("fy") - F.col("fxy"))
        most, size = self.profiles().agg(max_union_size, F.max(COHORT)).first()
        if most is not None and most > size:
            raise CohortTooSmallError(
                f"a pair covers {most} occurrences in a cohort of {size}"
            )
        return self

    def cohorts(self) -> DataFrame:
        """Return the ``by`` columns and ``cohort_size`` of each cohort that has nodes."""
        return self.nodes.select(*self.by, COHORT).distinct()

    def pooled(self) -> "Cooccurrence":
        """Merge the counts of all cohorts into one. No occurrence may belong to more than one cohort."""
        giant_aggs = (
            [self.giant_sets.union(F.col(GIANTS)).alias(GIANTS)]
            if self.giant_count
            else []
        )
        nodes = self.nodes.groupBy(NODE).agg(
            F.sum(FREQUENCY).alias(FREQUENCY), *giant_aggs
        )
        nodes = nodes.withColumn(COHORT, self.cohorts().agg(F.sum(COHORT)).scalar())
        listed = self.listed.groupBy(X, Y).agg(F.sum("fxy").alias("fxy"))
        return Cooccurrence(
            *materialize_all(nodes, listed), giant_count=self.giant_count
        )

    def require_one_cohort(self) -> None:
        if self.by:
            raise ValueError("tables of all pairs are defined for one cohort only")

    def _node(self) -> Column:
        return F.struct(NODE, FREQUENCY, self.giant_bits(), COHORT)

    def _classified(self) -> DataFrame:
        """Return each node with its ``class``, a struct of the attributes that determine its unlisted pair counts."""
        return self.nodes.select(
            NODE, F.struct(FREQUENCY, self.giant_bits(), COHORT).alias(CLASS)
        )

    def _unlisted_counts(self) -> dict[str, Column]:
        """Return expressions for the four counts of an unlisted pair, from class or node structs ``x`` and ``y``."""
        x, y = F.col("x"), F.col("y")
        return dict(
            zip(
                COUNTS,
                (
                    x[FREQUENCY],
                    y[FREQUENCY],
                    self.giant_sets.shared(x[GIANTS], y[GIANTS]),
                    x[COHORT],
                ),
            )
        )

    def _from_ends(self, generated_pairs: DataFrame) -> DataFrame:
        fx, fy, num_shared, cohort_size = self._unlisted_counts().values()
        pairs = generated_pairs.select(
            *self.by,
            f"x.{NODE}",
            f"y.{NODE}",
            fx,
            fy,
            F.col("fxy") + num_shared,
            cohort_size,
        )
        return pairs.toDF(*self.pair_columns)

    def _with_counts(self, pairs: DataFrame) -> DataFrame:
        x_nodes = self.nodes.select(
            *self.by, NODE, FREQUENCY, self.giant_bits(), COHORT
        )
        x_nodes = x_nodes.toDF(*self.by, X, "fx", "x_giants", COHORT)
        joined = join_pair_endpoints(
            pairs,
            x_nodes,
            x_nodes.drop(COHORT).toDF(*self.by, Y, "fy", "y_giants"),
            self.by,
        )
        bitsets = F.col("x_giants"), F.col("y_giants")
        num_shared = self.giant_sets.shared(*bitsets)
        derived_cols = {
            "fxy": F.col("fxy") + num_shared,
            SHARED: num_shared,
            GIANT: self.giant_sets.first_shared(*bitsets),
        }
        other_cols = [
            column for column in pairs.columns if column not in (*self.by, X, Y)
        ]
        return joined.withColumns(derived_cols).select(
            *self.by, X, Y, "fx", "fy", *other_cols, COHORT, SHARED, GIANT
        )

    def _lacks_cohort(self, pairs: DataFrame) -> bool:
        return len(self.by) == 1 and self.by[0].lower() not in map(
            str.lower, pairs.columns
        )

    def _by_cohort(self, count_col: str) -> Column:
        """Aggregate ``count_col`` into a map keyed by cohort."""
        cohort = F.col(*self.by)
        return F.map_from_entries(
            F.collect_list(F.when(cohort.isNotNull(), F.struct(cohort, count_col)))
        ).alias(count_col)

    def _in_each_cohort(self, pairs: DataFrame) -> DataFrame:
        """Add the counts for each cohort containing both nodes. Only the last join fans out, so no copy is shuffled."""
        x_nodes = self.nodes.groupBy(NODE).agg(
            self._by_cohort(FREQUENCY), self.giant_sets.union(F.col(GIANTS))
        )
        y_nodes = self.nodes.select(
            *self.by, NODE, FREQUENCY, self.giant_bits(), COHORT
        )
        joined = join_pair_endpoints(
            pairs,
            x_nodes.toDF(X, "fx", "x_giants"),
            y_nodes.toDF(*self.by, Y, "fy", "y_giants", COHORT),
        )
        fx, fxy = (F.col(count_col)[F.col(*self.by)] for count_col in ("fx", "fxy"))
        # Each giant belongs to one cohort, so intersecting with y's giants restricts x's giants to that cohort.
        num_shared = self.giant_sets.shared(F.col("x_giants"), F.col("y_giants"))
        pair_counts = joined.withColumns(
            {"fx": fx, "fxy": F.coalesce(fxy, F.lit(0)) + num_shared}
        )
        other_cols = [column for column in pairs.columns if column not in (X, Y)]
        return pair_counts.filter(F.col("fx").isNotNull()).select(
            *self.by, X, Y, "fx", "fy", *other_cols, COHORT
        )

    def _pairs_in_giants(self, min_shared: int) -> DataFrame:
        """Return the pair-count table of the pairs that share at least ``min_shared`` giants.

        Each pair is emitted only for its first shared giant, to avoid duplicates.
        """
        giant_sets = self.giant_sets
        group_keys = [*self.by, GIANT]
        eligible_nodes = self.nodes.filter(giant_sets.size(F.col(GIANTS)) >= min_shared)
        members = eligible_nodes.withColumn(
            GIANT, F.explode(giant_sets.numbers(F.col(GIANTS)))
        )
        sizes = dict(
            members.groupBy(*group_keys).count().groupBy(GIANT).max("count").collect()
        )
        block_counts = F.lit(
            [
                sizes.get(giant, 0) // STRANGER_BLOCK_SIZE + 1
                for giant in range(self.giant_count)
            ]
        )
        num_tasks = task_count(
            eligible_nodes.sparkSession,
            sum(size**2 for size in sizes.values()),
            PAIRS_PER_TASK,
        )

        listed = self.listed_counts.filter(F.col(SHARED) >= min_shared).withColumn(
            "fxy", F.col("fxy") - F.col(SHARED)
        )
        pairs = generate_pairs(
            members,
            self._node(),
            listed,
            group_keys,
            block_counts[F.col(GIANT)],
            num_tasks,
        )
        bitsets = F.col("x")[GIANTS], F.col("y")[GIANTS]
        should_emit = (giant_sets.first_shared(*bitsets) == F.col(GIANT)) & (
            giant_sets.shared(*bitsets) >= min_shared
        )
        return self._from_ends(pairs.filter(should_emit))


def count_cooccurrence(incidence: DataFrame, by: Sequence[str] = ()) -> Cooccurrence:
    """Count nodes and pairs, using the observed occurrences as the cohort.

    Duplicate rows and rows with a null id are ignored. Each value of the ``by`` columns, which must not be null,
    defines a separate cohort.
    """
    return count_baskets(pack_occurrences(incidence, by))


def pack_occurrences(incidence: DataFrame, by: Sequence[str] = ()) -> Baskets:
    """Collect the distinct nodes of each occurrence, separately for each value of the ``by`` columns."""
    return pack_baskets(
        from_facts(incidence, NODE, OCCURRENCE, *by), [*by, OCCURRENCE], NODE
    )


def count_baskets(baskets: Baskets) -> Cooccurrence:
    """Count nodes and pairs in packed occurrences. Extra group columns define cohorts, each with its own giants."""
    baskets, giant_count = baskets.stored().number_largest(MAX_GIANTS, GIANT)
    by = [column for column in baskets.group if column != OCCURRENCE]
    node_aggs = [F.count("*").alias(FREQUENCY)]
    non_giant_baskets = baskets
    if giant_count:
        node_aggs.append(BitSets(giant_count).collect(GIANT).alias(GIANTS))
        non_giant_baskets = baskets.only(F.col(GIANT).isNull())

    nodes = (
        baskets.blocks.withColumn(NODE, F.explode(MEMBERS))
        .groupBy(*by, NODE)
        .agg(*node_aggs)
    )
    cohort_sizes = baskets.groups().groupBy(*by).agg(F.count("*").alias(COHORT))
    nodes = (
        nodes.join(cohort_sizes, by, "left")
        if by
        else nodes.withColumn(COHORT, cohort_sizes.scalar())
    )
    return Cooccurrence(
        *materialize_all(nodes, count_pairs(non_giant_baskets.pairs(), by)),
        tuple(by),
        giant_count,
    )


def count_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each ``x`` and ``y`` pair generated from baskets, as ``fxy``."""
    return pairs.groupBy(*by, F.col("x").alias(X), F.col("y").alias(Y)).agg(
        F.count("*").alias("fxy")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, swapping ``fx`` and ``fy`` in the reversed row if they are present."""
    swaps = {
        column: other
        for column, other in {X: Y, Y: X, "fx": "fy", "fy": "fx"}.items()
        if column in pairs.columns
    }
    reversed_pair = F.struct(
        *(F.col(other).alias(column) for column, other in swaps.items())
    )
    other_cols = [column for column in pairs.columns if column not in swaps]
    return pairs.select(
        F.inline(F.array(F.struct(*swaps), reversed_pair)), *other_cols
    ).select(pairs.columns)
