"""Multiply by the node-by-node score matrix without enumerating the pairs of giant occurrences.

Nodes with the same frequency and the same giant occurrences form an equivalence class. All unlisted pairs between two
classes have the same score, so the matrix decomposes into a small class-by-class matrix plus sparse corrections for
the listed pairs and the diagonal.

Sparse matrices have columns ``row``, ``column`` and ``value``; tall-and-skinny dense ones have ``row`` and ``vector``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.columns import COHORT, FREQUENCY, NODE, X, Y
from pairloom.functions.arrays import weighted_sum
from pairloom.functions.scores import NGD, Score
from pairloom.operators.classes import CLASS, count_class_pairs
from pairloom.operators.cooccurrence import (
    GIANTS,
    SHARED,
    Cooccurrence,
    symmetrize_pairs,
)
from pairloom.operators.dictionary import build_dictionary, encode
from pairloom.operators.lookup import get_broadcast_threshold, lookup
from pairloom.operators.neighbors import VECTOR
from pairloom.workspace import materialize, materialize_all

ROW = "row"
COLUMN = "column"
VALUE = "value"

_IMPLIED = "implied"
_ROW_OVERHEAD_WORDS = 5


def multiply(
    entries: DataFrame, dense: DataFrame, width: int, height: int
) -> DataFrame:
    """Multiply a sparse matrix by a dense matrix with ``width`` columns and at most ``height`` rows.

    Rows without entries are omitted. Only the dense matrix is ever broadcast. Without join hints, Spark would plan
    from the sparse matrix's compressed size, and collect all its entries to broadcast them on every loop iteration.
    """
    vectors = dense.select(F.col(ROW).alias(COLUMN), VECTOR)
    if 8 * height * (width + _ROW_OVERHEAD_WORDS) <= get_broadcast_threshold(
        dense.sparkSession
    ):
        terms = entries.join(F.broadcast(vectors), COLUMN)
    else:
        terms = lookup(entries, vectors.hint("shuffle_hash"), COLUMN, spread_by=[ROW])
    return terms.groupBy(ROW).agg(weighted_sum(VECTOR, VALUE, width).alias(VECTOR))


@dataclass(frozen=True)
class AssociationMatrix:
    """A symmetric node-by-node matrix, indexed by the 1-based encoded IDs in ``dictionary``.

    ``entries`` holds the actual ``value`` of the explicitly stored cells, and the value ``implied`` by their classes.
    If there are giant occurrences, ``members`` maps each row that belongs to one to its class, and ``blocks`` holds
    the value for each pair of classes.
    """

    dictionary: DataFrame
    entries: DataFrame
    members: DataFrame | None = None
    blocks: DataFrame | None = None

    @classmethod
    def of(cls, counts: Cooccurrence, score: Score = NGD) -> "AssociationMatrix":
        """Build the matrix of a symmetric ``score`` for co-occurring nodes, with 0 elsewhere and on the diagonal."""

        def score_pair(
            fx: Column | str, fy: Column | str, fxy: Column, cohort: Column | str
        ) -> Column:
            return F.when(fxy > 0, score.of(fx, fy, fxy, cohort)).otherwise(0.0)

        dictionary = build_dictionary(counts.nodes, NODE)
        listed = counts.listed_counts
        values = (score_pair("fx", "fy", F.col(fxy), COHORT) for fxy in ("fxy", SHARED))
        entries = symmetrize_pairs(
            encode(listed, dictionary, X, Y)
            .select(X, Y, *values)
            .toDF(X, Y, VALUE, _IMPLIED)
        )
        entries = entries.toDF(ROW, COLUMN, VALUE, _IMPLIED)
        if not counts.giant_count:
            return cls(dictionary, materialize(entries))

        def score_class_pair(x: Column, y: Column) -> Column:
            return score_pair(
                x[FREQUENCY],
                y[FREQUENCY],
                counts.giant_sets.shared(x[GIANTS], y[GIANTS]),
                x[COHORT],
            )

        giant_members = encode(
            counts.nodes.filter(counts.giant_sets.size(F.col(GIANTS)) > 0),
            dictionary,
            NODE,
            skewed=False,
        )
        members = materialize(
            giant_members.select(NODE, F.struct(FREQUENCY, GIANTS, COHORT)).toDF(
                ROW, CLASS
            )
        )
        diagonal = members.select(
            ROW, ROW, F.lit(0.0), score_class_pair(F.col(CLASS), F.col(CLASS))
        )
        blocks = symmetrize_pairs(
            count_class_pairs(members).select("x", "y").toDF(X, Y)
        ).distinct()
        blocks = blocks.select(X, Y, score_class_pair(F.col(X), F.col(Y))).toDF(
            ROW, COLUMN, VALUE
        )
        entries, blocks = materialize_all(
            entries.union(diagonal), blocks.filter(F.col(VALUE) != 0)
        )
        return cls(dictionary, entries, members, blocks)

    @cached_property
    def size(self) -> int:
        return self.dictionary.count()

    @cached_property
    def _class_count(self) -> int:
        return self.members.select(CLASS).distinct().count()

    def plus(self, entries: DataFrame) -> "AssociationMatrix":
        """Return the sum of this matrix and a sparse symmetric matrix."""
        return replace(
            self, entries=self.entries.union(entries.withColumn(_IMPLIED, F.lit(0.0)))
        )

    def times(
        self,
        dense: DataFrame,
        width: int,
        map_fn: Callable[[Column], Column] = F.positive,
    ) -> DataFrame:
        """Apply ``map_fn`` element-wise, then multiply by a dense matrix. ``map_fn`` must map 0 to 0."""
        corrections = self.entries.withColumn(
            VALUE, map_fn(F.col(VALUE)) - map_fn(F.col(_IMPLIED))
        )
        product = multiply(corrections, dense, width, self.size)
        if self.members is None:
            return product
        vector_sum = weighted_sum(VECTOR, "1", width).alias(VECTOR)
        class_sums = (
            self.members.join(dense, ROW)
            .groupBy(F.col(CLASS).alias(ROW))
            .agg(vector_sum)
        )
        blocks = self.blocks.withColumn(VALUE, map_fn(F.col(VALUE)))
        implied = multiply(blocks, class_sums, width, self._class_count).toDF(
            CLASS, VECTOR
        )
        return (
            product.union(lookup(self.members, implied, CLASS).select(ROW, VECTOR))
            .groupBy(ROW)
            .agg(vector_sum)
        )

    def row_sums(
        self,
        name: str,
        map_fn: Callable[[Column], Column],
        weight: Column | None = None,
    ) -> DataFrame:
        """Sum each row's values after applying ``map_fn``, with a ``weight`` that may depend on the column index."""
        weights = self.dictionary.toDF(NODE, ROW).withColumn(
            VECTOR, F.array(F.lit(1.0) if weight is None else weight)
        )
        return self.times(weights, 1, map_fn).select(ROW, F.col(VECTOR)[0].alias(name))

    def folded(self) -> DataFrame:
        """Return a sparse matrix with the same row inner products, if terms at negative column indices are subtracted.

        The columns of a class of n nodes hold one block value b plus corrections that sum to s. Their contribution to
        an inner product is that of the corrections alone, plus that of s / sqrt(n) + b * sqrt(n), minus that of
        s / sqrt(n). Without giant occurrences there are no classes, and the result is the matrix itself.
        """
        corrections = self.entries.select(
            ROW, COLUMN, (F.col(VALUE) - F.col(_IMPLIED)).alias(VALUE)
        )
        if self.members is None:
            return corrections.filter(F.col(VALUE) != 0)
        sums = lookup(corrections, self.members.toDF(COLUMN, CLASS), COLUMN).select(
            ROW, CLASS, VALUE, F.lit(0.0)
        )
        blocks = lookup(self.members, self.blocks.toDF(CLASS, COLUMN, VALUE), CLASS)
        terms = sums.union(blocks.select(ROW, COLUMN, F.lit(0.0), VALUE)).toDF(
            ROW, CLASS, "s", "b"
        )
        terms = materialize(
            terms.groupBy(ROW, CLASS).agg(F.sum("s").alias("s"), F.sum("b").alias("b"))
        )

        class_stats = self.members.groupBy(CLASS).agg(
            F.min(ROW).alias("first"), F.sqrt(F.count("*")).alias("root")
        )
        terms = lookup(terms, class_stats, CLASS)
        added = terms.selectExpr(
            ROW, f"first + {self.dictionary.count()}", "s / root + b * root"
        )
        return (
            corrections.union(added)
            .union(terms.selectExpr(ROW, "-first", "s / root"))
            .filter(F.col(VALUE) != 0)
        )
