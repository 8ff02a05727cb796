"""Similarity search on node *profiles*: rows of the sparse, square matrix of scores between co-occurring nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.columns import NEIGHBOR, NODE, X, Y
from pairloom.functions.scores import NGD, Score
from pairloom.operators.association import AssociationMatrix
from pairloom.operators.cooccurrence import Cooccurrence
from pairloom.operators.dictionary import decode
from pairloom.operators.neighbors import ITEM, QUERY, SCORE
from pairloom.operators.ranking import PLACE
from pairloom.operators.sparse_search import SparseSearch


def similar_profiles(counts: Cooccurrence, n: int, score: Score = NGD) -> DataFrame:
    """Return each node's ``n`` nearest neighbors by ``cosine`` similarity of full profiles, with the pair's ``fxy``.

    The result is exact, although each profile is compared only with blocks that could contain one of its nearest
    neighbors. Pairs from oversized occurrences are compressed into a few columns and never enumerated.
    """
    profiles = AssociationMatrix.of(counts, score)
    neighbors = decode(
        SparseSearch.of(profiles.folded(), n).nearest(),
        profiles.dictionary,
        QUERY,
        ITEM,
    )
    pairs = counts.look_up(
        neighbors.withColumns({X: F.least(QUERY, ITEM), Y: F.greatest(QUERY, ITEM)})
    )
    return pairs.select(QUERY, ITEM, SCORE, "fxy", PLACE).toDF(
        NODE, NEIGHBOR, "cosine", "fxy", PLACE
    )
