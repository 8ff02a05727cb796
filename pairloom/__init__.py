"""Mine association graphs from co-occurrence data with PySpark."""

import sys

from pyspark import cloudpickle

from pairloom.functions.encoders import BigramEncoder, Encoder, HostedEncoder
from pairloom.functions.scores import (
    CHI_SQUARED,
    DEFAULT_SCORES,
    JLH,
    MUTUAL_INFORMATION,
    NGD,
    Score,
)
from pairloom.operators.cooccurrence import (
    CohortTooSmallError,
    Cooccurrence,
    count_cooccurrence,
)
from pairloom.operators.dictionary import encode_ids
from pairloom.operators.embeddings import embed_descriptions
from pairloom.operators.fusion import FusionModel, fit_fusion, fuse_scores
from pairloom.operators.incidence import from_facts
from pairloom.operators.pruning import ranked_top_edges, top_edges
from pairloom.operators.ranking import keep_top_n
from pairloom.operators.regularity import IrregularScoreError
from pairloom.operators.scoring import score_pairs
from pairloom.operators.vectors import node_vectors, vector_blocks
from pairloom.plans.clinical import ClinicalEdgeJob, mine_clinical_graph
from pairloom.plans.mining import EdgeOptions, MinedGraph, MiningJob, mine_graph
from pairloom.sources.counts import load_counts, save_counts
from pairloom.sources.tables import MissingInputError, Tables

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "CHI_SQUARED",
    "DEFAULT_SCORES",
    "JLH",
    "MUTUAL_INFORMATION",
    "NGD",
    "BigramEncoder",
    "ClinicalEdgeJob",
    "CohortTooSmallError",
    "Cooccurrence",
    "EdgeOptions",
    "Encoder",
    "FusionModel",
    "HostedEncoder",
    "IrregularScoreError",
    "MinedGraph",
    "MiningJob",
    "MissingInputError",
    "Score",
    "Tables",
    "count_cooccurrence",
    "embed_descriptions",
    "encode_ids",
    "fit_fusion",
    "from_facts",
    "fuse_scores",
    "keep_top_n",
    "load_counts",
    "mine_clinical_graph",
    "mine_graph",
    "node_vectors",
    "ranked_top_edges",
    "save_counts",
    "score_pairs",
    "top_edges",
    "vector_blocks",
]
