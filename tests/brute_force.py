"""Brute-force reference implementations of the library's algorithms, for small inputs."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import combinations, groupby, permutations
from operator import itemgetter

import numpy as np

from pairloom.queries import sql
from tests.comparison import run_sql


@dataclass
class ReferenceCounts:
    cohort: int
    frequency: Counter
    joint: Counter

    @classmethod
    def of(cls, incidence):
        """Compute node frequencies and co-occurrence counts from ``(node, occurrence)`` rows."""
        baskets = defaultdict(set)
        for node, occurrence in incidence:
            if node is not None and occurrence is not None:
                baskets[occurrence].add(node)
        frequency = Counter(node for basket in baskets.values() for node in basket)
        joint = Counter(
            pair
            for basket in baskets.values()
            for pair in combinations(sorted(basket), 2)
        )
        return cls(len(baskets), frequency, joint)

    @classmethod
    def read(cls, incidence_sql, folder):
        return cls.of(
            query_rows(
                sql.build_statement(
                    incidence_sql, "SELECT node, occurrence FROM incidence"
                ),
                folder,
            )
        )

    def of_pair(self, x, y):
        return (
            self.frequency[x],
            self.frequency[y],
            self.joint[min(x, y), max(x, y)],
            self.cohort,
        )

    def chi_squared(self, x, y):
        n = self.cohort
        fx = self.frequency[x]
        fy = self.frequency[y]
        denominator = fx * fy * (n - fx) * (n - fy)
        return (
            n * (n * self.joint[x, y] - fx * fy) ** 2 / denominator
            if denominator
            else 0.0
        )

    def ngd(self, x, y):
        min_freq, max_freq = sorted([self.frequency[x], self.frequency[y]])
        if min_freq == self.cohort:
            return 0.0
        return 1 / (
            1 + math.log(max_freq / self.joint[x, y]) / math.log(self.cohort / min_freq)
        )

    def links(self):
        """Return the joint counts of pairs that co-occur at least 3 times with a lift of at least 2."""
        return {
            (x, y): fxy
            for (x, y), fxy in self.joint.items()
            if fxy >= 3
            and fxy * self.cohort >= 2 * self.frequency[x] * self.frequency[y]
        }

    def top_ranks(self, formulas, n, symmetric=False):
        """Return per-formula ranks for pairs in their first node's top ``n`` under any formula of the four counts."""
        pairs = list(
            (permutations if symmetric else combinations)(sorted(self.frequency), 2)
        )
        ranks = defaultdict(list)
        for formula in formulas:
            scores = [formula(*self.of_pair(*pair)) for pair in pairs]
            scale = math.log1p(max(0, *scores)) or 1
            keys = {
                pair: round(math.log1p(raw) / scale * 1e9) if raw >= 0 else -1
                for pair, raw in zip(pairs, scores)
            }
            for _, group in groupby(
                sorted(pairs, key=lambda pair: (pair[0], -keys[pair], pair[1])),
                itemgetter(0),
            ):
                for rank, pair in enumerate(group, 1):
                    ranks[pair].append(rank)
        return {
            pair: tuple(pair_ranks)
            for pair, pair_ranks in ranks.items()
            if min(pair_ranks) <= n
        }

    def profiles(self):
        """Return the sorted nodes and their pairwise NGD matrix."""
        nodes = sorted(self.frequency)
        return nodes, symmetric_matrix(
            nodes, {pair: self.ngd(*pair) for pair in self.joint}
        )


def query_rows(statement, folder):
    return list(zip(*run_sql(statement, folder).to_pydict().values()))


def symmetric_matrix(nodes, weights):
    index = {node: position for position, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (x, y), weight in weights.items():
        matrix[index[x], index[y]] = matrix[index[y], index[x]] = weight
    return matrix


def spanning_forest(sorted_edges):
    """Return the spanning forest that Kruskal's algorithm builds from edges in the given order."""
    components, forest_edges = {}, []
    for x, y in sorted_edges:
        x_component = components.setdefault(x, {x})
        y_component = components.setdefault(y, {y})
        if x_component is not y_component:
            forest_edges.append((x, y))
            x_component |= y_component
            components.update(dict.fromkeys(y_component, x_component))
    return forest_edges


def core_numbers(edges):
    """Compute k-core numbers by repeatedly removing the minimum-degree node."""
    neighbors = defaultdict(set)
    for x, y in edges:
        neighbors[x].add(y)
        neighbors[y].add(x)
    cores, k = {}, 0
    while neighbors:
        node = min(neighbors, key=lambda candidate: len(neighbors[candidate]))
        cores[node] = k = max(k, len(neighbors[node]))
        for neighbor in neighbors.pop(node):
            neighbors[neighbor].remove(node)
    return cores


def _modularity_terms(adjacency):
    normalized = adjacency / adjacency.sum()
    return normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def modularity(adjacency, labels):
    return _modularity_terms(adjacency)[np.equal.outer(labels, labels)].sum()


def greedy_modularity(adjacency):
    """Return the modularity reached by greedily merging communities until no merge improves it."""
    terms = _modularity_terms(adjacency)
    total = np.trace(terms)
    np.fill_diagonal(terms, -np.inf)
    while terms.size:
        target, source = divmod(terms.argmax(), len(terms))
        if terms[target, source] <= 0:
            break
        total += 2 * terms[target, source]
        terms[target] = terms[:, target] = terms[target] + terms[source]
        terms[source] = terms[:, source] = -np.inf
    return total


def area_under_roc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    negatives = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives)
