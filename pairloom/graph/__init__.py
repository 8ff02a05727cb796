"""Algorithms on the mined graph. Links are undirected edges, each listed once as ``x_node_id`` and ``y_node_id``."""
