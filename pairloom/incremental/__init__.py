"""Persisted results that are updated incrementally by merging new rows, instead of recomputed from the full history.

Each has a ``store`` attribute and a ``merge`` method, which a batch or streaming job can call for each new load.
"""
