"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Artifacts saved by a query, such as graphs or models, are written to a new path in the output folder and can be located
with ``pairloom.workspace.latest_output_path``. Only replayed streams are stored in the scratch folder.
If a query can be expressed in plain SQL, the equivalent DuckDB statement follows the function as ``<NAME>_SQL``, and
the tests compare the two results.
"""
