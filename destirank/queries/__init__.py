"""Predefined queries: each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write files use their own location under the shared checkpoint directory. Queries with exact
results have an independent DuckDB reference query next to them, and the tests compare the two.
"""
