"""Named queries over the click, ad and user tables.

Each query takes a SparkSession and the input table directory, and returns a DataFrame. Queries that also write
output take an ``output_dir``, which defaults to a scratch directory. Each ``*_sql`` module provides plain DuckDB SQL
reference implementations for the corresponding query module, written directly from the query definitions. The tests
validate the queries against them.
"""
