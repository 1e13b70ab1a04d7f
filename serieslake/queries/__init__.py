"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains the tables defined in ``serieslake.sources.inputs``. Queries that persist
tables write to a new lake under the session's shared directory, never to the data directory.

Each module has a companion ``*_sql`` module with reference implementations in DuckDB SQL, written
directly from the definitions. The tests compare the results of the two.
"""
