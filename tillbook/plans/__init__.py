"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Unless documented otherwise, queries use the same documents as the standard reports: valid documents
created within ``inputs.period``, including duplicates. Amounts are cast to double in the final step.
Queries that write data do so under ``output``, which defaults to a scratch directory.

``sql/`` contains reference implementations in DuckDB SQL; the tests compare the results of both.
"""
