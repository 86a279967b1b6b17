"""Built-in analyses and jobs, composed from the operators.

A *query* is a function that takes a SparkSession and the input data directory, and returns a
DataFrame. Queries that also write reports or models take an `output` directory, which defaults
to a new directory in shared storage.
"""
