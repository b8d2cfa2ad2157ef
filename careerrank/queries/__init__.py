"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Each query builds its dependencies from the inputs using the default settings. Intermediate output is
written to temporary directories on shared storage; to persist results, run the jobs against your own warehouse.
Queries expressible in plain SQL have a reference statement in the same package, and the tests compare the results.
"""
