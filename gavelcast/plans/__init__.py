"""Jobs and reports. Each takes a SparkSession and the source data directory, and returns a DataFrame.

Each ``<topic>_sql`` module is a DuckDB SQL reference implementation of ``<topic>``, written for
clarity rather than scale. The tests check that their results match.
"""
