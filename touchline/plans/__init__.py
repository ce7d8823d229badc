"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that also
persist results take ``output_dir``, which defaults to a new directory in the shared workspace.
The ``*_sql`` modules hold DuckDB SQL reference implementations that the tests compare with the jobs.
"""
