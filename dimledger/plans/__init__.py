"""Prebuilt pipelines that run the library against a customer warehouse.

Each plan takes a SparkSession and a directory of named Parquet tables, and returns a DataFrame.
Plans that load or rewrite a table use an isolated store under the session's shared directory,
leaving the input tables unchanged. Companion ``*_sql`` modules provide the equivalent DuckDB SQL
queries, which the tests use as a reference.
"""
