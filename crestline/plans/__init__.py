"""Analytical queries for each feed.

Each module first defines its plans as functions from DataFrames to a DataFrame. Its reports, the
functions that take ``(spark, data_dir)``, apply these plans to the tables in a data directory. The
matching ``_sql`` module implements the same queries in DuckDB SQL, as a reference for the tests.
"""
