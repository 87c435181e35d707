"""Listing analyses built from the operators.

Each module defines DataFrame transformations, followed by ``query(spark, data_dir)`` entry
points that run them on a directory of input tables. A companion ``*_sql`` module reimplements
the exact queries in DuckDB SQL to validate their results independently.
"""
