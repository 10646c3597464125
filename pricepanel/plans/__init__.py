"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

A query passes the tables to an operator or job with the project's standard parameters. Jobs that persist output write
to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module defines the results of the corresponding query
module in DuckDB SQL, as an independent reference for the tests.
"""
