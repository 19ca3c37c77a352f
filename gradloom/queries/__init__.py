"""Predefined queries over a folder of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new folder
under ``spark.checkpoint.dir``; to choose the output path, call the job directly or use the CLI.
The ``*_sql`` module next to each query module contains the equivalent DuckDB SQL.
"""
