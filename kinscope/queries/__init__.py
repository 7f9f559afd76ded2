"""Predefined queries over a directory of index tables, each taking ``(spark, data_dir)``.

Each ``<topic>_sql`` module holds the DuckDB reference SQL that the tests compare ``<topic>`` against.
"""
