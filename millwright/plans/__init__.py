"""Predefined queries: functions that take ``(spark, data_dir)`` and read the standard tables in ``data_dir``.

Each module has a companion ``*_sql`` module with DuckDB equivalents of the queries expressible in SQL;
the tests compare their results. Queries that run a full job write its outputs to a new directory under
``spark.checkpoint.dir``.
"""
