"""Predefined queries over a dataset directory. Each is a function ``(spark, data_dir) -> DataFrame``.

A query module's ``*_sql`` counterpart defines the equivalent DuckDB SQL, used as a reference in tests.
"""
