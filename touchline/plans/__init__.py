"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

A query that writes data uses a scratch directory under ``spark.checkpoint.dir`` and returns what
it wrote. Each module has a ``<module>_sql`` counterpart with reference implementations in DuckDB
SQL, written for clarity rather than scale; the tests compare the two.
"""
