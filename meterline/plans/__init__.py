"""Predefined pipelines over a dataset directory containing one ``NAME.parquet`` per table.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans whose jobs write output use a
new scratch directory and return the data read back from it. The ``*_sql`` modules provide independent
reference implementations in DuckDB SQL, and the tests compare the two results.
"""
