"""Predefined queries over a directory of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a
write job point it at a new directory under ``spark.checkpoint.dir`` and return the written data.
``sql/`` holds equivalent single-node SQL, which the tests use as the reference implementation.
"""
