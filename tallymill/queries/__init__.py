"""All jobs and reports, exposed as functions of ``(spark, sf_dir)``, where ``sf_dir`` is a dataset directory.

Queries that write use a new directory under ``spark.checkpoint.dir`` and never modify the dataset.
Most queries have a matching ``*_SQL`` constant: a simple reference implementation in DuckDB SQL,
over views named after the dataset's exports. The tests compare the two results.
"""
