"""Predefined jobs that run on a directory of the standard tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that also write tables or files accept an
``output_path``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
