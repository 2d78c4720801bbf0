"""Predefined jobs and reports over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that also write tables or files
take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
