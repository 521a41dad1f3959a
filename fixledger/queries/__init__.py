"""Predefined jobs and reports over a data directory of Parquet tables (see ``schemas.DATASET_SCHEMAS``).

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Site settings such as the
home domain are keyword arguments. Output tables and files are written under ``out``, which
defaults to a new subdirectory of the session's shared directory.
"""
