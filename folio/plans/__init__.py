"""Whole jobs over a folder of input tables.

Every job is a function ``job(spark, tables_dir, ...)`` that reads the
catalogue's tables (``NAME.parquet`` below ``tables_dir``) and returns a
DataFrame; jobs that publish files or tables write them below the
session's checkpoint folder and return a scan of what they wrote.
"""
