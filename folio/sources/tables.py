"""Input tables stored as Parquet, one ``NAME.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from folio.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None, fixed_schema: bool = False) -> DataFrame:
    """Scan one input table, optionally pruned to ``columns``.

    Projection happens right on the scan, so Parquet reads only those
    columns.  ``fixed_schema`` reads with the catalogue's declared schema
    instead of the file footer's.
    """
    reader = spark.read
    if fixed_schema and name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
