"""Current-state tables kept up to date from a stream of landed feed rows.

The table is split into parts by a hash of the key.  Each micro-batch is
reduced to its newest row per key and merged into the parts that hold those
keys; the others keep their files.  The merge keeps the row with the greater
version column, so replaying a batch changes nothing.  A batch writes its
parts to a new folder ``v=<batch>``, then a small map ``parts/<batch>`` from
each part to the folder with its current rows.  Batch ``n`` always starts
from map ``n - 1``, so a re-executed batch rebuilds the same parts.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.latest import latest_by_key
from folio.session import path_exists
from folio.streaming.common import (batch_folder, file_stream, read_value, run_available,
                                    write_batch, write_value)

#: Parts of a table; fixed for the life of its ``target`` folder.
PARTS = 64


def _version(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:010d}"


def upsert_latest(spark: SparkSession, source_folder: str, schema: str, target: str,
                  key: str = "id", version: str = "fetched_at", pattern: str | None = None,
                  files_per_batch: int | None = None, parts: int = PARTS) -> DataFrame:
    """Run the upsert stream over everything landed so far; return the current table.

    ``target`` holds ``checkpoint``, the parts and their maps, ``quarantine``
    (rows with a NULL key, per batch) and ``_current`` naming the newest map.
    """
    stream = file_stream(spark, source_folder, schema, pattern, files_per_batch)
    columns = [f.split()[0].strip("`") for f in _split_ddl(schema)]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        write_batch(rows.where(F.col(key).isNull()), f"{target}/quarantine", batch_id)
        fresh = latest_by_key(rows, key, version, columns)
        part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
        places = _places(spark, target, batch_id - 1)
        touched = [str(r[0]) for r in fresh.select(part).distinct().collect()]  # at most ``parts`` numbers
        held = [places[p] for p in touched if p in places]
        if held:
            fresh = latest_by_key(spark.read.schema(schema).parquet(*held).unionByName(fresh),
                                  key, version, columns)
        folder = _version(target, batch_id)
        (fresh.withColumn("__part", part).repartition("__part")
         .write.mode("overwrite").partitionBy("__part").parquet(folder))
        places |= {p: f"{folder}/__part={p}" for p in touched}
        write_value(spark, f"{target}/parts/{batch_id}", json.dumps(places))
        write_value(spark, f"{target}/_current", str(batch_id))

    run_available(stream, merge, f"{target}/checkpoint")
    return current_table(spark, target, schema)


def _places(spark: SparkSession, target: str, batch_id: int) -> dict[str, str]:
    """The folder with the current rows of each part, after a batch."""
    return json.loads(read_value(spark, f"{target}/parts/{batch_id}") or "{}")


def current_table(spark: SparkSession, target: str, schema: str) -> DataFrame:
    current = read_value(spark, f"{target}/_current")
    places = _places(spark, target, int(current)) if current else {}
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*places.values())


def _split_ddl(ddl: str) -> list[str]:
    """Top-level fields of a DDL string (commas inside ``<...>`` do not split)."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(ddl[start:i].strip())
            start = i + 1
    fields.append(ddl[start:].strip())
    return [f for f in fields if f]


def quarantined(spark: SparkSession, target: str, schema: str) -> DataFrame:
    folder = f"{target}/quarantine"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


__all__ = ["upsert_latest", "current_table", "quarantined", "batch_folder"]
