"""Exact duplicates by Grace hash partitioning with open-addressing tables.

Records are dealt by a hash of their whole content, and each task keeps the
distinct contents of its share in an open-addressing table that compares
complete texts.  When a table is full, records whose content it does not
hold overflow to the next level, where another hash deals them anew, until
every share fits.  Spark's shuffle and a table in the shared folder hold the
overflow, so a lost executor costs only a retry.  The same table first
combines each input partition, so a text copied into a third of all rows
reaches its task once per partition, not once per row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.batches import pieces
from folio.session import settle, ship_package

#: Bytes of distinct content that one table holds.
TABLE_BYTES = 64 << 20
LOWEST = -(1 << 63)
RECORD = "text string, hash long, keep long, copies long, ties long, overflow boolean"


class ContentTable:
    """Open addressing with linear probing; equal hashes are settled by the whole content."""

    def __init__(self, limit: int):
        self.limit, self.held = limit, 0
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.entries: list[list] = []

    def _slot(self, hashed: int, text: str) -> int:
        mask = len(self.slots) - 1
        slot = hashed & mask
        while (at := self.slots[slot]) >= 0:
            if self.entries[at][1] == hashed and self.entries[at][0] == text:
                break
            slot = (slot + 1) & mask
        return slot

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, dtype=np.int64)
        for at, entry in enumerate(self.entries):
            self.slots[self._slot(entry[1], entry[0])] = at

    def add(self, text: str, hashed: int, keep: int, copies: int, ties: int) -> bool:
        """Count a record with its content; False if the content is new and the table full."""
        slot = self._slot(hashed, text)
        if self.slots[slot] >= 0:
            entry = self.entries[self.slots[slot]]
            entry[3] += copies
            if keep > entry[2]:
                entry[2], entry[4] = keep, ties
            elif keep == entry[2]:
                entry[4] += ties
            return True
        if self.entries and self.held + len(text) > self.limit:
            return False
        self.slots[slot] = len(self.entries)
        self.entries.append([text, hashed, keep, copies, ties])
        self.held += len(text)
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return True


def _batch(rows: list, overflow: bool) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)] + [pa.array([overflow] * len(rows), pa.bool_())],
        names=["text", "hash", "keep", "copies", "ties", "overflow"])


def _tabled(limit: int):
    def run(batches):
        table = ContentTable(limit)
        for batch in pieces(batches, "text"):
            columns = [batch.column(c).to_pylist() for c in ("text", "hash", "keep", "copies", "ties")]
            yield _batch([row for row in zip(*columns) if not table.add(*row)], True)
        while table.entries:
            rows, size = [], 0
            while table.entries and size < 8 << 20:
                rows.append(table.entries.pop())
                size += len(rows[-1][0])
            yield _batch(rows, False)
    return run


def _digests(batches):
    """Groups of two or more as digests; overflowing records whole."""
    for batch in batches:
        rows = batch.to_pylist()
        rows = [r for r in rows if r["overflow"] or r["copies"] > 1]
        digests = [None if r["overflow"] else hashlib.sha256(r["text"].encode()).hexdigest() for r in rows]
        for r in rows:
            r["text"] = r["text"] if r["overflow"] else None
        out = pa.RecordBatch.from_pylist(rows, schema=batch.schema)
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(digests, pa.string())],
                                         names=[*batch.schema.names, "sha256"])


def _grouped(limit: int):
    """Tables and their digests in one step: every further step of a task takes a Python worker of its own."""
    table = _tabled(limit)
    return lambda batches: _digests(table(batches))


def duplicate_texts(texts: DataFrame, table_bytes: int = TABLE_BYTES, max_levels: int = 32) -> DataFrame:
    """Groups of equal texts among ``texts(id, text)``: ``(sha256, keep, copies, ties)``.

    ``keep`` is the largest id of the group (NULL if none of its rows has
    one) and ``ties`` counts the rows with that id.  Texts that occur once
    are left out.
    """
    ship_package(texts.sparkSession)
    records = texts.select("text", F.xxhash64("text").alias("hash"),
                           F.coalesce("id", F.lit(LOWEST)).alias("keep"),
                           F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("ties"))
    records = records.mapInArrow(_tabled(table_bytes), RECORD)
    found = None
    for level in range(max_levels):
        dealt = records.repartition(F.xxhash64("hash", F.lit(level)))
        tabled = settle(dealt.mapInArrow(_grouped(table_bytes), RECORD + ", sha256 string"), "equal_texts")
        groups = tabled.where("NOT overflow").select(
            "sha256", F.when(F.col("keep") != LOWEST, F.col("keep")).alias("keep"), "copies", "ties")
        found = groups if found is None else found.unionByName(groups)
        records = tabled.where("overflow").drop("sha256")
        if records.isEmpty():
            return found
    raise RuntimeError("exact duplicates did not fit their tables")


def _with_groups(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with the group columns ``__sha256, __keep, __copies, __ties``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.col(id_column).cast("long")
    groups = duplicate_texts(docs.select(key.alias("id"), text.alias("text")))
    groups = groups.select(*[F.col(c).alias(f"__{c}") for c in groups.columns])
    return (docs.withColumn("__sha256", F.sha2(text, 256)).join(groups, "__sha256", "left")
            .withColumn("__keep", F.when(F.col("__copies").isNull(), key).otherwise(F.col("__keep"))))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id.

    NULL counts as an empty text.  Where several rows share text and largest
    id (or no row of a text has an id), one of them stays.  All columns are
    returned unchanged.
    """
    marked = _with_groups(docs, id_column, text_column)
    kept = marked.where(F.col(id_column).cast("long").eqNullSafe(F.col("__keep")))
    repeated = F.coalesce("__ties", F.lit(1)) > 1
    once = kept.where(~repeated).select(*docs.columns)
    if kept.where(repeated).isEmpty():
        return once
    return once.unionByName(kept.where(repeated).dropDuplicates(["__sha256"]).select(*docs.columns))


def exact_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, the number of copies and the text's digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return _with_groups(docs, "doc_id", "text").select(
        "doc_id", F.col("__keep").alias("keep_id"),
        F.coalesce("__copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("__keep")).alias("kept"), F.col("__sha256").alias("text_sha256"))
