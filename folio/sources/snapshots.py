"""The last published snapshot: set documents holding their cards.

A snapshot is a table of files ``(path, body)``.  A file is *readable* when
its body is one JSON object; unreadable files (truncated or empty bodies)
are set aside instead of failing the refresh.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import SNAPSHOT_DOCUMENT_DDL, SNAPSHOT_PARENT_DDL
from folio.session import ship_package
from folio.sinks.storage import arrow_filesystem, full_uri
from folio.sources.json_text import is_json_object

#: Text that a task reads from small files before it passes it on.
READ_BYTES = 8 << 20


def read_document_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Every document file below ``folder`` as ``(path, body)``.

    ``path`` is relative to ``folder`` so a snapshot can move without its
    paths changing.  Files and folders whose names start with ``_`` or ``.``
    are not documents.  One task lists the names; all read the files.
    """
    ship_package(spark)
    root = full_uri(spark, folder.rstrip("/"))

    def names(_):
        store, base = arrow_filesystem(root)
        folders = [base]
        while folders:
            found = [f for f in store.get_file_info(pafs.FileSelector(folders.pop()))
                     if not f.base_name.startswith(("_", "."))]
            folders += [f.path for f in found if f.type == pafs.FileType.Directory]
            files = [f.path.removeprefix(base).lstrip("/") for f in found
                     if f.type == pafs.FileType.File and fnmatchcase(f.base_name, pattern)]
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["path"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_named_documents(spark.range(0, 1, 1, 1).mapInArrow(names, "path string").repartition(tasks, "path"),
                                folder)


def read_named_documents(paths: DataFrame, folder: str) -> DataFrame:
    """The document files ``folder/path`` of ``paths(path)`` as ``(path, body)``.

    Tasks open the files by name.  No folder is listed and no file is planned
    on its own, which would take longer than reading them where files are many.
    """
    spark = paths.sparkSession
    ship_package(spark)
    root = full_uri(spark, folder.rstrip("/"))

    def read(batches):
        store, base = arrow_filesystem(root)
        for batch in batches:
            names, bodies, size = [], [], 0
            for name in batch.column("path").to_pylist():
                with store.open_input_file(f"{base}/{name}") as file:
                    bodies.append(file.read())
                names.append(name)
                size += len(bodies[-1])
                if size > READ_BYTES:
                    yield _documents(names, bodies)
                    names, bodies, size = [], [], 0
            yield _documents(names, bodies)

    return (paths.select("path").mapInArrow(read, "path string, body binary")
            .select("path", F.col("body").cast("string").alias("body")))


def _documents(names: list[str], bodies: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(bodies, pa.binary())],
                                      names=["path", "body"])


def readable(files: DataFrame) -> DataFrame:
    return files.where(is_json_object(F.col("body")))


def unreadable(files: DataFrame) -> DataFrame:
    """Files set aside: path and body length in UTF-8 bytes."""
    return (files.where(~is_json_object(F.col("body")))
            .select("path", F.octet_length("body").cast("bigint").alias("body_bytes")))


def parsed_documents(files: DataFrame, with_cards: bool = True) -> DataFrame:
    """Readable files parsed once: parent fields, and ``cards`` if asked for."""
    ddl = SNAPSHOT_DOCUMENT_DDL if with_cards else SNAPSHOT_PARENT_DDL
    return (readable(files).select("path", F.from_json(F.col("body"), ddl).alias("doc"))
            .select("path", "doc.*"))


def snapshot_parents(files: DataFrame) -> DataFrame:
    """One row per readable document: its set fields without the card array."""
    return parsed_documents(files, with_cards=False).select("path", "id", "code", "name",
                                                            "source_id")


def snapshot_children(files: DataFrame) -> DataFrame:
    """One row per element of ``cards`` of each readable document, with its position."""
    docs = parsed_documents(files).select("path", "cards")
    return (docs.select("path", F.posexplode("cards").alias("pos", "card"))
            .select("path", F.col("pos").cast("int").alias("pos"), "card.id", "card.set_code",
                    "card.collector_number", "card.name", "card.source_id"))


def snapshot_summary(files: DataFrame) -> DataFrame:
    """Parent fields plus ``n_cards``, the length of the card array (0 if absent)."""
    n = F.when(F.col("cards").isNull(), 0).otherwise(F.size("cards"))
    return parsed_documents(files).select("path", "id", "code", "name", "source_id",
                                          n.cast("int").alias("n_cards"))
