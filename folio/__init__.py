"""folio: build and refresh a published parent/child catalogue on Spark.

The catalogue holds *sets* (parents) and *cards* (children).  One refresh
reads the upstream feed, the last published snapshot, scraped web pages and
raw API responses, reconciles the feed with the snapshot so every entity
keeps its catalogue id, nests cards under their sets in natural order and
publishes byte-stable JSON documents written by executors.

Sub-packages:

* ``functions``  column expressions (dates, codes, slugs, JSON text)
* ``sources``    readers for tables, JSON files, API envelopes, snapshots, pages
* ``operators``  DataFrame operators (latest state, reconcile, nesting, ranking,
                 graphs, similarity, audits)
* ``sinks``      writers for documents and tables
* ``plans``      whole jobs over a folder of input tables, ``f(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
