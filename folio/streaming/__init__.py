"""Structured Streaming jobs that keep catalogue tables current.

Sources are folders of landed Parquet files read with ``readStream``;
every job checkpoints its progress, runs micro-batches through
``foreachBatch`` and writes each batch's result to a folder keyed by the
batch id.  A batch re-executed after a failure overwrites its own folder,
so a stop and restart neither loses nor doubles rows.
"""
