"""Incremental, restartable versions of the jobs (Structured Streaming).

Every job reads a landing folder of Parquet files as a stream, keeps its
progress in a checkpoint folder, and writes results so that a micro-batch
replayed after a failure rewrites exactly what it wrote before:

* aggregations keep their state in the state store and write each batch's
  updated keys to ``<out>/batch_id=N`` (a partition overwritten on replay);
  the current result is the latest version of each key (:mod:`.keyed_log`);
* ingestion jobs append each batch's new rows to ``batch_id=N`` partitions of
  a typed table and a quarantine table, skipping rows whose key landed in an
  earlier batch (:mod:`.ingest`).

Stopping a job and starting it again with the same folders resumes after the
last committed batch, without loss or duplicates.
"""
