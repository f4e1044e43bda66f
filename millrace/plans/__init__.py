"""The named jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw
tables it needs from ``data_dir`` (one ``<table>.parquet`` per table) and
returns its result lazily, except for jobs whose purpose is to write a folder:
those write, then return what they wrote, read back.

Where a job's result can be stated in plain SQL, the module carries that SQL
as a constant named after the job (``WORD_COUNT_SQL`` beside
``word_count``); it runs on DuckDB over the same tables and is used to check
the Spark job.
"""
