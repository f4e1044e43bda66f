"""millrace: batch and streaming jobs over raw text and delimited records, on Spark.

The package turns raw line tables (free text, listen logs, expense ledgers,
name/value record files) and a typed HR schema into keyed counts, sums,
grouped lists, top keys, joins, constraint reports and sketches. Every job is
expressed with the DataFrame API so Catalyst plans it and it runs unchanged
from ``local[*]`` to a large cluster.

Layout:

* ``functions`` - column expressions (field splitting, integer and date
  parsing, trimming) shared by every job.
* ``sources`` / ``sinks`` - reading tables and text folders; writing
  key/value text, partitioned folders and typed tables.
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (tokenizers, keyed aggregates, top-k, running totals, joins, constraint
  checks, hierarchy walks, sketches).
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental, restartable versions of the jobs.
"""

__version__ = "0.1.0"
