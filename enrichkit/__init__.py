"""Enrich large tables of name counts with reference numbers, on Spark.

The package matches rows to a lookup side on the composite key ``name|year``.
The lookup side can be a plain load table, a wide-column cell dump, an
entity-store snapshot or a batched lookup service.  Every job is a DataFrame
plan: Catalyst prunes and pushes filters into the scans, and AQE picks the
join strategy and splits skewed keys at run time.

Subpackages:

* ``sources``   - reading and writing tables: Parquet inputs, Avro record files,
  single-file publishing, working folders.
* ``functions`` - column expressions: keys, big-endian byte codecs, escaped text,
  JSON property access.
* ``operators`` - DataFrame-to-DataFrame building blocks: cell decoding, entity
  handling, per-state batching, the four lookup joins, validation, profiling.
* ``plans``     - the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the enrichment and checks.
"""

__version__ = "0.1.0"
