"""Reading inputs and writing results: Parquet tables, Avro record files,
single-file publishing and the shared working folder of a run."""
