"""The named jobs.  Each is a function ``(spark, tables_dir, ...)`` returning a
DataFrame; jobs that publish files write them under ``output_dir`` (a new
folder under the shared checkpoint folder when not given) and return what
they wrote, read back."""
