"""Helpers shared by the jobs: output folders and publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..sources import avro, workspace
from ..sources.tables import ENRICHED_ORDER, ENRICHED_SCHEMA


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else workspace.run_folder(spark, job)


def publish_table(df: DataFrame, folder: str, name: str = "result") -> DataFrame:
    """Write a job's result as a Parquet table under ``folder`` and return it read back."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_enriched(enriched: DataFrame, folder: str, file_name: str = "out.avro",
                     single_file: bool = True, sort_by: Sequence[str] = tuple(ENRICHED_ORDER)) -> DataFrame:
    """Write enriched rows as Avro and return them read back.

    In a single file, each task's rows are sorted by ``sort_by``, which makes
    it smaller; rows that come in order by key need no other order.  With
    ``single_file=False``, ``file_name`` is a folder to which all tasks write.
    """
    if single_file:
        path = avro.write_single_avro(enriched, folder, file_name, sort_by=sort_by)
    else:
        path = avro.write_avro(enriched, f"{folder.rstrip('/')}/{file_name}")
    return avro.read_avro(enriched.sparkSession, path, ENRICHED_SCHEMA, "SourceWithRef")
