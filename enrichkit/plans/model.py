"""Learning a name's gender from its spelling, with held-out evaluation."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import name_gender
from ..sources import tables, workspace
from .common import output_folder

log = logging.getLogger(__name__)


def default_holdout(name: Column) -> Column:
    """Names whose second character is 'a' are held out of training."""
    return F.substring(name, 2, 1) == "a"


def gender_from_name_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           holdout=default_holdout) -> DataFrame:
    """Train on name-count rows outside the held-out names, save the model,
    record held-out accuracy (share of labelled held-out rows whose gender
    equals the prediction) and score every distinct name."""
    folder = output_folder(spark, "gender_from_name_model", output_dir)
    rows = tables.name_counts(spark, tables_dir, landed=False)
    labelled = name_gender.labelled_names(rows)
    held = holdout(F.col("name"))
    name_gender.train(labelled.where(~held)).write().save(f"{folder}/model")
    # Score with the saved model: a freshly fitted one carries its training
    # summary, which ties it to the session and cannot go into tasks.
    model = PipelineModel.load(f"{folder}/model")

    names = rows.where(F.col("name").isNotNull()).select("name").distinct()
    scored = name_gender.score(model, names)
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    test = labelled.where(held).join(scored, "name")
    hit = F.when((F.col("label") == 1.0) == (F.col("predicted") == "F"), F.col("weight")).otherwise(0.0)
    acc = test.agg(F.try_divide(F.sum(hit), F.sum("weight")).alias("accuracy"),
                   F.sum("weight").alias("rows")).first()
    metrics = {"heldout_accuracy": acc["accuracy"], "heldout_rows": acc["rows"]}
    workspace.write_text(spark, f"{folder}/metrics.json", json.dumps(metrics))
    log.info("gender model held-out accuracy %s over %s rows", acc["accuracy"], acc["rows"])
    return scored
