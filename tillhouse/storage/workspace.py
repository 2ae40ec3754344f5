"""Materialize intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tillhouse/{label}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving the optimizer its actual size."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute an aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
