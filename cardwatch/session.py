"""Session helpers: the shared folder for checkpoints and written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared (cluster-wide) folder named by ``spark.checkpoint.dir``.

    The setting belongs to the cluster; this function only reads it and makes sure the
    SparkContext checkpoints there too.  When it is missing, the folder falls back to
    ``_checkpoints`` below ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        # No checkpoint folder configured: use the session's table warehouse, which a
        # cluster keeps on shared storage.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cut lineage: write ``df`` as Parquet below the shared checkpoint folder and read it back.

    A written table is computed once (an RDD checkpoint computes its input a second time
    unless cached), survives the loss of executors, and its row count comes from the
    Parquet footers.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"materialized/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
