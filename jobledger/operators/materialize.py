"""Cutting lineage at the points where one result feeds several branches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    sc = df.sparkSession.sparkContext
    d = sc.getCheckpointDir()
    if d is None:
        d = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Used where a stage is read by several later branches (self-joins),
    which would otherwise each recompute the scan and the shuffles below it,
    and so that a lost executor never forces a recomputation from the scan.
    Writes to the shared checkpoint folder; keeps the partitioning, so later
    operators on the same keys need no new shuffle. Fails if no such folder
    is configured.
    """
    if not checkpoint_dir(df):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return df.checkpoint(eager=True)
