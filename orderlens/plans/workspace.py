"""Where jobs write their tables: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by all executors."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write their tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, for one job's stored tables, stage and stream checkpoints."""
    return f"{shared_root(spark)}/orderlens-{purpose}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once as Parquet to a new folder and read back.

    For rows that several steps must see alike although their plan could give other ones when it runs again, such
    as row numbers, which depend on how many cores the cluster has at that moment.
    """
    path = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
