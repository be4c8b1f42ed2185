"""Where jobs keep intermediate tables, checkpoints and their own outputs.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``. When the session
runs on one machine and leaves it unset, a folder under the SQL warehouse is used and registered as
the checkpoint directory, so ``DataFrame.checkpoint()`` works either way.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_lakeward_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job; never reused, so nothing has to be cleared."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the checkpoint directory and read it
    back: the lineage is cut (a lost executor recomputes nothing before this point) and the
    planner sees the table's real size."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
