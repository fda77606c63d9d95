"""Shared working folders for intermediate tables, sinks and checkpoints.

Jobs that write intermediate tables (to cut lineage), stream checkpoints or
maintained tables put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A machine-local
temporary folder is only used when Spark runs in local mode and no such
folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and Spark runs in local mode, a fresh local folder is
    created and registered; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="cohortix-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cohortix/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a Parquet table in a new shared work folder and returns it read back.

    This cuts the lineage like a reliable checkpoint, so a lost executor
    re-reads the table instead of recomputing its inputs. Unlike an eager
    ``checkpoint()``, which counts the rows and then computes them again to
    save them, the plan runs once, and the stored columns can be pruned by
    later scans.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
