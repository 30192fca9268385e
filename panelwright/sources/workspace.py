"""Shared working folders: checkpoints and job scratch space.

Lineage is cut with reliable checkpoints in the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster is shared storage
that survives the loss of an executor.  Only a local-mode session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from the configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="panelwright-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/panelwright/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint: the result no longer depends on its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and return what was written.

    Like a checkpoint it fixes the rows, but wide text rows take a fraction of the
    space, and later steps read only the columns they use.  The order of rows and
    partitions is not kept.
    """
    path = scratch_path(df.sparkSession, "stored")
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # headers of vendors may hold anything
    plain.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(plain.schema).parquet(path).toDF(*df.columns)
