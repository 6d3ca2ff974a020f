"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from crosswake.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = (
            Folder(spark, f"file://{tempfile.gettempdir()}")
            .temporary_child("crosswake")
            .path
        )
    # SparkContext reads the setting only at startup, which may have been before this session was configured.
    if not (sc.getCheckpointDir() or "").startswith(Folder(spark, root).path):
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder in shared scratch storage that is deleted when the application exits."""
    return Folder(spark, get_scratch_root(spark)).temporary_child(
        f"crosswake-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch storage, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet: slower to write than ``materialize``, but allows predicate pushdown."""
    path = f"{create_scratch_folder(df.sparkSession, purpose).path}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
