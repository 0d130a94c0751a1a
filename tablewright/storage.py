"""Where jobs keep their own output: tables, checkpoints, sinks and models.

Jobs that write (sinks, stream checkpoints, saved models, quarantine tables)
put their files under a folder of the shared storage the cluster names in
``spark.checkpoint.dir``. Each run takes a new sub-folder, so a job never has
to clear anything it did not make itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a private folder, as in
    tests; on a cluster an unset value is an error, because a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running this job"
        )
    root = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tablewright/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed once, into the checkpoint folder.

    For fits that start thousands of small jobs: each of them sends its rows' whole history to
    the tasks, and after a checkpoint that is only the file to read. Rows and partitions stay as they are.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist()  # a checkpoint computes its rows twice unless they are cached
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()
