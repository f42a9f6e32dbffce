"""Where jobs keep intermediate and output tables.

Every table a job writes goes under the session's checkpoint folder, which on a
cluster must be a shared file system (``spark.checkpoint.dir``).  Only a local
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a scratch one for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def shared_folder(uri: str):
    """File system and path of a folder that executors share, from its Spark path."""
    uri = uri if "://" in uri else "file://" + uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


def materialize(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    Used to cut lineage in iterative jobs and to hand a stable table to several
    later stages without recomputing it; it survives executor loss, unlike a
    cache.
    """
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
