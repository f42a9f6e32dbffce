"""Intermediate tables of one run, kept in the shared checkpoint folder and removed when superseded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir

# Largest key list shipped whole to every task; longer lists take a shuffle join.
BROADCAST_BYTES = 64 << 20


class Workspace:
    """Tables written once and read several times.

    A written table survives the loss of an executor and cuts lineage in loops.
    ``drop`` deletes a table that this workspace wrote, as soon as a later one
    replaces it, so loops hold two generations on disk at most.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = run_dir(spark, label)
        self._paths: dict[int, str] = {}
        self._made = 0

    def path(self, name: str) -> str:
        """A fresh path below this run's folder."""
        self._made += 1
        return f"{self.root}/{self._made:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned; others are left alone."""
        for table in tables:
            if path := self._paths.pop(id(table), None):
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def having(df: DataFrame, keys: DataFrame, on: str, key_bytes: int = 24, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``on`` is in ``keys`` (a written table with unique keys), or isn't with ``how="left_anti"``.

    The key list is counted first: up to ``BROADCAST_BYTES`` it goes to every
    task, so ``df`` isn't shuffled; a longer one takes a shuffle join.
    """
    small = keys.count() * key_bytes <= BROADCAST_BYTES
    return df.join(F.broadcast(keys) if small else keys, on, how)
