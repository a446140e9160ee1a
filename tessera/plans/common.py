"""Small helpers shared by the jobs: table access and write-then-read of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir
from tessera.sources.tables import read_table


class Tables:
    """Lazy access to the input tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    A small input stored as a single row group scans as one partition; before a join that
    multiplies rows (a nested-loop join against a broadcast side) that would leave every other
    core idle. Inputs that already have enough partitions are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def persist_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def job_output(spark: SparkSession, job: str, df: DataFrame, path: str | None = None) -> DataFrame:
    """Persist a job's table at ``path`` (or a fresh work folder) and return it read back."""
    return persist_table(df, path or work_dir(spark, job))
