"""Temporary storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. Unlike cached blocks they survive executor loss, and Spark
can plan the next step with accurate size statistics and column pruning.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.files import hadoop_path


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output that has no explicit location."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for intermediate tables, deleted after its ``with`` block or on application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_folder(spark, "scratch")
        self._file_system, self._own_path = hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)
        self._catalogued: list[str] = []

    def table(self, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet, optionally partitioned by ``split_by``, and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=split_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``, so that joins and aggregations on that key avoid a shuffle.

        Spark only supports bucketing for catalog tables, so the table is registered until the ``with`` block exits.
        """
        name = f"scratch_{uuid.uuid4().hex}"
        path = f"{self._file_system.makeQualified(self._own_path).toString()}/{name}"
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", path=path
        )
        self._catalogued.append(name)
        return self.spark.table(name)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for name in self._catalogued:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._file_system.delete(self._own_path, True)
        self._file_system.cancelDeleteOnExit(self._own_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back; the result stays readable until the application exits."""
    return Scratch(df.sparkSession).table(df)
