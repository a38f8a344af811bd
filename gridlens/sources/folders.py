"""Reads tables from a data directory: either one ``<table>.parquet`` file or directory per table, or a store."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from gridlens.schema import FACT_TABLES, Facts, Table
from gridlens.sources.files import exists
from gridlens.sources.store import Store


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. Tables in a store are all read from the same snapshot."""
    snapshot = Store(spark, data_dir).snapshot()
    return [
        (
            snapshot.read(table)
            if table.name in snapshot.tables
            else spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_facts(spark: SparkSession, data_dir: str) -> Facts:
    """Read all five fact tables."""
    return dict(zip(FACT_TABLES, read_tables(spark, data_dir, *FACT_TABLES)))


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file, with the table's declared schema."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file as a glob pattern, so wrap the last path segment in braces.
    return reader.parquet(re.sub(r"([^/]+)/?$", r"{\1}", path))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), table, files_per_batch)
