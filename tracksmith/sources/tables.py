"""Readers for the Parquet tables the jobs consume.

Every reader selects columns by name and casts them to the declared type, so a
wider or reordered file still yields the documented layout, and Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksmith import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and bind ``schema`` by column name."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hit rows: ``event_id`` then the 20 hit columns in positional order."""
    return read_typed(spark, table_path(data_dir, "hits"), schemas.HIT_SCHEMA)


def read_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw particle rows: ``event_id`` then the 15 particle columns."""
    return read_typed(spark, table_path(data_dir, "particles"), schemas.PARTICLE_SCHEMA)


def read_module_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, "module_map"), schemas.MODULE_MAP_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table, as stored."""
    return spark.read.parquet(table_path(data_dir, name))
