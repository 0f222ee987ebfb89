"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, base: str, names) -> None:
    """Register each stored table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
