"""Typed access to the site's tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES
from ..session import deal_unions_anew


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; columns the plan does not use are
    pruned and filters reach the Parquet scan."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables below one root: ``Tables(spark, root).beers``."""

    def __init__(self, spark: SparkSession, root: str):
        deal_unions_anew(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
