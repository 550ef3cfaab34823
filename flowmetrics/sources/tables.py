"""Scans of the tables under a data root, always with an explicit schema.

A data root holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder).  Explicit schemas keep reads stable: partition values
such as project ``007`` stay strings, timestamps stay zone-less, and only
the columns a plan uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowmetrics.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema, or with
    a narrower ``schema`` that leaves out nested fields."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
