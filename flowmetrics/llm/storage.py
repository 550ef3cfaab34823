"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.session import new_run_dir


def land(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read
    the table, and Spark knows the table's true size when it plans joins.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _free_name(docs: DataFrame) -> str:
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key = f"_{key}"
    return key


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column that differs from row to row and is the same at every read.

    It is called ``row_key``, with underscores before it if ``docs`` has such a column.

    Ids can be missing, or shared by different texts; decisions on single rows
    go by this key.  The numbered rows are written, which fixes their keys.
    """
    return land(docs.withColumn(_free_name(docs), F.monotonically_increasing_id()), "rows")


def key_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column like that of ``number_rows``, without a copy if ``doc_id`` tells all rows apart.

    ``docs`` must give the same rows at every read, as stored tables do.
    """
    whole_number = docs.select("doc_id").dtypes[0][1] in ("int", "bigint")
    if whole_number and docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(_free_name(docs), F.col("doc_id").cast("bigint"))
    return number_rows(docs)


def drop_rejected(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """``rows`` of ``key_rows`` without those whose key is in ``rejected``, a table of one column, and without the key."""
    *_, key = rows.columns
    keys = land(rejected.toDF("rejected_key"), "rejected").withColumnRenamed("rejected_key", f"{key}_rejected")
    return rows.join(keys, F.col(key) == F.col(f"{key}_rejected"), "left_anti").drop(key)
