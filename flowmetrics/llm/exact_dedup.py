"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
reduced to one row per digest, the digests already known are removed by a
sort-merge anti-join that reads the index without shuffling it, and the rest
is appended.
"""

from __future__ import annotations

import string
from hashlib import md5

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land
from flowmetrics.session import new_run_dir

# Rows of one digest are spread over this many join keys, so that copies of
# one text never meet in a single task.
SPREAD = 64

EXACT_GROUPS_SQL = f"""
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


class DigestIndex:
    """Digests of all texts kept so far, with the document kept for each.

    ``path`` is a folder on storage that all executors share.  An index found
    there is reopened with the bucket count it was made with; a new one gets
    ``buckets`` (default: the session's shuffle partitions).
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint",
                 buckets: int | None = None) -> None:
        self.spark, self.table = spark, f"digests_{md5(path.encode()).hexdigest()}"
        try:
            layout = spark.read.parquet(f"{path}/layout").first()
            buckets, id_type = layout["buckets"], layout["id_type"]
        except AnalysisException:  # there is no index yet
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            (spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(id_type).alias("id_type"))
             .write.mode("overwrite").parquet(f"{path}/layout"))
        self.buckets = buckets
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type})
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}/digests'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add_missing(self, digests: DataFrame) -> None:
        """Append the rows (digest, keep_id) whose digest the index lacks."""
        fresh = digests.join(self.read().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Decide for every document of a batch whether it stays, and add the batch to ``index``.

    Returns one row per input row: the id, ``keep_id`` (the document that
    stays for this text), ``group_size`` (copies in this batch), ``kept`` and
    ``text_sha256``.  A text the index knows keeps its earlier document;
    otherwise the largest id of the batch stays.  Running a batch again gives
    the same decisions.

    Null texts count as empty texts.  Rows that repeat an id with the same
    text are kept or dropped together.  Rows without an id stay only if no
    copy has one.  An empty batch gives an empty result.
    """
    rows = land(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SPREAD)).alias("part")), "digests")
    parts = rows.groupBy("digest", "part").agg(F.max("id").alias("id"), F.count("*").alias("n"))
    groups = parts.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    index.add_missing(groups)
    decided = (parts.select("digest", "part")
               .join(groups.select("digest", "group_size"), "digest")
               .join(index.read(), "digest"))
    return rows.join(decided, ["digest", "part"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_index(docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An empty index in a fresh folder, for a corpus that is deduplicated on its own."""
    spark = docs.sparkSession
    return DigestIndex(spark, new_run_dir(spark, "digest-index"), docs.schema[id_col].dataType.simpleString())


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return deduplicate(docs, new_index(docs))
