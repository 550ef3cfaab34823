"""From raw documents to training input, in five stages.

Each stage is a function of ``(spark, docs, root)``: ``docs`` is what the
stage before it kept, and ``root`` is the folder of the given tables.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import exact_dedup, jaccard_join, mixing, quality_rules, sentence_pieces
from flowmetrics.llm.storage import drop_rejected, key_rows, land


def keyed(rows: DataFrame) -> DataFrame:
    """What the operators need of keyed ``rows``; their own columns can have any names."""
    return rows.select("doc_id", "text", F.col(rows.columns[-1]).alias("row_key"))


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject.  Null texts count as empty and are rejected."""
    rows = key_rows(docs)
    judged = quality_rules.judge_quality(keyed(rows), spark.read.parquet(f"{root}/labels.parquet"), row_col="row_key")
    return drop_rejected(rows, judged.where("NOT kept").select("row_key"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep one row, with the largest id.  Null and empty texts are equal."""
    rows = key_rows(docs)
    named = keyed(rows).select(F.struct("doc_id", "row_key").alias("row"), "text")
    decided = exact_dedup.deduplicate(named, exact_dedup.new_index(named, "row"), "row")
    return drop_rejected(rows, decided.where("NOT kept").select("row.row_key"))


def keep_one_version(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group linked by four fifths of their five-word shingles, keep one row, with the smallest id.

    Texts without words are linked to nothing and stay.
    """
    rows = key_rows(docs)
    ids = keyed(rows)
    groups = jaccard_join.similar_groups(ids, width=5, part=8, whole=10, id_col="row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")  # rows without an id come last
    first = (groups.join(ids.select("row_key", "doc_id"), "row_key")
             .groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key")))
    return drop_rejected(rows, ids.select("row_key").join(first, "row_key", "left_anti"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents at random so that no source dominates, and shuffle them.

    Rows without a source form a source of their own; an empty table stays empty.
    """
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Ids of the pieces of each text, and the text as decoded from them.

    Null and empty texts have no ids and give empty texts.  The ids are written
    first, so that no task holds a worker for encoding and one for decoding.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.decode(land(sentence_pieces.encode(docs, model_file), "piece-ids"), model_file)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_version),
    ("mixing sources", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = land(stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)
