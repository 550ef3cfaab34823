"""Blocks of documents whose words are numbered.

A word is taken with the white space before it, so that the words of a text
joined together are the text.  Byte-level and sentence-piece vocabularies never
merge across such a border, so whatever depends on a word alone is worked out
once for each distinct word of a block and put back by number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.session import new_run_dir

BLOCK_BYTES = 10_000_000  # of text; a longer document has a block of its own
WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# White space other than space and line feed can merge with what follows it.
OTHER_SPACE = re.compile(r"[\t\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def words_of(text: str) -> list[str]:
    """The words of a text; one with other white space than spaces and line feeds is a single word."""
    return [text] if OTHER_SPACE.search(text) else WORD.findall(text)


class Numbers(dict):
    """Word -> its number, in order of first appearance."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Block(NamedTuple):
    key: int
    ids: list[int | None]
    sizes: np.ndarray  # words of each document
    places: np.ndarray  # number of the word at each place, document after document
    words: list[str]


def number_words(batches: Iterator[pa.RecordBatch], start: str = "", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of the documents (``id``, binary ``text``) of one task; ``start`` is put before texts that aren't empty."""
    def block() -> Block:
        """The documents gathered so far, which are then forgotten, so that a block is held once while others work on it."""
        nonlocal made, size, ids, places, numbers
        done = Block(TaskContext.get().partitionId() * 2 ** 32 + made, ids, np.array([len(p) for p in places], np.uint32),
                     np.concatenate(places), list(numbers))
        made, size, ids, places, numbers = made + 1, 0, [], [], Numbers()
        return done

    made, size, ids, places, numbers = 0, 0, [], [], Numbers()
    for batch in batches:
        for doc_id, value in zip(batch["id"].to_pylist(), batch["text"]):
            text = (value.as_py() or b"").decode(errors="replace")
            if ids and size + len(text) > block_bytes:
                yield block()
            words = words_of(start + text) if text else []
            ids.append(doc_id)
            places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            size += len(text)
    if ids:
        yield block()


def squeeze(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=9).compress(data, asbytes=True)


def unsqueeze(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, codec="zstd", asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers in few bytes: all lowest bytes, then all second ones, and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return squeeze(planes.tobytes())


def unpack(data: bytes, count: int) -> np.ndarray:
    planes = unsqueeze(data, 4 * count)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The input of ``number_words``."""
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))


def store_blocks(blocks: DataFrame, purpose: str) -> DataFrame:
    """Write ``blocks`` to the shared folder, bucketed by ``block``, and read them back.

    Results for the words of a block are then joined to it without moving the block.
    """
    spark = blocks.sparkSession
    path = new_run_dir(spark, purpose)
    table = f"blocks_{md5(path.encode()).hexdigest()}"
    (blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", path).saveAsTable(table, format="parquet"))
    return spark.table(table)
