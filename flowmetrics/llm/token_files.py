"""Token ids in compressed binary shards that can be read at any position.

Documents are encoded in ascending order of id and cut into blocks.  Each block
is compressed by a grammar: frequent pairs of neighbouring ids are replaced by
new symbols, again and again, so that a symbol may stand for a long run.  The
block keeps the pairs and the length of each symbol's run, so a reader finds
any position without expanding what lies before it.

The files are Parquet tables of such blocks, so Spark's writers place and
commit them on any storage.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land
from flowmetrics.llm.words import WordCache, byte_letters, kept_by_worker, texts
from flowmetrics.session import new_run_dir

BLOCK_IDS = 1_000_000  # ids in a block; a longer document still lies in one block
LEAST_COUNT = 16  # a pair must occur this often in a block to get a symbol
SLOT_BITS = 18  # counters of pairs, small enough for a processor's cache
BLOCK_COLUMNS = ("part int, block int, doc_ids array<bigint>, ends array<bigint>, first_symbol bigint, "
                 "pairs binary, lengths binary, body binary, wide boolean")
# Lower-case Latin letters, which normalisation leaves as they are.
PLAIN = re.compile("[a-z\xdf-\xf6\xf8-\u017e]+")
PUNCTUATION = string.punctuation.encode()


class WordIds(WordCache):
    """Word -> its token ids as little-endian 32-bit integers.

    This holds for tokenizers that drop white space, take texts in lower case
    and split words where punctuation follows letters, so that these are looked
    up apart.  Words of plain letters go straight to the model, which knows
    each byte by a letter.
    """

    room = 160_000_000  # encoding a word takes long

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()

    def value(self, word: bytes) -> bytes:
        text = word.decode().lower()
        if PLAIN.fullmatch(text):
            letters = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            return array("I", [token.id for token in self.tokenize(letters)]).tobytes()
        head = word.rstrip(PUNCTUATION)
        # Some letters become a letter and a mark, which then joins the punctuation.
        if len(head) < len(word) and b"<|" not in word and normalize("NFC", head.decode()).lower()[-1:].isalpha():
            return self[head] + self[word[len(head):]]
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def word_ids(tokenizer_file: str) -> WordIds:
    """The ids that a Python worker keeps from task to task."""
    return kept_by_worker(WordIds, tokenizer_file)


class Grammar(NamedTuple):
    """Ids of a block after compression; symbol ``first + k`` stands for ``pairs[k]``, a run of ``lengths[k]`` ids."""

    body: np.ndarray
    pairs: np.ndarray
    lengths: np.ndarray
    first: int

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        ends = _lengths_of(self.body, self.lengths, self.first).cumsum()
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = ends[low - 1] if low else 0
        return self._expanded(self.body[low:high])[start - before:stop - before]

    def _expanded(self, body: np.ndarray) -> np.ndarray:
        if len(body) > len(self.pairs):  # then each symbol is expanded once, and its run copied
            runs = self._expanded(np.arange(self.first, self.first + len(self.pairs), dtype=body.dtype))
            starts = np.append(np.arange(self.first), self.first + self.lengths.cumsum(dtype=np.int64) - self.lengths)
            sizes = _lengths_of(body, self.lengths, self.first)
            ends = sizes.cumsum()
            at = np.repeat(starts[body] - ends + sizes, sizes) + np.arange(sizes.sum())
            return np.append(np.arange(self.first, dtype=body.dtype), runs)[at]
        while (new := body >= self.first).any():
            at = np.arange(len(body)) + np.append(0, new[:-1].cumsum())
            longer = np.empty(len(body) + int(new.sum()), body.dtype)
            longer[at] = body
            pairs = self.pairs[body[new] - self.first]
            longer[at[new]], longer[at[new] + 1] = pairs[:, 0], pairs[:, 1]
            body = longer
        return body


def _lengths_of(symbols: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """How many ids each of ``symbols`` stands for."""
    found = np.ones(symbols.shape, np.int64)
    new = symbols >= first
    found[new] = lengths[symbols[new] - first]
    return found


def pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The counter of each pair; several pairs may share one."""
    return ((left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def frequent_pairs(body: np.ndarray, slots: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs in ascending order; the places of all that can be one of them, and the pairs there.

    ``seen`` tells how many pairs each slot has.  Only pairs of full slots are
    sorted and counted one by one.
    """
    least = int(seen.max())
    while True:
        least = max(LEAST_COUNT, least // 2)
        where = np.flatnonzero((seen >= least).take(slots, mode="clip"))  # no slot is out of range; clipping saves the check
        keys = body[where].astype(np.uint64) << np.uint64(32) | body[where + 1]
        ordered = np.sort(keys)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else where
        chosen = ordered[starts[np.diff(starts, append=len(ordered)) >= least]]
        if len(chosen) or least == LEAST_COUNT:
            return chosen, where, keys


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by new symbols, the most frequent first, until no pair is frequent."""
    body, first = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    pairs, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    slots = pair_slots(body, np.append(body[1:], body[:1]))  # the last symbol starts no pair; its slot is counted, but not read
    seen = np.bincount(slots, minlength=2 ** SLOT_BITS)
    while len(body) > 1:
        chosen, where, keys = frequent_pairs(body, slots[:-1], seen)
        if not len(chosen):
            break
        found = np.searchsorted(chosen, keys).clip(max=len(chosen) - 1)
        same = chosen[found] == keys
        where, found = where[same], found[same]
        # Of pairs that overlap, take every other one.
        fresh = np.diff(where, prepend=-2) > 1
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(where)), 0))
        taken = (np.arange(len(where)) - run) % 2 == 0
        where, found = where[taken], found[taken]
        body[where] = first + len(pairs) + found
        kept = np.ones(len(body), bool)
        kept[where + 1] = False
        np.subtract.at(seen, slots[where + 1], 1)
        body, slots = body[kept], slots[kept]
        where = where - np.arange(len(where))
        for at in (where, where - 1):  # before the first symbol stands the last one
            np.subtract.at(seen, slots[at], 1)
            slots[at] = pair_slots(body[at], body[(at + 1) % len(body)])
            np.add.at(seen, slots[at], 1)
        added = np.stack([chosen >> np.uint64(32), chosen & np.uint64(2 ** 32 - 1)], axis=1).astype(np.uint32)
        lengths = np.append(lengths, _lengths_of(added, lengths, first).sum(axis=1))
        pairs = np.concatenate([pairs, added])
    return Grammar(body, pairs, lengths, first)


def _encode(tokenizer_file: str, end_id: int) -> Callable:
    def block(number: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(p) // 4 for p in parts])
        grammar = compress(np.frombuffer(b"".join(parts), "<u4"))
        wide = grammar.first + len(grammar.pairs) > 2 ** 16
        kind = "<u4" if wide else "<u2"
        row = {"part": TaskContext.get().partitionId(), "block": number, "doc_ids": doc_ids, "ends": ends.tolist(),
               "first_symbol": grammar.first, "pairs": grammar.pairs.astype("<u4").tobytes(),
               "lengths": grammar.lengths.astype("<u4").tobytes(), "body": grammar.body.astype(kind).tobytes(), "wide": wide}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
            ("first_symbol", pa.int64()), ("pairs", pa.binary()), ("lengths", pa.binary()), ("body", pa.binary()), ("wide", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        number, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), texts(batch["text"])):
                ids = words.of(text) + end
                if doc_ids and size + len(ids) > 4 * BLOCK_IDS:
                    yield block(number, doc_ids, parts)
                    number, size, doc_ids, parts = number + 1, 0, [], []
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids)
        if doc_ids:
            yield block(number, doc_ids, parts)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending order of id.

    ``tokenizer_file`` must be readable on every executor.  Null texts count as
    empty and give the end id alone.  Rows without an id come first; rows that
    repeat an id lie side by side.  No rows give an empty table.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    (source.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_encode(tokenizer_file, end_id), BLOCK_COLUMNS).write.parquet(path))


def grammar_of(block: dict) -> Grammar:
    body = np.frombuffer(block["body"], "<u4" if block["wide"] else "<u2").astype(np.uint32)
    pairs, lengths = (np.frombuffer(block[c], "<u4") for c in ("pairs", "lengths"))
    return Grammar(body, pairs.reshape(-1, 2), lengths, block["first_symbol"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            ends = np.array(block["ends"], np.int64)
            starts = np.append(0, ends[:-1])
            ids = memoryview(grammar_of(block).read(0, int(ends[-1])).astype("<u4").tobytes())
            sums = [crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + starts), pa.array(ends - starts),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """All blocks of token files, each with ``start``, the number of ids before it."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.element_at("ends", -1).alias("n"))
    # One row per written part, then blocks within their part.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = land(sizes.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
                   .join(parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")), "part")
                   .select("part", "block", (F.col("before") + F.col("part_start")).alias("start")), "block-starts")
    return blocks.join(offsets, ["part", "block"])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and CRC-32 of each document's ids, as read from the files."""
    return read_blocks(spark, path).mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, and describe what the files hold.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    path = new_run_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file, end_id=2)
    return token_checksums(spark, path)
