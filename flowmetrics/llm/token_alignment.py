"""How the tokens of two tokenizers correspond.

Both cut the same bytes, so the places where tokens of both end cut a text into
groups, most of them of one token on either side.  While they are, the two
lists of token ends run in parallel: growing stretches of them are compared at
once, and only where they differ is a group followed token by token, after
which the lists run in parallel again at another distance.

Tokens never cross the border between a word and the space before the next, so
each distinct word of a block of documents is aligned once.  How often two
tokens are linked is counted over all documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.word_blocks import Block, documents, number_words, pack, squeeze, store_blocks, unpack, unsqueeze
from flowmetrics.llm.words import byte_letters

BLOCK_BYTES = 16_000_000  # of text; larger blocks have fewer distinct words in all
WORDS_AT_ONCE = 10_000  # encoded and aligned together
OUTPUT_BYTES = 16_000_000  # of alignments in one batch of results
BLOCKS = pa.schema([
    ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("places", pa.binary()), ("words", pa.int32()),
    ("n_a", pa.binary()), ("n_b", pa.binary()), ("n_groups", pa.binary()), ("links", pa.binary()), ("text_bytes", pa.int64()),
    ("texts", pa.binary()), ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])))])
BLOCK_COLUMNS = ("block bigint, ids array<bigint>, sizes binary, places binary, words int, n_a binary, n_b binary, n_groups binary, "
                 "links binary, text_bytes bigint, texts binary, pairs array<struct<a int, b int, n bigint>>")
SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class ByteTokens:
    """A byte-level vocabulary of the tokenizers library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # their strings are ordinary text
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        names = map(self.model.id_to_token, range(self.model.get_vocab_size()))
        self.bytes = [bytes(byte_of.get(c, 0) for c in name) for name in names]

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]


class Pieces:
    """A vocabulary of the sentencepiece library, which puts a space before every text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                      for i, name in enumerate(names)]

    def encode(self, words: list[str]) -> list[list[int]]:
        # Nothing merges with a line feed: before the word it takes the added space away, as two tokens.
        return [ids[2:] for ids in self.model.encode(["\n" + w for w in words], num_threads=1)]


def inner_tokens(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """The tokens of either side that are not the last of their group, from the ends of all tokens in 32-bit bytes."""
    a_bytes, b_bytes, a_ends, b_ends = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    inner_a, inner_b = [], []
    i, shift, n = 0, 0, len(a_ends)

    def parallel(step: int) -> bool:
        return a_bytes[4 * i:4 * (i + step)] == b_bytes[4 * (i + shift):4 * (i + shift + step)]

    while i < n:
        step = 1
        while i < n and parallel(step):
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if parallel(step):
                i += step
        if i < n:
            j = i + shift
            while a_ends[i] != b_ends[j]:
                if a_ends[i] < b_ends[j]:
                    inner_a.append(i)
                    i += 1
                else:
                    inner_b.append(j)
                    j += 1
            i, shift = i + 1, j - i
    return inner_a, inner_b


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, which may be empty."""
    total = np.append(0, values.cumsum(dtype=np.int64))
    ends = sizes.cumsum(dtype=np.int64)
    return total[ends] - total[ends - sizes]


class Tokens(NamedTuple):
    """Tokens of words, one word after another."""

    ids: np.ndarray
    sizes: np.ndarray  # tokens of each word
    changed: np.ndarray  # whether the tokens of a word stand for other bytes

    def without(self, words: np.ndarray) -> Tokens:
        return Tokens(self.ids[~np.repeat(words, self.sizes)], np.where(words, 0, self.sizes), self.changed)


def tokens_of(words: list[str], side: ByteTokens | Pieces) -> Tokens:
    tokens = side.encode(words)
    return Tokens(np.fromiter(chain.from_iterable(tokens), np.int64), np.fromiter(map(len, tokens), np.int64, len(words)),
                  np.fromiter((b"".join(map(side.bytes.__getitem__, ids)) != word.encode() for ids, word in zip(tokens, words)),
                              bool, len(words)))


@lru_cache(maxsize=1)
def id_labels(vocabulary: int) -> np.ndarray:
    """Every id as text, followed by a comma, then all by a bar, then all by a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(vocabulary)], object)


class WordAlignments:
    """Groups and links of words, one word after another."""

    def __init__(self, a: Tokens, b: Tokens, a_bytes: np.ndarray, b_bytes: np.ndarray) -> None:
        self.n_a, self.n_b, a_ids, b_ids = a.sizes, b.sizes, a.ids, b.ids
        a_ends, b_ends = a_bytes[a_ids].cumsum(dtype=np.uint32), b_bytes[b_ids].cumsum(dtype=np.uint32)
        last_a, last_b = np.ones(len(a_ids), bool), np.ones(len(b_ids), bool)
        inner_a, inner_b = inner_tokens(a_ends, b_ends)
        last_a[inner_a], last_b[inner_b] = False, False
        self.n_groups = _sums(last_a, self.n_a)

        # Every end of either side closes the bytes that one pair of tokens shares.
        ends = np.union1d(a_ends, b_ends)
        self.links = (a_ids[np.searchsorted(a_ends, ends)] << 32) | b_ids[np.searchsorted(b_ends, ends)]
        self.n_links = self.n_a + self.n_b - self.n_groups

        # In text form, the tokens of a group stand together: first side, then second.
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        tokens = np.empty(len(a_ids) + len(b_ids), object)
        vocabulary = max(len(a_bytes), len(b_bytes))
        labels = id_labels(vocabulary)
        tokens[np.arange(len(a_ids)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = labels[a_ids + vocabulary * last_a]
        tokens[np.arange(len(b_ids)) + (np.flatnonzero(last_a) + 1)[group_b]] = labels[b_ids + 2 * vocabulary * last_b]
        borders = np.append(0, (self.n_a + self.n_b).cumsum()).tolist()
        self.texts = ["".join(tokens[i:j]) for i, j in zip(borders, borders[1:])]


class BlockWords(NamedTuple):
    """What the alignments of all words of a block leave behind."""

    changed: np.ndarray  # whether either side changes the word
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    links: np.ndarray
    texts: bytes


def align_words(words: list[str], sides: tuple[ByteTokens, Pieces]) -> BlockWords:
    """Align ``words`` a slice at a time, since tokens and ends take many times the room of the results."""
    lengths = [np.fromiter(map(len, side.bytes), np.int64) for side in sides]
    found = []
    for start in range(0, len(words), WORDS_AT_ONCE):
        a, b = (tokens_of(words[start:start + WORDS_AT_ONCE], side) for side in sides)
        changed = a.changed | b.changed
        some = WordAlignments(a.without(changed), b.without(changed), *lengths)
        found.append((changed, some.n_a, some.n_b, some.n_groups, some.links, "\n".join(some.texts).encode()))
    if not found:
        return BlockWords(np.empty(0, bool), *(np.empty(0, np.int64) for _ in range(4)), b"")
    *numbers, texts = zip(*found)
    return BlockWords(*map(np.concatenate, numbers), b"\n".join(texts))


def _align(a_file: str, b_file: str) -> Callable:
    def aligned(block: Block, sides: tuple[ByteTokens, Pieces]) -> pa.RecordBatch:
        words = align_words(block.words, sides)
        # A word that either side changes leaves its documents without tokens.
        void = _sums(words.changed[block.places], block.sizes.astype(np.int64)) > 0
        places = block.places[~np.repeat(void, block.sizes)]
        pairs, links = np.unique(words.links, return_inverse=True)
        uses = np.bincount(places, minlength=len(block.words))
        n = np.bincount(links, np.repeat(uses, words.n_a + words.n_b - words.n_groups), len(pairs)).astype(np.int64)
        row = {"block": block.key, "ids": block.ids, "sizes": pack(np.where(void, 0, block.sizes)), "places": pack(places),
               "words": len(block.words), "n_a": pack(words.n_a), "n_b": pack(words.n_b), "n_groups": pack(words.n_groups),
               "links": pack(links), "text_bytes": len(words.texts), "texts": squeeze(words.texts)}
        pairs = pa.StructArray.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(n)],
                                           ["a", "b", "n"])
        pairs = pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs)
        return pa.RecordBatch.from_arrays([*(pa.array([row[name]], BLOCKS.field(name).type) for name in BLOCKS.names[:-1]), pairs],
                                          BLOCKS.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = None
        for block in number_words(batches, start=" ", block_bytes=BLOCK_BYTES):
            sides = sides or (ByteTokens(a_file), Pieces(b_file))
            result = aligned(block, sides)
            del block  # before the next one is gathered
            yield result
    return run


def _describe(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """Each document of a block with its groups and the counts of its links."""
    schema = pa.schema([("id", pa.int64()), *((name, pa.int64()) for name in SUMS), ("groups", pa.string())])
    found = []
    for block in blocks.to_pylist():
        sizes = unpack(block["sizes"], len(block["ids"])).astype(np.int64)
        places = unpack(block["places"], int(sizes.sum()))
        n_a, n_b, n_groups = (unpack(block[name], block["words"]).astype(np.int64) for name in ("n_a", "n_b", "n_groups"))
        n_links = n_a + n_b - n_groups
        links = unpack(block["links"], int(n_links.sum()))
        count = np.zeros((2, scores.num_rows), np.int64)
        count[:, scores["place"].to_numpy()] = scores["best"].to_numpy(), scores["count"].to_numpy()
        sums = [_sums(per_word[places], sizes) for per_word in (
            n_a, n_b, n_groups, n_links, *(_sums(values[links], n_links) for values in count))]
        texts = unsqueeze(block["texts"], block["text_bytes"]).decode().split("\n")
        ends, start, size, groups = sizes.cumsum().tolist(), 0, 0, []
        for i, end in enumerate(ends, 1):
            groups.append("".join(map(texts.__getitem__, places[end - sizes[i - 1]:end].tolist()))[:-1])
            size += len(groups[-1])
            if size > OUTPUT_BYTES or i == len(ends):
                found.append(pa.RecordBatch.from_arrays(
                    [pa.array(block["ids"][start:i], pa.int64()), *(pa.array(s[start:i]) for s in sums), pa.array(groups)], schema=schema))
                start, size, groups = i, 0, []
    return pa.Table.from_batches(found, schema)


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and of sentence pieces (B) correspond in each text.

    A space is put before each text, as sentencepiece does.  Returns one row per
    input row: the id, the numbers of tokens, groups and links (pairs of
    tokens that share a byte), ``n_best`` (links to the A token that the B token
    is linked with most often in all ``docs``), ``count_sum`` (how often the
    links' pairs occur in all ``docs``), and ``groups``, such as ``a1,a2|b1;a3|b2``.

    Texts that are null, empty or changed by a tokenizer have no tokens.  Rows
    that repeat an id keep a row each, and no rows give no rows.  The files must
    be readable on every executor.
    """
    blocks = store_blocks(documents(docs, id_col, text_col).mapInArrow(_align(byte_file, piece_file), BLOCK_COLUMNS), "alignments")
    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    totals = (pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
              .withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("b"))).cast("bigint")))
    scores = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("its_block"), "place", "count", "best")
    return (blocks.drop("pairs").groupBy("block").cogroup(scores.groupBy("its_block"))
            .applyInArrow(_describe, f"id bigint, {', '.join(f'{name} bigint' for name in SUMS)}, groups string")
            .withColumnRenamed("id", id_col))


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignments of all documents, with a digest of the groups (empty for documents without tokens).

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                  os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", *SUMS, F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256))
                        .otherwise("").alias("groups_sha256"))
