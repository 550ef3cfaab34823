"""Byte-level BPE encoding in which each distinct word of the corpus is encoded once.

Documents are cut into blocks that hold the places of their distinct words.
The distinct words of all blocks are shuffled by a hash, so that equal ones
meet and are encoded once, their ids are joined back to the blocks, and each
document is put together again by its places.  Decoding joins the ids to the
table of token bytes.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.word_blocks import documents, number_words, pack, squeeze, store_blocks, unpack, unsqueeze

PARTS = 1024  # distinct words meet in so many groups
# How the vocabulary cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BETWEEN = b"\xff"  # occurs in no UTF-8 text
OUTPUT_ROWS = 1000  # documents in one batch of results


def token_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes -> id, from a file with one base64 text and id per line."""
    with open(ranks_file, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks whose words are numbered in the order of their parts, and by alphabet within, which packs well."""
    for block in number_words(batches):
        words = [w.encode() for w in block.words]
        parts = np.fromiter(map(crc32, words), np.uint32, len(words)) % PARTS
        order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        order = order[np.argsort(parts[order], kind="stable")]
        numbers = np.empty(len(order), np.uint32)
        numbers[order] = np.arange(len(order))
        ends = np.searchsorted(parts[order], np.arange(PARTS + 1))
        words = [words[i] for i in order]
        yield pa.RecordBatch.from_pydict({
            "block": [block.key], "ids": [block.ids], "sizes": [block.sizes.astype("<u4").tobytes()],
            "places": [pack(numbers[block.places])],
            "words": [[{"part": p, "size": len(joined := BETWEEN.join(words[a:b])), "words": squeeze(joined)}
                       for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]]},
            pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("places", pa.binary()),
                       ("words", pa.list_(pa.struct([("part", pa.int32()), ("size", pa.int32()), ("words", pa.binary())])))]))


def _encode(ranks_file: str, pattern: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        @cache
        def encoding() -> Encoding:  # tasks without words need none
            return Encoding("words", pat_str=pattern, mergeable_ranks=token_ranks(ranks_file), special_tokens={})

        class WordIds(dict):
            def __missing__(self, word: bytes) -> bytes:
                ids = self[word] = array("I", encoding().encode_ordinary(word.decode())).tobytes()
                return ids

        part, known = None, WordIds()
        for batch in batches:
            rows = []
            for number, size, words in zip(*(batch[name].to_pylist() for name in ("part", "size", "words"))):
                if number != part:  # parts come one after another and share no words
                    part, known = number, WordIds()
                found = list(map(known.__getitem__, unsqueeze(words, size).split(BETWEEN)))
                lengths, joined = np.fromiter(map(len, found), np.uint32, len(found)) // 4, b"".join(found)
                rows.append((len(lengths), pack(lengths), pack(np.frombuffer(joined, "<u4"))))
            counts, lengths, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["part"], pa.array(counts, pa.int32()), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                ["block", "part", "words", "lengths", "ids"])
    return run


def _reassemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of each document of a block."""
    known = []
    for part in words.sort_by("part").to_pylist():
        ends = 4 * unpack(part["lengths"], part["words"]).cumsum(dtype=np.int64)
        ids = unpack(part["ids"], int(ends[-1]) // 4).tobytes()
        known += [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
    schema, found = pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int32()))]), []
    for block in blocks.to_pylist():
        sizes = np.frombuffer(block["sizes"], "<u4")
        borders = np.append(0, sizes.cumsum(dtype=np.int64))
        places = unpack(block["places"], int(borders[-1]))
        for start in range(0, len(sizes), OUTPUT_ROWS):
            cuts = borders[start:start + OUTPUT_ROWS + 1]
            texts = [b"".join(map(known.__getitem__, places[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
            offsets = np.append(0, np.cumsum([len(t) // 4 for t in texts])).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), "<i4")))
            found.append(pa.RecordBatch.from_arrays([pa.array(block["ids"][start:start + OUTPUT_ROWS], pa.int64()), ids], schema=schema))
    return pa.Table.from_batches(found, schema)


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, one row (id, ``ids``) per input row.

    ``ranks_file`` must be readable on every executor.  Ids equal those of the
    tiktoken library; strings of special tokens are ordinary text.  Null and
    empty texts have no ids.  Rows that repeat an id keep a row each, and no
    rows give no rows.
    """
    blocks = store_blocks(documents(docs, id_col, text_col).mapInArrow(
        _dictionaries, "block bigint, ids array<bigint>, sizes binary, places binary, words array<struct<part int, size int, words binary>>"),
        "word-blocks")
    words = (blocks.select("block", F.inline("words")).repartition("part").sortWithinPartitions("part")
             .mapInArrow(_encode(ranks_file, pattern), "block bigint, part int, words int, lengths binary, ids binary"))
    return (blocks.select("block", "ids", "sizes", "places").groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(_reassemble, "id bigint, ids array<int>").withColumnRenamed("id", id_col))


def _decode(ranks_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def tokens() -> pa.Array:
            ranks = token_ranks(ranks_file)
            return pa.array(sorted(ranks, key=ranks.get), pa.binary())

        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                rows = batch.slice(start, OUTPUT_ROWS)
                ids = pc.fill_null(rows["ids"], [])
                offsets = pa.array(np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))).astype(np.int32))
                pieces = pa.ListArray.from_arrays(offsets, tokens().take(ids.flatten()))
                yield rows.append_column("decoded", pc.binary_join(pieces, b""))
    return run


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the bytes that its token ``ids`` stand for, as binary column ``decoded``.

    Each id is joined to its row of the token table, which is as long as the
    vocabulary.  Null ``ids`` count as none.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(_decode(ranks_file), f"{schema}, decoded binary")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of all documents, and of the texts decoded from them.

    ``tokenizer_dir`` holds ``byte_bpe_multi_50k.tiktoken``; by default TOKENIZER_DIR names it.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return decode(encode(docs, ranks_file), ranks_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
