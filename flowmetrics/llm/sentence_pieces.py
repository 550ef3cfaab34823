"""SentencePiece encoding and decoding of texts of any length.

A BPE encoding is the one path through a text's pieces on which every two
neighbours would also be encoded as these two.  So it can be searched like a
best path: giant texts are cut into chunks, each chunk is reduced to a matrix
that says which piece across its left edge leads to which piece across its
right edge, and the matrices are multiplied in max-plus algebra.  The products
give the piece at every edge, from which each chunk finds its own ids.

The ids equal those that the sentencepiece library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from flowmetrics.llm.storage import land
from flowmetrics.llm.word_blocks import number_words
from flowmetrics.llm.words import WordCache, kept_by_worker

CHUNK = 65_536  # characters; longer texts are cut
WORDS_AT_ONCE = 10_000  # sent to the library in one call
CACHED_PAIRS = 200_000
OUTPUT_ROWS = 1000  # texts in one batch of results
# No piece goes on from a word into the space after it, or holds a line feed.
WORD = re.compile(r"\n| *[^ \n]+| +")
BORDER = re.compile(r"(?<=[^ ])(?= )|(?<=\n)|(?=\n)")

Matrix = dict[tuple[int, int], int]  # (state at the left edge, state at the right edge) -> less the pieces between


class Pieces(WordCache):
    """Word with the spaces before it -> its ids as 32-bit integers, by a model file of the sentencepiece library."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        names = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.names = {name.replace("▁", " ") for name in names}
        self.longest = max(map(len, self.names))
        if any(re.search("[^ ] |\n", name) for name in self.names):
            raise ValueError("this model has pieces that cross words or lines")
        self.pairs: dict[tuple[str, str], bool] = {}

    def value(self, word: str) -> bytes:
        return next(self.of_all([word]))

    def of_all(self, words: list[str]) -> Iterator[bytes]:
        """The ids of many words, without keeping any."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            # The library puts a space before a text; the line feed keeps it apart.
            for ids in self.model.encode(["\n" + word for word in words[start:start + WORDS_AT_ONCE]], num_threads=1):
                yield array("i", ids[2:]).tobytes()

    def of(self, text: str) -> bytes:
        """The ids of a part of a text that starts and ends at borders of words."""
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        return b"".join(map(self.__getitem__, WORD.findall(text)))

    def is_piece(self, text: str) -> bool:
        """Whether ``text`` is one piece, or one character that is written in bytes."""
        return len(text) == 1 or text in self.names and len(self[text]) == 4

    def neighbours(self, a: str, b: str) -> bool:
        if (a, b) not in self.pairs:
            self.pairs[a, b] = self[a + b] == self[a] + self[b]
        return self.pairs[a, b]


def load_pieces(model_file: str) -> Pieces:
    """The pieces that a Python worker keeps from task to task."""
    return kept_by_worker(Pieces, model_file)


class Chunk:
    """The characters from ``left`` to ``right`` of a text, which also holds what a piece can reach on either side.

    An edge between words has the single state 0.  Elsewhere the state is the
    piece that holds the last character before the edge, as a number made of
    how far it reaches to the left and to the right.
    """

    def __init__(self, pieces: Pieces, text: str, left: int, right: int) -> None:
        self.pieces, self.text, self.left, self.right = pieces, text, left, right
        self.first = next((b for b in range(left, right + 1) if self.is_border(b)), None)
        self.last = next((b for b in range(right, left - 1, -1) if self.is_border(b)), None)

    def is_border(self, at: int) -> bool:
        return at in (0, len(self.text)) or BORDER.match(self.text, at) is not None

    def state(self, edge: int, start: int, end: int) -> int:
        return (edge - start) * (self.pieces.longest + 1) + end - edge

    def span(self, edge: int, state: int) -> tuple[int, int]:
        back, ahead = divmod(state, self.pieces.longest + 1)
        return edge - back, edge + ahead

    def entries(self) -> dict[tuple[int, int], int]:
        """Everything that can lie across the left edge, with its state."""
        if self.first == self.left:
            return {(self.left, self.left): 0}
        return {(start, end): self.state(self.left, start, end)
                for start in range(max(self.left - self.pieces.longest, 0), self.left)
                for end in range(self.left, min(start + self.pieces.longest, len(self.text)) + 1)
                if self.pieces.is_piece(self.text[start:end])}

    def search(self, sources: dict[tuple[int, int], int], edge: int) -> dict[int, dict[int, dict[int, int]]]:
        """All pieces that lead on from ``sources`` and start before ``edge``, by their end and start.

        Each has the sources that reach it, with less the number of pieces on the way.
        """
        found: dict = defaultdict(dict)
        for (start, end), source in sources.items():
            found[end][start] = {source: 0}
        text, longest = self.text, self.pieces.longest
        for end in range(min(found) + 1, min(edge + longest, len(text)) + 1):
            for start in range(max(end - longest, 0), min(end, edge)):
                if start not in found or not self.pieces.is_piece(text[start:end]):
                    continue
                best: dict = {}
                for before, ways in found[start].items():
                    if before == start or self.pieces.neighbours(text[before:start], text[start:end]):
                        for source, weight in ways.items():
                            best[source] = max(best.get(source, weight - 1), weight - 1)
                if best:
                    found[end][start] = best
        return found

    def exits(self, found: dict, edge: int) -> dict[int, dict[int, int]]:
        """The states at ``edge``, each with the sources that reach it."""
        if self.is_border(edge):
            return {0: {source: weight for ways in found[edge].values() for source, weight in ways.items()}}
        return {self.state(edge, start, end): ways for end, at in found.items() if end >= edge
                for start, ways in at.items() if start < edge}

    def matrix(self) -> Matrix:
        if self.first is None:
            found = self.exits(self.search(self.entries(), self.right), self.right)
            return {(a, b): weight for b, ways in found.items() for a, weight in ways.items()}
        # What lies left of a border between words has no bearing on what lies right of it.
        head = self.exits(self.search(self.entries(), self.first), self.first)[0]
        tail = self.exits(self.search({(self.last, self.last): 0}, self.right), self.right)
        middle = len(self.pieces.of(self.text[self.first:self.last])) // 4
        return {(a, b): weight - middle + ways[0] for a, weight in head.items() for b, ways in tail.items()}

    def walk(self, source: tuple[int, int], edge: int, state: int) -> bytes:
        """The ids from ``source`` (left out) to the piece that ``state`` stands for."""
        found, words = self.search({source: 0}, edge), []
        start, end = self.span(edge, state)
        if start == end:  # a border: take the piece that ends there
            start = next(iter(found[end]))
        while (start, end) != source:
            word = self.text[start:end]
            words.append(self.pieces[word])
            start, end = next(before for before in found[start]
                              if before == start or self.pieces.neighbours(self.text[before:start], word)), start
        return b"".join(reversed(words))

    def ids(self, entry: int, leave: int) -> bytes:
        """The ids of the pieces after the one across the left edge, up to the one across the right edge."""
        source = self.span(self.left, entry)
        if self.first is None:
            return self.walk(source, self.right, leave)
        return (self.walk(source, self.first, 0) + self.pieces.of(self.text[self.first:self.last])
                + self.walk((self.last, self.last), self.right, leave))


def combine(a: Matrix, b: Matrix) -> Matrix:
    """The max-plus product, which is associative."""
    rows: dict[int, list] = defaultdict(list)
    for (middle, right), weight in b.items():
        rows[middle].append((right, weight))
    out: Matrix = {}
    for (left, middle), weight in a.items():
        for right, more in rows.get(middle, ()):
            out[left, right] = max(out.get((left, right), weight + more), weight + more)
    return out


def edge_states(matrices: list[Matrix]) -> list[int]:
    """The state at every edge of a text, from its start to its end, on the best path."""
    reached, states = list(accumulate(matrices, combine)), [0]
    for k in range(len(matrices) - 1, 0, -1):
        ways = {a: weight + reached[k - 1][0, a] for (a, b), weight in matrices[k].items()
                if b == states[-1] and (0, a) in reached[k - 1]}
        states.append(max(ways, key=ways.get))
    return [0, *reversed(states)]


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _encode_whole(model_file: str, id_type: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in number_words(batches, start=" "):
            words = list(load_pieces(model_file).of_all(block.words))
            borders = [0, *block.sizes.cumsum(dtype=np.int64).tolist()]
            for start in range(0, len(block.ids), OUTPUT_ROWS):
                cuts = borders[start:start + OUTPUT_ROWS + 1]
                parts = [b"".join(map(words.__getitem__, block.places[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(block.ids[start:start + OUTPUT_ROWS], id_type), _lists(parts)], ["id", "ids"])
    return run


def _chunks(batch: pa.RecordBatch, pieces: Pieces) -> Iterator[Chunk]:
    for text, left, right in zip(*(batch[c].to_pylist() for c in ("text", "left", "right"))):
        yield Chunk(pieces, text, left, right)


def _matrices(model_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch in batches:
            cells = [[(a, b, w) for (a, b), w in chunk.matrix().items()] for chunk in _chunks(batch, pieces)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["n"], pa.array([sum(x, ()) for x in cells], pa.list_(pa.int32()))], ["row", "n", "cells"])
    return run


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, chunks in zip(batch["row"].to_pylist(), batch["chunks"].to_pylist()):
            states = edge_states([{(a, b): w for a, b, w in zip(*[iter(c["cells"])] * 3)} for c in chunks])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row] * len(chunks), pa.int64()), pa.array([c["n"] for c in chunks], pa.int32()),
                 pa.array(states[:-1], pa.int32()), pa.array(states[1:], pa.int32())], ["row", "n", "entry", "leave"])


def _encode_chunks(model_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        for batch in batches:
            edges = zip(batch["entry"].to_pylist(), batch["leave"].to_pylist())
            parts = [chunk.ids(a, b) for chunk, (a, b) in zip(_chunks(batch, pieces), edges)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["n"], _lists(parts)], ["row", "n", "ids"])
    return run


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = CHUNK) -> DataFrame:
    """The piece ids of every text: one row (id, ``ids``) per input row.

    ``model_file`` is a BPE model of the sentencepiece library without text
    normalisation, readable on every executor.  Null and empty texts have no
    ids.  Rows that repeat an id are encoded one by one.  What is gathered for
    one text is bounded by the size that Spark allows for a value.
    """
    # The library takes the character that stands for a space in its pieces as a space.
    texts = docs.select(F.col(id_col).alias("id"), F.translate(F.coalesce(text_col, F.lit("")), "▁", " ").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    long = F.length("text") > chunk
    whole = (texts.where(~long).select("id", F.col("text").cast("binary").alias("text"))
             .mapInArrow(_encode_whole(model_file, to_arrow_type(texts.schema["id"].dataType)), f"id {id_type}, ids array<int>"))

    reach = 64  # more than the longest piece
    at = F.col("n") * chunk
    start = F.greatest(at - reach, F.lit(0))
    giants = land(texts.where(long).select(
        F.monotonically_increasing_id().alias("row"), "id", F.concat(F.lit(" "), "text").alias("text"))
        .select("row", "id", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("n"))
        .select("row", "id", "n", F.substring("text", start + 1, at - start + chunk + reach).alias("text"),
                (at - start).alias("left"), F.least(at - start + chunk, F.length("text") - start).alias("right")), "giant-texts")
    matrices = giants.mapInArrow(_matrices(model_file), "row bigint, n int, cells array<int>")
    states = (matrices.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("n", "cells"))).alias("chunks"))
              .mapInArrow(_states, "row bigint, n int, entry int, leave int"))
    parts = giants.join(states, ["row", "n"]).mapInArrow(_encode_chunks(model_file), "row bigint, n int, ids array<int>")
    joined = (parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts"))
              .join(giants.where("n = 0").select("row", "id"), "row").select("id", F.flatten("parts.ids").alias("ids")))
    return whole.union(joined).withColumnRenamed("id", id_col)


def _decode(model_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        table = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                 else b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode()
                 for i in range(model.vocab_size())]
        table = pa.array(table, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                rows = batch.slice(start, OUTPUT_ROWS)
                ends = np.append(0, rows["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum())
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(rows["ids"].flatten())), b"")
                found = [text.as_py()[1:].decode(errors="replace") for text in joined]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.string())], [*rows.schema.names, "text"])
    return run


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` that the column ``ids`` stands for; no ids give an empty text."""
    rest = encoded.drop("text")
    return rest.mapInArrow(_decode(model_file), rest.withColumn("text", F.lit("")).schema)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents, and the texts decoded from them.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; by default TOKENIZER_DIR names it.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(spark.read.parquet(f"{root}/documents.parquet"), model_file), model_file)
