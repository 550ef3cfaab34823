"""Language-model scores of whole texts by a hidden Markov model.

A word is drawn in three steps: the next hidden state, a class of words given
the state, and the word given its class.  Frequent words are classes of their
own; others share a class with words of the same ending.  Baum-Welch learns
states and classes: each task adds up its expected counts, and only these sums
meet.  The chance of a text is exact, from the scaled forward recursion over
all its words and its end.

Texts are first cut into blocks with a dictionary each, so that a word's
corpus count is looked up once per block and never needs a broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land
from flowmetrics.llm.word_blocks import pack, store_blocks, unpack
from flowmetrics.llm.words import scramble, texts

BLOCK_TOKENS = 1_000_000  # a longer text still lies in one block
OWN_CLASSES, ENDING_CLASSES = 3000, 1024
STATES = 8
SEGMENT = 256  # for training, texts are cut into so many tokens
FIRST_SEGMENTS, FIRST_PASSES = 3000, 40  # the start is learned on a bounded sample
SETTLED = 0.01  # passes over all training texts end when one adds less to the log10 chance of a token
END = b"\n"  # the end of a text; no word looks like it
PRIOR = 0.1  # added to the count of every word, known or not

BLOCKS = "block string, words array<binary>, trained array<bigint>, ids array<bigint>, held_out array<boolean>, ends array<bigint>, codes binary"

BASE_SCORE_SQL = r"""
WITH doc AS (
  SELECT doc_id, list_append(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
         'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), chr(10)) AS tokens FROM documents),
token AS (SELECT doc_id, unnest(tokens) AS token FROM doc),
known AS (SELECT token, count(*) AS c FROM token SEMI JOIN training USING (doc_id) GROUP BY token),
total AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM known)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM token LEFT JOIN known USING (token) CROSS JOIN total GROUP BY doc_id
"""


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def block(number: int, index: dict, ids: list, held_out: list, codes: list[np.ndarray]) -> pa.RecordBatch:
        learned = [c for c, out in zip(codes, held_out) if not out] or [np.empty(0, np.int32)]
        row = {"block": f"{TaskContext.get().partitionId()}-{number}", "words": list(index),
               "trained": np.bincount(np.concatenate(learned), minlength=len(index)),
               "ids": ids, "held_out": held_out, "ends": np.cumsum(list(map(len, codes))),
               "codes": pack(np.concatenate(codes))}
        kinds = {"words": pa.list_(pa.binary()), "trained": pa.list_(pa.int64()), "ids": pa.list_(pa.int64()),
                 "held_out": pa.list_(pa.bool_()), "ends": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in row.items()], list(row))

    def empty() -> tuple:
        return defaultdict(count().__next__), [], [], []

    number, size = 0, 0
    index, ids, held_out, codes = empty()
    for batch in batches:
        for doc_id, out, text in zip(batch["id"].to_pylist(), batch["held_out"].to_pylist(), texts(batch["text"])):
            words = text.lower().split()
            words.append(END)
            if ids and size + len(words) > BLOCK_TOKENS:
                yield block(number, index, ids, held_out, codes)
                number, size = number + 1, 0
                index, ids, held_out, codes = empty()
            codes.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            ids.append(doc_id)
            held_out.append(out)
            size += len(words)
    if ids:
        yield block(number, index, ids, held_out, codes)


class Classes(NamedTuple):
    own: dict[bytes, int]

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter((self.own.get(w, OWN_CLASSES + crc32(w[-3:]) % ENDING_CLASSES) for w in words), np.int64, len(words))


class Hmm(NamedTuple):
    """Chances of the first state, of the next state by state, and of states' classes (one row per class)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Log10 chance of each sequence; they must be sorted by falling length.

        ``kept`` gets the scaled forward chances and the scales of every step.
        """
        total = np.zeros(len(starts))
        ahead = np.broadcast_to(self.start, (len(starts), len(self.start)))
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
        for step, n in enumerate(active):
            now = ahead[:n] * self.emit[tokens[starts[:n] + step]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
            if kept is not None:
                kept.append((now, scale))
            ahead = now @ self.move
        return total

    def expected(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple["Hmm", float]:
        """Expected counts of starts, moves and emissions, by the backward recursion, and the log10 chance of all."""
        steps: list = []
        chance = self.forward(tokens, starts, lengths, steps).sum()
        states = len(self.start)
        move, share = np.zeros((states, states)), np.zeros((len(tokens), states), np.float32)
        back = np.ones((len(starts), states))
        for step in range(len(steps) - 1, -1, -1):
            now, scale = steps[step]
            n = len(now)
            at = tokens[starts[:n] + step]
            both = now * back[:n]
            share[starts[:n] + step] = both
            if step:
                coming = self.emit[at] * back[:n] / scale[:, None]
                move += steps[step - 1][0][:n].T @ coming
                back[:n] = coming @ self.move.T
        emit = np.stack([np.bincount(tokens, share[:, s], len(self.emit)) for s in range(states)], axis=1)
        return Hmm(both.sum(axis=0), move * self.move, emit), chance


def sequences(ends: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths by falling length, and that order; with ``longest``, longer sequences are cut."""
    starts = np.append(0, ends[:-1])
    if longest:
        starts = np.concatenate([np.arange(a, b, longest) for a, b in zip(starts, ends)] or [starts[:0]])
        ends = np.append(starts[1:], ends[-1:])
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order], order


def normalised(counts: Hmm) -> Hmm:
    """Chances from expected counts; every state keeps a small chance of every class."""
    overall = counts.emit.sum(axis=1, keepdims=True) + 0.01
    emit = counts.emit + overall / overall.sum()
    start, move = counts.start + 0.01, counts.move + 0.01
    return Hmm(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _class_texts(classes: Classes) -> Callable:
    """The training texts of each block as the classes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends = batch["ends"][i].values.to_numpy()
                tokens = classes.of(batch["words"][i].values.to_pylist())[unpack(batch["codes"][i].as_py(), ends[-1])]
                learned = ~batch["held_out"][i].values.to_numpy(zero_copy_only=False)
                lengths = np.diff(ends, prepend=0)
                if learned.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([list(x)], pa.list_(pa.int64())) for x in
                         (batch["ids"][i].values.filter(pa.array(learned)).to_pylist(), lengths[learned].cumsum())]
                        + [pa.array([pack(tokens[np.repeat(learned, lengths)])])], ["ids", "ends", "tokens"])
    return run


def _expected(model: Hmm) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [*map(np.zeros_like, model), np.zeros(1)]
        for batch in batches:
            for data, ends in zip(batch["tokens"], batch["ends"]):
                ends = ends.values.to_numpy()
                starts, lengths, _ = sequences(ends, SEGMENT)
                counts, chance = model.expected(unpack(data.as_py(), ends[-1]), starts, lengths)
                for total, more in zip(sums, [*counts, chance]):
                    total += more
        flat = np.concatenate([x.ravel() for x in sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])
    return run


def _segments(share: float) -> Callable:
    """A random ``share`` of the segments, drawn by document and place, so that copies don't come together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, ids in zip(batch["tokens"], batch["ends"], batch["ids"]):
                ends = ends.values.to_numpy()
                tokens = unpack(data.as_py(), ends[-1]).astype("<i4")
                starts, lengths, _ = sequences(ends, SEGMENT)
                text = np.searchsorted(ends, starts, "right")
                place = (starts - np.append(0, ends)[text]).astype(np.uint64)
                ids = ids.values.fill_null(-1).to_numpy().view(np.uint64)
                draw = scramble(scramble(ids[text] + np.uint64(1)) + place) >> np.uint64(1)
                drawn = np.flatnonzero(draw <= share * 2.0 ** 63)
                found = [tokens[starts[k]:starts[k] + lengths[k]].tobytes() for k in drawn]
                yield pa.RecordBatch.from_arrays([pa.array(draw[drawn].view(np.int64)), pa.array(found, pa.binary())], ["draw", "tokens"])
    return run


def learn(blocks: DataFrame, classes: Classes, total: int) -> Hmm:
    """Baum-Welch, first on a sample of segments, then on all training texts, which have ``total`` tokens."""
    trained = land(blocks.mapInArrow(_class_texts(classes), "ids array<bigint>, ends array<bigint>, tokens binary"), "class-texts")
    # Twice the wanted tokens are drawn, whatever the number of texts; only these meet to be sorted.
    share = min(1.0, 2 * FIRST_SEGMENTS * SEGMENT / max(total, 1))
    sample = [np.frombuffer(r["tokens"], "<i4") for r in trained.mapInArrow(_segments(share), "draw bigint, tokens binary")
              .orderBy("draw", "tokens").limit(FIRST_SEGMENTS).collect()]
    random, kinds = np.random.default_rng(0), OWN_CLASSES + ENDING_CLASSES
    model = normalised(Hmm(np.ones(STATES), np.ones((STATES, STATES)) + 30 * np.eye(STATES), random.gamma(1.0, size=(kinds, STATES))))
    if not sample:
        return model
    tokens = np.concatenate(sample)
    starts, lengths, _ = sequences(np.cumsum(list(map(len, sample))))
    for _ in range(FIRST_PASSES):
        model = normalised(model.expected(tokens, starts, lengths)[0])
    chance, before = -np.inf, None
    while before is None or chance - before > SETTLED * total:
        sums = (trained.mapInArrow(_expected(model), "cell bigint, n double")
                .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())  # one row per parameter of the model
        flat = np.zeros(sum(x.size for x in model) + 1)
        flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
        start, move, emit, (now,) = np.split(flat, np.cumsum([x.size for x in model]))
        model = normalised(Hmm(start, move.reshape(model.move.shape), emit.reshape(model.emit.shape)))
        chance, before = now, chance
    return model


def _class_sizes(classes: Classes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((2, OWN_CLASSES + ENDING_CLASSES))
        for batch in batches:
            found = classes.of(batch["word"].to_pylist())
            sizes[0] += np.bincount(found, batch["n"].to_numpy(), sizes.shape[1])
            sizes[1] += np.bincount(found, minlength=sizes.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sizes.shape[1])), *map(pa.array, sizes)], ["class", "n", "words"])
    return run


def _score(model: Hmm, classes: Classes, class_totals: np.ndarray, total: int, words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends = batch["ends"][i].values.to_numpy()
                codes = unpack(batch["codes"][i].as_py(), ends[-1])
                counts = batch["counts"][i].values.to_numpy()
                kinds = classes.of(batch["words"][i].values.to_pylist())
                base = np.log10((counts + PRIOR) / (total + PRIOR * (words + 1)))
                within = np.where(kinds < OWN_CLASSES, 0.0, np.log10((counts + PRIOR) / class_totals[kinds]))
                starts, lengths, order = sequences(ends)
                score = np.empty(len(ends))
                score[order] = model.forward(kinds[codes], starts, lengths)
                firsts = np.append(0, ends[:-1])
                known, base, within = (np.add.reduceat(x[codes], firsts) for x in ((counts > 0).astype(np.int64), base, within))
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["held_out"][i].values, pa.array(ends - firsts), pa.array(known),
                     pa.array(np.full(len(ends), total)), pa.array(base), pa.array(score + within)],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 chances of all texts under a model of nine tenths of them.

    Texts are held out from training if the CRC-32 of their id, as text, is
    divisible by 10.  Tokens are words, lower-cased (A-Z) and split at ASCII
    white space, and one end per text.  Returns one row per input row: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (each token by its share in training) and
    ``score`` (the hidden Markov model).

    Null and empty texts are an end alone.  Rows without an id are trained on.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False))
    blocks = store_blocks(docs.select(F.col(id_col).cast("bigint").alias("id"), held_out.alias("held_out"),
                                      F.col(text_col).cast("binary").alias("text")).mapInArrow(_blocks, BLOCKS), "text-blocks")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("code", "entry")).select(
        "block", "code", F.col("entry.words").alias("word"), F.col("entry.trained").alias("trained"))
    known = land(entries.where("trained > 0").groupBy("word").agg(F.sum("trained").alias("n")), "word-counts")
    total, words = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = known.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()
    classes = Classes({bytes(r["word"]): k for k, r in enumerate(frequent)})

    model = learn(blocks, classes, total)
    sizes = known.mapInArrow(_class_sizes(classes), "class bigint, n double, words double").groupBy("class").agg(
        (F.sum("n") + PRIOR * (F.sum("words") + 1)).alias("total")).collect()
    class_totals = np.full(OWN_CLASSES + ENDING_CLASSES, PRIOR)
    class_totals[[r["class"] for r in sizes]] = [r["total"] for r in sizes]

    counts = (entries.select("block", "code", "word").join(known, "word", "left")
              .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("code", F.coalesce("n", F.lit(0)).alias("n")))).alias("found"))
              .select("block", F.col("found.n").alias("counts")))  # as many as the block has words
    scored = blocks.join(counts, "block").select("ids", "held_out", "ends", "codes", "words", "counts")
    return scored.mapInArrow(
        _score(model, classes, class_totals, total, words),
        "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    ).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
