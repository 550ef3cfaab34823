"""Toxicity severity by cumulative-link ordinal regression on words.

One weight per word is shared by all grades; ordered thresholds split the
weighted sum into grades: P(grade > k) = sigmoid(sum - threshold k).  The
result is the expected grade.  Most weights are driven to exactly zero, so that
long clean texts do not add up to a toxic one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land
from flowmetrics.llm.words import texts

TOKEN = re.compile(rb"[a-z'\x80-\xff]+")
SAMPLE_ROWS = 8_000  # the model is fitted on at most this many labelled rows
LEAST_ROWS = 4  # a feature needs so many toxic rows to get a weight
LEAST_EVIDENCE = 15.0  # and a likelihood ratio of at least this against chance
STEMS = (5, 6, 7)  # bytes; words that share a beginning share its weight
GRADES = 3
COUNTED_WORDS = 400_000  # a task hands on its counts when it holds more words than this
CLEAN_ROWS_LOST = 0.001  # share of clean training rows that may lie near or above the severity of toxic ones
STEPS, PENALTY = 600, 1e-4


def tokens(text: bytes) -> set[bytes]:
    """The distinct words of a text in lower case, and their beginnings (marked by a hyphen)."""
    words = set(TOKEN.findall(text.lower()))
    return words.union(*({w[:n] + b"-" for w in words} for n in STEMS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other rows hold each word, in parts that are still to be added up."""
    counts = {True: Counter(), False: Counter()}
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), texts(batch["text"])):
            counts[toxic].update(tokens(text))
            if len(counts[toxic]) > COUNTED_WORDS:
                yield _part(toxic, counts[toxic])
                counts[toxic].clear()
    for toxic, found in counts.items():
        yield _part(toxic, found)


def _part(toxic: bool, counts: Counter) -> pa.RecordBatch:
    rows = pa.array(counts.values(), pa.int64())
    none = pa.array(np.zeros(len(rows), np.int64))
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), *((rows, none) if toxic else (none, rows))],
                                      ["word", "inside", "outside"])


def typical_words(sample: DataFrame, share: float) -> list[bytes]:
    """Features that toxic rows, a ``share`` of all, have more often than others, beyond chance."""
    counts = (sample.mapInArrow(_count_words, "word binary, inside bigint, outside bigint")
              .groupBy("word").agg(F.sum("inside").alias("a"), F.sum("outside").alias("b")))
    evidence = f"""2 * (a * ln(a / ((a + b) * {share}D))
                        + if(b = 0, 0, b * ln(b / ((a + b) * {1 - share}D))))"""
    found = counts.where(f"a >= {LEAST_ROWS} AND a > 2 * (a + b) * {share}D").where(f"{evidence} >= {LEAST_EVIDENCE}D")
    return sorted(bytes(r["word"]) for r in found.select("word").collect())


class Severity(NamedTuple):
    weights: dict[bytes, float]
    thresholds: np.ndarray
    cut: float  # the severity from which a document counts as toxic

    def of(self, words: set[bytes]) -> float:
        """The expected grade, from 0 to the number of thresholds."""
        total = sum(self.weights[w] for w in self.weights.keys() & words)
        return float(sigmoid(total - self.thresholds).sum())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_severity(row: np.ndarray, word: np.ndarray, names: list[bytes], grades: np.ndarray) -> Severity:
    """Fit by proximal gradient descent; ``grades`` run from 0 to ``GRADES``.

    Row ``row[i]`` holds the feature ``names[word[i]]``.  Each weight's step is
    the inverse of a bound on its curvature, and goes on in the direction of
    the step before.
    """
    toxic, n = grades > 0, len(grades)
    weights = ahead = np.zeros(len(names))
    shares = np.array([(grades > k).sum() + 1 for k in range(GRADES)]) / (n + 2)
    thresholds = np.log(1 / shares - 1) + 0.1 * np.arange(GRADES)
    at, levels = np.arange(n), np.arange(GRADES)
    width = 1.0 + np.bincount(row, minlength=n)
    bound = np.bincount(word, width[row], len(names)) / 2
    for step in range(STEPS):
        total = np.bincount(row, ahead[word], n)
        above = np.pad(sigmoid(total[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = above * (1 - above)
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-9)
        lower, upper = slope[at, grades] / chance, slope[at, grades + 1] / chance
        moved = ahead + np.bincount(word, (lower - upper)[row], len(names)) / bound
        moved = np.sign(moved) * np.maximum(np.abs(moved) - PENALTY * n / bound, 0)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
        push = upper @ (grades[:, None] == levels) - lower @ (grades[:, None] == levels + 1)
        # Rare grades make the loss steep here, so a step is bounded as well.
        thresholds = thresholds + np.clip(push / toxic.sum(), -0.05, 0.05)
        thresholds = np.maximum.accumulate(thresholds - 0.1 * levels) + 0.1 * levels
    found = sigmoid(np.bincount(row, weights[word], n)[:, None] - thresholds).sum(axis=1)
    cut = np.clip(1.2 * np.quantile(found[~toxic], 1 - CLEAN_ROWS_LOST), 0.05, 0.5)
    return Severity({w: float(weights[i]) for i, w in enumerate(names) if weights[i]}, thresholds, float(cut))


def graded(row: np.ndarray, word: np.ndarray, names: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Grades of toxic rows by how many words they hold that are typical of toxic rows."""
    whole = np.array([not w.endswith(b"-") for w in names], bool)
    marks = np.bincount(row[whole[word]], minlength=len(toxic))
    return np.where(toxic, np.minimum(GRADES, 1 + marks // 3), 0)


def _rate(model: Severity) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.of(tokens(text)) for text in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.float64())], ["id", "severity"])
    return run


def _known_words(names: list[bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {w: i for i, w in enumerate(names)}
        for batch in batches:
            found = [[places[w] for w in places.keys() & tokens(text)] for text in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "words"])
    return run


def learn_severity(sample: DataFrame) -> Severity:
    """The model of the rows (toxic, text), whose whole texts count."""
    n, n_toxic = sample.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n):
        return Severity({}, np.full(GRADES, 30.0), 0.5)
    names = typical_words(sample, n_toxic / n)
    held = sample.mapInArrow(_known_words(names), "toxic boolean, words array<int>").toArrow().combine_chunks()
    words = held["words"].combine_chunks()
    row, word = np.repeat(np.arange(n), words.value_lengths().to_numpy()), words.flatten().to_numpy()
    return fit_severity(row, word, names, graded(row, word, names, held["toxic"].to_numpy()))


def rate_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  toxic_col: str = "toxic") -> DataFrame:
    """Expected severity of every document.

    Returns one row per input row: the id, ``severity`` from 0 (clean) to 3,
    and ``toxic``, true above the severity of nearly all clean labelled rows.  ``labels`` has rows
    (id, toxic) with 1 for toxic documents.  Toxic training rows are graded by
    how many words they hold that are typical of toxic rows.

    Null texts count as empty.  Without toxic labelled rows nothing is toxic.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
    chosen = land(known.where("toxic IS NOT NULL AND id IS NOT NULL")
                  .orderBy(F.xxhash64("id"), "toxic").limit(SAMPLE_ROWS), "toxicity-sample")
    sample = land(source.join(F.broadcast(chosen), "id").select(F.expr("toxic = 1").alias("toxic"), "text"),
                  "toxicity-texts")
    model = learn_severity(sample)
    return source.mapInArrow(_rate(model), "id bigint, severity double").select(
        F.col("id").alias(id_col), "severity", (F.col("severity") >= model.cut).alias("toxic"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The expected toxicity of every document, learned from the labelled ones."""
    return rate_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
