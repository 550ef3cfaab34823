"""Quality rules: an isolation forest over rule statistics of each text.

The rules count what junk pages have much of: repeated lines and passages,
symbols, punctuation, capitals.  An isolation forest, each tree of which
is grown on a few rows drawn from all documents, measures how few random cuts set a document apart from the others.
The score above which documents are rejected is calibrated on labelled rows so
that hardly any good document is lost.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land
from flowmetrics.llm.words import texts, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation", "n_capitals",
          "n_distinct_words"]
TREES, TREE_ROWS = 200, 256
PRIOR_WORDS = 50  # statistics of a short text are drawn to the typical ones, as if it had so many more words
GOOD_WEIGHT = 20  # a lost share of the good documents counts as much as twenty times that share of bad ones kept
SCORE_STEPS = 1000

RULE_COUNTS_SQL = r"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
  FROM documents)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum(list_transform(words, lambda x: length(x))), 0)::BIGINT AS word_chars,
       length(text) - length(regexp_replace(text, '[#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines
FROM split
"""


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a window of ``WINDOW`` words that the text holds twice or more."""
    windows = window_hashes(hashes, WINDOW)
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(windows, again))
    return int(np.minimum(np.diff(at, append=at[-1] + WINDOW), WINDOW).sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hashes()
    for batch in batches:
        rows = []
        for text in texts(batch["text"]):
            words = text.split()
            lines = [x for x in text.split(b"\n") if x.strip()]
            found = hashes.of(words)
            rows.append((
                len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), repeated_words(found),
                len(text) - len(text.translate(None, string.punctuation.encode())),
                len(text) - len(text.translate(None, string.ascii_uppercase.encode())), len(set(words))))
        columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *map(pa.array, columns)], [*names, *COUNTS])


def rule_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """The counts of ``COUNTS`` for every row, with its id as ``id`` and its key, if ``row_col`` names one, as ``row``."""
    row = [F.col(row_col).cast("bigint").alias("row")] if row_col else []
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), *row, F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(_count, ", ".join(f"{c} bigint" for c in [*source.columns[:-1], *COUNTS]))


def features(counts: np.ndarray, typical: np.ndarray | None = None) -> np.ndarray:
    """Rule statistics that do not depend on the length of a text, one row per document."""
    words, chars, symbols, lines, repeats, punctuation, capitals, distinct = counts.T.astype(np.float64)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    found = np.stack([chars / words, symbols / words, lines / words, repeats / words,
                      punctuation / words, capitals / chars, np.log(distinct + 1) / np.log(words + 1)], axis=1)
    if typical is None:
        return found
    return typical + (found - typical) * (words / (words + PRIOR_WORDS))[:, None]


class Forest(NamedTuple):
    """Complete binary trees, one per row; a node's children are 2k+1 and 2k+2."""

    column: np.ndarray
    cut: np.ndarray
    depth: np.ndarray  # path length of a document that ends in the node

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the fewer cuts set the row apart."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for column, cut, depth in zip(*self):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(column) + 1)) - 1):
                node = 2 * node + 1 + (x[rows, column[node]] >= cut[node])
            total += depth[node]
        return 2 ** (-total / len(self.column) / expected_depth(TREE_ROWS))


def expected_depth(n: int) -> float:
    """Mean path length of a search among ``n`` rows that are cut at random."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def fit_forest(sample: np.ndarray, seed: int = 0) -> Forest:
    """Trees of random cuts, each over ``TREE_ROWS`` rows drawn from ``sample``.

    A sample in random order that has enough rows for all trees is dealt out to them.
    """
    random, levels = np.random.default_rng(seed), int(np.log2(TREE_ROWS))
    shape = (TREES, 2 ** (levels + 1) - 1)
    forest = Forest(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape))

    def grow(tree: int, node: int, level: int, x: np.ndarray) -> None:
        forest.depth[tree, node] = level + expected_depth(len(x))
        spread = np.flatnonzero(np.ptp(x, axis=0) > 0) if len(x) > 1 and level < levels else []
        if len(spread):
            column = random.choice(spread)
            cut = random.uniform(x[:, column].min(), x[:, column].max())
            right = x[:, column] >= cut
            forest.column[tree, node], forest.cut[tree, node] = column, cut
            grow(tree, 2 * node + 1, level + 1, x[~right])
            grow(tree, 2 * node + 2, level + 1, x[right])
        elif level < levels:  # documents that end early pass on to the left
            grow(tree, 2 * node + 1, level + 1, x)
            forest.depth[tree, 2 * node + 1] = forest.depth[tree, node]

    for tree in range(TREES if len(sample) else 0):
        if len(sample) >= TREES * TREE_ROWS:
            drawn = slice(tree * TREE_ROWS, (tree + 1) * TREE_ROWS)
        else:
            drawn = random.choice(len(sample), min(TREE_ROWS, len(sample)), replace=False)
        grow(tree, 0, 0, sample[drawn])
    return forest


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = features(np.stack([batch[c].to_numpy() for c in COUNTS], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], [f"f{i}" for i in range(found.shape[1])])


def typical_features(counts: DataFrame) -> np.ndarray:
    """The median of each rule statistic over all rows of ``counts``."""
    names = [f"f{i}" for i in range(features(np.zeros((1, len(COUNTS)))).shape[1])]
    found = counts.select(*COUNTS).mapInArrow(_features, ", ".join(f"{c} double" for c in names))
    return np.array([x or 0.0 for x in found.agg(*(F.percentile_approx(c, 0.5, 10_000) for c in names)).first()])


def _score(forest: Forest, typical: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[c].to_numpy() for c in COUNTS], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(forest.scores(features(counts, typical)))], [*batch.schema.names, "anomaly"])
    return run


def calibrated_threshold(scored: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                         good_col: str = "quality") -> float:
    """The score that best parts good from bad labelled rows, where lost good ones weigh more."""
    known = labels.select(F.col(id_col).cast("bigint").alias("id"), (F.col(good_col) == 1).alias("good"))
    counts = np.zeros((2, SCORE_STEPS + 1))
    for good, step, n in (scored.where("NOT base_failed").join(known.where("good IS NOT NULL"), "id")
                          .groupBy("good", F.ceil(F.col("anomaly") * SCORE_STEPS)).count().collect()):
        counts[int(good), step] = n  # two rows at most for each step
    bad, good = counts.cumsum(axis=1) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    cost = bad + GOOD_WEIGHT * (good[-1] - good)
    return float(SCORE_STEPS - np.argmin(cost[::-1])) / SCORE_STEPS


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  row_col: str | None = None) -> DataFrame:
    """Rule counts, anomaly score and verdict for every document.

    Returns one row per input row: the id, the columns of ``COUNTS``,
    ``anomaly``, ``base_failed`` (under 20 words, or over 30 % of the words in
    repeated passages) and ``kept``.  ``labels`` has rows (id, quality) with
    1 for good documents; without any, only ``base_failed`` rejects.

    Null texts count as empty and fail.  Rows that repeat an id are judged one
    by one; ``row_col`` can name a whole-number key that tells them apart, which
    then follows the id in the result.
    """
    counts = land(rule_counts(docs, id_col, text_col, row_col), "rule-counts")
    drawn = counts.orderBy(F.xxhash64("id", *COUNTS)).limit(TREES * TREE_ROWS).select(*COUNTS).toArrow()
    sample = np.stack([drawn[c].to_numpy() for c in COUNTS], axis=1)
    typical = typical_features(counts)
    forest = fit_forest(features(sample, typical))
    names = ", ".join(f"{c} bigint" for c in counts.columns)
    scored = land(counts.mapInArrow(_score(forest, typical), f"{names}, anomaly double").withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")), "quality")
    threshold = calibrated_threshold(scored, labels, id_col)
    row = [F.col("row").alias(row_col)] if row_col else []
    return scored.select(F.col("id").alias(id_col), *row, *COUNTS, "anomaly", "base_failed",
                         F.expr(f"NOT base_failed AND anomaly <= {threshold}D").alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document, calibrated on the labelled ones."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
