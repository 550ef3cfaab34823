"""URL filter: host and path rules, then the ratio of two character language models.

URLs that a rule decides train two variable-order Markov models, one for
accepted and one for rejected URLs.  Other URLs are judged by the difference
of their log-likelihoods per character, against a threshold calibrated on URLs
that were held out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land
from flowmetrics.llm.words import texts

# Characters that the models tell apart; A-Z count as a-z, all others as one.
ALPHABET = b"abcdefghijklmnopqrstuvwxyz0123456789/.-_?=&:%#+~"
SYMBOLS = len(ALPHABET) + 2  # one for other characters, and 0 for both ends
ORDER = 3  # characters of context; the counts take SYMBOLS ** (ORDER + 1) cells whatever the input
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

URL_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id, coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', ['host', 'path']), {'host': '', 'path': ''}) AS p FROM pages),
cut AS (SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, p.path FROM parts),
rules(rule, verdict) AS (VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block'))
SELECT page_id, host, path, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict
FROM cut LEFT JOIN rules ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, substr(rule, strpos(rule, '/')))
GROUP BY ALL
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, else null.  A rule is a host, which stands for its subdomains too, and a path's start."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        of, slash, start = rule.partition("/")
        fits.append(F.when(F.concat(F.lit("."), host).endswith("." + of) & path.startswith(slash + start), rule))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


CODES = np.full(256, SYMBOLS - 1, np.int64)
CODES[list(ALPHABET)] = np.arange(1, SYMBOLS - 1)
CODES[65:91] = CODES[97:123]


def contexts(url: bytes) -> np.ndarray:
    """For each character and the end: its cell in a table of ORDER characters before it and itself."""
    codes = np.zeros(len(url) + ORDER + 1, np.int64)
    codes[ORDER:-1] = CODES[np.frombuffer(url, np.uint8)]
    cells = codes[:-ORDER]
    for k in range(1, ORDER + 1):
        cells = cells * SYMBOLS + codes[k:len(codes) - ORDER + k]
    return cells


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SYMBOLS ** (ORDER + 1)), np.int32)
    for batch in batches:
        for accepted, url in zip(batch["accepted"].to_pylist(), texts(batch["url"])):
            np.add.at(counts[int(accepted)], contexts(url), 1)
    kind, cell = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(kind), pa.array(cell), pa.array(counts[kind, cell].astype(np.int64))], ["kind", "cell", "n"])


def log_chances(counts: np.ndarray) -> np.ndarray:
    """Log chance of each character after each context.

    Chances of a context are mixed with those of the context that is one
    character shorter, which weigh as much as the context has different
    successors.  So the order varies with what the counts support.
    """
    chances = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(axis=0, dtype=np.float64)
        kinds = np.maximum((seen > 0).sum(axis=1, keepdims=True), 1)
        shorter = np.tile(chances, SYMBOLS if order else 1).reshape(seen.shape)
        chances = ((seen + kinds * shorter) / (seen.sum(axis=1, keepdims=True) + kinds)).ravel()
    return np.log(chances)


class UrlModel(NamedTuple):
    ratio: np.ndarray  # log chance among accepted URLs less that among rejected ones
    threshold: float = 0.0

    def score(self, url: bytes) -> float:
        return float(self.ratio[contexts(url)].mean())


def _score(model: UrlModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(url) for url in texts(batch["url"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])
    return run


def fit_url_model(judged: DataFrame) -> UrlModel:
    """Fit on rows (url, accepted); a tenth of the URLs, chosen by hash, calibrates the threshold."""
    judged = judged.select("accepted", F.col("url").cast("binary").alias("url"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    found = (judged.where(~held_out).mapInArrow(_count, "kind bigint, cell bigint, n bigint")
             .groupBy("kind", "cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((2, SYMBOLS ** (ORDER + 1)))
    counts[found["kind"].to_numpy(), found["cell"].to_numpy()] = found["n"].to_numpy()
    model = UrlModel((log_chances(counts[1]) - log_chances(counts[0])).astype(np.float32))
    steps = (judged.where(held_out).mapInArrow(_score(model), "accepted boolean, url binary, score double")
             .groupBy(F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)), 2).alias("step"))
             .agg(F.avg(F.col("accepted").cast("int")).alias("share"), F.count("*").alias("n")).orderBy("step").collect())
    if not steps:
        return model
    # Share of errors of either kind when URLs below each step are rejected.
    accepted, n = np.array([r["share"] * r["n"] for r in steps]), np.array([r["n"] for r in steps])
    lost = np.append(0, accepted.cumsum()) / max(accepted.sum(), 1)
    missed = 1 - np.append(0, (n - accepted).cumsum()) / max((n - accepted).sum(), 1)
    best = np.flatnonzero(lost + missed <= (lost + missed).min() + 1e-12)
    edges = [steps[0]["step"] - 0.01, *(r["step"] + 0.005 for r in steps)]
    return model._replace(threshold=float(edges[best[len(best) // 2]]))


def filter_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it, else by the models.

    Returns one row per input row: the id, ``host``, ``path``, ``rule``,
    ``verdict`` ('allow' or 'block') and ``score``, the log-likelihood
    difference per character (positive: like accepted URLs).

    Null URLs count as empty.  If no rule decides any URL, both models are
    equal and all URLs are allowed.
    """
    url = F.col(url_col)
    host, path = host_and_path(url)
    cut = pages.select(F.col(id_col).alias("id"), F.coalesce(url, F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    decided = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items())) if rules else F.lit(None).cast("string")
    ruled = land(cut.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", decided), "urls")
    model = fit_url_model(ruled.where("ruled IS NOT NULL").select("url", (F.col("ruled") == "allow").alias("accepted")))
    scored = ruled.withColumn("url", F.col("url").cast("binary"))
    scored = scored.mapInArrow(_score(model), scored.withColumn("score", F.lit(0.0)).schema)
    judged = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), RULES)
