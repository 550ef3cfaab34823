"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times, drawn from a Poisson
distribution whose mean is the rate its source needs to reach its target
share of the text.  The draw inverts the distribution at a hash of the
document's id, so a run can be repeated exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land

# A rate is drawn as the sum of draws with means of at most MEAN, which has
# the same distribution.  Above TERMS no such draw has a chance over 2**-53.
MEAN, TERMS = 8, 60


def repetition_rates(sizes: DataFrame, weights: Mapping[str, float] | None, exponent: float) -> DataFrame:
    """Rows (source, rate) from rows (source, size), which must be cheap to read twice."""
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.element_at(given, F.col("source")), F.lit(0.0)) if weights else F.lit(0.0)
    weighted = sizes.select("source", "size", F.when(F.col("size") > 0, weight).otherwise(0.0).alias("weight"))
    total = weighted.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    scale = total["size"] / total["weight"] if total["weight"] else 0.0
    return weighted.select("source", F.when(
        F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(1.0).alias("rate"))


def cumulative_poisson(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("all"))

    def step(a: Column, k: Column) -> Column:
        p = a["p"] * mean / k
        return F.struct(p.alias("p"), (a["sum"] + p).alias("sum"), F.concat(a["all"], F.array(a["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda a: a["all"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Documents repeated so that sources reach their target shares, in random order.

    ``weights`` gives each source's share of the characters (they need not
    add up to 1; sources left out are dropped).  Without weights, shares are
    proportional to size ** ``exponent``, which evens out large and small
    sources.  The expected size of the result is that of the input.

    Returns the columns of ``docs``.  Rows without a source form a source of
    their own, which only ``exponent`` can weigh.  Sources without any text
    keep a mean of one copy.  Rows that repeat an id get the same draw.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).cast("string").alias("source"),
                       hashed.alias("key"))
    sizes = land(docs.groupBy(F.col(source_col).cast("string").alias("source"))
                 .agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("size")), "source-sizes")
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN)).cast("int")
    rates = land(repetition_rates(sizes, weights, exponent).select(
        F.col("source").alias("of"), parts.alias("parts"),
        cumulative_poisson(F.col("rate") / parts).alias("chances")), "rates")

    def drawn(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("key", part), 11) / F.lit(float(2 ** 53))
        return F.size(F.filter("chances", lambda c: c <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + drawn(part))
    repeated = (rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
                .select("row", "key", copies.alias("copies")).where("copies > 0")
                .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64("key", "copy", F.lit("order"))
    return (repeated.select("row", order.alias("order")).repartition("order")
            .sortWithinPartitions("order").select("row.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed to shares that follow the square root of each source's size."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
