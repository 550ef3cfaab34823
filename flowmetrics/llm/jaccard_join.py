"""Groups of documents whose word shingles overlap, by a parity-sketch join.

Two sets with a Jaccard similarity of at least t differ in at most
(1 - t) / (1 + t) * (|A| + |B|) elements.  Each set is therefore cut into a
few more buckets than that, by hash, and every bucket is reduced to the XOR of
its elements' hashes.  The number of unequal words of two such sketches is a
lower bound of the symmetric difference, so two similar sets share some of
them, and it is known how many at least.  Documents that share one of the rarer
words of their sketches are candidates, and the candidates' whole sets are
compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.storage import land
from flowmetrics.llm.words import scramble, texts, window_hashes, word_hashes

REHASHES = 16
FEW = 8  # documents of a word that are all compared with each other
BAND_TAGS = 64  # the low bits of a sketch word tell its band; no set uses that many bands
SKETCHED_ROWS = 500  # documents whose sketches are held at once
SLOTS = 2 ** 20  # counters of elements, whatever the size of the corpus; they only set an order


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle."""
    return np.unique(window_hashes(hashes, min(width, len(hashes)) or 1))


class SketchBands:
    """Sketch words of a set for a similarity of at least ``part / whole``.

    Sizes are cut into bands that grow by half.  All sets of a band use the
    same number of buckets.  A set also gets the words of the next band if a
    similar larger set can lie there.
    """

    def __init__(self, part: int, whole: int) -> None:
        self.part, self.whole, self.tops = part, whole, [1]

    def differences(self, size: int, top: int) -> int:
        """The most elements in which a set differs from a similar one of up to ``top`` elements."""
        other = min(size * self.whole // self.part, top)
        return (size + other) * (self.whole - self.part) // (self.whole + self.part)

    def band(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(self.tops[-1] * 3 // 2 + 1)
        return int(np.searchsorted(self.tops, size))

    def words(self, elements: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The words, and for each band how many of them any similar set shares at least, with the band in the low bits."""
        words, least = [np.empty(0, np.uint64)], []
        if len(elements):
            for band in range(self.band(len(elements)), self.band(len(elements) * self.whole // self.part) + 1):
                top = self.tops[band]
                if most := self.differences(top, top):  # else similar sets of this size are equal
                    buckets = most + 2 + most // 16
                    found, shared = self._banded(elements, band, buckets, buckets - self.differences(len(elements), top))
                    words.append(found - found % np.uint64(BAND_TAGS) + np.uint64(band % BAND_TAGS))
                    least.append(shared * BAND_TAGS + band % BAND_TAGS)
        return np.concatenate(words), least

    def _banded(self, elements: np.ndarray, band: int, buckets: int, agreeing: int) -> tuple[np.ndarray, int]:
        """Words of one band, and how many any similar set shares.  Similar sets agree in at least ``agreeing`` buckets."""
        edges = (np.arange(buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64)
        words = []
        for turn in range(REHASHES):
            base = np.uint64((band * REHASHES + turn) << 32)
            dealt = np.sort(scramble(elements + base))
            starts = np.searchsorted(dealt, edges)
            full = np.diff(starts, append=len(dealt)) > 0
            parity = np.bitwise_xor.reduceat(dealt, starts[full])
            words.append(scramble(parity ^ scramble(base + np.flatnonzero(full).astype(np.uint64))))
            # Only if all agreeing buckets can be empty may similar sets share
            # no word.  That happens to small sets; their elements are dealt anew.
            # A similar set may have stopped before, for which one word is sure.
            if (shared := agreeing - int(buckets - full.sum())) > 0:
                return np.concatenate(words), shared if turn == 0 else 1
        words.append(scramble(scramble(base + np.flatnonzero(~full).astype(np.uint64))))
        return np.concatenate(words), 1


def parity_bits(elements: np.ndarray) -> bytes:
    """Whether an odd number of elements falls into each bucket; two to four buckets for each element."""
    buckets = max(64, 2 ** int(2 * len(elements)).bit_length())
    return np.packbits(np.bincount((elements % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A lower bound of the number of elements in only one of two sets, from their parity bits."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(long) > len(short):  # both halves fall into the same buckets if there are half as many
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SKETCHED_ROWS``, since a sketch can take more room than its text."""
    for batch in batches:
        for start in range(0, batch.num_rows, SKETCHED_ROWS):
            yield batch.slice(start, SKETCHED_ROWS)


def _sketch(width: int, part: int, whole: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bands = word_hashes(), SketchBands(part, whole)
        for batch in slices(batches):
            sizes, marks, bits, words, ends, least = [], [], [], [], [0], []
            for text in texts(batch["text"]):
                found = shingles(hashes.of(text.lower().split()), width)
                sizes.append(len(found))
                marks.append((int(np.bitwise_xor.reduce(found)), int(found.sum(dtype=np.uint64))) if len(found) else (0, 0))
                bits.append(parity_bits(found))
                for kept, made in zip((words, least), bands.words(found)):
                    kept.append(made)
                ends.append(ends[-1] + len(words[-1]))
            flat = np.concatenate(words or [np.empty(0, np.uint64)]).view(np.int64)
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(bits, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), pa.array(least, pa.list_(pa.int64()))],
                ["id", "size", "mark_a", "mark_b", "bits", "words", "least"])
    return run


def _whole_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            for i, text in enumerate(texts(batch["text"])):
                found = shingles(hashes.of(text.lower().split()), width).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))],
                    ["id", "elements"])
    return run


def _near(part: int, whole: int) -> Callable:
    """Pairs whose parity bits leave room for the similarity asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["x_size"].to_numpy() + batch["y_size"].to_numpy()
            least = np.array([least_difference(x.as_py(), y.as_py()) for x, y in zip(batch["x"], batch["y"])], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((whole + part) * least <= (whole - part) * sizes))
    return run


def _shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by word, those whose word occurs again, and those at either end of the partition."""
    held, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        word = table["word"].to_numpy()
        same = word[1:] == word[:-1]
        keep = np.append(same, False) | np.insert(same, 0, False)
        if first:
            keep[0], first = True, False
        elif carried:
            keep[0] = True
        # The last row waits for the next batch, which may go on with its word.
        carried = bool(keep[-1])
        held = table.slice(table.num_rows - 1)
        keep[-1] = False
        yield from table.filter(pa.array(keep)).to_batches()
    if held is not None:
        yield from held.to_batches()


def similar_groups(docs: DataFrame, width: int = 5, part: int = 8, whole: int = 10,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document under links of Jaccard similarity >= part / whole.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id that can be reached by links, the document itself included.

    Words are lower-cased (A-Z) and split at ASCII white space.  A text with
    fewer than ``width`` words is one shingle; null texts and texts without
    words have none and link with nothing.  Rows that repeat an id count as
    one document.  A row without an id belongs to the group of its equals and
    has no group if there are none.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = land(source.mapInArrow(_sketch(width, part, whole), StructType([
        *(StructField(n, LongType()) for n in ("id", "size", "mark_a", "mark_b")),
        StructField("bits", BinaryType()), StructField("words", ArrayType(LongType())),
        StructField("least", ArrayType(LongType()))])), "sketches")

    # Equal sets are linked through their smallest id, which alone goes on.
    equal = ["size", "mark_a", "mark_b"]
    sets = land(sketches.where("size > 0 AND id IS NOT NULL").groupBy(*equal)
                .agg(F.min("id").alias("first"), F.count("*").alias("n")), "sets")
    again = land(sketches.select("id", *equal).join(sets.where("n > 1"), equal).where("id <> first")
                 .select("id", "first"), "equal-sets")
    words = (sketches.where("id IS NOT NULL").join(again.select("id"), "id", "left_anti")
             .select(F.explode("words").alias("word"), "id"))
    shared = land(words.repartitionByRange("word", "id").sortWithinPartitions("word", "id")
                  .mapInArrow(_shared_words, words.schema), "shared-words")
    links = _links(source, sketches, land(_telling_words(shared, sketches), "telling-words"), width, part, whole)

    groups = land(connected_components(links.union(again.select("id", "first"))), "groups")
    found = sketches.select("id", "size").join(
        groups.select(F.col("node").alias("id"), "component"), "id", "left")
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                        F.coalesce("component", "id").alias("component_id"))


def _telling_words(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rarest shared words of each document, as many as must include one that any similar document keeps too.

    Similar documents share several words of a band.  The rarest of these has
    the others after it in both documents, so the last places need not be
    looked at.  A document that shares too few words with all others has none left.
    """
    band = F.pmod("word", F.lit(BAND_TAGS)).alias("band")
    least = (sketches.select("id", F.explode("least").alias("least"))
             .groupBy("id", F.pmod("least", F.lit(BAND_TAGS)).alias("band")).agg(F.min("least").alias("least")))
    own = Window.partitionBy("id", "band")
    return (shared.join(shared.groupBy("word").agg(F.count("*").alias("n")), "word").select("word", "id", "n", band)
            .join(least, ["id", "band"])
            .withColumn("place", F.row_number().over(own.orderBy("n", "word")))
            .withColumn("places", F.count("*").over(own))
            .where(F.col("place") <= F.col("places") + 1 - F.floor(F.col("least") / BAND_TAGS)).select("word", "id"))


def _rarest(counts: np.ndarray, part: int, whole: int) -> Callable:
    """The rarest elements of each set, as many as must include one of any similar set, with their place in order.

    ``typical`` tells how often the elements of the set occur on average.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, elements in enumerate(batch["elements"]):
                elements = elements.values.to_numpy()
                size = len(elements)
                often = counts[elements.view(np.uint64) % np.uint64(len(counts))]
                first = np.lexsort((elements, often))[:size * (whole - part) // whole + 1]
                same = [pa.array(np.full(len(first), x)) for x in (batch["id"][i].as_py(), size, int(often.sum()) // max(size, 1))]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(first))), pa.array(elements[first])],
                                                 ["id", "size", "typical", "place", "element"])
    return run


def _rare_elements(sets: DataFrame, part: int, whole: int) -> DataFrame:
    """The rarest elements of each set that are also among the rarest of another.

    If two sets are ordered alike, what they share cannot be more than what
    follows the first shared element.  With rare elements first, versions of
    one text that each have changes of their own seldom meet: their changes
    fill the places in which a similar set would have to share something.
    """
    slot = F.pmod(F.col("element"), F.lit(SLOTS))  # a power of two, so the sign does not matter
    often = (sets.select(F.explode("elements").alias("element")).groupBy(slot.alias("slot"))
             .agg(F.count("*").alias("n")).where("n > 1").toArrow())  # at most one row for each slot
    counts = np.ones(SLOTS, np.int64)
    counts[often["slot"].to_numpy()] = often["n"].to_numpy()
    rare = land(sets.mapInArrow(_rarest(counts, part, whole), ", ".join(
        f"{c} bigint" for c in ("id", "size", "typical", "place", "element"))), "rare-elements")
    again = rare.groupBy("element").agg(F.count("*").alias("n")).where("n > 1").select("element")
    return land(rare.join(again, "element"), "shared-elements")


def _pairs_in_reach(rows: DataFrame, part: int, whole: int) -> DataFrame:
    """Pairs (a, b) of the rows ``x`` and ``y`` of an element whose sets can be similar if it is the first they share."""
    return (rows.where("x.component <> y.component")
            .where(f"{whole + part} * least(x.size - x.place, y.size - y.place) >= {part} * (x.size + y.size)")
            .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())


def _typical_pairs(rare: DataFrame, members: DataFrame, part: int, whole: int) -> DataFrame:
    """Pairs of each member with the most typical one for each of its rare elements, unless links connect the two.

    Versions with few changes of their own are similar to most others, so these
    few comparisons connect nearly all versions of a text.
    """
    rows = rare.join(members, "id").select("element", F.struct("typical", "id", "component", "size", "place").alias("x"))
    return _pairs_in_reach(rows.join(rows.groupBy("element").agg(F.max("x").alias("y")), "element"), part, whole)


def _rare_pairs(rare: DataFrame, members: DataFrame, part: int, whole: int) -> DataFrame:
    """All pairs of ``members`` of different components that can be similar by their rarest elements."""
    weights = members.groupBy("component").agg(F.count("*").alias("weight"))
    rare = rare.join(members.join(weights, "component"), "id")
    # Members of an element's largest component are not compared among themselves.
    main = (rare.groupBy("element").agg(F.max(F.struct("weight", "component"))["component"].alias("main"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("element", "main"))
    rare = land(rare.join(main, "element"), "open-elements")
    return _pairs_in_reach(rare.where("component <> main").alias("x").join(rare.alias("y"), "element")
                           .where("y.component = y.main OR x.id > y.id"), part, whole)


def _links(source: DataFrame, sketches: DataFrame, shared: DataFrame, width: int, part: int, whole: int) -> DataFrame:
    """Enough of the links between documents that share a word to connect all that are linked.

    First all documents of a word are compared with one of them, unless links
    connect the two already.  If that does not connect all, they are compared
    with each other, or in words of many documents with those that share rare
    elements: first with the most typical of these, then with all that are
    still apart.
    """
    members = land(shared.join(shared.groupBy("word").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                               .where("low < high").select("word", "low"), "word").distinct(), "members")
    candidates = land(members.select("id").distinct(), "candidates")
    outlines = land(sketches.join(candidates, "id", "left_semi").dropDuplicates(["id", "mark_a", "mark_b"])
                    .select("id", "size", "bits"), "outlines")

    def whole_sets(ids: DataFrame) -> DataFrame:
        return land(source.join(land(ids.distinct(), "wanted"), "id", "left_semi").dropDuplicates(["id"])
                    .mapInArrow(_whole_sets(width), "id bigint, elements array<bigint>"), "whole-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        near = land(pairs.join(outlines.toDF("a", "x_size", "x"), "a").join(outlines.toDF("b", "y_size", "y"), "b")
                    .where(f"{part} * greatest(x_size, y_size) <= {whole} * least(x_size, y_size)")
                    .mapInArrow(_near(part, whole), "a bigint, b bigint").distinct(), "near-pairs")
        sets = whole_sets(near.select(F.explode(F.array("a", "b")).alias("id")))
        both = F.size(F.array_intersect("x", "y"))
        return land(near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                    .where(whole * both >= part * (F.size("x") + F.size("y") - both)).select("a", "b"), "links")

    others = members.where("id > low")
    pairs = others.select(F.col("id").alias("a"), F.col("low").alias("b"))
    nearest = land(pairs.groupBy("a").agg(F.min("b").alias("b")), "pairs")
    links = linked(nearest)
    groups = land(connected_components(links), "groups")
    # One comparison connects most versions of a text; only the others need more of them.
    apart = (pairs.distinct().join(nearest, ["a", "b"], "left_anti")
             .join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
             .where("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b"))
    links = links.union(linked(land(apart, "pairs")))
    groups = land(connected_components(links), "groups")
    others = land(others.join(groups.withColumnRenamed("node", "id"), "id", "left")
                  .select("word", "id", F.coalesce("component", "id").alias("component")), "others")
    open_words = (others.groupBy("word").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                             F.count("*").alias("n")).where("least < most").select("word", "n"))
    left = land(others.join(open_words, "word"), "open-members")
    few = left.where(F.col("n") <= FEW)
    pairs = (few.alias("x").join(few.alias("y"), "word").where("x.id > y.id AND x.component <> y.component")
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    links = links.union(linked(land(pairs, "pairs")))
    many = land(left.where(F.col("n") > FEW).select("id", "component").distinct(), "open-members")
    rare = _rare_elements(whole_sets(many.select("id")), part, whole)
    found = linked(land(_typical_pairs(rare, many, part, whole), "pairs"))
    groups = land(connected_components(found.union(many.select("id", "component"))), "groups")
    many = many.join(groups.toDF("id", "joined"), "id", "left").select("id", F.coalesce("joined", "component").alias("component"))
    return links.union(found).union(linked(land(_rare_pairs(rare, land(many, "open-members"), part, whole), "pairs")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return similar_groups(docs, width=3, part=9, whole=10)
