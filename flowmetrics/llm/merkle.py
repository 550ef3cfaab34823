"""A hash tree over a data set, with a proof for every row.

The leaves of each group are ranked, and the rank's digits in base ``WIDTH``
name the nodes above a leaf.  Within blocks of ``WIDTH ** DEPTH`` leaves the
digits are grouped away one after another, each time nesting the children in
their parent; unnesting a block gives the path of each of its leaves without
another join.  What remains of the blocks is ranked and nested in the same way
until each group has one node, and the groups' nodes have one root.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.storage import land

WIDTH, DEPTH = 8, 4
PATH = "array<struct<before string, after string>>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as it enters a leaf: ``-`` if null, else its UTF-8 length, a colon and the value."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf(columns: list[Column]) -> Column:
    return digest(F.concat(*map(field, columns)))


def ranked(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``nodes`` with ``rank`` (from 0) in their ``group`` by ``order``, and ``size``, the group's rows.

    Rows are dealt by range and numbered where they lie, so a group of any size
    spreads over all tasks; only the counts of each task are added up in one place.
    """
    placed = land(nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("place", 33).alias("part")
    counts = placed.groupBy(group, part).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("its_group"), "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy(group)).alias("size"))
    return (placed.join(starts, placed[group].eqNullSafe(starts["its_group"]) & (part == starts["part"]))
            .select(*nodes.columns, (F.col("place") + F.col("shift")).alias("rank"), "size"))


def nested(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (``group``, ``rank``, ``size``, ``node``, ``row``), with the block's own
    ``rank``, ``size`` and ``node``.  Its ``tree`` nests the given nodes level by level."""
    block = WIDTH ** DEPTH
    digits = [f"digit_{level}" for level in range(DEPTH)]
    tree = nodes.select(
        "group", "size", F.expr(f"rank div {block}").alias("block"),
        *(F.expr(f"int(rank div {WIDTH ** level} % {WIDTH})").alias(digit) for level, digit in enumerate(digits)),
        "node", F.col("row").alias("tree")).repartition("group", "block")
    for level, digit in enumerate(digits):
        tree = (tree.groupBy("group", "size", "block", *digits[level + 1:])
                .agg(F.sort_array(F.collect_list(F.struct(digit, "node", "tree"))).alias("tree"))
                .withColumn("node", F.when(_is_top(level), F.col("tree")[0]["node"]).otherwise(
                    digest(F.array_join(F.col("tree.node"), "")))))
    return tree.select("group", F.col("block").alias("rank"), F.expr(f"(size + {block - 1}) div {block}").alias("size"),
                       "node", "tree", F.col("size").alias("leaves"))


def _is_top(level: int, size: str = "size") -> Column:
    """Whether a tree over ``size`` leaves has a single node on this level, which then has no parent."""
    return F.col(size) <= WIDTH ** level


def _paths(tree: Column, above: Column, level: int) -> Column:
    """The rows of a nested ``tree``, each with its path: the siblings on every level, lowest first."""
    def under(child: Column, place: Column) -> Column:
        nodes = F.transform(tree, lambda c: c["node"])
        siblings = F.struct(F.array_join(F.slice(nodes, F.lit(1), place), "").alias("before"),
                            F.array_join(F.slice(nodes, place + 2, F.lit(WIDTH)), "").alias("after"))
        path = F.concat(F.when(_is_top(level, "leaves"), F.array().cast(PATH)).otherwise(F.array(siblings)), above)
        if level:
            return _paths(child["tree"], path, level - 1)
        return F.array(F.struct(child["tree"].alias("row"), child["node"].alias("node"), path.alias("path")))
    return F.flatten(F.transform(tree, under))


def tree_paths(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The tree over the ``leaves`` (``group``, ``node``, ``row`` and the ``order`` columns) of each group.

    Returns the top nodes (``group``, ``node``), and a function that takes the
    path above each top node (``group``, ``path``) and gives every leaf's
    ``row``, ``node`` and whole ``path``.  One number per tier of blocks comes to
    the driver: how many blocks the largest group still has.
    """
    tiers, nodes = [], ranked(leaves, "group", order)
    while not tiers or (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        tiers.append(land(nested(nodes), "merkle-blocks"))
        nodes = tiers[-1].select("group", "rank", "size", "node", F.col("rank").alias("row"))

    def paths(above: DataFrame) -> DataFrame:
        above = above.withColumn("rank", F.lit(0).cast("bigint"))
        for blocks in reversed(tiers):
            rows = (blocks.join(above, ["group", "rank"])
                    .select("group", F.explode(_paths(F.col("tree"), F.col("path"), DEPTH - 1)).alias("leaf")).select("group", "leaf.*"))
            above = rows.select("group", F.col("row").alias("rank"), "path") if blocks is not tiers[0] else rows
        return above
    return nodes.select("group", "node"), paths


def manifest(docs: DataFrame, columns: list[str], group_col: str = "lang", id_col: str = "doc_id",
             keep: dict[str, Column] | None = None) -> DataFrame:
    """Every row with its ``leaf``, its group's ``subroot``, the data set's ``root`` and the ``path`` between them.

    A leaf is the digest of ``columns``.  The leaves of a group ascend by id, the
    groups by ``group_col``; nulls come first and form a group like any other.
    Rows that share an id are ordered by their leaves, so equal rows are
    interchangeable.  ``keep`` names further values to return for each row.  No
    rows give no rows.
    """
    leaves = land(docs.select(
        field(F.col(group_col)).alias("group"), F.col(group_col).alias("name"), F.col(id_col).alias("id"),
        leaf([F.col(c) for c in columns]).alias("node"),
        F.struct(F.col(id_col).alias("id"), *(value.alias(name) for name, value in (keep or {}).items())).alias("row")), "merkle-leaves")
    subroots, leaf_paths = tree_paths(leaves, ["id", "node"])
    names = leaves.select("group", "name").distinct()
    top, subroot_paths = tree_paths(
        subroots.join(names, "group").select(F.lit("").alias("group"), "name", "node", F.col("group").alias("row")), ["name"])
    above = land(subroot_paths(top.select("group", F.array().cast(PATH).alias("path")))
                 .join(top.select("group", F.col("node").alias("root")), "group")
                 .select(F.col("row").alias("group"), F.col("node").alias("subroot"), "root", "path"), "merkle-subroots")
    return (leaf_paths(above.select("group", "path")).join(above.drop("path"), "group")
            .select(F.col("row.id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "path",
                    *(f"row.{name}" for name in keep or {})))


def fold(node: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, node, lambda below, step: digest(F.concat(step["before"], below, step["after"])))


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against texts of which a third were put in lower case.

    A changed row with a capital letter A-Z no longer leads to the root; all others do.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                   leaf([lowered if c == "text" else F.col(c) for c in COLUMNS]))
    return (manifest(docs, COLUMNS, keep={"found": found})
            .withColumn("folded_root", fold(F.coalesce("found", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root",
                    digest(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
