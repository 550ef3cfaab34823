"""The registry join every metric uses, and a filter by the keys of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.text import text_key


def smallest_spelling() -> Column:
    """The one spelling that stands for a customer group in all rows of a counted result."""
    return F.min("customer").over(Window.partitionBy("customer_key"))


def customer_map(servers: DataFrame) -> DataFrame:
    """server_id -> customer, plus the customer's grouping key.

    Customers equal under the text rule (case and trailing spaces ignored)
    form one group; NULL customers form one group of their own.
    """
    return servers.select(
        "server_id", "customer", text_key("customer").alias("customer_key"))


def with_customer(issues: DataFrame, servers: DataFrame) -> DataFrame:
    """Inner join of issues to the registry on server_id, any server status.

    Issues of servers missing from the registry drop out.  Spark
    broadcasts the registry as long as its files are small.
    """
    return issues.join(customer_map(servers), "server_id")


# Bits of the table that ``may_match`` makes of the keys, 64 to a row: at most
# a million rows, however many keys there are.
KEY_BITS = 2 ** 26


def may_match(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``rows`` without most of those whose ``on`` columns equal no row of ``keys``.

    Every match stays, and few others do unless there are many millions of keys.
    Use it before an aggregation whose result is joined to ``keys``: the rows that
    would find no partner are then dropped before they are shuffled.  Each key
    sets one bit of a table of fixed size, which is what is broadcast.
    ``how="left_anti"`` gives the dropped rows instead, which surely match no key.
    """
    bit = F.pmod(F.xxhash64(*on), F.lit(KEY_BITS))
    mask = F.expr(f"shiftleft(1L, int(pmod(xxhash64({', '.join(on)}), 64)))")
    table = (keys.select(F.shiftright(bit, 6).alias("key_word"), mask.alias("mask"))
             .groupBy("key_word").agg(F.bit_or("mask").alias("mask")))
    found = (F.shiftright(bit, 6) == F.col("key_word")) & (mask.bitwiseAND(F.col("mask")) != 0)
    return rows.join(F.broadcast(table), found, how).select(*rows.columns)
