"""Digest index, mixing and shards against plain Python versions, URLs that no rule decides, and empty tables.

All texts and URLs are made up for the tests.
"""

import math
import os
import random
from collections import Counter
from hashlib import blake2b

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowmetrics.llm import exact_dedup, mixing, quality_rules, sentence_pieces, sharding, toxicity, url_filter


def spark_hash(*values):
    """Hash of (value, bytes) pairs as Spark's ``xxhash64`` gives it, unsigned."""
    seed = 42
    for value, size in values:
        seed = xxh64_intdigest(value.to_bytes(size, "little", signed=value < 0), seed)
    return seed


def test_exact_groups_match_a_dictionary(spark):
    texts = ["Same", "sAME", "same ", "\u00c4", "\u00e4", None, "", "x" * 100_000, "X" * 100_000, *["copy"] * 50]
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""), []).append(doc_id)
    wanted = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = exact_dedup.deduplicate(docs, exact_dedup.new_index(docs)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == wanted


def test_reopened_index_knows_its_texts(spark, tmp_path):
    first = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id bigint, text string")
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    exact_dedup.deduplicate(first, index).collect()
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session; the files stay
    reopened = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=5)
    assert reopened.buckets == 3
    later = spark.createDataFrame([(8, "ONE"), (9, "three")], "doc_id bigint, text string")
    found = exact_dedup.deduplicate(later, reopened).collect()
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in found} == {8: (1, False), 9: (9, True)}


def test_copies_match_a_plain_inversion(spark):
    sizes = {"a": 900, "b": 90, "c": 10}
    rows = [(i, name) for i, name in enumerate(name for name, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string").withColumn("text", F.lit("four"))
    weights = {"a": 1, "b": 2, "c": 7}
    wanted = Counter()
    for doc_id, source in rows:
        rate = 1000 * weights[source] / 10 / sizes[source]
        parts = max(1, math.ceil(rate / 8))
        key = spark_hash((0, 4), (doc_id, 8))
        for part in range(1, parts + 1):
            chance = (spark_hash((key, 8), (part, 4)) >> 11) / 2 ** 53
            events, term = 0, math.exp(-rate / parts)
            total = term
            while total <= chance:
                events += 1
                term *= rate / parts / events
                total += term
            wanted[doc_id] += events
    found = {r["doc_id"]: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in wanted.items() if n}


def test_places_match_turns_over_preference_lists(spark):
    names, slots = ["red", "green", "blue"], 101
    wishes = []
    for name in names:
        seed = blake2b(name.encode(), digest_size=16).digest()
        start, step = int.from_bytes(seed[:8], "little"), int.from_bytes(seed[8:], "little") % (slots - 1) + 1
        wishes.append([(start + i * step) % slots for i in range(slots)])
    owner = {}
    while len(owner) < slots:
        turn = len(owner) % 3
        owner[next(slot for slot in wishes[turn] if slot not in owner)] = names[turn]
    placed = sharding.place_in_shards(spark.range(500).toDF("doc_id"), names, slots=slots).collect()
    signed = {i: (h := spark_hash((i, 8))) - 2 ** 64 * (h >= 2 ** 63) for i in range(500)}
    assert {r["doc_id"]: r["shard"] for r in placed} == {i: owner[h % slots] for i, h in signed.items()}


def test_models_judge_urls_that_no_rule_decides(spark):
    rng = random.Random(6)
    kinds = {"org": ["science", "museum", "library", "history"], "com": ["casino", "jackpot", "poker", "bonus"]}

    def url(kind, end):
        return f"http://{rng.choice(kinds[kind])}{rng.randint(1, 99)}.{end}/de/{'-'.join(rng.choices(kinds[kind], k=3))}"

    rows = [(i, url("org" if i % 2 else "com", "net" if i >= 400 else "org" if i % 2 else "com")) for i in range(600)]
    judged = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), url_filter.RULES).collect()
    free = [r for r in judged if r["page_id"] >= 400]
    assert len(free) == 200 and all(r["rule"] is None for r in free)
    assert sum((r["verdict"] == "allow") == (r["page_id"] % 2 == 1) for r in free) >= 196


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    pages = spark.createDataFrame([], "page_id bigint, url string")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (toxicity.rate_toxicity(docs, labels), quality_rules.judge_quality(docs, labels),
                   url_filter.filter_urls(pages, url_filter.RULES), sharding.place_in_shards(docs, ["a", "b"]),
                   sentence_pieces.decode(sentence_pieces.encode(docs, model_file), model_file)):
        assert result.count() == 0
