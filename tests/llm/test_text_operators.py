"""Operators on training text, against brute-force versions and exact round trips.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowmetrics.llm import (exact_dedup, jaccard_join, markov_scoring, mixing, quality_rules, sentence_pieces, sharding,
                             token_files, toxicity, url_filter)
from flowmetrics.llm.components import connected_components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def made_up_docs():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "one two", "ONE two", "one\u00a0two", "Ünï cödé\r\nlines\n\nlines\n", "a" * 70_000]
    for _ in range(30):
        base = rng.choices(WORDS, k=rng.randint(5, 90))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy) + rng.choice(["", "\n", " !"]))
    texts += [texts[12], texts[12].upper()]
    return [(i * 7, text, f"s{i % 3}" if i % 5 else None, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, Shard string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_duckdb(rows, sql, **tables):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, source VARCHAR, shard VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    for name, values in tables.items():
        con.execute(f"CREATE TABLE {name} (doc_id BIGINT)")
        con.executemany(f"INSERT INTO {name} VALUES (?)", values)
    return con.execute(sql).fetchall()


def test_exact_groups_match_sql(docs, rows):
    found = exact_dedup.deduplicate(docs, exact_dedup.new_index(docs)).collect()
    assert sorted(map(tuple, found)) == sorted(by_duckdb(rows, exact_dedup.EXACT_GROUPS_SQL))


def test_known_texts_are_dropped_from_later_batches(spark, docs, nothing):
    index = exact_dedup.new_index(docs)
    first = exact_dedup.deduplicate(docs, index).where("kept").count()
    later = docs.withColumn("doc_id", F.col("doc_id") + 10_000)
    assert exact_dedup.deduplicate(later, index).where("kept").count() == 0
    assert exact_dedup.deduplicate(docs, index).where("kept").count() == first  # a batch that runs again
    assert exact_dedup.deduplicate(nothing, index).count() == 0


def groups_by_brute_force(rows, width, part):
    """Id -> size of its set of shingles and smallest id that links lead to."""
    sets, root = {}, {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        root[doc_id] = doc_id
    before = None
    while root != before:  # smallest ids spread along links
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and root[b] < root[a] and 10 * both >= part * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b]
    return {a: (len(sets[a]), root[a]) for a in sets}


@pytest.mark.parametrize("width, part", [(3, 9), (5, 8)])
def test_similar_groups_match_brute_force(docs, rows, width, part):
    found = jaccard_join.similar_groups(docs, width, part, 10).collect()
    assert {r[0]: r[1:] for r in map(tuple, found)} == groups_by_brute_force(rows, width, part)


def test_groups_of_near_misses_match_brute_force(spark):
    rng = random.Random(8)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(240):  # versions of one text; some share changes, so they link with each other only
        version = list(base)
        for place in range(0, 150, 30) if i % 4 == 0 else ():
            version[place + i % 3] = f"shared{i % 12}"
        for _ in range(rng.randint(1, 5)):
            version[rng.randrange(150)] = f"own{i}"
        rows.append((i, " ".join(version[:rng.choice([150, 150, 145])])))
    rng.shuffle(rows)
    wanted = groups_by_brute_force(rows, 3, 9)
    assert 10 < len({root for _, root in wanted.values()}) < 230
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r[0]: r[1:] for r in map(tuple, jaccard_join.similar_groups(table, 3, 9, 10).collect())} == wanted


def test_no_documents_have_no_groups(nothing):
    assert jaccard_join.similar_groups(nothing).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 130)]


def test_rule_counts_match_sql_and_brute_force(docs, rows):
    found = {r["id"]: r for r in quality_rules.rule_counts(docs).collect()}
    for doc_id, *counts in by_duckdb(rows, quality_rules.RULE_COUNTS_SQL):
        assert [found[doc_id][c] for c in quality_rules.COUNTS[:4]] == counts
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert found[doc_id]["n_repeat_words"] == len(inside)


def test_quality_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(1)
    prose = [(i, " ".join(rng.choices(WORDS, k=80)), 1) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in rng.choices(WORDS, k=80)), 0) for i in range(5)]
    table = spark.createDataFrame(prose + junk, "doc_id bigint, text string, quality int")
    judged = quality_rules.judge_quality(table.drop("quality"), table.drop("text")).collect()
    assert sum(r["kept"] for r in judged if r["doc_id"] >= 1000) == 0
    assert sum(r["kept"] for r in judged if r["doc_id"] < 1000) >= 297
    unlabelled = quality_rules.judge_quality(table, table.where("false")).where("NOT kept")
    assert unlabelled.count() == 0


def test_trees_draw_from_all_documents(spark, monkeypatch):
    seen = []
    fit = quality_rules.fit_forest
    monkeypatch.setattr(quality_rules, "fit_forest", lambda sample: seen.append(len(sample)) or fit(sample))
    table = spark.range(30_000).selectExpr("id AS doc_id", "concat('alpha beta ', id) AS text")
    quality_rules.judge_quality(table, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert seen == [30_000]


def test_toxicity_on_rows_that_were_not_labelled(spark, docs):
    rng = random.Random(2)
    insults = ["blockhead", "nitwit", "numbskull"]
    rows = []
    for i in range(600):
        words = rng.choices(WORDS, k=40)
        if i % 6 == 0:
            words[3:3] = rng.sample(insults, rng.randint(1, 3))
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    rated = toxicity.rate_toxicity(table, table.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert all(r["toxic"] == (r["doc_id"] % 6 == 0) for r in rated)
    assert not any(r["toxic"] for r in toxicity.rate_toxicity(docs, table.where("false")).collect())


def test_toxic_words_count_wherever_they_stand_in_a_long_text(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(3000)]
    insults = ["blockhead", "dunce", "fool"]
    rows = []
    for i in range(400):
        words = rng.sample(vocabulary, 1500) + (rng.sample(insults, 2) if i % 4 == 0 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    rated = toxicity.rate_toxicity(table, table.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert [r["doc_id"] for r in rated if r["toxic"] != (r["doc_id"] % 4 == 0)] == []


def test_mixing_reaches_the_target_shares(spark):
    table = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"),
        F.lit("ten chars.").alias("text"), F.lit(1).alias("copies"))
    mixed = mixing.mix_sources(table, {"rare": 3, "common": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == table.columns
    assert abs(counts["rare"] - 15_000) < 600 and abs(counts["common"] - 5_000) < 300
    many = table.where("doc_id < 100").union(table.where("source = 'common'"))
    rare = mixing.mix_sources(many, {"rare": 1}).groupBy("doc_id").count().agg(F.count("*"), F.avg("count")).first()
    assert rare[0] == 10 and abs(rare[1] - 1809) < 60  # far above the mean of a single draw


def test_mixing_keeps_odd_rows_whole(docs, nothing):
    mixed = mixing.mix_sources(docs)
    assert mixed.exceptAll(mixed.limit(0)).select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_are_even_and_stable(docs, rows):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.claim_slots(names, 1009), sharding.claim_slots(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.25 * 1009
    placed = sharding.place_in_shards(docs, names, slots=1009)
    assert placed.count() == len(rows) and placed.where(~F.col("shard").isin(names)).count() == 0
    with pytest.raises(ValueError):
        sharding.claim_slots(names, 1000)


def test_token_files_give_back_all_ids(spark, docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    found = {r[0]: r[1:] for r in map(tuple, token_files.token_checksums(spark, str(tmp_path / "ids")).collect())}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[doc_id] == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, str(tmp_path / "none"), path, end_id=2)
    assert token_files.token_checksums(spark, str(tmp_path / "none")).count() == 0


def test_compressed_ids_can_be_read_anywhere():
    ids = np.random.default_rng(0).zipf(1.3, 50_000).clip(0, 900).astype(np.uint32)
    grammar = token_files.compress(ids)
    assert len(grammar.body) < 0.8 * len(ids)
    for start, stop in [(0, 50_000), (0, 1), (17, 4242), (49_999, 50_000)]:
        assert (grammar.read(start, stop) == ids[start:stop]).all()


def test_compression_looks_again_only_at_pairs_that_changed(monkeypatch):
    looked_at = []
    slots = token_files.pair_slots
    monkeypatch.setattr(token_files, "pair_slots", lambda left, right: looked_at.append(len(left)) or slots(left, right))
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(0, 900).astype(np.uint32)
    for some in (ids, ids[:0], ids[:1], np.full(1000, 5, np.uint32), np.tile([0, 1], 500).astype(np.uint32)):
        looked_at.clear()
        grammar = token_files.compress(some)
        assert sum(looked_at) <= 3 * len(some)
        assert (grammar.read(0, len(some)) == some).all()


def test_url_rules_match_sql(spark):
    urls = [None, "", "no host", "http://a.example.org/es/x", "http://example.org/en/12?q", "HTTPS://Shop.EXAMPLE.com/fr/1#a/b",
            "http://example.com/de/", "http://org", "x://notorg/", "http://a.org/", "http://b.net/a?b=://c.org/"]
    urls += [f"http://good{i}.org/news/{i}" for i in range(60)] + [f"http://bad{i}.com/de/{i}" for i in range(60)]
    rows = list(enumerate(urls))
    con = duckdb.connect()
    con.execute("CREATE TABLE pages (page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", rows)
    judged = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), url_filter.RULES).collect()
    found = {r["page_id"]: tuple(r)[1:5] for r in judged}
    for page_id, host, path, rule, verdict in con.execute(url_filter.URL_RULES_SQL).fetchall():
        assert found[page_id][:3] == (host, path, rule)
        assert found[page_id][3] == (verdict or found[page_id][3]) and found[page_id][3] in ("allow", "block")


def test_base_scores_match_sql_and_forward_sums_all_paths(docs, rows, nothing):
    training = [(i,) for i, *_ in rows if crc32(str(i).encode()) % 10]
    found = {r["doc_id"]: r for r in markov_scoring.score_texts(docs).collect()}
    for doc_id, *counts, base in by_duckdb(rows, markov_scoring.BASE_SCORE_SQL, training=training):
        row = found[doc_id]
        assert [row["n_tokens"], row["n_known"], row["train_tokens"]] == counts
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert markov_scoring.score_texts(nothing).count() == 0

    rng = np.random.default_rng(3)
    model = markov_scoring.normalised(markov_scoring.Hmm(rng.random(2), rng.random((2, 2)), rng.random((5, 2))))
    tokens = np.array([0, 3, 1, 4])
    total = sum(model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])])
                * np.prod([model.emit[t, s] for t, s in zip(tokens, p)]) for p in np.ndindex(2, 2, 2, 2))
    assert model.forward(tokens, np.array([0]), np.array([4]))[0] == pytest.approx(np.log10(total))


@pytest.mark.parametrize("chunk", [7, 50_000])
def test_pieces_equal_the_library_and_decode_to_the_text(docs, rows, chunk):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    some = docs if chunk > 7 else docs.where(F.coalesce(F.length("text"), F.lit(0)) < 200)
    model = sentence_pieces.load_pieces(path).model
    found = {r["doc_id"]: r for r in sentence_pieces.decode(sentence_pieces.encode(some, path, chunk=chunk), path).collect()}
    wanted = {r[0]: r[1] or "" for r in rows if chunk > 7 or len(r[1] or "") < 200}
    assert found.keys() == wanted.keys()
    for doc_id, text in wanted.items():
        assert found[doc_id]["ids"] == model.encode(text) and found[doc_id]["text"] == text


def test_training_counts_match_a_sum_over_all_paths():
    rng = np.random.default_rng(4)
    model = markov_scoring.normalised(markov_scoring.Hmm(rng.random(2), rng.random((2, 2)), rng.random((5, 2))))
    texts = [[0, 3, 1, 4], [2, 2], [4]]
    start, move, emit, chance = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2)), 0.0
    for text in texts:
        weights = {p: model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])])
                   * np.prod([model.emit[t, s] for t, s in zip(text, p)]) for p in np.ndindex(*[2] * len(text))}
        total = sum(weights.values())
        chance += np.log10(total)
        for path, weight in weights.items():
            start[path[0]] += weight / total
            for a, b in zip(path, path[1:]):
                move[a, b] += weight / total
            for token, state in zip(text, path):
                emit[token, state] += weight / total
    counts, found = model.expected(np.concatenate(texts), np.array([0, 4, 6]), np.array([4, 2, 1]))
    assert found == pytest.approx(chance)
    for got, wanted in zip(counts, (start, move, emit)):
        assert got == pytest.approx(wanted, abs=1e-5)


def test_long_batches_are_sketched_in_slices():
    ids = list(range(2 * jaccard_join.SKETCHED_ROWS + 3))
    texts = pa.array([f"text {i} of some words".encode() for i in ids])
    whole = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), texts], ["id", "text"])
    found = list(jaccard_join._sketch(3, 8, 10)(iter([whole])))
    assert max(batch.num_rows for batch in found) == jaccard_join.SKETCHED_ROWS
    single = jaccard_join._sketch(3, 8, 10)(whole.slice(i, 1) for i in ids)
    assert pa.Table.from_batches(found).to_pylist() == pa.Table.from_batches(single).to_pylist()


def test_parity_bits_never_overstate_a_difference():
    random = np.random.default_rng(5)
    for size, other, shared in [(0, 3, 0), (40, 40, 40), (60, 70, 55), (500, 900, 450), (900, 600, 580)]:
        values = random.integers(0, 2 ** 63, size + other - shared).astype(np.uint64)
        bits = [jaccard_join.parity_bits(x) for x in (values[:size], values[size - shared:])]
        least = jaccard_join.least_difference(*bits)
        assert (size + other - 2 * shared) // 3 <= least <= size + other - 2 * shared
        assert jaccard_join.least_difference(*bits[::-1]) == least


def test_versions_that_differ_from_the_smallest_id_are_still_linked(spark):
    # Made-up texts: each is a few changed words away from its neighbours only.
    words = [f"w{i}" for i in range(300)]
    rows = [(n, " ".join(f"x{n // 2}-{i}" if i < 8 * n else w for i, w in enumerate(words))) for n in range(12)]
    sets = [{tuple(text.split()[i:i + 5]) for i in range(296)} for _, text in rows]
    group = list(range(12))
    for _ in rows:
        for a in range(12):
            for b in range(12):
                if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_similar_sets_share_as_many_sketch_words_as_stated():
    random, bands = np.random.default_rng(6), jaccard_join.SketchBands(8, 10)
    for size in [5, 12, 30, 31, 80, 200, 201, 450, 900] * 3:
        values = random.integers(0, 2 ** 63, size + size // 4).astype(np.uint64)
        sketches = [bands.words(x) for x in (values[:size], values)]  # the smallest similarity that links them
        shared = np.intersect1d(*(words for words, _ in sketches)) % np.uint64(jaccard_join.BAND_TAGS)
        stated = [{n % jaccard_join.BAND_TAGS: n // jaccard_join.BAND_TAGS for n in least} for _, least in sketches]
        assert any((shared == band).sum() >= max(stated[0][band], stated[1][band]) > 0 for band in stated[0].keys() & stated[1])


def test_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    # Made-up texts: a common passage is a third of each; the last two are versions of one text.
    passage = " ".join(f"common{i}" for i in range(200))
    rows = [(n, " ".join([passage, *(f"own{n}-{i}" for i in range(400))])) for n in range(40)]
    rows.append((40, rows[39][1] + " and more"))
    compared = []
    links = jaccard_join._links
    monkeypatch.setattr(jaccard_join, "_links", lambda source, sketches, words, *rest: (
        compared.extend(r["id"] for r in words.select("id").distinct().collect()) or links(source, sketches, words, *rest)))
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {n: min(n, 39) for n in range(41)}
    assert {39, 40} <= set(compared) and len(set(compared)) < 10


def test_comparisons_grow_with_the_versions_of_a_text_not_with_their_pairs(spark, monkeypatch):
    # Made-up texts: versions with some of forty changes each; those with few changes link to most others.
    rng, base = random.Random(3), [f"w{i}" for i in range(170)]
    rows = []
    for n in range(400):
        changes = {4 * c for c in rng.sample(range(40), 3 if n < 40 else rng.choice([1, 2, 3, 3]))}
        rows.append((n, " ".join(f"changed{i}" if i in changes else w for i, w in enumerate(base))))
    compared, land = [], jaccard_join.land

    def landed(df, purpose):
        table = land(df, purpose)
        if purpose == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "land", landed)
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared[3:]) < len(rows) / 2  # after the comparisons of each version with the smallest ids


def test_compression_keeps_its_pair_counts_from_round_to_round(monkeypatch):
    ids = np.random.default_rng(4).choice([3, 3, 3, 5, 8, 13, 700], 20_000).astype(np.uint32)
    rounds, frequent = [], token_files.frequent_pairs

    def checked(body, slots, seen):
        extra = seen - np.bincount(slots, minlength=len(seen))
        rounds.append((extra.min(), extra.sum()))  # the last symbol is counted too
        return frequent(body, slots, seen)

    monkeypatch.setattr(token_files, "frequent_pairs", checked)
    grammar = token_files.compress(ids)
    assert len(rounds) > 3 and set(rounds) == {(0, 1)}
    assert (grammar.read(0, len(ids)) == ids).all()
