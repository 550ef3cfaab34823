"""Hash trees against a plain version in Python.

All rows are made up for the test."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from flowmetrics.llm import merkle


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The top node, and for each node the siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            paths[i].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        at = [place // 8 for place in at]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """doc_id, leaf, subroot, root, proof, folded root and verdict of each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0], leaf(r)) if r[0] is not None else (False, 0, leaf(r)))
    trees = {lang: tree([leaf(r) for r in groups[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    for lang, top in zip(langs, tops):
        for row, path in zip(groups[lang], trees[lang][1]):
            path, text = path + top, row[4]
            if row[0] is not None and crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf([*row[:4], text])
            for before, after in path:
                folded = h(before, folded, after)
            yield row[0], leaf(row), trees[lang][0], root, h(*(a + b for a, b in path)), folded, folded == root


def got(spark, folder, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string, node string, `rank` int"
    spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return Counter(map(tuple, merkle.verified_documents(spark, str(folder)).collect()))


@pytest.mark.parametrize("block", [64, 4096])
def test_proofs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(merkle, "DEPTH", {64: 2, 4096: 4}[block])
    rows = [(i, "web", "en", 3, f"Text {i}") for i in range(585)]  # 585 leaves: the last run has one node on three levels
    rows += [(i, None, "dé", None, f"é {i}") for i in range(1000, 1009)] + [(i, "b", None, 1, None) for i in (-5, 7000, 7001)]
    rows += [(9, "x", lang, 0, "") for lang in ("a", "b", "c", "d", "e", "f", "g")] + [(None, "x", "fr", 0, "Null"), (3, "x", "fr", 0, "A")]
    rows += [(4, "x", "fr", 0, "B"), (4, "x", "fr", 0, "B"), (4, "x", "fr", 0, "C")]
    assert got(spark, tmp_path, rows) == Counter(expected(rows))


def test_single_row_and_no_rows(spark, tmp_path):
    row = (1, "web", "en", 3, "abc")
    assert got(spark, tmp_path / "one", [row]) == Counter([(1, leaf(row), leaf(row), leaf(row), h(), leaf(row), True)])
    assert got(spark, tmp_path / "none", []) == Counter()


def test_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select(*merkle.COLUMNS).collect()]
    assert Counter(map(tuple, merkle.verified_documents(spark, root).collect())) == Counter(expected(rows))
