"""Stages of the corpus pipeline on rows whose ids are missing or repeated.

All texts are made up for the tests.
"""

import random

import pytest

import corpus_pipeline
from flowmetrics.llm.storage import key_rows, number_rows

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed):
    return " ".join(random.Random(seed).choices(WORDS, k=60))


def kept_by(stage, spark, rows, root=""):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = stage(spark, docs, root)
    assert kept.columns == docs.columns
    return sorted(map(tuple, kept.collect()), key=str)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_each_row_is_judged_by_its_own_text(spark, tmp_path, doc_id):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good = [(doc_id, prose(1)), (doc_id, prose(2))]
    near = (doc_id, prose(1) + " omega")
    assert kept_by(corpus_pipeline.keep_good_text, spark, [*good, (doc_id, "junk")], str(tmp_path)) == sorted(good, key=str)
    assert kept_by(corpus_pipeline.keep_one_copy, spark, [*good, (9, prose(1))]) == sorted([good[1], (9, prose(1))], key=str)
    assert len(kept_by(corpus_pipeline.keep_one_version, spark, [*good, near])) == 2


def test_row_keys_are_unique_and_stay(spark, tmp_path):
    spark.range(1000).repartition(3).write.parquet(f"{tmp_path}/rows")
    read = spark.read.parquet(f"{tmp_path}/rows")
    for table in (read, read.union(read), read.crossJoin(spark.range(2).toDF("n"))):
        rows = number_rows(table)
        first = sorted(map(tuple, rows.collect()))
        assert len({r[-1] for r in first}) == len(first) == table.count()
        assert sorted(map(tuple, rows.repartition(5).collect())) == first


def test_rows_with_ids_of_their_own_are_not_written_again(spark, tmp_path):
    for name, ids in (("own", [1, 2, 3]), ("shared", [1, 2, 2]), ("missing", [1, 2, None])):
        spark.createDataFrame([(i, "x") for i in ids], "doc_id bigint, text string").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = key_rows(docs)
        assert len({r["row_key"] for r in rows.collect()}) == 3
        assert (rows.inputFiles() == docs.inputFiles()) == (name == "own")


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_copy, corpus_pipeline.keep_one_version])
def test_a_corpus_that_was_landed_twice_is_kept_once(spark, stage):
    rows = [(1, prose(1)), (2, prose(2)), (None, prose(3))]
    assert kept_by(stage, spark, rows * 2) == sorted(rows, key=str)


def test_columns_of_documents_can_have_any_names(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    names = "doc_id bigint, text string, row_key int, row_index int, _row_key int, given int, id int, component_id int"
    rows = [(1, prose(1), *[5] * 6), (2, prose(1), *[6] * 6), (3, "junk", *[7] * 6)]
    docs = spark.createDataFrame(rows, names)
    for stage, kept in ((corpus_pipeline.keep_good_text, [1, 2]), (corpus_pipeline.keep_one_copy, [2, 3]),
                        (corpus_pipeline.keep_one_version, [1, 3])):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect())) == [r for r in rows if r[0] in kept]


def test_all_stages(spark, tmp_path):
    good = [prose(i) for i in range(40)]
    texts = [*good, *good[:10], *(text + " omega" for text in good[10:20]), None, "", "junk", "spam " * 90]
    rows = [(i, text, f"s{i % 2}") for i, text in enumerate(texts)]
    for name, table in (("some", rows), ("none", [])):
        spark.createDataFrame(table, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    kept = {*range(10, 20), *range(20, 40), *range(40, 50)}  # of copies the largest id stays, of versions the smallest
    assert len(found) > 10 and found.keys() <= kept
    assert all(text == texts[doc_id] for doc_id, text in found.items())
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
