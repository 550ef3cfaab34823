"""Byte-level BPE against the tiktoken library.

The texts are made up for the test."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from tiktoken import Encoding

from flowmetrics.llm import byte_pairs

TEXTS = [None, "", " ", "\n", "Hello,  world!\n\n  We'll see 123 things.", "tab\t and\t\tmore  \t x ", "a　b\xa0 c  d",
         "<|endoftext|> is plain text", "YENİ, ESKİ. हिन्दी पढ़, 漢字かな", "\x1c\x1d odd \x00 controls\r\n next", "no break " * 5000,
         "x" * 30_000, "\U000323b0 new letters ՘࢏", "  leading and trailing   ", "Hello,  world!\n\n  We'll see 123 things."]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return Encoding("whole", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.token_ranks(ranks_file), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_file, library):
    ids = [None, None, *range(len(TEXTS) - 2)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, TEXTS)], "doc_id long, text string, block string").repartition(3)
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks_file), ranks_file).collect()
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in rows)
    assert got == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in zip(ids, TEXTS))


def test_no_documents(spark, ranks_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, ranks_file), ranks_file).collect() == []


def test_digests_of_all_documents(spark, data_dir, library):
    root = os.path.join(data_dir, "sf0.001")
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.encoded_documents(spark, root).collect()}
    for row in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids, text = library.encode_ordinary(row.text or ""), (row.text or "").encode()
        assert got.pop(row.doc_id) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text).hexdigest())
    assert not got
