"""Token alignments against a plain version over whole texts.

The texts are made up for the test."""

import os
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowmetrics.llm import token_alignment as ta

TEXTS = [None, "", " ", "\n", "Hello,  world!\n\n  We'll see 123 things.", "tab\t and\t\tmore  \t x ", "a　b\xa0 c  d", "▁ is a mark",
         "<|endoftext|> and <s> are plain text</s>", "YENİ, ESKİ. हिन्दी पढ़, 漢字かな 🙂", "\x1c odd \x00 controls\r\n next", "\n\n first",
         "no break " * 3000, "x" * 5000, "  leading and trailing   ", "Hello,  world!\n\n  We'll see 123 things.", "an ▁"]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_bytes = ta.ByteTokens(f"{folder}/byte_bpe_50k.json").bytes
    rows, links_of = [], []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        names = [b_model.id_to_piece(i) for i in b]
        b_parts = [bytes([int(n[3:-1], 16)]) if b_model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        a_parts = [a_bytes[i] for i in a]
        if not text or b"".join(a_parts) != (" " + text).encode() or b"".join(b_parts) != (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links_of.append([])
            continue
        a_ends, b_ends = np.cumsum([len(p) for p in a_parts]).tolist(), np.cumsum([len(p) for p in b_parts]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links += [(a[x], b[y]) for x in range(i, k) for y in range(j, m)
                      if a_ends[x] > b_ends[y] - len(b_parts[y]) and b_ends[y] > a_ends[x] - len(a_parts[x])]
            i, j = k, m
        rows.append((len(a), len(b), len(groups), ";".join(groups)))
        links_of.append(links)
    counts = Counter(link for links in links_of for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(*row[:3], len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), row[3])
            for row, links in zip(rows, links_of)]


def align(docs):
    folder = os.environ["TOKENIZER_DIR"]
    return ta.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()


def test_alignments_of_odd_texts(spark):
    ids = [None, None, *range(len(TEXTS) - 2)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, TEXTS)], "doc_id long, text string, groups string, n_a int")
    assert Counter(map(tuple, align(docs.repartition(3)))) == Counter((i, *row) for i, row in zip(ids, expected(TEXTS)))
    assert align(docs.limit(0)) == []


def test_words_are_aligned_in_slices(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    sides = ta.ByteTokens(f"{folder}/byte_bpe_50k.json"), ta.Pieces(f"{folder}/piece_bpe_32k.model")
    words = [f" word{i}" for i in range(50)] + [" \u2581", " x"]
    whole = ta.align_words(words, sides)
    seen, plain = [], ta.WordAlignments
    monkeypatch.setattr(ta, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(ta, "WordAlignments", lambda a, *rest: seen.append(len(a.sizes)) or plain(a, *rest))
    for one, other in zip(whole, ta.align_words(words, sides)):
        assert one == other if isinstance(one, bytes) else np.array_equal(one, other)
    assert max(seen) == 7 and sum(seen) == len(words)
    assert not any(len(part) for part in ta.align_words([], sides))


def test_inner_tokens():
    pick = Random(5)
    for share in (0.02, 0.3, 0.9):
        ends = list(range(1, 1000))
        a, b = (sorted({999, *(e for e in ends if pick.random() > share)}) for _ in range(2))
        both = set(a) & set(b)
        got = ta.inner_tokens(np.array(a, np.uint32), np.array(b, np.uint32))
        assert got == tuple([i for i, e in enumerate(side) if e not in both] for side in (a, b))


def test_all_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((d.doc_id, *row[:-1], row[-1] and sha256(row[-1].encode()).hexdigest())
                   for d, row in zip(docs, expected([d.text for d in docs])))
    assert Counter(map(tuple, ta.aligned_documents(spark, root).collect())) == want
