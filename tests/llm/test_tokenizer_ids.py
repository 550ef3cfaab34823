"""Token files and sentence pieces against their libraries, on letters and marks that are easily cut wrongly.

The texts are made up for the test."""

import os
from unicodedata import normalize

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowmetrics.llm import sentence_pieces
from flowmetrics.llm.token_files import WordIds

FOLDER = os.environ["TOKENIZER_DIR"]


def test_words_before_punctuation():
    path = f"{FOLDER}/word_bpe_49k.json"
    words, whole = WordIds(path), Tokenizer.from_file(path)
    letters = [chr(i) for i in range(0x110000) if chr(i).isalpha() and not normalize("NFC", chr(i)).lower()[-1:].isalpha()]
    assert len(letters) > 50
    texts = [f"ab{c}, {c}. x{c}!" for c in letters] + [
        "YENİ, ESKİ. tamam", "Hello, WORLD!! don't (stop)", "Éclair, naïve; ŒUVRE ſtraße ŉa Ÿ.", "été, Å.",
        "<|endoftext|>, a<|b|>.", "straße123, x² ½.", "ΣΊΣΥΦΟΣ, Ž.", "ªº, µ."]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert words.of(text.encode()) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_pieces_equal_the_library(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    texts = ["a▁  b ▁▁ c▁", "▁", "tab\t\t x \n\n  y", "a　b\xa0 c", None, "", " ", "plain text, twice"] + ["giant▁ " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: list(r.ids) for r in sentence_pieces.encode(docs, path, chunk=100).collect()}
    model = SentencePieceProcessor(model_file=path)
    assert got == {i: model.encode(t or "") for i, t in enumerate(texts)}
