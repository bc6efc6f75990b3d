"""Piece encoding against the sentencepiece library, and against merging alone."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from pricelake.llm import pieces
from tests.llm.rows import documents, odd_documents, save

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), pieces.MODEL_FILE)
LETTERS = "abcdeghinorst  ▁\n\t019.,;-_=()[]{}ABÉéßñ日本😀한ж́\x00"


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return pieces.codec(pieces._model(MODEL))


def test_ids_and_texts_equal_the_library(library, codec):
    rnd = random.Random(4)
    texts = ["", " ", "▁", "  a  ", "<s></s><0x0A>", "a" * 4000, "=-" * 900, "日" * 50, "" * 3000]
    texts += ["".join(rnd.choices(LETTERS, k=rnd.randint(1, 80))) for _ in range(2000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text), text
        assert codec.decode(ids) == library.decode(ids), text


def test_backtracking_steps_back_where_the_longest_piece_is_wrong():
    """Merging turns abcd into ab and cd, though abc is the longest piece at the start."""
    own = pieces.PieceCodec.__new__(pieces.PieceCodec)
    own.ranks = {p: n for n, p in enumerate(["ab", "cd", "abc", "a", "b", "c", "d"])}
    own.together = {}
    own._build(own.ranks)
    assert pieces.merge("abcd", own.ranks) == ["ab", "cd"] == own.split("abcd")
    rnd = random.Random(9)
    for _ in range(300):
        text = "".join(rnd.choices("abcdx", k=rnd.randint(1, 12)))
        assert own.split(text) == pieces.merge(text, own.ranks)


def test_every_document_comes_back(spark, work_dir, library):
    found = pieces.document_pieces(spark, save(documents(spark), work_dir)).collect()

    def expected(row: tuple) -> tuple:
        ids = library.encode(row[1] or "")
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids)))
        return (row[0], len(ids), *digests)

    assert sorted(map(tuple, found), key=str) == sorted(map(expected, odd_documents()), key=str)


def test_ids_column_decodes_to_its_text(spark):
    docs = documents(spark).select(F.coalesce("text", F.lit("")).alias("text"))
    back = docs.withColumn("ids", pieces.piece_ids(spark, F.col("text"), MODEL))
    back = back.withColumn("back", pieces.piece_text(spark, F.col("ids"), MODEL))
    assert back.where("back != text").count() == 0
