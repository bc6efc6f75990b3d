"""Token counts by byte-pair merging, without producing tokens.

Works with the BPE models of the sentencepiece library.  A text's count is
its initial symbols minus the merges, plus the extra bytes of characters that
the vocabulary lacks.  Merges never join a character to a following space
mark, so a text falls into words that are counted on their own; each worker
remembers the counts of words it has met.

Edge cases: a NULL or empty text has no tokens; repeated rows count alike; an
empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import read_documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MAX_REMEMBERED = 1_000_000


def piece_ranks(model_file: str) -> dict[str, int]:
    """The model's ordinary pieces, each with its place in the merge order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = sorted({model.get_score(i) for i in plain}, reverse=True)
    place = {score: n for n, score in enumerate(scores)}
    ranks = {model.id_to_piece(i): place[model.get_score(i)] for i in plain}
    crossing = [p for p in ranks if re.search(f"[^{SPACE}]{SPACE}", p)]
    if crossing:
        raise ValueError(f"pieces that reach into the next word aren't supported: {crossing[:3]}")
    return ranks


def merged_count(unit: str, ranks: dict[str, int]) -> int:
    """Tokens of a run of characters.

    The symbols form a linked list and all adjacent pairs that make a piece
    wait in a heap by rank, then position.  A popped pair whose symbols have
    changed since is stale and ignored.
    """
    symbols = list(unit)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in ranks]
    heapify(heap)
    count = len(symbols)
    while heap:
        _, i, piece = heappop(heap)
        j = after[i]
        if j == len(symbols) or not symbols[i] or symbols[i] + symbols[j] != piece:
            continue
        symbols[i], symbols[j] = piece, ""
        count -= 1
        after[i] = k = after[j]
        if k < len(symbols):
            before[k] = i
            if (p := piece + symbols[k]) in ranks:
                heappush(heap, (ranks[p], i, p))
        if (h := before[i]) >= 0 and (p := symbols[h] + piece) in ranks:
            heappush(heap, (ranks[p], h, p))
    return count + sum(len(s.encode()) - 1 for s in symbols if s and s not in ranks)


class WordCounts(dict):
    """Token counts by word, computed when first asked for; a key stands for the word after one space."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = merged_count(SPACE + word, self.ranks)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = count
        return count

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            units = re.findall(" +[^ ]*", " " + text)
            return sum(
                self[u[1:]] if u.count(" ") == 1 else merged_count(u.replace(" ", SPACE), self.ranks) for u in units
            )
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def word_counts(ranks: str) -> WordCounts:
    """One set of word counts for each Python worker."""
    return WordCounts(json.loads(ranks))


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """The number of tokens of ``text``; the model is read once and sent to the executors (under 1 MB)."""
    ranks = spark.sparkContext.broadcast(json.dumps(piece_ranks(model_file)))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = word_counts(ranks.value)
        for batch in texts:
            yield pd.Series([counts.text(t) for t in batch], dtype="int64")

    return count(text)


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_documents(spark, data_dir, "doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(spark, F.col("text"), model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
