"""Encoding and decoding with sentencepiece BPE models by backtracking.

A run of tokens is the one that merging gives if each of its tokens is what
merging makes of that token's own characters, and each two neighbours stay
apart when their joint characters are merged.  So a text is encoded from left
to right: take the longest piece at the next position, which an Aho-Corasick
automaton finds; if it doesn't stand beside the token
before it, try the next shorter piece; if none does, step back over the last
token and remember the position as failed.  Each position fails at most once,
so the time is linear however long a run without spaces gets.

Pieces never reach from a word into the next space, so words are encoded on
their own, and each worker remembers the tokens of words it has met.

Edge cases: a NULL or empty text has no tokens; characters that the vocabulary
lacks become byte tokens; the space mark ``▁`` in a text counts as a space, and
decodes as one; repeated rows are encoded alike; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import read_documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
MAX_REMEMBERED = 800_000


def merge(text: str, ranks: dict[str, int]) -> list[str]:
    """What byte-pair merging makes of the characters of a short text: lowest rank first, then leftmost."""
    parts = {i: c for i, c in enumerate(text)}
    right = {i: i + 1 for i in parts}
    left = {i: i - 1 for i in parts}
    heap = [(ranks[text[i : i + 2]], i, text[i : i + 2]) for i in range(len(text) - 1) if text[i : i + 2] in ranks]
    heapify(heap)

    def offer(i: int, j: int) -> None:
        if i in parts and j in parts and (joined := parts[i] + parts[j]) in ranks:
            heappush(heap, (ranks[joined], i, joined))

    while heap:
        _, i, joined = heappop(heap)
        if i not in parts or right[i] not in parts or parts[i] + parts[right[i]] != joined:
            continue
        gone = right[i]
        parts[i] = joined
        del parts[gone]
        right[i] = right[gone]
        left[right[i]] = i
        offer(left[i], i)
        offer(i, right[i])
    return list(parts.values())


class PieceCodec(dict):
    """Encodes texts to ids and back; as a dict it remembers the ids of words, each after one space."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(read.get_piece_size())
        marked = {i for i in every if read.is_control(i) or read.is_unknown(i) or read.is_byte(i)}
        plain = [i for i in every if i not in marked]
        place = {score: n for n, score in enumerate(sorted({read.get_score(i) for i in plain}, reverse=True))}
        self.ids = {read.id_to_piece(i): i for i in plain}
        self.ranks = {piece: place[read.get_score(i)] for piece, i in self.ids.items()}
        crossing = [p for p in self.ids if re.search(f"[^{SPACE}]{SPACE}", p)]
        if crossing:
            raise ValueError(f"pieces that reach into the next word aren't supported: {crossing[:3]}")
        self.byte_ids = {int(read.id_to_piece(i)[1:-1], 16): i for i in every if read.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model lacks byte tokens")
        self.texts = [read.id_to_piece(i).replace(SPACE, " ") if i not in marked else "" for i in every]
        for value, i in self.byte_ids.items():
            self.texts[i] = bytes([value]).decode(errors="surrogateescape")
        self.together: dict[tuple[str, str], bool] = {}
        self._build(piece for piece in self.ids if merge(piece, self.ranks) == [piece])

    def _build(self, reachable: Iterator[str]) -> None:
        """The automaton over all pieces that merging can make, and for each the next shorter one at its start."""
        self.automaton, self.shorter = ahocorasick.Automaton(), {}
        pieces = set(reachable)
        for piece in sorted(pieces | {p[0] for p in pieces}, key=len):
            self.automaton.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.shorter), None)
        self.automaton.make_automaton()

    def longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a position; a character that starts none stands for itself."""
        if text[at] not in self.shorter:
            return text[at]
        return next(self.automaton.iter_long(text, at))[1]

    def fit(self, first: str, second: str) -> bool:
        """Whether two tokens stay apart when their characters are merged together."""
        pair = first, second
        if pair not in self.together:
            if len(self.together) >= MAX_REMEMBERED:
                self.together.clear()
            self.together[pair] = merge(first + second, self.ranks) == [first, second]
        return self.together[pair]

    def split(self, text: str) -> list[str]:
        """The tokens of a non-empty run of characters, as strings; a character that the vocabulary lacks is one of them."""
        failed = bytearray(len(text) // 8 + 1)
        tokens, at, last = [], 0, None
        piece = self.longest(text, 0)
        while True:
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (last is None or self.fit(last, piece)):
                    break
                piece = self.shorter.get(piece)
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(tokens[-1])
                piece = self.shorter.get(tokens.pop())
                last = tokens[-1] if tokens else None
            else:
                tokens.append(piece)
                at, last = end, piece
                if at == len(text):
                    return tokens
                piece = self.longest(text, at)

    def unit(self, text: str) -> list[int]:
        found = []
        for token in self.split(text):
            if token in self.ids:
                found.append(self.ids[token])
            else:
                found += map(self.byte_ids.__getitem__, token.encode())
        return found

    def __missing__(self, word: str) -> list[int]:
        found = self.unit(SPACE + word)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        text = text.replace(SPACE, " ")
        found: list[int] = []
        if "  " in text or text[0] == " " or text[-1] == " ":
            for unit in re.findall(" +[^ ]*", " " + text):
                found += self[unit[1:]] if unit.count(" ") == 1 else self.unit(unit.replace(" ", SPACE))
        else:
            for word in text.split(" "):
                found += self[word]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a run of ids without the space that encoding puts before it; broken bytes become U+FFFD."""
        text = "".join(map(self.texts.__getitem__, ids))
        return text.encode(errors="surrogateescape").decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One codec for each Python worker."""
    return PieceCodec(model)


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def piece_ids(spark: SparkSession, text: Column, model_file: str) -> Column:
    """The token ids of ``text``; the model file goes to the executors (under 1 MB)."""
    model = spark.sparkContext.broadcast(_model(model_file))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model.value)
        for batch in batches:
            yield pd.Series([own.encode(t) for t in batch], dtype=object)

    return encode(text)


def piece_text(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text of a column of token ids; NULL gives an empty text."""
    model = spark.sparkContext.broadcast(_model(model_file))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model.value)
        for batch in batches:
            yield pd.Series([own.decode([] if i is None else list(i)) for i in batch], dtype=object)

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Number of tokens, digest of the decimal ids, and digest of the text decoded from them.

    Encodes and decodes in one step, so the ids of a corpus don't have to leave the worker.
    """
    model = spark.sparkContext.broadcast(_model(model_file))

    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model.value)
        names = [str(i) for i in range(len(own.texts))]
        for batch in batches:
            rows = []
            for ids in map(own.encode, batch):
                listed, decoded = ",".join(map(names.__getitem__, ids)), own.decode(ids)
                rows.append((len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, decoded))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, ids digest and round-trip digest of every document."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return docs.select("doc_id", round_trip(spark, F.col("text"), model_file).alias("digest")).select("doc_id", "digest.*")
