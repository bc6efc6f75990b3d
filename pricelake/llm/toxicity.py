"""Toxicity scores from averaged subword embeddings.

A word is the bag of its character n-grams, so a misspelling shares most of its
vector with the word it hides.  A text is the average of its words, and a
linear softmax on that average gives the score.  Embeddings and softmax are
trained together in numpy on a bounded sample of labelled texts.

As everything after the embeddings is linear, scoring needs one number per
n-gram bucket: what it adds to the log odds.  Executors get that table (half a
megabyte) and remember the value of each word they meet.

Edge cases: a NULL or empty text has no words and gets the score of the share
of toxic labels; repeated rows score alike; without labels of both kinds every
score is that share (0 without any label); an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import read_documents

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
DIMENSIONS = 4
# N-grams in fewer texts of the sample are left out.  A count, not a share: marks of a rare language stay.
MIN_TEXTS = 5
# Texts of even labels that every n-gram is taken to have besides its own, so few texts prove little.
EVEN_TEXTS = 5
# Added to every text, so a few odd words in a short one don't decide alone.
NEUTRAL_WORDS = 40
MAX_REMEMBERED = 1_000_000


def word_buckets(word: str) -> list[int]:
    """Hash buckets of a word's n-grams, with marks at both ends; punctuation around it is dropped."""
    data = f"<{word.strip('.,;:!?()[]{}*#$%&|<>-_')}>".encode()
    grams = {data[i : i + n] for n in SIZES for i in range(len(data) - n + 1)} | {data}
    return [crc32(g) % BUCKETS for g in grams]


def distinct_words(text: str | None) -> list[str]:
    """A text's words in lower case, each once: a word repeated all over a text says no more than one."""
    return list(dict.fromkeys((text or "").lower().split()))


class TextBags:
    """Texts as sparse rows: the average over words of the average over their n-grams."""

    def __init__(self, texts: Sequence[str]):
        known: dict[str, np.ndarray] = {}
        self.rows = []
        for text in texts:
            words = distinct_words(text)
            parts = []
            for w in words:
                if w not in known:
                    known[w] = np.array(word_buckets(w), np.int32)
                parts.append(known[w])
            if parts:
                sizes = np.array([len(p) for p in parts])
                buckets, place = np.unique(np.concatenate(parts), return_inverse=True)
                weight = np.bincount(place, np.repeat(1 / sizes, sizes)) / (len(words) + NEUTRAL_WORDS)
            else:
                buckets, weight = np.zeros(0, np.int32), np.zeros(0)
            self.rows.append((buckets, weight.astype(np.float32)))


def train(
    texts: Sequence[str],
    labels: Sequence[int],
    share: float,
    miss_cost: float = 3,
    epochs: int = 8,
    decay: float = 3,
    seed: int = 7,
) -> tuple[float, np.ndarray]:
    """Fit embeddings and softmax; returns the intercept and each bucket's part of the log odds.

    ``share`` is the share of label 1 among all labels, to which the intercept
    is moved from that of the sample; ``miss_cost`` says how many false alarms
    a missed text is worth.  Buckets are scaled by their typical weight, so
    rare n-grams learn as fast as frequent ones, and by how unevenly the labels
    use them, so those that tell nothing can't serve to memorise single texts.
    ``decay`` pulls each embedding to zero by the same amount in every epoch,
    which the few texts of a rare n-gram outweigh only if they agree.
    """
    labels = np.asarray(labels, np.int64)
    overall = math.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if len(set(labels.tolist())) < 2:
        return overall, np.zeros(BUCKETS, np.float32)
    intercept = overall - math.log(labels.mean() / (1 - labels.mean())) + math.log(miss_cost)
    bags = TextBags(texts).rows
    all_buckets, all_weights = (np.concatenate(x) for x in zip(*bags))
    seen = np.bincount(all_buckets, minlength=BUCKETS)
    spread = np.sqrt(np.bincount(all_buckets, all_weights.astype(np.float64) ** 2, BUCKETS) / np.maximum(seen, 1))
    toxic = np.bincount(np.concatenate([b for (b, _), y in zip(bags, labels) if y]), minlength=BUCKETS)
    even = EVEN_TEXTS * labels.mean()
    odds = (toxic + even) / (seen - toxic + EVEN_TEXTS - even) * (1 - labels.mean()) / labels.mean()
    scale = np.where(seen >= MIN_TEXTS, np.log(odds) ** 2 / np.maximum(30 * spread, 1e-9), 0).astype(np.float32)
    pull = decay / np.maximum(seen, 1)

    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares, soft_squares = np.full(BUCKETS, 1e-8, np.float32), np.full(soft.shape, 1e-4, np.float32)
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 32)):
            rows = [bags[i] for i in batch]
            buckets = np.concatenate([b for b, _ in rows])
            sizes = [len(b) for b, _ in rows]
            owner = np.repeat(np.arange(len(rows)), sizes)
            weight = np.concatenate([w for _, w in rows]) * scale[buckets]
            vectors = np.stack(
                [np.bincount(owner, weight * embed[buckets, d], len(rows)) for d in range(DIMENSIONS)], 1
            ).astype(np.float32)
            logits = vectors @ soft + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), labels[batch]] -= 1
            back = (p @ soft.T).astype(np.float32)
            touched, place = np.unique(buckets, return_inverse=True)
            change = np.stack([np.bincount(place, weight * back[owner, d]) for d in range(DIMENSIONS)], 1)
            change += pull[touched, None] * embed[touched]
            squares[touched] += (change**2).mean(1)
            embed[touched] -= rate * change / np.sqrt(squares[touched])[:, None]
            step = vectors.T @ p
            soft_squares += step**2
            soft -= rate * step / np.sqrt(soft_squares)
            bias -= 0.01 * p.mean(0)
    return intercept + float(bias[1] - bias[0]), (embed @ (soft[:, 1] - soft[:, 0])) * scale


class WordValues(dict):
    """What each word adds to the log odds before averaging, computed when first asked for."""

    def __init__(self, table: bytes):
        super().__init__()
        self.table = np.frombuffer(table, np.float32).astype(np.float64).tolist()

    def __missing__(self, word: str) -> float:
        buckets = word_buckets(word)
        value = sum(map(self.table.__getitem__, buckets)) / len(buckets)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = value
        return value

    def log_odds(self, text: str | None) -> float:
        words = distinct_words(text)
        return sum(map(self.__getitem__, words)) / (len(words) + NEUTRAL_WORDS)


@lru_cache(maxsize=1)
def word_values(table: bytes) -> WordValues:
    """One set of word values for each Python worker."""
    return WordValues(table)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 1500
) -> DataFrame:
    """Score every document: ``row`` (its key column) and ``score``, the probability of label 1.

    Learns from at most ``sample`` rows of ``labels`` (key and label) for each
    label, picked by hash; their texts, a few thousand, are all that the
    driver receives.
    """
    usable = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    counts = {r["label"]: r["count"] for r in usable.where("label in (0, 1)").groupBy("label").count().collect()}
    picked = [usable.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample) for y in (0, 1)]
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    learn = texts.join(F.broadcast(picked[0].union(picked[1])), "id").select("id", "label", "text").toPandas()
    learn = learn.sort_values(["id", "label", "text"])
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    intercept, table = train(learn["text"].tolist(), learn["label"].tolist(), share)
    sent = docs.sparkSession.sparkContext.broadcast(table.astype(np.float32).tobytes())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values = word_values(sent.value)
        for batch in batches:
            odds = np.array([values.log_odds(t) for t in batch], np.float64) + intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return docs.select(F.struct(docs[key]).alias("row"), score(docs[text]).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, chosen by CRC-32, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_documents(spark, data_dir, "doc_id", "toxic", table="labels").where(~held_out)
    scored = score_toxicity(read_documents(spark, data_dir, "doc_id", "text"), labels)
    return scored.select("row.doc_id", "score").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
