"""Exact BM25 top-k search with block-max pruning over sharded inverted indexes.

Rows are dealt to shards of bounded size.  Each shard inverts its rows and keeps,
for every term and block of 64 rows, the largest score that the term gives
there.  The sum of these over a query's terms bounds every score in the block:
blocks are scored from the highest bound down, and once the k-th best score
exceeds the next bound, the rest cannot matter.  Document frequencies, row
count and mean length are those of the whole table, so scores from different
shards compare, and the best k of all shards are the exact result.

Edge cases: a NULL or empty text is never found and, as a query, finds nothing;
rows without a term of the query are no hits, so fewer than k rows may come
back; equal scores rank by key, repeated rows each take a place; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.text import materialize, read_documents, words

K1, B = 1.2, 0.75
BLOCK = 64
SHARD_ROWS, QUERY_ROWS = 8192, 4096


class ShardIndex:
    """Inverted index of one shard: postings by term, then row; with the best score of every term and block."""

    def __init__(self, terms: Sequence[Sequence[str]], counts: Sequence[Sequence[int]], idf: dict[str, float], mean: float):
        sizes = np.array([len(t) for t in terms])
        lengths = np.array([sum(c) for c in counts], np.float64)
        row = np.repeat(np.arange(len(terms)), sizes)
        known = {t: i for i, t in enumerate(idf)}
        term = np.array([known.get(t, -1) for ts in terms for t in ts], np.int64)
        count = np.array([c for cs in counts for c in cs], np.float64)
        used = term >= 0
        row, term, count = row[used], term[used], count[used]
        order = np.lexsort((row, term))
        row, term, count = row[order], term[order], count[order]
        weights = np.array(list(idf.values()), np.float64)
        score = weights[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[row] / mean))
        self.known, self.rows, self.row, self.score = known, len(terms), row, score
        new = np.flatnonzero(np.diff(term * (len(terms) // BLOCK + 1) + row // BLOCK, prepend=-1))
        self.start = np.append(new, len(row))
        self.block, self.best = row[new] // BLOCK, np.maximum.reduceat(score, new) if len(new) else score
        self.first = np.searchsorted(term[new], np.arange(len(known) + 1))

    def search(self, query: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the best k, by score, then row."""
        ids = sorted(self.known[t] for t in query if t in self.known)
        spots = np.concatenate([np.arange(self.first[i], self.first[i + 1]) for i in ids] or [np.zeros(0, np.int64)])
        blocks = self.block[spots]
        bound = np.bincount(blocks, self.best[spots], self.rows // BLOCK + 1) * (1 + 1e-9)
        by_bound = np.argsort(-bound, kind="stable")
        by_bound = by_bound[bound[by_bound] > 0]
        rows, scores, step, at = np.zeros(0, np.int64), np.zeros(0), 4, 0
        while at < len(by_bound) and (len(scores) < k or bound[by_bound[at]] >= scores[-1]):
            chosen = np.zeros(len(bound), bool)
            chosen[by_bound[at : at + step]] = True
            at, step = at + step, step * 2
            parts = spots[chosen[blocks]]
            length = self.start[parts + 1] - self.start[parts]
            places = np.repeat(self.start[parts] - np.cumsum(length) + length, length) + np.arange(length.sum())
            total = np.bincount(self.row[places], self.score[places], self.rows)
            found = np.flatnonzero(total)
            rows, scores = np.concatenate([rows, found]), np.concatenate([scores, total[found]])
            order = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[order], scores[order]
        return rows, scores


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The best ``k`` rows for every query: ``query``, ``hit`` (both key structs), ``rank``, ``score``.

    ``rows`` and ``queries`` have a struct ``key``, which also settles ties, and
    a text.  Every block of queries meets every shard in one task.
    """

    def bag(df: DataFrame, *columns: str) -> DataFrame:
        terms = df.select(*columns, F.explode(words(F.lower(F.col(text)))).alias("term")).groupBy(*columns, "term").count()
        return terms.groupBy(*columns).agg(
            F.sort_array(F.collect_list(F.struct("term", F.col("count").cast("int").alias("n")))).alias("bag")
        )

    numbered = materialize(bag(rows.withColumn("id", F.monotonically_increasing_id()), "key", "id"), "search")
    totals = numbered.agg(F.count("*").alias("n"), F.sum(F.aggregate("bag.n", F.lit(0), lambda a, x: a + x)).alias("words"))
    n, total = totals.first()
    asked = materialize(bag(queries.withColumn("id", F.monotonically_increasing_id()), "key", "id"), "search")
    terms = asked.select("id", F.explode("bag.term").alias("term"))
    frequency = numbered.select(F.explode("bag.term").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.lit(n or 0) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = terms.join(frequency, "term").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("term", idf.alias("idf")))).alias("terms")
    )
    shards, blocks = (n or 0) // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1
    left = numbered.select(
        "key", "bag", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    right = weighted.select(
        "id", "terms", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )
    mean = max(1.0, (total or 0) / max(1, n or 0))
    key_type = rows.schema["key"].dataType.simpleString()

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            order = sorted(range(len(shard)), key=lambda i: [(v is not None, v) for v in shard["key"].iat[i].values()])
            keys, bags = shard["key"].to_numpy()[order], shard["bag"].to_numpy()[order]
            known = {t["term"]: t["idf"] for terms in block["terms"] for t in terms}
            known = dict(sorted(known.items()))
            index = ShardIndex([[t["term"] for t in b] for b in bags], [[t["n"] for t in b] for b in bags], known, mean)
            for query, terms in zip(block["id"], block["terms"]):
                hits, scores = index.search([t["term"] for t in terms], k)
                found += [(query, keys[i], float(s)) for i, s in zip(hits, scores)]
        return pd.DataFrame(found, columns=["id", "hit", "score"])

    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        search, f"id long, hit {key_type}, score double"
    )
    best = Window.partitionBy("id").orderBy(F.col("score").desc(), "hit")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("id", F.col("key").alias("query")), "id").select("query", "hit", "rank", "score")


def similar_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every turn of each fiftieth conversation the ten most similar turns of all conversations."""
    turns = read_documents(spark, data_dir, "conv_id", "turn", "text", table="conversations")
    keyed = turns.select(F.struct("conv_id", "turn").alias("key"), "text")
    found = top_k(keyed, keyed.where(F.col("key.conv_id") % 50 == 0))
    return found.select("query.*", "rank", F.col("hit.conv_id").alias("hit_conv_id"), F.col("hit.turn").alias("hit_turn"), "score")
