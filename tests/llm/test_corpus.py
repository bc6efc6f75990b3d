"""Joins, mixing, search, tokens and toxicity against brute force and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricelake.llm import bpe_codec, mixing, search, token_counts, toxicity
from tests.llm.rows import documents, odd_documents, prose, save, words


def edited(text: str, share: float, seed: int) -> str:
    rnd = random.Random(seed)
    return " ".join("changed" + str(rnd.random()) if rnd.random() < share else w for w in text.split())


def brute_components(rows: list[tuple], width: int = 4, percent: int = 85) -> Counter:
    sets = []
    for r in rows:
        w = words("".join(c.lower() if c.isascii() else c for c in r[1] or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(list)
    for r, g in zip(rows, group):
        smallest[g] += [r[0]] * (r[0] is not None)
    return Counter((r[0], len(s), min(smallest[g], default=None)) for r, s, g in zip(rows, sets, group))


def test_mix_reaches_targets(spark, work_dir):
    rows = [(i, prose(i, 5 + i % 40), f"s{i % 7}" if i % 3 else "s0", *[None] * 4) for i in range(600)] + odd_documents()
    rows = [r for r in rows if len(r[1] or "") < 5000]
    folder = save(documents(spark, rows), work_dir)
    found = mixing.document_mix(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((r[0], len(words(r[1]))) for r in rows)
    again = mixing.document_mix(spark, folder).collect()
    assert Counter((r["doc_id"], r["taken"]) for r in found) == Counter((r["doc_id"], r["taken"]) for r in again)
    total, taken = sum(r["size"] for r in found), defaultdict(int)
    for r in found:
        assert r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"]
        assert all(0 <= p <= 1 for p in r["positions"])
        taken[r["source_size"], r["target"]] += r["taken"]
    assert math.isclose(sum(t for _, t in taken), total)
    assert all(abs(n - target) <= 200 for (_, target), n in taken.items())


def test_demand_is_inverted(spark):
    schedule = ((0.0, 6.0), (0.5, 2.0), (1.0, 4.0))
    at = [spark.range(1).select(mixing.demand_position(mixing._segments(schedule), mixing.F.lit(s))).first()[0] for s in (0.0, 0.3, 1.0)]
    assert at[0] == 0 and math.isclose(at[2], 1)
    u = at[1]
    assert math.isclose((6 * u - 4 * u * u) / mixing.schedule_weight(schedule), 0.3)


def test_search_equals_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 50)
    monkeypatch.setattr(search, "QUERY_ROWS", 7)
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", range(1, 27), k=rnd.randint(1, 12))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*texts, texts[0], None, "", "zz"])]
    df = spark.createDataFrame(rows, "id long, text string").select(search.F.struct("id").alias("key"), "text")
    got = search.top_k(df, df.where("key.id % 20 = 0"), k=5).collect()
    bags = {i: Counter(words(t)) for i, t in rows if words(t)}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    df_of = Counter(w for b in bags.values() for w in b)
    want = []
    for q in [i for i in bags if i % 20 == 0]:
        scores = []
        for i, b in bags.items():
            norm = 1.2 * (0.25 + 0.75 * sum(b.values()) / mean)
            idf = {w: math.log(1 + (len(bags) - df_of[w] + 0.5) / (df_of[w] + 0.5)) for w in bags[q] if w in b}
            if idf:
                scores.append((-round(sum(v * b[w] * 2.2 / (b[w] + norm) for w, v in idf.items()), 9), i))
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])]
    assert sorted((r["query"]["id"], r["rank"], r["hit"]["id"], round(r["score"], 9)) for r in got) == sorted(want)


ODD_TEXTS = ["<|endoftext|> hi <|startoftext|>x", "It's we'll I'D", "<s> </s> <0x0A>", "end▁mid ▁", " lead", "two  gaps ", "ΑΣ ΑΣ J̌ ≠ 0９"]


@pytest.fixture()
def token_folder(spark, work_dir) -> tuple[str, list[tuple]]:
    rnd = random.Random(1)
    mixed = ["".join(rnd.choice("aàéßİΣ \n\t 'stre-<|>0日😀̌▁.,\x1f\x85") for _ in range(n)) for n in (3, 50, 4000)]
    rows = [*odd_documents(), *[(200 + i, t, *[None] * 5) for i, t in enumerate(ODD_TEXTS + mixed)]]
    return save(documents(spark, rows), work_dir), rows


def test_token_counts_equal_the_library(spark, token_folder):
    import sentencepiece

    folder, rows = token_folder
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    )
    want = Counter((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows)
    assert Counter(tuple(r)[:3] for r in token_counts.document_tokens(spark, folder).collect()) == want


def test_encodings_equal_the_library(spark, token_folder):
    from tokenizers import Tokenizer

    folder, rows = token_folder
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.TOKENIZER_FILE))
    want = Counter()
    for r in rows:
        ids = whole.encode(r[1] or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False).encode()
        packed = np.array(ids, "<u4").tobytes()
        want[r[0], len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()] += 1
    assert Counter(map(tuple, bpe_codec.document_encodings(spark, folder).collect())) == want


def test_toxicity_on_held_out_texts(spark, work_dir):
    rows = [(i, prose(i, 60) + (" you wretched grumblewort" if i % 4 == 0 else " you kind neighbour"), *[None] * 5) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    folder = save(documents(spark, rows + [(900 + i, r[1], *r[2:]) for i, r in enumerate(odd_documents())]), work_dir)
    save(labels, folder, "labels")
    found = toxicity.document_toxicity(spark, folder).collect()
    assert len(found) == 400 + len(odd_documents())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    held_out = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held_out) > 0.95 * len(held_out)


def test_toxicity_of_a_rare_language():
    """Marks that stand in fewer than 3 % of the texts count as well."""
    texts = [prose(i, 60) + (" you wretched grumblewort" if i % 2 else " you kind neighbour") for i in range(950)]
    # Invented words of a second language.
    other = [" ".join(f"qu{w}zh" for w in prose(2000 + i, 60).split()) + (" zwarrgkopf" if i % 2 else " vriendjk") for i in range(70)]
    labels = [i % 2 for i in range(950 + 40)]
    intercept, table = toxicity.train(texts + other[:40], labels, 0.5, miss_cost=1)
    values = toxicity.WordValues(table.astype(np.float32).tobytes())
    right = [(values.log_odds(t) + intercept > 0) == i % 2 for i, t in enumerate(other[40:])]
    assert sum(right) >= 0.9 * len(right)
