"""Quality votes, secret scan, licence scan and URL filter against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelake.llm import licenses, quality, secrets, urls
from tests.llm.rows import documents, odd_documents, prose, save, words


def counts(text: str | None) -> tuple[int, ...]:
    found, full = words(text), text or ""
    windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) for k in range(5) if windows[tuple(found[i : i + 5])] > 1}
    lines = [line for line in full.split("\n") if words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", full))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark, work_dir):
    found = quality.document_quality(spark, save(documents(spark), work_dir)).collect()
    assert Counter((r[0], *r[1:6]) for r in found) == Counter((r[0], *counts(r[1])) for r in odd_documents())
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_quality_rejects_symbol_noise_and_keeps_prose(spark):
    noise = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(20)]
    rows = [(i, prose(i, 80), "s", *[None] * 4) for i in range(200)]
    rows += [(1000 + i, t, "s", *[None] * 4) for i, t in enumerate(noise)]
    kept = {r["row"]["doc_id"]: r["kept"] for r in quality.judge_quality(documents(spark, rows)).collect()}
    assert all(kept[i] for i in range(200)) and not any(kept[1000 + i] for i in range(20))


def vote_patterns(rnd: random.Random, objections: dict[int, float]) -> Counter:
    """Votes of six rules on 900 good texts, with these shares of false objections, and on 100 bad ones."""
    found = Counter(tuple(-1 if rnd.random() < objections.get(j, 0.01) else 1 for j in range(6)) for _ in range(900))
    return found + Counter(tuple(-1 if rnd.random() < 0.7 else 1 for _ in range(6)) for _ in range(100))


def test_one_objection_rejects_nothing_and_agreeing_ones_do():
    model = quality.fit_votes(vote_patterns(random.Random(5), {}), 6)
    assert abs(model.prior - 0.9) < 0.03
    for j in range(6):
        assert model.log_odds([-1 if i == j else 1 for i in range(6)]) > 0
        assert model.log_odds([-1 if i in (j, (j + 1) % 6, (j + 2) % 6) else 1 for i in range(6)]) < 0


def test_a_rule_that_often_objects_to_good_texts_loses_its_say():
    careful, rash = (quality.fit_votes(vote_patterns(random.Random(6), {0: share}), 6) for share in (0.01, 0.4))

    def weight(model: quality.VoteModel) -> float:
        return model.log_odds([1] * 6) - model.log_odds([-1, *[1] * 5])

    assert weight(rash) < weight(careful) / 2
    assert rash.log_odds([-1, -1, 1, 1, 1, 1]) > 0


def test_votes_of_no_documents():
    assert quality.fit_votes({}, 6).log_odds([1] * 6) > 0


def test_plain_and_function_words(spark):
    texts = {
        "The well-known (old) house, l'eau isn't «far».": (7, 1),
        "the### and$$$ | | a1 b_c --": (0, 0),
        "क्षेत्र и слово": (3, 0),
        None: (0, 0),
        "x" * 100_000 + "1 " + "of " * 1000: (1000, 1000),
    }
    rows = quality.text_features(documents(spark, [(i, t, *[None] * 5) for i, t in enumerate(texts)]), F.col("text"))
    found = {r[0]: r[1:] for r in rows.select("doc_id", "_features.n_plain_words", "_features.n_function_words").collect()}
    assert found == dict(enumerate(texts.values()))


ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secret_digest(text: str) -> str:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)).encode()).hexdigest()


# Invented credentials.
SECRETS = [
    'x API_KEY: "abcdef12" é😀 token=ab secret:token = "xyz12345" password=a',
    "AKIA" + "A" * 16 + " AKIAAKIA AKIA" + "B" * 17 + " " + "a" * 24 + "g" + "b" * 23 + "😀" + "c" * 30,
    "deadbeef" * 3000 + " secret=zzzzzzzz " * 50,
]


def test_secret_positions(spark, work_dir):
    rows = [*odd_documents(), *[(100 + i, t, *[None] * 5) for i, t in enumerate(SECRETS)], (None, SECRETS[0], *[None] * 5)]
    found = secrets.document_secrets(spark, save(documents(spark, rows), work_dir)).collect()
    assert Counter((r["doc_id"], r["base_sha256"]) for r in found) == Counter((r[0], secret_digest(r[1] or "")) for r in rows)


def test_trigram_queries_hold_in_matches():
    assert secrets.trigram_query("[0-9a-f]+") == []
    (options,) = secrets.trigram_query(secrets.BASE_RULES[0].pattern)
    for name in ("password", "Passwd", "secret", "TOKEN", "api_key", "apikey"):
        assert any(all(t in f"{name}=".lower() for t in option) for option in options)


def test_redaction_keeps_everything_else(spark):
    rows = [(1, f"before {SECRETS[0]} after", "s", *[None] * 4), (2, "plain", "s", *[None] * 4)]
    out = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, rows)).collect()}
    assert out[2] == "plain"
    assert out[1] == 'before x [secret]" é😀 token=ab secret:token = "xyz12345" password=a after'


def test_redaction_removes_whole_private_keys(spark):
    # Invented keys: random base64 lines, not taken from any real key.
    rnd = random.Random(4)
    body = ["".join(rnd.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 22)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    keys = {
        "whole": "\n".join([begin, *body, end]),
        "encrypted": "\r\n".join([begin, *fields, *body, end]),
        "escaped": "\\n".join([begin, *body, end]),
        "pgp": "\n".join([begin.replace("RSA", "PGP").replace("KEY", "KEY BLOCK"), "", *body, "=aB3d", end.replace("RSA", "PGP").replace("KEY", "KEY BLOCK")]),
        "no end": "\n".join([begin, *body]),
        "encrypted, no end": "\n".join([begin, *fields, *body]),
        "quoted, no end": "\n> ".join([begin, *body]),
        "header only": begin,
    }
    rows = [(i, f"before {k}\nafter - that", "s", *[None] * 4) for i, k in enumerate(keys.values())]
    rows += [(100, f"{keys['whole']} and {keys['whole']}.", "s", *[None] * 4), (101, begin + "- " * 200_000, "s", *[None] * 4)]
    out = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, rows)).collect()}
    assert {k: out[i] for i, k in enumerate(keys)} == dict.fromkeys(keys, "before [secret]\nafter - that")
    assert out[100] == "[secret] and [secret]."
    assert out[101] == "[secret]" + "- " * 200_000


def test_licences(spark, work_dir):
    lines = {
        1: ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        2: ("released under the mit license", ["mit"]),
        3: ("the idea of the license", []),
        4: ("You may redistribute it under the terms of the GNU General Public License as published", ["gpl"]),
        5: ("This work is licensed under the GNU General Public License, version 2.", ["gpl-2.0"]),
        6: ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
        7: ("Distributed under the GNU GPL v3.", ["gpl-3.0"]),
        8: ("redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ["lgpl"]),
        9: ("redistribute it and/or modify it under the terms of the GNU Affero General Public License", ["agpl"]),
        10: ("Permission to use, copy, modify, and distribute this software for any purpose is hereby granted", ["isc"]),
        11: ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"]),
        12: ("The photos are licensed under CC BY-SA 4.0.", ["cc-by-sa"]),
        13: ("Licensed under CC BY 4.0.", ["cc-by"]),
        14: ("To the extent possible under law, Ann has waived all copyright and related or neighboring rights to it", ["cc0"]),
        15: ("an old song in the public domain", []),
    }
    rows = [(k, f"{prose(k, 30)}\n{line}\n{prose(k + 9, 30)}", *[None] * 5) for k, (line, _) in lines.items()]
    rows += [(r[0] and r[0] + 100, *r[1:]) for r in odd_documents()]
    found = licenses.document_licenses(spark, save(documents(spark, rows), work_dir)).collect()
    assert len(found) == len(rows)
    families = {r["doc_id"]: r["families"] for r in found}
    assert {k: families[k] for k in lines} == {k: want for k, (_, want) in lines.items()}
    assert all(not v for k, v in families.items() if k not in lines)


def test_licence_filter_passes_every_notice():
    texts = [t for family, notices in licenses.NOTICES.items() if family != licenses.PROSE for t in notices]
    assert [t for t in texts if not re.search(licenses.STEMS, t)] == []


URLS = {
    "HTTP://www.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "http://badexample.net/fr/": ("badexample.net", "/fr/", "net/fr/", "block"),
    "https://listed.org/page.html#top": ("listed.org", "/page.html", None, "block"),
    "https://www.listed.org/page/": ("www.listed.org", "/page/", None, "block"),
    "https://other.org": ("other.org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("listed", [["https://listed.org/page", None, "x"], []])
def test_url_filter(spark, listed):
    rules = [
        urls.HostRule("com", "/", "allow"),
        urls.HostRule("example.com", "/en/", "block"),
        urls.HostRule("www.example.com", "/en/", "allow"),
        urls.HostRule("net", "/fr/", "block"),
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, host string")
    blocked = spark.createDataFrame([(u,) for u in listed], "url string")
    found = urls.filter_urls(pages, blocked, rules, key="page_id").collect()
    want = [w if listed or w[2] else (*w[:3], "allow") for w in URLS.values()]
    assert sorted((r["row"]["page_id"], *r[1:5]) for r in found) == sorted((i, *w) for i, w in enumerate(want) for _ in "ab")


def test_empty_tables(spark, work_dir):
    folder = save(documents(spark, []), work_dir)
    for job in (quality.document_quality, secrets.document_secrets, licenses.document_licenses):
        assert job(spark, folder).collect() == []
