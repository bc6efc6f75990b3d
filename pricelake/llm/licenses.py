"""Licence scans with a trained paragraph classifier.

A multinomial logistic regression on word n-grams tells licence families from
each other and from ordinary prose.  It is trained on short public notices,
cut and thinned in many ways.  A paragraph that looks like a licence but is
less certain than nearly all held-out notices gets the family ``unknown``.  A
prediction is confirmed when most of the words of one of the family's notices
stand in the paragraph.

Every notice has a stem such as ``licens`` or ``permission``, so a line without
one is prose.  The n-grams of the other lines are joined with the tables of
trained weights and of notices, a few hundred rows each.

Edge cases: a NULL or empty text has no licences; repeated rows are scanned
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import read_documents

PROSE, UNKNOWN = "prose", "unknown"
# Short notices as their licences or stewards publish them, and sentences that only share their words.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Use of this source code is governed by an MIT-style license",
    ),
    # The grant is the same in all versions.
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This work is licensed under the GNU General Public License.",
        "Distributed under the GNU GPL.",
    ),
    "gpl-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "Distributed under the GNU GPL v2.",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU GPL v3.",
    ),
    "lgpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "This library is licensed under the GNU Lesser General Public License.",
        "Distributed under the GNU LGPL.",
    ),
    "agpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "This work is licensed under the GNU Affero General Public License.",
        "Distributed under the GNU AGPL.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Released under CC0 1.0 Universal.",
        "Dedicated to the public domain under CC0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    UNKNOWN: (
        "All rights reserved. Licensed under the terms of the accompanying license agreement",
        "This work is licensed under its own license",
        "Released under a custom license. See the license file for the terms",
    ),
    PROSE: (
        "the driver showed a license and a copy of the terms of the sale",
        "this is the general version of the work and the public may obtain it free of charge",
        "the form is in use at the source and you may modify it with permission",
        "a person with permission to enter the file room of the public library",
        "the idea of the license",
        "she lost her license and asked for permission",
        "the terms of the agreement were released in version 2.0",
        "the song is in the public domain and was dedicated to the author",
    ),
}
FAMILIES = tuple(NOTICES)
CONFIRMED = 0.6
# Every notice above has one of these.
STEMS = r"(?i)licen[cs]|permission|redistribut|rights reserved|\b[al]?gpl|\bcc0\b|\bcc[ -]by\b|neighbou?ring rights|public domain"
NOT_A_WORD = r"[^a-z0-9.]+|\.(?![0-9])"


def notice_words(text: str) -> list[str]:
    return [w for w in re.split(NOT_A_WORD, text.lower()) if w]


def ngrams(words: list[str]) -> list[str]:
    """Distinct words and word pairs; single words of three letters or less are too common to tell anything."""
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return sorted({w for w in words if len(w) > 3} | set(pairs) | ({"mit", "bsd", "gnu", "gpl", "isc", "cc0"} & set(words)))


def _variants(words: list[str]) -> list[list[str]]:
    """A notice as texts quote it: whole, in halves, and with single words or every third word missing."""
    half = len(words) // 2
    thinned = [words[:i] + words[i + 1 :] for i in range(len(words))]
    thirds = [[w for i, w in enumerate(words) if i % 3 != k] for k in range(3)]
    return [words, words, words[: half + 2], words[half - 2 if half > 2 else 0 :], *thinned, *thirds]


class LicenseModel:
    """Weights by n-gram and family, intercepts, and the certainty below which a family is ``unknown``."""

    def __init__(self, weights: dict[str, list[float]], intercepts: list[float], least: float):
        self.weights, self.intercepts, self.least = weights, intercepts, least

    def probabilities(self, grams: list[str]) -> list[float]:
        logits = [b + sum(self.weights[g][k] for g in grams if g in self.weights) for k, b in enumerate(self.intercepts)]
        top = max(logits)
        parts = [math.exp(x - top) for x in logits]
        return [p / sum(parts) for p in parts]


@lru_cache(maxsize=1)
def train(steps: int = 60, rate: float = 0.5, decay: float = 1e-4) -> LicenseModel:
    """Gradient descent on four fifths of the notices' variants; the least certainty is the one that is right most often on the rest."""
    cut = [
        (v, k, v == whole)
        for k, family in enumerate(FAMILIES)
        for whole in map(notice_words, NOTICES[family])
        for v in _variants(whole)
    ]
    owners = {}
    for v, k, _ in cut:
        owners.setdefault(tuple(v), set()).add(k)
    # What is left of a notice may fit another family too, such as one without its version; that teaches nothing.
    examples = [(ngrams(v), k) for v, k, whole in cut if whole or len(owners[tuple(v)]) == 1]
    held_out, learn = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    place = {g: i for i, g in enumerate(dict.fromkeys(g for grams, _ in examples for g in grams))}
    weights = np.zeros((len(place), len(FAMILIES)))
    intercepts = np.zeros(len(FAMILIES))
    intercepts[FAMILIES.index(PROSE)] = 2.0
    rows = [(np.array([place[g] for g in grams]), k) for grams, k in learn]
    for step in range(steps):
        pace = rate / (1 + step / 10)
        for own, k in rows:
            logits = intercepts + weights[own].sum(0)
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[k] -= 1
            weights[own] -= pace * (error / math.sqrt(len(own)) + decay * weights[own])
    model = LicenseModel({g: weights[i].tolist() for g, i in place.items()}, intercepts.tolist(), 0.0)
    judged = []
    for grams, k in held_out:
        p = model.probabilities(grams)
        best = max(range(len(p)), key=p.__getitem__)
        if FAMILIES[best] not in (PROSE, UNKNOWN):
            judged.append((p[best], 1 if best == k else -1))
    model.least = max((t / 100 for t in range(50, 100, 5)), key=lambda t: (sum(n for p, n in judged if p >= t), t))
    return model


def _inline(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small constant table."""
    values = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(values))


def line_grams(lines: DataFrame) -> DataFrame:
    """Distinct words and word pairs of every ``line``: ``row_id``, ``place``, ``gram``."""
    split = lines.select("row_id", "place", F.array_remove(F.split(F.lower("line"), NOT_A_WORD), "").alias("w"))
    following = F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1)))
    pairs = F.zip_with("w", following, lambda a, b: F.concat(a, F.lit(" "), b))
    return split.select("row_id", "place", F.explode(F.array_union("w", F.array_compact(pairs))).alias("gram"))


def license_paragraphs(texts: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence lines of ``texts`` (``row_id``, ``text``): ``row_id``, ``place``, ``family``, ``p``, ``confirmed``."""
    spark = texts.sparkSession
    weights = _inline(spark, [{"gram": g, "w": w} for g, w in model.weights.items()], "gram:string,w:array<double>")
    notices = [
        {"gram": g, "notice": f"{family} {n}", "share": 1 / len(grams)}
        for family in FAMILIES
        for n, notice in enumerate(NOTICES[family])
        for grams in [ngrams(notice_words(notice))]
        for g in grams
    ]
    notices = _inline(spark, notices, "gram:string,notice:string,share:double")

    found = texts.where(F.col("text").rlike(STEMS)).select("row_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    grams = line_grams(found.where(F.col("line").rlike(STEMS)))
    logits = [F.lit(b) + F.sum(F.col("w")[k]) for k, b in enumerate(model.intercepts)]
    scored = grams.join(F.broadcast(weights), "gram").groupBy("row_id", "place").agg(F.array(*logits).alias("logits"))
    alike = (
        grams.join(F.broadcast(notices), "gram")
        .groupBy("row_id", "place", "notice")
        .agg(F.sum("share").alias("share"))
        .groupBy("row_id", "place", F.substring_index("notice", " ", 1).alias("family"))
        .agg((F.max("share") >= CONFIRMED).alias("same"))
        .where("same")
    )
    top = F.array_max("logits")
    judged = scored.select(
        "row_id",
        "place",
        F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("logits", top).cast("int")).alias("family"),
        (1 / F.aggregate(F.transform("logits", lambda v: F.exp(v - top)), F.lit(0.0), lambda a, v: a + v)).alias("p"),
    ).where(F.col("family") != PROSE)
    return judged.join(alike, ["row_id", "place", "family"], "left").select(
        "row_id",
        "place",
        F.when(F.col("p") < model.least, UNKNOWN).otherwise(F.col("family")).alias("family"),
        "p",
        (F.coalesce("same", F.lit(False)) & (F.col("p") >= model.least) & (F.col("family") != UNKNOWN)).alias("confirmed"),
    )


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Licences of every document: ``row`` (the kept input columns) and ``licenses``, its paragraphs in order."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    paragraphs = license_paragraphs(docs.select(row_id, docs[text].alias("text")), train())
    per_row = paragraphs.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "family", "p", "confirmed"))).alias("licenses")
    )
    rows = docs.select(row_id, F.struct(*[docs[c] for c in (keep or docs.columns)]).alias("row"))
    none = F.array().cast(per_row.schema["licenses"].dataType)
    return rows.join(per_row, "row_id", "left").select("row", F.coalesce("licenses", none).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence paragraphs and confirmed families of every document."""
    found = scan_licenses(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"])
    confirmed = F.filter("licenses", lambda x: x["confirmed"])
    families = F.array_sort(F.array_distinct(F.transform(confirmed, lambda x: x["family"])))
    return found.select("row.doc_id", F.size("licenses").alias("n_paragraphs"), families.alias("families"), "licenses")
