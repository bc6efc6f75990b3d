"""Secret scans through a trigram index.

Every rule is a regular expression.  From each expression the trigrams that
any match must contain are derived as an AND of ORs of ANDs; an inverted index
of just those trigrams (folded to lower case) gives the documents that can
match, and only these are searched with the expression.  A rule without a
mandatory trigram searches every text.

Edge cases: a NULL or empty text has no secrets and the digest of an empty
string; repeated rows are scanned alike; rows without an id keep a key of
their own derived from the text; an empty table gives an empty result.
"""

from __future__ import annotations

import re._parser as regex_tree
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import read_documents

MAX_LITERALS = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the group whose length must reach ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]+", min_length=24),
)
# A private key reaches to its END line.  Where that is cut off, it is the header fields and the base64 lines, which may
# be quoted, commented or escaped; a last short line counts if it has nothing else on it.
KEY_GAP = r"""(?:[\s"'`+>|#*/,;&]|\\+[nrt]?)*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n\\]*+)*+"
    rf"(?:(?:{KEY_GAP}[A-Za-z0-9+/=]{{20,}}+)++"
    rf"""(?:{KEY_GAP}[A-Za-z0-9+/=]++(?=[\x20\t\r]*(?:\n|\\|["'`]|$)))?+)?+)"""
)
# Published formats of common credentials, beyond the three general kinds.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _literals(item) -> set[str] | None:
    """The few strings that a part of an expression can match, or None for anything else."""
    op, arg = str(item[0]), item[1]
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in arg) and len(arg) <= 6:
        return {chr(a).lower() for _, a in arg}
    if op == "SUBPATTERN":
        return _joined(arg[-1])
    if op == "BRANCH":
        parts = [_joined(branch) for branch in arg[1]]
        return None if None in parts else set().union(*parts)
    if op == "MAX_REPEAT" and arg[1] <= 2:
        once = _joined(arg[2])
        return once and set().union(*({"".join(p) for p in product(once, repeat=n)} for n in range(arg[0], arg[1] + 1)))
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        found = _literals(item)
        if found is None or len(out) * len(found) > MAX_LITERALS:
            return None
        out = {a + b for a in out for b in found}
    return out


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams that every match holds: all clauses; of a clause one option; of an option all trigrams.

    Neighbouring parts that match a few fixed strings are joined; a part that
    can match anything else ends the run.  A run in which some string is
    shorter than three characters demands nothing.
    """
    runs, run = [], {""}
    for item in [*regex_tree.parse(pattern), None]:
        found = _literals(item) if item else None
        if found and len(run) * len(found) <= MAX_LITERALS:
            run = {a + b for a in run for b in found}
        else:
            runs.append(run)
            run = found or {""}
    clauses = []
    for run in runs:
        if min(map(len, run)) >= 3:
            options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted(sorted(o) for o in options if not any(other < o for other in options)))
    return clauses


def trigram_postings(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The inverted index (``trigram``, ``key``) of the trigrams that the rules ask for."""
    needed = sorted({t for r in rules for clause in trigram_query(r.pattern) for option in clause for t in option})
    grams = F.array(*[F.lit(t) for t in needed]).cast("array<string>")
    return texts.select("key", F.lower("text").alias("folded")).select(
        F.explode(F.filter(grams, lambda t: F.contains(F.col("folded"), t))).alias("trigram"), "key"
    )


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Postings intersected: per document key the kinds of the indexed rules that can match."""

    def holds(rule: Rule) -> Column:
        result = F.lit(True)
        for clause in trigram_query(rule.pattern):
            options = F.lit(False)
            for option in clause:
                options |= F.size(F.array_intersect("grams", F.array(*map(F.lit, option)))) == len(option)
            result &= options
        return result

    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = postings.groupBy("key").agg(F.collect_set("trigram").alias("grams"))
    kinds = F.array_compact(F.array(*[F.when(holds(r), r.kind) for r in indexed])).cast("array<string>")
    return found.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (kind, start, stop), in code points.

    The text between matches and the matches themselves, in turn, give the
    positions; matches whose group is too short are dropped afterwards.
    """
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("hit"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int,size:int>>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("stop"), F.length(part["value"]).alias("size"))
        return F.struct(
            end.alias("at"),
            F.when(F.length(part["value"]) >= rule.min_length, F.array_append(acc["spans"], span))
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    spans = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    return F.transform(
        spans, lambda s: F.struct(F.lit(rule.kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))
    )


def scan_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Secrets of every document: ``row`` (the kept input columns and the text) and one array of spans per kind."""
    kept = list(keep or docs.columns)
    rows = docs.select(
        F.coalesce(docs[key].cast("string"), F.concat(F.lit("~"), F.xxhash64(docs[text]))).alias("key"),
        F.struct(*[docs[c] for c in kept], *[docs[text] for _ in range(text not in kept)]).alias("row"),
    )
    full = F.coalesce(F.col("row")[text], F.lit("")).alias("text")
    found = candidates(trigram_postings(rows.select("key", full), rules), rules)
    joined = rows.join(found.hint("shuffle_hash"), "key", "left").select("row", full, "kinds")
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    spans = []
    for rule in rules:
        possible = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        sure = rf"[0-9a-f]{{{rule.min_length}}}" if rule.pattern == r"[0-9a-f]+" else rule.pattern
        found_here = F.when(possible & F.col("text").rlike(sure), rule_spans(F.col("text"), rule))
        spans.append(found_here.otherwise(none).alias(rule.kind))
    return joined.select("row", *spans)


def spans_text(kinds: Sequence[str]) -> Column:
    """The spans of several kinds as ``kind:start:end``, by start, then in the order of ``kinds``."""
    order = [
        F.transform(F.col(k), lambda s, n=n: F.struct(s["start"], F.lit(n).alias("n"), s["kind"], s["stop"]))
        for n, k in enumerate(kinds)
    ]
    return F.array_join(
        F.transform(F.sort_array(F.concat(*order)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = scan_secrets(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"])
    base = [r.kind for r in BASE_RULES]
    return found.select(
        "row.doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text([r.kind for r in RULES]).alias("spans"),
    )


def redact_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; other columns as they are."""
    found = scan_secrets(docs, key, text)
    ordered = F.sort_array(
        F.concat(*[F.transform(F.col(r.kind), lambda s: F.struct(s["start"], s["stop"])) for r in RULES])
    )
    full = F.col("_text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        inside = s["start"] < acc["at"]
        gap = F.substring(full, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.concat(acc["out"], gap, F.when(inside, "").otherwise(mark)).alias("out"),
        )

    cleaned = F.aggregate(
        F.col("_spans"), start, step, lambda a: F.concat(a["out"], F.substring(full, a["at"] + 1, F.length(full)))
    )
    return found.select("row", F.col(f"row.{text}").alias("_text"), ordered.alias("_spans")).select(
        *[
            (F.when(F.size("_spans") > 0, cleaned).otherwise(full) if c == text else F.col(f"row.`{c}`")).alias(c)
            for c in docs.columns
        ]
    )
