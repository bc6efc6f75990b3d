"""Document quality by weak supervision.

Simple rules look at one property of a text each and vote *good*, *bad* or
abstain.  Expectation-maximisation over the votes of the whole corpus
estimates how often each rule gives each vote on good and on bad documents,
and a document's verdict is the posterior probability of *good* under those
rates.  No labels are used.

Edge cases: a NULL, empty or blank text has no words and fails the base rules;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import materialize, read_documents, words

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (GOOD, ABSTAIN, BAD)
WINDOW = 5

FEATURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_sentence_ends",
    "n_plain_words",
    "n_function_words",
)

# A whole word of letters, with inner apostrophes or hyphens and with quotes, brackets or punctuation around it.
PLAIN_WORD = (
    r"(?<![^\x20\x09-\x0D])[\"'“„«(]*+[\p{L}\p{M}]++(?:['’-][\p{L}\p{M}]++)*+[\"'”“»).,;:!?…。]*+(?![^\x20\x09-\x0D])"
)

# The most frequent words of running English, German, French and Spanish.
FUNCTION_WORDS = """
the of and to in a is that it for was on are as with be by this have from or not but
der die das und zu den ist nicht von mit ein eine auf für sich des dem
le la les de et un une est que qui pour dans en du pas au sur
el los las y es por con para no se del al
""".split()


def text_features(rows: DataFrame, text: Column) -> DataFrame:
    """Add a struct column ``_features`` of counts over the whole text.

    ``n_repeat_words`` counts the words inside any 5-word window that occurs
    at least twice.  Windows are compared by 64-bit hash: the hashes of a text
    that has repeats are sorted with their positions, equal neighbours mark
    repeated windows, and the gaps between marked positions give the number of
    covered words.  Each step is its own projection, so an array is built once.
    """
    hashes = F.when(
        F.size("_words") >= WINDOW,
        F.expr(
            f"transform(sequence(0, size(_words) - {WINDOW}), i -> xxhash64("
            + ", ".join(f"get(_words, i + {k})" for k in range(WINDOW))
            + "))"
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        rows.withColumn("_words", words(text))
        .withColumns({"_hashes": hashes, "_lines": lines})
        .withColumn(
            "_sorted",
            F.when(
                F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
                F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ),
        )
        .withColumn(
            "_repeats",
            F.expr(
                "sort_array(transform(filter(_sorted, (w, k) -> coalesce(w.h = get(_sorted, k - 1).h, false)"
                " or coalesce(w.h = get(_sorted, k + 1).h, false)), w -> w.i))"
            ),
        )
        .withColumn(
            "_features",
            F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                (F.length(full) - F.length(F.regexp_replace(full, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(
                    F.expr(
                        "aggregate(_repeats, struct(-5 as last, 0L as n),"
                        f" (a, p) -> struct(p as last, a.n + least({WINDOW}, p - a.last) as n), a -> a.n)"
                    ),
                    F.lit(0),
                )
                .cast("long")
                .alias("n_repeat_words"),
                F.size(F.split(full, r"[.!?。](?=[\x20\x09-\x0D]|$)")).cast("long").alias("n_sentence_ends"),
                F.regexp_count(full, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
                F.size(F.filter("_words", lambda w: F.lower(w).isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
            ),
        )
        .drop("_words", "_hashes", "_lines", "_sorted", "_repeats")
    )


def base_failed(f: str = "_features") -> Column:
    """Hard limits: fewer than 10 words, or over a fifth of the words in repeated windows."""
    n, repeated = F.col(f"{f}.n_words"), F.col(f"{f}.n_repeat_words")
    return (n < 10) | (100 * repeated > 20 * n)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes(f: str = "_features") -> dict[str, Column]:
    """One vote per rule; the thresholds leave a band in which a rule abstains.

    Repeated lines and repeated windows share one rule, since they are one
    fault.  Texts in a language without known function words get an objection
    for that, which alone rejects nothing.
    """
    c = {name: F.col(f"{f}.{name}") for name in FEATURES}
    n = F.greatest(c["n_words"], F.lit(1))
    symbols, repeats = c["n_symbols"] / n, c["n_repeat_words"] / n
    dup_lines = c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1))
    word_length, sentence = c["word_chars"] / n, n / c["n_sentence_ends"]
    plain, function = c["n_plain_words"] / n, c["n_function_words"] / n
    return {
        "symbols": _vote(symbols > 0.1, symbols < 0.03),
        "repetition": _vote((repeats > 0.2) | ((dup_lines > 0.3) & (c["n_dup_lines"] >= 3)), repeats < 0.08),
        "word_length": _vote((word_length < 2.5) | (word_length > 14), word_length.between(3, 11)),
        "sentences": _vote(sentence > 100, sentence < 60),
        "length": _vote(c["n_words"] < 10, c["n_words"] >= 30),
        "plain_words": _vote(plain < 0.7, plain > 0.85),
        "function_words": _vote(function < 0.06, function > 0.12),
    }


class VoteModel:
    """Class-conditional vote rates of each rule, and the share of good documents."""

    def __init__(self, prior: float, rates: list[dict[bool, dict[int, float]]]):
        self.prior, self.rates = prior, rates

    def log_odds(self, votes: Sequence[int]) -> float:
        return math.log(self.prior / (1 - self.prior)) + sum(
            math.log(r[True][v] / r[False][v]) for r, v in zip(self.rates, votes, strict=True)
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """The same log odds as a column expression, as a probability."""
        total = F.lit(math.log(self.prior / (1 - self.prior)))
        for r, v in zip(self.rates, votes, strict=True):
            weight = {vote: math.log(r[True][vote] / r[False][vote]) for vote in VOTES}
            total = total + F.when(v == GOOD, weight[GOOD]).when(v == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
        return 1 / (1 + F.exp(-total))


def fit_votes(
    patterns: dict[tuple[int, ...], int],
    n_rules: int,
    min_false_alarms: float = 0.02,
    prior_weight: float = 0.01,
    steps: int = 100,
) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    The share of good documents and all vote rates come from the votes.  They
    start from four good documents in five, which rules seldom object to, and
    from bad ones, which each rule finds in two cases of five.
    ``prior_weight`` is the weight of this start as a share of the corpus: just
    enough to settle which of the two classes is the good one.

    No rule counts as surer than ``min_false_alarms``: a rule that only objects
    to junk in this corpus would reject the first good text of a new kind by
    itself.  So it takes rules that agree to reject a document, and a rule that
    often objects to texts that all others approve of loses its say.
    """
    start = {True: {GOOD: 0.9, ABSTAIN: 0.08, BAD: 0.02}, False: {GOOD: 0.45, ABSTAIN: 0.15, BAD: 0.4}}
    good_share = 0.8
    model = VoteModel(good_share, [start] * n_rules)
    total = sum(patterns.values())
    pseudo = 1 + prior_weight * total
    for _ in range(steps if total else 0):
        weight = {True: 0.0, False: 0.0}
        seen = [{y: dict.fromkeys(VOTES, 0.0) for y in (True, False)} for _ in range(n_rules)]
        for votes, n in sorted(patterns.items()):
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(votes)))))
            for y, p in ((True, good), (False, 1 - good)):
                weight[y] += n * p
                for j, v in enumerate(votes):
                    seen[j][y][v] += n * p
        rates = []
        for s in seen:
            r = {y: {v: (s[y][v] + pseudo * start[y][v]) / (weight[y] + pseudo) for v in VOTES} for y in (True, False)}
            if r[True][BAD] < min_false_alarms:
                rest = (1 - min_false_alarms) / (1 - r[True][BAD])
                r[True] = {GOOD: rest * r[True][GOOD], ABSTAIN: rest * r[True][ABSTAIN], BAD: min_false_alarms}
            rates.append(r)
        model = VoteModel((weight[True] + good_share * pseudo) / (total + pseudo), rates)
    return model


def judge_quality(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Judge every document: ``row`` (the kept input columns), ``features``, ``base_failed``, ``p_good``, ``kept``.

    The texts are read once; what is kept of the input is written with the
    counts, so leave large columns out of ``keep`` where they aren't needed.
    Only the vote patterns with their counts (three votes for each of seven rules, so 2,187 rows at most)
    come to the driver.
    """
    row = F.struct(*[docs[c] for c in (keep or docs.columns)]).alias("_row")
    counted = text_features(docs.select(row, docs[text].alias("_text")), F.col("_text")).select("_row", "_features")
    counted = materialize(counted, "quality")
    votes = rule_votes()
    patterns = counted.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    model = fit_votes({tuple(r)[:-1]: r["count"] for r in patterns}, len(votes))
    good = model.posterior(list(votes.values()))
    return counted.select(
        F.col("_row").alias("row"),
        F.col("_features").alias("features"),
        base_failed().alias("base_failed"),
        good.alias("p_good"),
        (~base_failed() & (good >= 0.5)).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of every document."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    judged = judge_quality(docs, keep=["doc_id"])
    counts = [f"features.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "p_good")
