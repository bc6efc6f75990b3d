"""Run a configured list of data-quality checks of any kind over any tables.

A check is plain configuration: a table, a kind, its options, an optional row
filter and two thresholds.  Checks that judge each row on its own are counted
together in one pass over their table; the others compare rows or tables and
run as jobs of their own within the same query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators import quality as q
from pricelake.sources.tables import ntz_literal


@dataclass(frozen=True)
class Check:
    """One declared check; ``failures`` above a threshold warn or count as errors.

    ``options`` are those of the kind's function in :mod:`pricelake.operators.quality`,
    with tables given by name.  ``where`` is a SQL condition for the rows of ``table``.
    """

    table: str
    kind: str
    options: Mapping[str, Any] = field(default_factory=dict)
    where: str | None = None
    warn_after: int = 0
    error_after: int = 0


# For each kind, which rows fail.
ROW_KINDS: dict[str, Callable[..., Column]] = {
    "not_null": lambda column: F.col(column).isNull(),
    "accepted_range": lambda column, **bounds: ~q.range_predicate(column, **bounds),
    "expression": lambda predicate: ~F.expr(predicate),
    "not_empty_string": lambda column, trim_whitespace=True: ~F.col(column).rlike(r"\S") if trim_whitespace else F.col(column) == "",
}

VIOLATIONS: dict[str, Callable[..., DataFrame]] = {
    "accepted_values": q.accepted_values_violations,
    "not_accepted_values": q.not_accepted_values_violations,
    "unique": q.unique_violations,
    "unique_combination": q.unique_combination_violations,
    "at_least_one": q.at_least_one_violations,
    "not_constant": q.not_constant_violations,
    "not_null_proportion": q.not_null_proportion_violations,
    "relationships": q.relationship_violations,
    "exclusive_ranges": q.exclusive_range_violations,
    "sequential": q.sequential_violations,
    "equal_rowcount": q.equal_rowcount_violations,
    "fewer_rows": q.fewer_rows_violations,
    "cardinality": q.cardinality_violations,
    "equality": q.equality_violations,
    "recency": q.recency_violations,
}
TABLE_OPTIONS = ("parent", "compare", "b")


def checks_from(config: Iterable[Mapping[str, Any]]) -> list[Check]:
    """Checks from parsed JSON or YAML; keys other than those of :class:`Check` are options of the kind."""
    own = ("table", "kind", "where", "warn_after", "error_after")
    checks = []
    for item in config:
        options = {k: v for k, v in item.items() if k not in own}
        checks.append(Check(options=options, **{k: v for k, v in item.items() if k in own}))
    return checks


def _failures(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the number of violations of a check that compares rows or tables."""
    table = tables[check.table]
    options = {k: tables[v] if k in TABLE_OPTIONS else v for k, v in check.options.items()}
    if check.kind == "recency":
        as_of = options.pop("as_of", None) or table.agg(F.max(options["field"])).first()[0]
        options["as_of"] = ntz_literal(as_of)
    rows = table if check.where is None else table.where(check.where)
    found = VIOLATIONS[check.kind](rows, **options)
    return found.agg(F.coalesce(F.sum("failures"), F.lit(0)) if check.kind == "fewer_rows" else F.count("*"))


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check in the given order: ``table_name``, ``check_name``, ``failures``, ``should_warn``, ``should_error``."""
    checks = list(checks)
    unknown = {c.kind for c in checks} - ROW_KINDS.keys() - VIOLATIONS.keys()
    if unknown or not checks:
        raise ValueError(f"unknown kinds of checks: {sorted(unknown)}" if unknown else "no checks given")
    parts = []
    for name in dict.fromkeys(c.table for c in checks if c.kind in ROW_KINDS):
        counts = []
        for i, check in enumerate(checks):
            if check.table == name and check.kind in ROW_KINDS:
                fails = ROW_KINDS[check.kind](**check.options)
                counts.append((i, F.count_if(fails if check.where is None else F.expr(check.where) & fails)))
        once = tables[name].agg(*(count.alias(f"c{i}") for i, count in counts))
        pairs = F.array(*(F.struct(F.lit(i).alias("check"), F.col(f"c{i}").alias("failures")) for i, _ in counts))
        parts.append(once.select(F.inline(pairs)))
    parts += [
        _failures(check, tables).toDF("failures").select(F.lit(i).alias("check"), "failures")
        for i, check in enumerate(checks)
        if check.kind in VIOLATIONS
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    declared = found.sparkSession.createDataFrame(
        [(i, c.table, c.kind, c.warn_after, c.error_after) for i, c in enumerate(checks)],
        "check int, table_name string, check_name string, warn_after long, error_after long",
    )
    return found.join(F.broadcast(declared), "check").orderBy("check").select(
        "table_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") > F.col("warn_after")).alias("should_warn"),
        (F.col("failures") > F.col("error_after")).alias("should_error"),
    )
