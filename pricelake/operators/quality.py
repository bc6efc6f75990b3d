"""Data-quality checks.

Each check returns a DataFrame of violations; an empty result means the
check passes.  ``failures`` counts are derived from these frames (see
:func:`check_suite`).  NULL handling follows each check's documented rule;
several checks treat NULL as passing, a few treat it as a value.

Order-based checks run per group.  :func:`sequential_violations` also
splits the ordering key into buckets and carries each bucket's edge value
to its neighbour, so even one huge group (a whole topic partition) is
spread over many tasks.  :func:`exclusive_range_violations` works on one
row per range and is meant to be partitioned (for example by ticker).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.sessions import epoch_micros


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (NaN is a value)."""
    return df.filter(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, values: Iterable, value_alias: str = "value") -> DataFrame:
    """Each distinct non-null value outside ``values`` with its row count ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias(value_alias))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def range_predicate(column: str | Column, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """True for a row inside the bounds; either bound is optional."""
    c = F.col(column) if isinstance(column, str) else column
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= F.lit(min_value)) if inclusive else (c > F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((c <= F.lit(max_value)) if inclusive else (c < F.lit(max_value)))
    return ok


def accepted_range_violations(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside the bounds.  NULL passes (the predicate is unknown, not false)."""
    return df.filter(~range_predicate(column, min_value, max_value, inclusive))


def unique_violations(df: DataFrame, column: str, value_alias: str | None = None) -> DataFrame:
    """Each repeated non-null value with its count ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(value_alias or column))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def unique_combination_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each repeated tuple of ``columns`` (NULLs group together) with ``n_records``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def not_accepted_values_violations(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Each distinct value on the deny list that occurs, with ``n_records``."""
    return (
        df.filter(F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def expression_violations(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is false; a NULL outcome passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~pred)


def not_empty_string_violations(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming by default).  NULL passes."""
    c = F.col(column)
    return df.filter(~c.rlike(r"\S") if trim_whitespace else c == F.lit(""))


def at_least_one_violations(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with no non-null value of ``column``, with their row count ``n_rows``.

    Ungrouped, an empty table fails (one row with ``n_rows`` 0).
    """
    if group_by:
        return (
            df.groupBy(*group_by)
            .agg(F.count(column).alias("_nn"), F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("_nn") == 0)
            .drop("_nn")
        )
    return df.agg(F.count(column).alias("_nn"), F.count(F.lit(1)).alias("n_rows")).filter(F.col("_nn") == 0).drop("_nn")


def not_constant_violations(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-null values take exactly one distinct value (all-NULL passes).

    Returns the group keys, the single value and the group's row count ``n_rows``.
    """
    return (
        df.groupBy(*group_by)
        .agg(
            F.count_distinct(column).alias("_distinct"),
            F.min(column).alias(column),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("_distinct") == 1)
        .drop("_distinct")
    )


def not_null_proportion_violations(df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-null values is outside ``[at_least, at_most]``."""
    prop = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    return (
        df.groupBy(*group_by)
        .agg(prop.alias("not_null_proportion"))
        .filter((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))
    )


def relationship_violations(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Child rows with a non-null key that has no parent row (after each side's filter)."""
    if from_condition is not None:
        child = child.filter(from_condition)
    if to_condition is not None:
        parent = parent.filter(to_condition)
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def exclusive_range_violations(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Ranges that are inverted, zero-length (unless allowed), NULL-bounded, or that
    overlap / gap the next range in (lower, upper) order within the partition.

    ``gaps``: 'allowed' needs upper <= next lower, 'not_allowed' needs
    upper = next lower, 'required' needs upper < next lower.
    ``tie_breakers`` order ranges with equal bounds, so which of them is
    reported does not depend on how the rows happened to be sorted.
    """
    w = Window.partitionBy(*partition_by).orderBy(
        F.col(lower).asc_nulls_last(), F.col(upper).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers]
    )
    df = df.withColumn("next_lower_bound", F.lead(lower).over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull()
    )
    up, nxt = F.col(upper), F.col("next_lower_bound")
    if gaps == "allowed":
        next_bad = up > nxt
    elif gaps == "not_allowed":
        next_bad = up != nxt
    elif gaps == "required":
        next_bad = up >= nxt
    else:
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    inverted = (F.col(lower) >= up) if not zero_length_range_allowed else (F.col(lower) > up)
    bad = (
        F.col(lower).isNull()
        | up.isNull()
        | F.coalesce(inverted, F.lit(False))
        | (~F.col("_is_last") & F.coalesce(next_bad, F.lit(False)))
    )
    return df.filter(bad).drop("_is_last")


def sequential_violations(
    df: DataFrame,
    column: str,
    interval: int = 1,
    group_by: Sequence[str] = (),
    datepart: str | None = None,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Rows whose value is not the previous value (in value order) plus ``interval``.

    The first row of a group passes; a repeated value fails once per extra
    copy (its previous value is itself).  With ``datepart`` the step is a
    time interval (``timestamp_add``).  Returns the group keys, ``column``
    and ``previous_value``, one row per failing row.

    Copies of a value are counted first (a partial aggregation that combines
    map-side), so a heavily repeated value never reaches one task as rows.
    The distinct values are split into buckets (``bucket_width`` units,
    microseconds for timestamps); ``lag`` runs within each bucket and the
    first value of a bucket takes the previous non-empty bucket's maximum
    from a small per-bucket table.
    """
    keys = list(group_by)
    values = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_copies"))
    numeric = epoch_micros(F.col(column)) if datepart else F.col(column)
    rows = values.withColumn("_bucket", F.floor(numeric / F.lit(bucket_width)).cast("long"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(column)
    rows = rows.withColumn("previous_value", F.lag(column).over(within))
    edges = rows.groupBy(*keys, "_bucket").agg(F.max(column).alias("_bucket_max"))
    edges = edges.withColumn(
        "_carry", F.lag("_bucket_max").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).select(*keys, "_bucket", "_carry")
    edges = edges.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col("_bucket").alias("_e_bucket"), "_carry")
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in keys] + [F.col("_bucket") == F.col("_e_bucket")]
    heads = rows.filter(F.col("previous_value").isNull()).join(edges, cond, "inner")
    heads = heads.withColumn("previous_value", F.col("_carry")).drop(
        "_carry", "_e_bucket", *[f"_e_{k}" for k in keys]
    )
    distinct_rows = rows.filter(F.col("previous_value").isNotNull()).unionByName(heads)

    def step(prev: Column) -> Column:
        return F.timestamp_add(datepart, F.lit(interval), prev) if datepart else prev + F.lit(interval)

    jumps = distinct_rows.filter(F.col("previous_value").isNotNull() & (F.col(column) != step(F.col("previous_value"))))
    out = jumps.select(*keys, column, "previous_value")
    repeats = values.filter((F.col("_copies") > 1) & (F.col(column) != step(F.col(column))))
    extra = repeats.select(
        *keys,
        column,
        F.col(column).alias("previous_value"),
        F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy"),
    ).drop("_copy")
    return out.unionByName(extra)


def side_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """Row counts of two tables per group, from one aggregation over their tagged union.

    No join: both sides are projected to the group columns, tagged, unioned
    and counted with conditional counts.  A group absent on one side has a
    count of 0 there; group keys compare NULL-safely.
    """
    keys = list(group_by)
    tagged = a.select(*keys, F.lit(0).alias("_side")).unionByName(b.select(*keys, F.lit(1).alias("_side")))
    counts = [F.count_if(F.col("_side") == 0).alias(names[0]), F.count_if(F.col("_side") == 1).alias(names[1])]
    return tagged.groupBy(*keys).agg(*counts) if keys else tagged.agg(*counts)


def equal_rowcount_violations(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Groups whose row counts differ: count_a, count_b and |difference|.

    By default a group present on one side only passes (its difference is
    treated as 0).  ``strict=True`` counts the missing side as 0 rows.
    """
    counts = side_counts(a, b, group_by, ("count_a", "count_b"))
    diff = F.abs(F.col("count_a") - F.col("count_b"))
    if not strict:
        # A group is compared only when both sides hold it under a non-NULL key.
        both = (F.col("count_a") > 0) & (F.col("count_b") > 0)
        for k in group_by:
            both = both & F.col(k).isNotNull()
        diff = F.when(both, diff).otherwise(F.lit(0))
    return counts.withColumn("difference", diff.cast("bigint")).filter(F.col("difference") > 0)


def fewer_rows_violations(model: DataFrame, compare: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups where the model does not hold strictly fewer rows than the compare model.

    ``failures`` is the excess, or 1 on a tie.  A group on one side only passes.
    """
    counts = side_counts(model, compare, group_by, ("count_model", "count_compare"))
    both = F.lit(True)
    if group_by:
        both = (F.col("count_model") > 0) & (F.col("count_compare") > 0)
        for k in group_by:
            both = both & F.col(k).isNotNull()
    failures = (
        F.when(~both, F.lit(0))
        .when(F.col("count_model") > F.col("count_compare"), F.col("count_model") - F.col("count_compare"))
        .when(F.col("count_model") == F.col("count_compare"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return counts.withColumn("failures", failures.cast("bigint")).filter(F.col("failures") > 0)


def cardinality_violations(a: DataFrame, column: str, b: DataFrame, field: str, value_alias: str | None = None) -> DataFrame:
    """(value, count) pairs present on only one side, tagged a_minus_b / b_minus_a."""
    name = value_alias or column
    ca = a.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n_records"))
    cb = b.groupBy(F.col(field).alias(name)).agg(F.count(F.lit(1)).alias("n_records"))
    return ca.subtract(cb).select(F.lit("a_minus_b").alias("side"), "*").unionByName(
        cb.subtract(ca).select(F.lit("b_minus_a").alias("side"), "*")
    )


def equality_violations(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Symmetric set difference of two tables, tagged a_minus_b / b_minus_a.

    Columns are compared by name; numeric columns are rounded to
    ``precision`` decimals first when given.  Duplicates collapse (set
    semantics) and NULL equals NULL.
    """
    cols = list(compare_columns) if compare_columns else [c for c in a.columns if c not in set(exclude_columns)]
    extra = [] if compare_columns else [c for c in b.columns if c not in a.columns and c not in set(exclude_columns)]
    if extra:
        raise ValueError(f"columns missing from the first table: {extra}")
    missing = [c for c in cols if c not in b.columns]
    if missing:
        raise ValueError(f"columns missing from the compare model: {missing}")

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            dtype = dict(df.dtypes)[c]
            if precision is not None and dtype in ("double", "float") or (precision is not None and dtype.startswith("decimal")):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    pa, pb = prep(a), prep(b)
    return pa.subtract(pb).select(F.lit("a_minus_b").alias("side"), *cols).unionByName(
        pb.subtract(pa).select(F.lit("b_minus_a").alias("side"), *cols)
    )


def recency_violations(df: DataFrame, field: str, as_of: Column, datepart: str, interval: int, group_by: Sequence[str] = (), ignore_time_component: bool = False) -> DataFrame:
    """Groups whose latest ``field`` is before ``as_of`` minus ``interval`` ``datepart`` units.

    Returns the group keys, ``latest`` and ``threshold``; an empty table passes.
    """
    latest = F.max(F.to_date(field)) if ignore_time_component else F.max(field)
    agg = df.groupBy(*group_by).agg(latest.alias("latest")) if group_by else df.agg(latest.alias("latest"))
    threshold = F.timestamp_add(datepart, F.lit(-interval), as_of)
    if ignore_time_component:
        threshold = F.to_date(threshold)
    return agg.withColumn("threshold", threshold).filter(F.col("latest") < F.col("threshold"))


@dataclass(frozen=True)
class RowCheck:
    """A row-level check fused into one pass over its table.

    ``failing`` is true for a failing row; ``where`` restricts the check to
    the rows it keeps.  ``distinct_values`` turns the failure count into the
    number of distinct failing values of ``column`` (the accepted-values
    convention).  A check warns when failures exceed ``warn_after`` and
    errors when they exceed ``error_after``.
    """

    table_name: str
    check_name: str
    column_name: str
    failing: Column
    distinct_values: bool = False
    warn_after: int = 0
    error_after: int = 0
    where: Column | None = None

    def failing_rows(self) -> Column:
        return self.failing if self.where is None else (self.where & self.failing)


def check_suite(tables: dict[str, DataFrame], checks: Sequence[RowCheck]) -> DataFrame:
    """Run many row checks with one aggregation per table.

    Catalyst does not fuse separate queries, so the checks of one table are
    evaluated as conditional counts in a single ``agg`` and then unpivoted.
    Returns table_name, check_name, column_name, failures, should_warn,
    should_error (a check warns / errors when failures exceed its
    threshold; default 0).
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    by_table: dict[str, list[tuple[int, RowCheck]]] = {}
    for i, chk in enumerate(checks):
        by_table.setdefault(chk.table_name, []).append((i, chk))
    for table_name, items in by_table.items():
        df = tables[table_name]
        aggs = []
        for i, chk in items:
            failing = F.coalesce(chk.failing_rows(), F.lit(False))
            if chk.distinct_values:
                aggs.append(F.count_distinct(F.when(failing, F.col(chk.column_name))).alias(f"c{i}"))
            else:
                aggs.append(F.count_if(failing).alias(f"c{i}"))
        counts = df.agg(*aggs)
        stack = ", ".join(f"{i}, c{i}" for i, _ in items)
        parts.append(counts.selectExpr(f"stack({len(items)}, {stack}) as (check_id, failures)"))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    meta = spark.createDataFrame(
        [(i, c.table_name, c.check_name, c.column_name, c.warn_after, c.error_after) for i, c in enumerate(checks)],
        "check_id int, table_name string, check_name string, column_name string, warn_after long, error_after long",
    )
    return (
        unioned.join(F.broadcast(meta), "check_id")
        .select(
            "check_id",
            "table_name",
            "check_name",
            "column_name",
            F.col("failures").cast("bigint").alias("failures"),
            (F.col("failures") > F.col("warn_after")).alias("should_warn"),
            (F.col("failures") > F.col("error_after")).alias("should_error"),
        )
        .orderBy("check_id")
        .drop("check_id")
    )
