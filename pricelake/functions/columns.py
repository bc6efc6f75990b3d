"""Column expressions: guarded arithmetic, hashing, bucketing, distance, URL parts.

All are native Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a fractional division, NULL instead of an error on 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def safe_add(fields: Sequence[Column | str]) -> Column:
    """Row-wise sum treating NULL as 0."""
    return functools.reduce(lambda a, b: a + b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_subtract(fields: Sequence[Column | str]) -> Column:
    """Left-to-right difference treating NULL as 0."""
    return functools.reduce(lambda a, b: a - b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


# Text that stands for a NULL field inside a surrogate key; keys must use this exact text to match existing keys.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def timestamp_text(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', with fractional seconds only when they are non-zero."""
    c = _col(col)
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def surrogate_key(fields: Sequence[Column | str], null_text: str = SURROGATE_KEY_NULL) -> Column:
    """Lower-case hex MD5 of the fields' text joined by '-', NULL fields replaced by ``null_text``.

    Timestamps are rendered as 'yyyy-MM-dd HH:mm:ss[.ffffff]' so keys are
    portable across engines.
    """
    parts = [F.coalesce(_col(f).cast("string"), F.lit(null_text)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def width_bucket(value: Column | str, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket number: 0 below the range, ``num_buckets + 1`` at or above its top."""
    return F.width_bucket(_col(value), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))


EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance (radius 3961 miles); ``unit`` is 'mi' or 'km'."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def _strip_schemes(col: Column, schemes: Sequence[str]) -> Column:
    out = col
    for s in schemes:
        out = F.replace(out, F.lit(s), F.lit(""))
    return out


def url_host(col: Column | str) -> Column:
    """Host of a URL: schemes removed, then cut at the first '/' and the first '?'; a port stays."""
    rest = _strip_schemes(_col(col), ["android-app://", "http://", "https://"])
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(col: Column | str) -> Column:
    """Path of a URL without leading slash or query string; a '#fragment' stays.

    A URL without '/' but with '?' has an empty path; one with neither is
    returned whole.
    """
    rest = _strip_schemes(_col(col), ["http://", "https://"])
    slash = F.instr(rest, "/")
    after = F.when(slash > 0, F.substr(rest, slash + 1)).when(F.instr(rest, "?") > 0, F.lit("")).otherwise(rest)
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(col: Column | str, name: str) -> Column:
    """Text after the first ``name=`` up to the next '&'; '' becomes NULL (substring match, no decoding)."""
    c = _col(col)
    marker = f"{name}="
    pos = F.instr(c, marker)
    after = F.substr(c, pos + F.lit(len(marker)))
    value = F.split_part(after, F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))
