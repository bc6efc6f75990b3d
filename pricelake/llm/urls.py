"""URL filters: host and path rules, and a list of blocked URLs.

A listed URL is compared in canonical form.  A blocked Bloom filter of the list
(one 64-bit word per block, four bits per URL) lets most other URLs pass
without a look at the list; possible hits go to an exact join with it, which
removes false positives.

Edge cases: a NULL URL or one without ``://`` has an empty host and path,
fits no rule and is never on the list; repeated rows are judged alike; repeated
and NULL list entries count once or not at all; empty tables are fine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS = 4
BITS_PER_URL = 12


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)


def canonical_url(host: Column, path: Column) -> Column:
    """Host without ``www.`` and port, path without ``.html`` and closing slashes; NULL without a host."""
    short = F.regexp_replace(host, r"^www\.|:\d*$", "")
    return F.when(short != "", F.concat(short, F.regexp_replace(path, r"(\.html?)?/*$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The fitting rule with the longest name as (rule, verdict), or NULL; on equal length the first given."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _mask(url: Column) -> Column:
    """Four of the 64 bits of a block, from six bits each of a second hash."""
    h, one = F.xxhash64(url, F.lit("bits")), F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        bit = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit))
    return mask


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """The filter of column ``canonical`` as rows (``block``, ``bits``); only blocks with a bit set."""
    return urls.groupBy(_block(F.col("canonical"), blocks).alias("block")).agg(
        F.bit_or(_mask(F.col("canonical"))).alias("bits")
    )


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[HostRule], key: str, url: str = "url") -> DataFrame:
    """Judge every URL: ``row`` (its key column), ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    ``listed`` has a column ``url``.  A rule decides where one fits; else a
    listed URL is blocked and any other allowed.  The filter has about twelve
    bits per listed URL, so it grows with the list and is joined, not
    broadcast by force.  Frequent URLs cannot overload a task: pages are
    reduced to distinct canonical URLs before both joins.
    """
    url_parts = listed.select(url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    entries = url_parts.select(canonical_url(F.col("h"), F.col("p")).alias("canonical")).dropna().distinct()
    blocks = max(1, entries.count() * BITS_PER_URL // 64)

    parts = pages.select(
        F.struct(pages[key]).alias("row"), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path")
    )
    parts = parts.withColumn("canonical", canonical_url(F.col("host"), F.col("path")))
    seen = parts.select("canonical").dropna().distinct().withColumn("block", _block(F.col("canonical"), blocks))
    mask = _mask(F.col("canonical"))
    possible = seen.join(bloom_filter(entries, blocks), "block").where(F.col("bits").bitwiseAND(mask) == mask)
    hits = possible.join(entries, "canonical").select("canonical", F.lit(True).alias("listed"))

    match = matching_rule(F.col("host"), F.col("path"), rules).alias("match")
    return parts.join(hits, "canonical", "left").select(
        "row", "host", "path", match, F.coalesce("listed", F.lit(False)).alias("listed")
    ).select(
        "row",
        "host",
        "path",
        "match.rule",
        F.coalesce("match.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)).alias("verdict"),
        "listed",
    )
