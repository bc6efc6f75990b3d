"""Plain-Python reference computations for jobs that have no SQL form (JSON payloads, bursts)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

DATETIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def decode(payload: str, fields: dict[str, str]) -> dict | None:
    """Decode one JSON object payload; None when it is not a JSON object."""
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind in fields.items():
        v = obj.get(name)
        if kind == "text":
            out[name] = v if isinstance(v, str) else None
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out[name] = float(v) if ok and not math.isnan(float(v)) else None
    return out


TICK_FIELDS = {"timestamp": "text", "ticker": "text", "price": "num", "daily_return": "num", "type": "text"}


def decoded_ticks(data_dir: str) -> list[dict]:
    rows = []
    for m in load(data_dir, "tick_messages"):
        if m["topic"] != "market.ticks":
            continue
        d = decode(m["payload"], TICK_FIELDS)
        if d is None:
            continue
        rows.append({"kafka_partition": m["kafka_partition"], "msg_offset": m["msg_offset"], "arrival_ts": m["arrival_ts"], **d})
    return rows


def parse_bar(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    try:
        if DATETIME.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if DATE.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return None
    return None


def daily_closes(ticks: list[dict]) -> dict[tuple, tuple]:
    groups = defaultdict(list)
    for t in ticks:
        bar = parse_bar(t["timestamp"])
        if t["ticker"] is None or t["price"] is None or bar is None:
            continue
        groups[(t["ticker"], bar.date())].append((bar, t["arrival_ts"], t["msg_offset"], t["kafka_partition"], t["price"]))
    out = {}
    for key, items in groups.items():
        best = max(items, key=lambda x: (x[0], x[1], x[2], x[3]))
        ticks_n = len({(x[3], x[2]) for x in items})
        out[key] = (best[4], best[0], ticks_n)
    return out


def bursts(messages: list[dict], gap_seconds: float = 15.0) -> list[tuple]:
    """(burst_start, burst_end, messages, tickers, decoded) per burst of one topic's messages."""
    ordered = sorted(messages, key=lambda m: m["arrival_ts"])
    out = []
    cur = None
    for m in ordered:
        d = decode(m["payload"], {"ticker": "text"})
        if cur is not None and (m["arrival_ts"] - cur["end"]).total_seconds() <= gap_seconds:
            cur["end"] = m["arrival_ts"]
        else:
            if cur is not None:
                out.append(cur)
            cur = {"start": m["arrival_ts"], "end": m["arrival_ts"], "n": 0, "tickers": set(), "decoded": 0}
        cur["n"] += 1
        if d is not None:
            cur["decoded"] += 1
            if d["ticker"] is not None:
                cur["tickers"].add(d["ticker"])
    if cur is not None:
        out.append(cur)
    return [(b["start"], b["end"], b["n"], len(b["tickers"]), b["decoded"]) for b in out]
