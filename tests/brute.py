"""Brute-force versions of the reports in plain Python, for small tables.

They restate each rule directly (loops, dicts, the json module) so tests can
compare the Spark plans against an independent, obviously-correct version.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

REQUIRED = ("first_name", "state", "product", "city")
OPTIONAL = ("last_name", "tr_time_str")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def distinct_by(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def _text(v) -> str:
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(payload: bytes | None) -> dict:
    """Outcome and fields of one payload, by the message rules."""
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError, AttributeError):
        return {"outcome": "not_json"}
    if not isinstance(obj, dict):
        return {"outcome": "not_object"}
    if not all(k in obj for k in REQUIRED):
        return {"outcome": "missing_field"}
    out = {"outcome": "valid"}
    for k in REQUIRED + OPTIONAL:
        out[k] = _text(obj[k]) if k in obj else None
    a = obj.get("amount")
    out["amount"] = float(a) if isinstance(a, (int, float)) and not isinstance(a, bool) else None
    return out


def messages(tables_dir: str) -> list[dict]:
    rows = distinct_by(load(tables_dir, "txn_messages"), "message_id")
    return [{**r, **decode(r["payload"])} for r in rows]


def cut_panes(times: list, delay) -> dict:
    """Map each time of one key to its pane start (sequential cut)."""
    starts, deadline, start = {}, None, None
    for t in sorted(set(times)):
        if deadline is None or t >= deadline:
            start, deadline = t, t + delay
        starts[t] = start
    return starts


def split_lines(body: str | None) -> list[str]:
    if body is None:
        return []
    parts = re.split(r"\r\n|\r|\n", body)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def tokens(line: str) -> int:
    if line == "":
        return 1
    runs = len(re.findall(r"[^ \t\n\x0b\f\r]+", line))
    return runs + (1 if re.match(r"[ \t\n\x0b\f\r]+[^ \t\n\x0b\f\r]", line) else 0)


def group(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def isclose(a, b, rel=1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
