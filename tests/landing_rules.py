"""Plain-Python statement of the landed-line rules, for checking the Spark
jobs on small tables."""

from __future__ import annotations

import datetime
import re

RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def split_fields(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def parse_number(text, type_name):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    lo, hi = RANGES[type_name]
    return v if lo <= v <= hi else None


def typed(text, type_name):
    if text is None or text == "":
        return None
    if type_name in RANGES:
        return parse_number(text, type_name)
    return text


def is_data(row) -> bool:
    return row["line_no"] > 1 and row["line"] != ""


def reason(row, spec) -> str | None:
    fields = split_fields(row["line"])
    if len(fields) != len(spec.column_names):
        return "field_count"
    for f, t in zip(fields, spec.column_types):
        if t in RANGES and f != "" and parse_number(f, t) is None:
            return "bad_number"
    return None


def parse(rows, spec, well_formed_only=False):
    out = []
    for r in rows:
        if r["dataset"] != spec.dataset or not is_data(r):
            continue
        if well_formed_only and reason(r, spec) is not None:
            continue
        fields = split_fields(r["line"])
        vals = [typed(fields[i] if i < len(fields) else None, t) for i, t in enumerate(spec.column_types)]
        out.append((r["file_name"], r["landed_at"], r["line_no"], *vals))
    return out


def first_landed(rows):
    first = {}
    for r in rows:
        f = r["file_name"]
        if f not in first or r["landed_at"] < first[f]:
            first[f] = r["landed_at"]
    return first


def late(landed_at: datetime.datetime, batch_date: datetime.date, hours=48) -> bool:
    start = datetime.datetime(batch_date.year, batch_date.month, batch_date.day)
    return landed_at - start > datetime.timedelta(hours=hours)
