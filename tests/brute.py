"""Straightforward single-machine restatements of the dump-line rules.

Written line by line in plain Python, independently of the Spark code, so
the distributed jobs can be checked against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
FIELDS = ("order_id", "region_id", "system_id", "station_id", "type_id", "bid", "price", "min_volume", "vol_remain")
CHECKED = (("region_id", 1), ("system_id", 2), ("station_id", 3), ("type_id", 4), ("bid", 5), ("price", 6),
           ("vol_remain", 8))
_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def split_csv(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append("")
            return fields


def number(text: str) -> Decimal | None:
    t = text.strip()
    if not _NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def as_int(text: str) -> int | None:
    d = number(text)
    if d is None:
        return None
    try:
        v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def as_price(text: str) -> Decimal | None:
    d = number(text)
    if d is None:
        return None
    try:
        v = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def as_long(text: str) -> int | None:
    t = text.strip()
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if LONG_MIN <= v <= LONG_MAX else None


def classify(lines: pd.DataFrame) -> pd.DataFrame:
    """One row per line with skipped, reason, order_id and converted columns."""
    out = []
    for r in lines.itertuples(index=False):
        rec = {"dump_file": r.dump_file, "line_no": int(r.line_no), "taken_at": r.taken_at,
               "landed_at": r.landed_at, "line": r.line}
        skipped = r.line_no == 1 or r.line.strip() == ""
        rec["skipped"] = skipped
        fields = split_csv(r.line)
        vals = {name: None for name, _ in CHECKED}
        reason = None
        if not skipped:
            if len(fields) < 9:
                reason = "too_few_fields"
            else:
                for name, pos in CHECKED:
                    v = as_price(fields[pos]) if name == "price" else as_int(fields[pos])
                    vals[name] = v
                    if v is None and reason is None:
                        reason = name
        rec["reason"] = reason
        rec.update({"region_id": vals["region_id"], "system_id": vals["system_id"],
                    "station_id": vals["station_id"], "type_id": vals["type_id"], "bid": vals["bid"],
                    "price": vals["price"], "volume": vals["vol_remain"]})
        rec["order_id"] = as_long(fields[0]) if fields else None
        rec["order_id_text"] = fields[0].strip() if fields else None
        out.append(rec)
    df = pd.DataFrame(out)
    df["_key"] = [(f.encode("utf-8"), n) for f, n in zip(df.dump_file, df.line_no)]
    df = df.sort_values("_key").reset_index(drop=True)
    ids, n = [], 0
    for s in df.skipped:
        if s:
            ids.append(None)
        else:
            n += 1
            ids.append(n)
    df["id"] = ids
    return df.drop(columns="_key")


ORDER_KEY = ["region_id", "system_id", "station_id", "type_id", "bid", "price", "volume"]


def load_orders(c: pd.DataFrame) -> list[tuple]:
    acc = c[(~c.skipped) & c.reason.isna()]
    best: dict[tuple, int] = {}
    for r in acc.itertuples(index=False):
        k = tuple(getattr(r, col) for col in ORDER_KEY)
        best[k] = max(best.get(k, 0), int(r.id))
    return [(i, *k) for k, i in best.items()]


def quarantine(c: pd.DataFrame) -> list[tuple]:
    q = c[(~c.skipped) & c.reason.notna()]
    return [(r.dump_file, int(r.line_no), r.reason) for r in q.itertuples(index=False)]


def sightings(c: pd.DataFrame) -> pd.DataFrame:
    s = c[(~c.skipped) & c.reason.isna() & c.order_id.notna()].copy()
    s["_ord"] = [(t, f.encode("utf-8"), n) for t, f, n in zip(s.taken_at, s.dump_file, s.line_no)]
    return s.sort_values("_ord")


def latest_state(c: pd.DataFrame) -> list[tuple]:
    s = sightings(c)
    last = s.groupby("order_id").tail(1)
    return [(int(r.order_id), *[getattr(r, k) for k in ORDER_KEY], r.taken_at) for r in last.itertuples(index=False)]


def utc_day(ts) -> dt.date:
    return pd.Timestamp(ts).tz_convert("UTC").date() if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).date()
