"""A plain-Python statement of the loading rules, used as a brute-force check of the
Spark loaders on small inputs."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from encore import schemas

_INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}
_NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v)


def convert(v, dtype):
    """(value, ok) for one JSON value and a Spark type name."""
    if v is None:
        return None, True
    if dtype == "string":
        return _text(v), True
    if isinstance(v, (dict, list, bool)):
        return None, False
    if isinstance(v, str):
        if v == "":
            return None, True
        s = v.strip()
    else:
        s = repr(v) if isinstance(v, float) else str(v)
    if dtype in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?\d+", s):
            return None, False
        n = int(s)
        lo, hi = _INT_RANGE[dtype]
        return (n, True) if lo <= n <= hi else (None, False)
    if dtype == "double":
        if not _NUM.match(s):
            return None, False
        return (float(s), True) if abs(float(s)) != float("inf") else (None, False)
    if dtype.startswith("decimal"):
        if not _NUM.match(s):
            return None, False
        try:
            d = Decimal(s).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        return (d, True) if abs(d) < Decimal(10) ** 18 else (None, False)
    raise ValueError(dtype)


def assess_object(obj, spec, paths=None):
    """(row, reason, column) of one decoded JSON object."""
    keys = [p[2:] for p in (paths or [f"$.{c}" for c in spec.names])]
    row, bad, long_ = [], None, None
    for (name, dtype), key in zip(spec.columns, keys):
        value, ok = convert(obj.get(key), dtype.simpleString())
        if not ok and bad is None:
            bad = name
        limit = spec.text_limit(name)
        if ok and limit is not None and value is not None and len(value.encode()) > limit and long_ is None:
            long_ = name
        row.append(value)
    if bad:
        return None, "bad_value", bad
    if long_:
        return None, "too_long", long_
    return tuple(row), None, None


def assess_line(line, paths=None):
    """('blank'|'good'|'bad', row, reason, column) of one log line."""
    if line.strip(" \t\r\n\f\v") == "":
        return "blank", None, None, None
    try:
        obj = json.loads(line)
    except ValueError:
        return "bad", None, "malformed", None
    if not isinstance(obj, dict):
        return "bad", None, "malformed", None
    row, reason, col = assess_object(obj, schemas.STAGING_EVENTS, paths)
    return ("bad" if reason else "good"), row, reason, col


def assess_doc(doc):
    """(rows, reason) of one song file; rows is None for a bad file."""
    dec = json.JSONDecoder()
    i, objs = 0, []
    while True:
        while i < len(doc) and doc[i] in " \t\r\n":
            i += 1
        if i >= len(doc):
            break
        try:
            obj, i = dec.raw_decode(doc, i)
        except ValueError:
            return None, "malformed"
        if not isinstance(obj, dict):
            return None, "malformed"
        objs.append(obj)
    if not objs:
        return None, "malformed"
    rows = []
    for obj in objs:
        row, reason, _ = assess_object(obj, schemas.STAGING_SONGS)
        if reason:
            return None, reason
        rows.append(row)
    return rows, None
