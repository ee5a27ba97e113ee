"""A plain-Python statement of the batch validation rules, one record at a time.

It is deliberately written without Spark, as an independent check of the DataFrame validator
on small inputs: same first-failure order, codes and paths.
"""

from __future__ import annotations

import datetime
import json
import math
import re

INT_TEXT = re.compile(r"[+-]?[0-9]+")
FLOAT_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATETIME_TEXT = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?")
INT64 = (-(2**63), 2**63 - 1)


class Failure(Exception):
    def __init__(self, code, path=None):
        super().__init__(code)
        self.code, self.path = code, path


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    if text is None:
        raise Failure("MALFORMED_JSON")
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        raise Failure("MALFORMED_JSON")
    if not isinstance(doc, dict):
        raise Failure("NOT_AN_OBJECT")
    return doc


def scalar(ftype, v, path):
    if ftype == "INTEGER":
        if isinstance(v, bool):
            return int(v)
        if isinstance(v, int):
            out = v
        elif isinstance(v, float):
            if not math.isfinite(v):
                raise Failure("BAD_VALUE", path)
            out = int(v)
        elif isinstance(v, str) and INT_TEXT.fullmatch(v.strip()):
            out = int(v.strip())
        else:
            raise Failure("BAD_VALUE", path)
        if not INT64[0] <= out <= INT64[1]:
            raise Failure("BAD_VALUE", path)
        return out
    if ftype == "FLOAT":
        if isinstance(v, bool):
            return float(v)
        if isinstance(v, (int, float)):
            out = float(v)
        elif isinstance(v, str) and FLOAT_TEXT.fullmatch(v.strip()):
            out = float(v.strip())
        else:
            raise Failure("BAD_VALUE", path)
        if not math.isfinite(out):
            raise Failure("BAD_VALUE", path)
        return out
    if ftype == "BOOLEAN":
        if isinstance(v, bool):
            return v
        if isinstance(v, str) and v.lower() in ("true", "false"):
            return v.lower() == "true"
        raise Failure("BAD_VALUE", path)
    if ftype == "DATETIME":
        m = DATETIME_TEXT.fullmatch(v) if isinstance(v, str) else None
        if not m:
            raise Failure("BAD_VALUE", path)
        y, mo, d, h, mi, sec = (int(g) for g in m.groups()[:6])
        try:
            return datetime.datetime(y, mo, d, h, mi, sec)
        except ValueError:
            raise Failure("BAD_VALUE", path)
    return v  # text forms are not compared here


def field(f, v, path):
    if v is None:
        if f.get("mode") == "REQUIRED":
            raise Failure("MISSING_REQUIRED", path)
        return None
    if f.get("mode") == "REPEATED":
        if isinstance(v, list):
            return [element(f, x, f"{path}[{i}]") for i, x in enumerate(v)]
        if isinstance(v, str) and f["name"] == "categories":
            return [p.strip() for p in v.split(",") if p.strip()]
        raise Failure("EXPECTED_LIST", path)
    if f["type"] == "RECORD":
        return record(f["fields"], v, path)
    return scalar(f["type"], v, path)


def element(f, x, path):
    if f["type"] == "RECORD":
        return record(f["fields"], x, path)
    return None if x is None else scalar(f["type"], x, path)


def record(fields, v, path):
    if not isinstance(v, dict):
        raise Failure("EXPECTED_RECORD", path)
    return {c["name"]: field(c, v.get(c["name"]), f"{path}.{c['name']}") for c in fields}


def validate(fields, text):
    """(error_code, field_path, record) for one line."""
    try:
        doc = parse(text)
        return None, None, {f["name"]: field(f, doc.get(f["name"]), f["name"]) for f in fields}
    except Failure as e:
        return e.code, e.path, None
