"""Plain-Python restatements of warehouse rules, for brute-force checks."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math
import re

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
NO_VALUE = object()


def parse_iso(text):
    if text is None or not ISO.fullmatch(text):
        return None
    t = text
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(body, is_b64):
    if not is_b64:
        return body if body is not None else ""
    if body is None or not B64.fullmatch(body):
        return None
    try:
        return base64.b64decode(body, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    if text is None:
        return NO_VALUE
    try:
        return json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return NO_VALUE


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def truthy(v):
    if isinstance(v, float):
        return v != 0 and not math.isnan(v)
    return bool(v)
