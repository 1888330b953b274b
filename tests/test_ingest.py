"""Ingest gate and conversion against a brute-force restatement in plain Python.

The restatement decodes and parses each body with the standard library
(``base64`` with validation, ``json`` without NaN) and applies the typing
rules field by field; Spark must agree on every row.
"""

import base64
import binascii
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracelake.operators import ingest
from tracelake.plans import ingest_job
from tracelake.runs import ingest as runs
from tracelake.schemas import RAW_REQUEST_SCHEMA, SPAN_SCHEMA
from tracelake.sources.scratch import new_work_dir
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

B64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
REQUIRED = ["trace_id", "span_id", "agent_name", "span_kind", "start_time"]
NO_VALUE = object()


def py_decode(body, is_b64):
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


def py_parse(text):
    if text is None:
        return NO_VALUE
    try:
        return json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return NO_VALUE


def py_outcome(body, is_b64):
    text = py_decode(body, is_b64)
    value = py_parse(text)
    if value is NO_VALUE:
        return "invalid_json", None, value
    if not isinstance(value, dict) or any(k not in value for k in REQUIRED):
        return "invalid_event", None, value
    eid = value.get("event_id")
    return "accepted", eid if isinstance(eid, str) else None, value


def py_field(v, t):
    """(converted, fits) for one declared field."""
    if v is None:
        return None, True
    if isinstance(t, StringType):
        return (v, True) if isinstance(v, str) else (None, False)
    if isinstance(t, IntegerType):
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        return (v, True) if ok else (None, False)
    if isinstance(t, DoubleType):
        ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        return (float(v), True) if ok else (None, False)
    if isinstance(t, StructType):
        if not isinstance(v, dict):
            return None, False
        parts = [py_field(v.get(f.name), f.dataType) for f in t.fields]
        return tuple(p for p, _ in parts), all(ok for _, ok in parts)
    raise TypeError(t)


def _row_tuple(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(_row_tuple(x) for x in value)
    return value


# Made-up request bodies for the test, with the oddities an endpoint sees.
HANDMADE = [
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x"}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x"} x', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x"}}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x"}]', False),
    ('{"trace_id":null,"span_id":"s","agent_name":null,"span_kind":"k","start_time":"x"}', False),
    ('{"Trace_Id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x"}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x",'
     '"duration_ms":"abc"}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x",'
     '"duration_ms":12.5}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x",'
     '"duration_ms":3000000000}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x",'
     '"duration_ms":1,"duration_ms":2,"event_id":"\\u00e9v"}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x",'
     '"llm_usage":{"input_tokens":5,"cost_usd":1,"model":null,"extra":[1]},"region":"eu"}', False),
    ('{"trace_id":"t","span_id":"s","agent_name":"a","span_kind":"k","start_time":"x",'
     '"llm_usage":{"input_tokens":"5"}}', False),
    ("{'trace_id':'t'}", False),
    ("123", False), ("[1]", False), ("null", False), ("", False), (None, False),
    ("NaN", False), (" {} ", False), ('{"a":1', False),
    (base64.b64encode(b'{"trace_id":"t","span_id":"s","agent_name":"a",'
                      b'"span_kind":"k","start_time":"x"}').decode(), True),
    ("QQ=", True), ("QQ==", True), ("/w==", True), ("not base64!", True), (None, True),
    ("", True),
]


def _handmade_df(spark):
    ts = dt.datetime(2026, 6, 1, 12, 0)
    return spark.createDataFrame([(b, f, ts) for b, f in HANDMADE], RAW_REQUEST_SCHEMA)


@pytest.fixture(scope="module")
def raw_frames(spark):
    odd = spark.read.schema(RAW_REQUEST_SCHEMA).parquet(data_dir("odd") + "/raw_requests.parquet")
    return [odd, _handmade_df(spark)]


def test_outcomes_match_python(spark, raw_frames):
    for raw in raw_frames:
        rows = ingest.ingest_outcomes(raw).select("body", "is_base64", "outcome", "event_id", "status_code").collect()
        assert rows
        for r in rows:
            want, eid, _ = py_outcome(r.body, r.is_base64)
            assert (r.outcome, r.event_id) == (want, eid), (r.body, r.is_base64)
            assert r.status_code == (202 if want == "accepted" else 400)


def test_decode_and_parse_match_python(spark, raw_frames):
    for raw in raw_frames:
        rows = ingest.parse_bodies(ingest.decode_bodies(raw)).collect()
        for r in rows:
            assert r.text == py_decode(r.body, r.is_base64), r.body
            assert r.is_json == (py_parse(r.text) is not NO_VALUE), r.text


def test_missing_keys_in_order(spark):
    raw = _handmade_df(spark)
    parsed = ingest.parse_bodies(ingest.decode_bodies(raw)).where(F.col("is_json"))
    rows = ingest.missing_required_keys(parsed).collect()
    for r in rows:
        value = py_parse(r.text)
        if isinstance(value, dict):
            assert r.is_object
            assert list(r.missing) == [k for k in REQUIRED if k not in value]
        else:
            assert not r.is_object and r.missing is None


def test_conversion_matches_python(spark, raw_frames):
    for raw in raw_frames:
        accepted = ingest.ingest_outcomes(raw).where(F.col("outcome") == "accepted")
        rows = ingest.conform_to_bronze(accepted.drop("event_id")).collect()
        for r in rows:
            _, _, value = py_outcome(r.body, r.is_base64)
            parts = [py_field(value.get(f.name), f.dataType) for f in SPAN_SCHEMA.fields]
            fits = all(ok for _, ok in parts)
            assert r.conversion_error == (not fits), r.body
            got = tuple(_row_tuple(r[f.name]) for f in SPAN_SCHEMA.fields)
            want = tuple(p for p, _ in parts) if fits else (None,) * len(parts)
            assert got == want, r.body


def test_ingest_job_conserves_rows(spark):
    tables = data_dir("odd")
    bronze = runs.ingest_requests_to_bronze(spark, tables)
    raw = spark.read.schema(RAW_REQUEST_SCHEMA).parquet(tables + "/raw_requests.parquet")
    classified = ingest.classify_requests(raw)
    landed = classified.where(F.col("error_type").isNull()).count()
    assert bronze.count() == landed
    assert landed + classified.where(F.col("error_type").isNotNull()).count() == raw.count()
    sample = bronze.where(F.col("year").isNull()).count()
    assert sample == 0


def test_order_spans_by_trace_numbers_arrivals(spark):
    from collections import defaultdict

    tables = data_dir("odd")
    raw = spark.read.schema(RAW_REQUEST_SCHEMA).parquet(tables + "/raw_requests.parquet").collect()
    groups = defaultdict(list)
    for r in raw:
        outcome, eid, value = py_outcome(r.body, r.is_base64)
        if outcome == "accepted":
            tid = value.get("trace_id")
            groups[tid if isinstance(tid, str) else None].append((r.arrival_ts, r.body or "", eid))
    want = set()
    for tid, items in groups.items():
        items.sort(key=lambda x: (x[0], x[1]))
        for i, (ts, _, eid) in enumerate(items, start=1):
            want.add((tid, i, ts, eid))
    got = {tuple(r) for r in runs.order_spans_by_trace(spark, tables).collect()}
    assert got == want


def test_reconciliation_counts_both_sides(spark):
    from collections import Counter

    tables = data_dir("odd")
    raw = spark.read.schema(RAW_REQUEST_SCHEMA).parquet(tables + "/raw_requests.parquet").collect()
    accepted = Counter(
        r.arrival_ts.replace(minute=0, second=0, microsecond=0)
        for r in raw if py_outcome(r.body, r.is_base64)[0] == "accepted"
    )
    bronze = spark.read.parquet(tables + "/bronze_spans.parquet").collect()
    landed = Counter(dt.datetime(r.year, r.month, r.day, r.hour) for r in bronze)
    got = {r.arrival_hour: (r.accepted_requests, r.bronze_rows, r.difference)
           for r in runs.stream_batch_reconciliation(spark, tables).collect()}
    hours = set(accepted) | set(landed)
    assert set(got) == hours
    for h in hours:
        assert got[h] == (accepted[h], landed[h], landed[h] - accepted[h])


def test_numbering_is_exact_for_a_hot_group(spark):
    from tracelake.operators.sequence import number_within_groups

    # One key holds most rows; equal order values are interchangeable rows.
    rows = [("hot", i // 3, f"b{i % 3}") for i in range(3000)] + [("cold", 5, "x"), (None, 1, "y"), (None, 0, "z")]
    df = spark.createDataFrame(rows, "k string, t long, b string").repartition(7)
    got = number_within_groups(df, "k", [F.col("t"), F.col("b")]).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.seq, r.t, r.b))
    for k, items in by_key.items():
        items.sort()
        assert [s for s, _, _ in items] == list(range(1, len(items) + 1))
        assert [(t, b) for _, t, b in items] == sorted((t, b) for _, t, b in items)


def test_ingest_job_notices_a_lost_row(spark, monkeypatch):
    work = new_work_dir(spark, "test-lost")
    raw = spark.createDataFrame(
        [("{}", False, dt.datetime(2026, 5, 1)), ("no json", False, dt.datetime(2026, 5, 1))], RAW_REQUEST_SCHEMA
    )
    counts = ingest_job.ingest_to_bronze(raw, f"{work}/b", f"{work}/r")
    assert (counts.rows_read, counts.rows_landed, counts.rows_rejected) == (2, 0, 2)
    none = ingest_job.ingest_to_bronze(raw.limit(0), f"{work}/b", f"{work}/r")
    assert none.rows_read == 0
    classify = ingest_job.classify_requests
    monkeypatch.setattr(ingest_job, "classify_requests", lambda df: classify(df).where("body <> '{}'"))
    with pytest.raises(RuntimeError, match="lost rows"):
        ingest_job.ingest_to_bronze(raw, f"{work}/b", f"{work}/r")
