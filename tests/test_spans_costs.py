"""Span derivations and provider payloads against brute-force Python."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from tracelake.operators import contract, enrich, silver
from tracelake.runs import analytics, costs, spans
from tracelake.schemas import BRONZE_SCHEMA, SPAN_SCHEMA

KINDS = ["conversation", "agent_run", "llm_call", "tool_call"]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return data_dir(request.param)


def _clean_rows(spark, tables):
    return silver.clean_spans(spark.read.schema(BRONZE_SCHEMA).parquet(tables + "/bronze_spans.parquet")).collect()


def test_link_spans_matches_pairwise_definition(spark, tables):
    rows = _clean_rows(spark, tables)
    got = {r.event_id: r.derived_parent_span_id for r in spans.link_spans(spark, tables).collect()}
    by_trace = defaultdict(list)
    for r in rows:
        s, e = brute.parse_iso(r.start_time), brute.parse_iso(r.end_time)
        if s is not None and e is not None:
            rank = KINDS.index(r.span_kind) if r.span_kind in KINDS else len(KINDS)
            by_trace[r.trace_id].append(((s, -e.timestamp(), rank, r.span_kind, r.span_id), e, r))
    expected = {}
    for items in by_trace.values():
        items.sort(key=lambda x: x[0])
        for i, (_, end_i, r) in enumerate(items):
            parent = None
            for j in range(i - 1, -1, -1):
                if items[j][1] >= end_i:
                    parent = items[j][2].span_id
                    break
            expected[r.event_id] = parent
    assert got == expected


def test_propagate_errors_matches_ancestor_walk(spark, tables):
    rows = _clean_rows(spark, tables)
    by_id = defaultdict(list)
    for r in rows:
        by_id[(r.trace_id, r.span_id)].append(r)
    failures = {}
    for r in rows:
        if r.status != "error":
            continue
        start = brute.parse_iso(r.start_time)
        key = (start is None, start or dt.datetime.min, r.span_id, r.error_message or "")
        # Walk up from the failure, every span with the parent's id a parent.
        frontier, seen = [r], set()
        while frontier:
            nxt = []
            for s in frontier:
                if s.event_id in seen:
                    continue
                seen.add(s.event_id)
                if s.parent_span_id is not None:
                    nxt.extend(by_id.get((s.trace_id, s.parent_span_id), []))
            frontier = nxt
        for eid in seen:
            if eid not in failures or key < failures[eid][0]:
                failures[eid] = (key, r.error_message)
    got = {r.event_id: (r.status, r.error_message) for r in spans.propagate_errors(spark, tables).collect()}
    for r in rows:
        want = ("error", failures[r.event_id][1]) if r.event_id in failures else (r.status, r.error_message)
        assert got[r.event_id] == want, r.event_id


def _py_normalize(model, text):
    fam = None
    if model is not None:
        if model.startswith("anthropic.") or model.startswith("claude-"):
            fam = "messages"
        elif model.startswith("meta.llama"):
            fam = "llama"
        elif model.startswith("amazon.titan"):
            fam = "titan"
    data = brute.parse(text) if text is not None else brute.NO_VALUE
    if fam is None or data is brute.NO_VALUE or not isinstance(data, dict):
        return None
    try:
        if fam == "messages":
            content = data.get("content")
            out = content[0]["text"] if brute.truthy(content) else ""
            return fam, out, data["usage"]["input_tokens"], data["usage"]["output_tokens"]
        if fam == "llama":
            return fam, data.get("generation", ""), data.get("prompt_token_count", 0), data.get(
                "generation_token_count", 0)
        result = data["results"][0]
        return fam, result.get("outputText", ""), data.get("inputTextTokenCount", 0), result.get("tokenCount", 0)
    except (KeyError, IndexError, TypeError, AttributeError):
        return None


def test_normalize_responses_matches_python(spark, tables):
    src = {r.response_id: r for r in spark.read.parquet(tables + "/provider_responses.parquet").collect()}
    got = costs.normalize_responses(spark, tables).collect()
    assert len(got) == len(src)
    for r in got:
        want = _py_normalize(src[r.response_id].model, src[r.response_id].response_json)
        if want is None:
            assert r.rejected and r.family is None and r.input_tokens is None, r.response_id
        else:
            fam, text, i, o = want
            assert not r.rejected
            assert (r.family, r.text, r.input_tokens, r.output_tokens) == (
                fam, text if text is None or isinstance(text, str) else json.dumps(text),
                None if i is None else int(i), None if o is None else int(o)), r.response_id


def test_build_usage_prices_normalized_counts(spark, tables):
    prices = {r.model: r for r in spark.read.parquet(tables + "/model_prices.parquet").collect()}
    src = {r.response_id: r for r in spark.read.parquet(tables + "/provider_responses.parquet").collect()}
    for r in costs.build_llm_usage(spark, tables).collect():
        want = _py_normalize(src[r.response_id].model, src[r.response_id].response_json)
        if want is None:
            assert r.llm_usage is None
            continue
        _, _, i, o = want
        p = prices.get(src[r.response_id].model)
        c = (i or 0) * p.input_usd_per_mtok / 1e6 + (o or 0) * p.output_usd_per_mtok / 1e6 if p else 0.0
        u = r.llm_usage
        assert (u.input_tokens, u.output_tokens, u.model) == (i, o, src[r.response_id].model)
        assert u.total_tokens == (None if i is None or o is None else i + o)
        assert u.cost_usd == pytest.approx(c, rel=1e-12, abs=1e-15)


def test_render_requests_bodies(spark, tables):
    src = {r.request_id: r for r in spark.read.parquet(tables + "/prompt_requests.parquet").collect()}
    for r in costs.render_requests(spark, tables).collect():
        p = src[r.request_id]
        m = p.model or ""
        fam_ok = m.startswith(("anthropic.", "claude-", "meta.llama", "amazon.titan"))
        if not fam_ok or p.user_message is None or p.max_tokens is None:
            assert r.rejected and r.body is None
            continue
        s, u, k = p.system_prompt or "", p.user_message, p.max_tokens
        msgs = [{"role": "user", "content": u}]
        if m.startswith("anthropic."):
            want = {"anthropic_version": "bedrock-2023-05-31", "max_tokens": k, "system": s, "messages": msgs}
        elif m.startswith("claude-"):
            want = {"model": m, "max_tokens": k, "system": s, "messages": msgs}
        elif m.startswith("meta.llama"):
            prompt = (f"<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n{s}\n"
                      f"<|start_header_id|>user<|end_header_id|>\n{u}\n"
                      f"<|start_header_id|>assistant<|end_header_id|>\n")
            want = {"prompt": prompt, "max_gen_len": k, "temperature": 0.7}
        else:
            want = {"inputText": f"{s}\n\nUser: {u}\n\nAssistant:",
                    "textGenerationConfig": {"maxTokenCount": k, "temperature": 0.7}}
        assert not r.rejected and json.loads(r.body) == want


def test_schema_drift_matches_python(spark, tables):
    raw = spark.read.parquet(tables + "/raw_requests.parquet").collect()
    declared = dict(contract.declared_paths(SPAN_SCHEMA))
    seen = defaultdict(lambda: [0, set()])
    for r in raw:
        v = brute.parse(brute.decode(r.body, r.is_base64))
        if not isinstance(v, dict):
            continue
        for k, x in v.items():
            seen[k][0] += 1
            seen[k][1].add(brute.json_type(x))
            if isinstance(x, dict):
                for k2, y in x.items():
                    seen[f"{k}.{k2}"][0] += 1
                    seen[f"{k}.{k2}"][1].add(brute.json_type(y))
    want = set()
    for path, (n, types) in seen.items():
        types = sorted(types - {"null"})
        if path not in declared:
            want.add((path, "added", tuple(types), n))
        elif set(types) - set(declared[path]):
            want.add((path, "retyped", tuple(types), n))
    for path in declared:
        if path not in seen:
            want.add((path, "missing", (), 0))
    got = {(r.path, r.change, tuple(r.observed_types), r.bodies) for r in spans.schema_drift_report(spark, tables).collect()}
    assert got == want


def test_apply_defaults(spark, tables):
    rows = spans.apply_span_defaults(spark, tables).collect()
    again = {tuple(r) for r in spans.apply_span_defaults(spark, tables).collect()}
    assert {tuple(r) for r in rows} == again
    src = spark.read.schema(BRONZE_SCHEMA).parquet(tables + "/bronze_spans.parquet").count()
    assert len(rows) == src
    for r in rows:
        assert r.event_id is not None and r.span_id is not None
        assert r.agent_version is not None and r.status is not None and r.sdk_version is not None
        assert r.customer_id is not None
        if r.llm_usage is not None:
            assert None not in (r.llm_usage.input_tokens, r.llm_usage.output_tokens,
                                r.llm_usage.total_tokens, r.llm_usage.cost_usd)


def test_approximate_distinct_users_within_tolerance(spark, tables):
    silver_rows = spark.read.parquet(tables + "/silver_snapshot.parquet").collect()
    exact = defaultdict(set)
    for r in silver_rows:
        start = r.conversation_start.replace(minute=0, second=0, microsecond=0)
        if r.user_id_hashed is not None:
            exact[(r.agent_name, r.customer_id, start)].add(r.user_id_hashed)
        else:
            exact.setdefault((r.agent_name, r.customer_id, start), set())
    got = analytics.unique_users_hourly_approx(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.agent_name, r.customer_id, r.hour_bucket)])
        assert abs(r.approx_unique_users - n) <= round(0.05 * n), (r, n)


def test_approximate_percentiles_within_rank_error(spark, tables):
    groups = defaultdict(list)
    for r in spark.read.parquet(tables + "/silver_snapshot.parquet").collect():
        if r.conversation_duration_ms is not None:
            groups[(r.agent_name, r.conversation_start.date())].append(r.conversation_duration_ms)
    got = analytics.latency_percentiles_approx(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.agent_name, r.day_bucket)])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = -(-int(p * 100) * n // 100)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(q - target) for q in positions) <= max(1, 0.01 * n)


def test_enrich_scalar_rules(spark):
    df = spark.createDataFrame(
        [("2026-05-17T10:00:00.123456Z", "2026-05-17T10:00:00.125455Z"),
         ("2026-05-17T10:00:00.125455Z", "2026-05-17T10:00:00.123456Z"),
         ("2026-05-17T12:00:00+02:00", "2026-05-17T10:00:01Z"),
         ("", "2026-05-17T10:00:01Z"), ("27/05/2026 05:52", "2026-05-17T10:00:01Z")],
        "start_time string, end_time string",
    )
    got = [r.elapsed_ms for r in enrich.span_durations(df).collect()]
    assert got == [1, -1, 1000, None, None]
    status = spark.createDataFrame([(None, None), ("RuntimeError", "failed")], "t string, m string")
    rows = status.select(enrich.span_status(F.col("t"), F.col("m")).alias("s")).collect()
    assert [tuple(r.s) for r in rows] == [("ok", None), ("error", "RuntimeError: failed")]


def test_link_spans_splits_a_large_trace_across_tasks(spark):
    import random

    from tests.golden import USER_A, bronze_df, span_row

    # One made-up trace of nested and sibling spans, plus a small one.
    rng = random.Random(7)
    base = dt.datetime(2026, 5, 17, 10)
    rows = []
    for i in range(2500):
        start = base + dt.timedelta(milliseconds=rng.randrange(0, 100_000))
        ms = rng.choice([5, 50, 500, 5000, 50_000])
        kind = rng.choice(KINDS + ["retrieval"])
        rows.append(span_row(f"e{i}", "big", "agent", kind, "s", start, ms, "ok", None, USER_A,
                             span_id=f"s{i:05d}"))
    rows.append(span_row("x1", "small", "agent", "conversation", "c", base, 10, "ok", None, USER_A))
    # Small data would be coalesced into one task; keep 13 so the trace is split.
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = (
            bronze_df(spark, rows).repartitionByRange("trace_id", "start_time")
            .select(F.spark_partition_id().alias("t")).distinct().count()
        )
        assert spread > 5
        got = {r.event_id: r.derived_parent_span_id for r in enrich.link_spans(bronze_df(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    items = []
    for r in rows:
        s, e = brute.parse_iso(r[8]), brute.parse_iso(r[9])
        rank = KINDS.index(r[6]) if r[6] in KINDS else len(KINDS)
        items.append(((r[1], s, -e.timestamp(), rank, r[6], r[2]), e, r))
    items.sort(key=lambda x: x[0])
    expected = {}
    for i, (key, end_i, r) in enumerate(items):
        parent = None
        for j in range(i - 1, -1, -1):
            if items[j][0][0] != key[0]:
                break
            if items[j][1] >= end_i:
                parent = items[j][2][2]
                break
        expected[r[0]] = parent
    assert got == expected


def test_status_rederived_from_messages(spark, tables):
    rows = spans.span_status_from_errors(spark, tables).collect()
    assert rows
    for r in rows:
        if r.error_type is None:
            assert (r.derived_status, r.derived_error_message) == ("ok", None)
        else:
            assert r.derived_status == "error"
            text = "" if r.error_text is None else r.error_text
            if r.error_text is not None:
                assert r.derived_error_message == f"{r.error_type}: {text}"
        if r.status == "error" and r.error_type is not None and r.error_text is not None:
            assert r.consistent


def test_defaults_fill_nulls_only(spark):
    from tests.golden import bronze_df, span_row

    start = dt.datetime(2026, 5, 17, 10)
    row = list(span_row("e", "t", "agent", "llm_call", "x", start, 10, "ok", (1, 2, 0.5, "m"), "u"))
    names = BRONZE_SCHEMA.fieldNames()
    row[names.index("agent_version")] = None
    row[names.index("status")] = None
    row[names.index("customer_id")] = ""
    row[names.index("sdk_version")] = None
    row[names.index("llm_usage")] = (None, 2, None, None, "m")
    twin = list(row)
    row[names.index("event_id")] = None
    twin[names.index("event_id")] = None
    df = bronze_df(spark, [tuple(row), tuple(twin)])
    got = contract.apply_span_defaults(df).collect()
    a, b = got
    assert (a.agent_version, a.status, a.customer_id, a.sdk_version) == ("1.0.0", "ok", "", "0.1.0")
    assert tuple(a.llm_usage) == (0, 2, 0, 0.0, "m")
    assert a.event_id is not None and a.event_id == b.event_id and len(a.event_id) == 36
    again = contract.apply_span_defaults(df).collect()
    assert [r.event_id for r in again] == [r.event_id for r in got]
