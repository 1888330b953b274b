"""Properties: masking is idempotent, dedup ignores input order and copies."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.golden import USER_A, bronze_df, span_row
from tracelake.functions.hashing import mask_user_id
from tracelake.operators import silver

ids = st.one_of(
    st.none(),
    st.text(max_size=20),
    st.text(alphabet="0123456789abcdef", min_size=16, max_size=16),
    st.text(alphabet="0123456789ABCDEF", min_size=16, max_size=16),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ids, min_size=1, max_size=12))
def test_masking_twice_equals_masking_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    once = df.select(mask_user_id("u").alias("u"))
    twice = once.select(mask_user_id("u").alias("u"))
    assert [r.u for r in once.collect()] == [r.u for r in twice.collect()]


copies = st.lists(
    st.tuples(
        st.sampled_from(["e1", "e2", "e3"]),
        st.integers(min_value=0, max_value=3),  # ingest delay in seconds
        st.integers(min_value=1, max_value=3),  # output tokens
    ),
    min_size=1,
    max_size=10,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(copies, st.randoms(use_true_random=False))
def test_dedup_ignores_order_and_exact_copies(spark, rows, rnd):
    start = dt.datetime(2026, 5, 17, 10)
    spans = [
        span_row(e, "t", "agent", "llm_call", "x", start, 10, "ok", (1, out, 0.1, "m"), USER_A,
                 ingested=start + dt.timedelta(seconds=delay))
        for e, delay, out in rows
    ]
    shuffled = list(spans) + spans[: len(spans) // 2]
    rnd.shuffle(shuffled)
    a = silver.dedup_latest(bronze_df(spark, spans)).orderBy("event_id").collect()
    b = silver.dedup_latest(bronze_df(spark, shuffled).repartition(3)).orderBy("event_id").collect()
    assert a == b
    assert len(a) == len({e for e, _, _ in rows})
    again = silver.dedup_latest(bronze_df(spark, [tuple(r) for r in a])).orderBy("event_id").collect()
    assert again == a


def test_conversations_ignore_duplicated_input(spark):
    from tests.golden import golden_rows

    rows = golden_rows()
    one = silver.reconstruct_conversations(bronze_df(spark, rows)).drop("processed_at")
    two = silver.reconstruct_conversations(bronze_df(spark, rows + rows[::2])).drop("processed_at")
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
    assert one.where(F.col("trace_id") == "t1").first().total_tokens == 160


def test_sums_are_conserved_from_silver_to_daily(spark):
    from tests.conftest import data_dir
    from tracelake.operators import gold
    from tracelake.sources.tables import read_table

    conversations = silver.reconstruct_conversations(read_table(spark, data_dir("odd"), "bronze_spans")).cache()
    hourly = gold.hourly_rollup(conversations).cache()
    daily = gold.daily_rollup(hourly)

    def totals(df, n_col, err_col):
        r = df.agg(
            F.sum(n_col).alias("n"), F.sum(err_col).alias("e"),
            F.sum("total_tokens").alias("t"), F.sum("total_cost_usd").alias("c"),
        ).first()
        return r.n, r.e, r.t, round(r.c, 9)

    silver_totals = conversations.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("conversation_status") == "error").alias("e"),
        F.sum("total_tokens").alias("t"), F.sum("total_cost_usd").alias("c"),
    ).first()
    want = (silver_totals.n, silver_totals.e, silver_totals.t, round(silver_totals.c, 9))
    assert totals(hourly, "conversations", "error_count") == want
    assert totals(daily, "conversations", "error_count") == want


def test_masking_and_hashing_edge_cases(spark):
    from tracelake.functions.hashing import hash_user_id

    df = spark.createDataFrame(
        [("",), ("0123456789abcdef",), ("0123456789ABCDEF",), ("0123456789abcdef\n",), (None,), ("u123",)],
        "u string",
    )
    rows = df.select(mask_user_id("u").alias("m"), hash_user_id("u").alias("h")).collect()
    assert rows[0].m == "e3b0c44298fc1c14" and rows[0].h is None
    assert rows[1].m == "0123456789abcdef"
    assert rows[2].m == "2125b2c332b1113a"
    assert rows[3].m != "0123456789abcdef\n" and len(rows[3].m) == 16
    assert rows[4].m is None and rows[4].h is None
    assert rows[5].h == "06c0a1fbb20ef076"
