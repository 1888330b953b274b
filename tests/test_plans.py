"""Physical plans have the shape the jobs rely on at scale."""

import datetime as dt

from tests.conftest import data_dir
from tracelake.runs import costs, warehouse
from tracelake.sources.bronze import read_bronze_hour, read_bronze_range, write_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import SILVER, partitions_of, read_managed, write_table
from tracelake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_reads_prune_arrival_partitions(spark):
    path = f"{new_work_dir(spark, 'test-plan')}/bronze"
    write_bronze(read_table(spark, data_dir("sf0.001"), "bronze_spans"), path)
    for df in (
        read_bronze_hour(spark, path, dt.datetime(2026, 5, 31, 23)),
        read_bronze_range(spark, path, dt.datetime(2026, 5, 30), dt.datetime(2026, 6, 2)),
    ):
        plan = _plan(df)
        filters = plan[plan.index("PartitionFilters: [") : plan.index("PushedFilters")]
        assert "year" in filters and "month" in filters and "day" in filters and "hour" in filters


def test_price_list_is_broadcast(spark):
    plan = _plan(costs.cost_by_model(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_flagship_plan_stays_in_the_jvm_and_limits_copies_early(spark):
    plan = _plan(warehouse.agent_hourly_from_bronze(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("WindowGroupLimit") >= 2  # before and after the event-id shuffle
    assert "partial_" in plan  # aggregates combine map-side
    assert "Join" not in plan  # Silver is one aggregate per trace


def test_scans_read_only_needed_columns(spark):
    plan = _plan(warehouse.events_by_agent_year(spark, data_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "agent_name" in schema and "input_payload" not in schema


def test_upserts_read_only_the_touched_dates(spark):
    path = f"{new_work_dir(spark, 'test-prune')}/silver"
    stored = read_table(spark, data_dir("sf0.001"), "silver_snapshot")
    write_table(stored, path, SILVER)
    touched = stored.limit(1).select(*SILVER.partitions)
    plan = _plan(partitions_of(read_managed(spark, path, SILVER), touched, SILVER))
    filters = plan[plan.index("PartitionFilters: [") : plan.index("PushedFilters")]
    assert str(touched.first().conversation_date) in filters
