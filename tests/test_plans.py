"""Physical plans of the built-in jobs: no Python evaluation, filters and
column pruning reach the scans."""

import re

import pytest

from paneflow.jobs import JOBS
from tests.conftest import sf_dir

# Jobs whose plans legitimately contain a model (Spark ML) step.
MODEL_JOBS = {"card_default_risk_model"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - MODEL_JOBS))
def test_no_python_evaluation(spark, name):
    plan = physical(JOBS[name].run(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_scan_reads_only_needed_columns(spark):
    from paneflow.plans import attendance

    plan = physical(attendance.attendance_count(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<name:string,dept:string>" in plan or "struct<name:string,dept:string>" in plan
    assert "PushedFilters: [IsNotNull(dept), EqualTo(dept,Accounts)]" in plan


def final_plan(df) -> str:
    """The adaptive plan as executed (without the initial plan it also prints)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_device_payload_parsed_once(spark):
    from paneflow.plans import device
    from paneflow.sources.tables import read_table

    plan = physical(device.located(read_table(spark, sf_dir("sf0.001"), "device_messages")))
    assert plan.count("from_json") == 1


def test_feed_scans_read_only_needed_columns(spark):
    from paneflow.plans import game, retail

    plan = physical(game.battle_points(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,value:binary>" in plan
    plan = physical(retail.retail_profit_tumbling(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary>" in plan


def test_sessions_shuffle_events_once(spark):
    from paneflow.plans import game, retail

    plan = final_plan(game.weapon_sessions(spark, sf_dir("sf0.001"))).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    plan = final_plan(retail.retail_profit_sessions(spark, sf_dir("sf0.001"))).split("Initial Plan")[0]
    assert "ReusedExchange" in plan and plan.count("FileScan parquet") == 1
    # Sales of a category in the same second are summed up before they are put in order.
    ordered = plan[plan.index("lag(_t"):]
    assert re.search(r"partial_try_sum\((profit|\(+sell_price)", ordered)
