"""Plans stay on the JVM: no row-at-a-time or scalar Python UDF in any batch job."""

import pytest

from gavel.plans import jobs
from tests.conftest import data_root

BATCH_JOBS = [
    "team_spending_report", "score_components", "unsold_players", "team_rosters", "remaining_budget",
    "priority_pool", "draw_next_player", "auction_run_sheet", "replay_command_log", "ledger_as_of",
    "bid_validity_by_team", "resales_without_undo", "ownership_changes", "budget_breach_events",
    "team_spend_timeline", "validate_commands", "ledger_anomalies", "team_strength",
    "top_sales_per_team", "expected_price_by_points", "approx_players_per_team",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_in_plan(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/odd")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_sales_limits_rows_before_the_shuffle(spark):
    df = jobs.top_sales_per_team(spark, f"{data_root()}/odd")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_ledger_filters_reach_the_scan(spark):
    df = jobs.available_by_skill(spark, f"{data_root()}/odd")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(skill,Batsman)" in plan and "IsNull(owner)" in plan
    assert "ReadSchema: struct<player_id:bigint,name:string,flat_no:bigint,skill:string,owner:string>" in plan
