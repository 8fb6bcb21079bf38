"""Physical plans: no Python evaluation, no Cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from martlet.plans import  flights, kimball, rules, taxi, vault

QUERIES = [
    flights.top_routes_from_folder, flights.enriched_flights_from_folder, flights.airport_traffic_from_folder,
    taxi.daily_trips_labelled_from_folder, taxi.monthly_tips_from_folder,
    kimball.fact_purchase_from_folder, kimball.dim_user_history_from_folder,
    rules.promo_eligibility_from_folder, rules.session_attribution_from_folder,
    
    
    vault.link_purchase_from_folder, vault.pit_user_from_folder, vault.user_vault_snapshot_from_folder,
]


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, sf001, capsys, query):
    plan = plan_text(query(spark, sf001), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_year_filter_and_columns_reach_the_scan(spark, sf001, capsys):
    # A filter on the key of "latest row per key" moves below the aggregation into the scan.
    sessions = kimball.fact_game_session_from_folder(spark, sf001).where("start_time >= '2024-01-01'")
    plan = plan_text(sessions, capsys)
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    scan = plan_text(flights.airline_scorecard_from_folder(spark, sf001), capsys)
    assert "TAIL_NUMBER" not in scan.split("ReadSchema:")[1].split("\n")[0]
