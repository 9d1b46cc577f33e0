"""Table-level jobs against their reference SQL, on the clean and the odd tables."""

import pytest

from portflow.plans import analytics as A
from portflow.plans import steps
from portflow.plans import analytics_sql as S
from tests.oracle import assert_same_rows, duck

CASES = {
    "berthing_fact": S.BERTHING_FACT_SQL,
    "cargo_fact": S.CARGO_FACT_SQL,
    "typed_cargo_fact": S.TYPED_CARGO_FACT_SQL,
    "monthly_port_throughput": S.MONTHLY_PORT_THROUGHPUT_SQL,
    "figures_by_vintage": S.FIGURES_BY_VINTAGE_SQL,
    "commodity_top10_by_year": S.COMMODITY_TOP10_BY_YEAR_SQL,
    "container_share_by_port": S.CONTAINER_SHARE_BY_PORT_SQL,
    "navigation_type_mix": S.NAVIGATION_TYPE_MIX_SQL,
    "origin_destination_flows": S.ORIGIN_DESTINATION_FLOWS_SQL,
    "commodity_rank_per_port": S.COMMODITY_RANK_PER_PORT_SQL,
    "port_trade_balance": S.PORT_TRADE_BALANCE_SQL,
    "call_cargo_summary": S.CALL_CARGO_SUMMARY_SQL,
    "repeated_cargo_lines": S.REPEATED_CARGO_LINES_SQL,
    "cargo_weight_reconciliation": S.CARGO_WEIGHT_RECONCILIATION_SQL,
    "flagged_cargo_without_detail": S.FLAGGED_CARGO_WITHOUT_DETAIL_SQL,
    "berth_wait_stats": S.BERTH_WAIT_STATS_SQL,
    "berth_wait_monthly_trend": S.BERTH_WAIT_MONTHLY_TREND_SQL,
    "call_counts_rollup": S.CALL_COUNTS_ROLLUP_SQL,
    "berth_productivity": S.BERTH_PRODUCTIVITY_SQL,
    "start_period_mismatch": S.START_PERIOD_MISMATCH_SQL,
    "duplicate_call_report": S.DUPLICATE_CALL_REPORT_SQL,
    "times_key_conflicts": S.TIMES_KEY_CONFLICTS_SQL,
    "late_row_report": S.LATE_ROW_REPORT_SQL,
    "date_parse_report": S.DATE_PARSE_REPORT_SQL,
    "orphan_call_times": S.ORPHAN_CALL_TIMES_SQL,
    "orphan_cargo_moves": S.ORPHAN_CARGO_MOVES_SQL,
    "orphan_container_lines": S.ORPHAN_CONTAINER_LINES_SQL,
    "duration_consistency_check": S.DURATION_CONSISTENCY_CHECK_SQL,
    "conform_types": S.CONFORM_TYPES_SQL,
    "sentinel_to_null": S.SENTINEL_TO_NULL_SQL,
    "sentinel_census": S.SENTINEL_CENSUS_SQL,
    "berth_turnaround_gaps": S.BERTH_TURNAROUND_GAPS_SQL,
    "berth_overlap_conflicts": S.BERTH_OVERLAP_CONFLICTS_SQL,
    "berth_busy_periods": S.BERTH_BUSY_PERIODS_SQL,
    "berth_occupancy_daily": S.BERTH_OCCUPANCY_DAILY_SQL,
    "cargo_per_call_hour": S.CARGO_PER_CALL_HOUR_SQL,
    "berth_occupancy_monthly": S.BERTH_OCCUPANCY_MONTHLY_SQL,
    "call_revision_history": S.CALL_REVISION_HISTORY_SQL,
    "anchorage_queue_daily": S.ANCHORAGE_QUEUE_DAILY_SQL,
}


STEP_CASES = {
    "parse_day_first": S.PARSE_DAY_FIRST_SQL,
    "year_month": S.YEAR_MONTH_SQL,
    "padded_month": S.PADDED_MONTH_SQL,
    "join_call_times": S.JOIN_CALL_TIMES_SQL,
    "join_cargo_detail": S.JOIN_CARGO_DETAIL_SQL,
    "container_flag": S.CONTAINER_FLAG_SQL,
    "net_weight": S.NET_WEIGHT_SQL,
    "commodity_override": S.COMMODITY_OVERRIDE_SQL,
    "project_columns": S.BERTHING_FACT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STEP_CASES))
def test_steps_match_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(steps, name)(spark, tables_dir), duck(tables_dir), STEP_CASES[name])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_call_table_matches_reference_sql(spark, data_root, folder):
    from portflow.plans.pipeline import upsert_berthing_fact

    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(upsert_berthing_fact(spark, tables_dir), duck(tables_dir), S.UPSERT_BERTHING_FACT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(A, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), CASES[name])
