"""Each query with DuckDB SQL returns exactly what the SQL returns."""

import pytest

from pulsevault.plans import dashboards, features, history, marts, providers, quality, staging, subscriptions, vault
from pulsevault.plans.duckdb_sql import DUCKDB_SQL
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = {
    "stage_payments": staging.stage_payments_from_tables,
    "payment_parse_failures": staging.payment_parse_failures_from_tables,
    "stage_providers": staging.stage_providers_from_tables,
    "stage_crm_providers": staging.stage_crm_providers_from_tables,
    "stage_programs": staging.stage_programs_from_tables,
    "check_not_null": quality.check_not_null_from_tables,
    "check_unique_providers": quality.check_unique_providers_from_tables,
    "check_accepted_values": quality.check_accepted_values_from_tables,
    "check_amount_balance": quality.check_amount_balance_from_tables,
    "check_updated_not_before_created": quality.check_updated_not_before_created_from_tables,
    "payment_fact_as_of": vault.payment_fact_as_of_from_tables,
    "sat_payment_financials": vault.sat_payment_financials_from_tables,
    "sat_payment_context": vault.sat_payment_context_from_tables,
    "sat_payment_technical": vault.sat_payment_technical_from_tables,
    "payment_financials_scd2": vault.payment_financials_scd2_from_tables,
    "current_payment_financials": vault.current_payment_financials_from_tables,
    "vault_links": vault.vault_links_from_tables,
    "vault_hubs": vault.vault_hubs_from_tables,
    "provider_daily_metrics": marts.provider_daily_metrics_from_tables,
    "conform_providers": providers.conform_providers_from_tables,
    "provider_source_conflicts": providers.provider_source_conflicts_from_tables,
    "provider_profile_history": providers.provider_profile_history_from_tables,
    "subscription_cycles": subscriptions.subscription_cycles_from_tables,
    "subscription_events": subscriptions.subscription_events_from_tables,
    "provider_program_link": subscriptions.provider_program_link_from_tables,
    "dim_program_cycle": subscriptions.dim_program_cycle_from_tables,
    "payments_in_cycle": subscriptions.payments_in_cycle_from_tables,
    "provider_subscription_history": history.provider_subscription_history_from_tables,
    "risk_banded_history": history.risk_banded_history_from_tables,
    "history_measures_by_month": dashboards.history_measures_by_month_from_tables,
    "history_measures_by_state_cycle": dashboards.history_measures_by_state_cycle_from_tables,
    "overview_kpis": dashboards.overview_kpis_from_tables,
    "churn_probability_band_counts": dashboards.churn_probability_band_counts_from_tables,
    "churn_monthly": marts.churn_monthly_from_tables,
    "features_profile": features.features_profile_from_tables,
    "features_program_mix": features.features_program_mix_from_tables,
    "features_lifetime": features.features_lifetime_from_tables,
    "features_cycle_payments": features.features_cycle_payments_from_tables,
    "features_recent_windows": features.features_recent_windows_from_tables,
    "features_order_cadence": features.features_order_cadence_from_tables,
    "features_trend": features.features_trend_from_tables,
    "features_previous_cycle": features.features_previous_cycle_from_tables,
    "features_current_cycle": features.features_current_cycle_from_tables,
    "features_crm_engagement": features.features_crm_engagement_from_tables,
    "features_call_center": features.features_call_center_from_tables,
    "churn_rate_over_time": dashboards.churn_rate_over_time_from_tables,
    "churn_rate_by_cycle": dashboards.churn_rate_by_cycle_from_tables,
    "lost_profit_over_time": dashboards.lost_profit_over_time_from_tables,
    "risk_kpis": dashboards.risk_kpis_from_tables,
    "high_risk_lost_profit_by_cycle": dashboards.high_risk_lost_profit_by_cycle_from_tables,
    "churned_and_at_risk_table": dashboards.churned_and_at_risk_table_from_tables,
    "period_timeframes": dashboards.period_timeframes_from_tables,
    "provider_risk_snapshot": marts.provider_risk_snapshot_from_tables,
    "payment_fact_from_vault": vault.payment_fact_from_vault_from_tables,
}


def test_every_reference_has_a_query():
    assert set(DUCKDB_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    cols, rows = duckdb_rows(tables, DUCKDB_SQL[name])
    assert_same_rows(QUERIES[name](spark, tables), cols, rows)
