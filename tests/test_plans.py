"""Plan checks: no Python UDFs and no cartesian products in the main queries."""

import pytest

from pulsevault.plans import dashboards, features, history, marts, staging, vault


@pytest.mark.parametrize("fn", [
    staging.stage_payments_from_tables, vault.payment_fact_from_vault_from_tables,
    vault.sat_payment_financials_from_tables, history.risk_banded_history_from_tables,
    marts.provider_daily_metrics_from_tables, dashboards.overview_kpis_from_tables,
    features.features_order_cadence_from_tables,
])
def test_plan_stays_in_the_jvm(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_parquet_scan_prunes_columns(spark, sf001):
    from pulsevault.plans import quality

    plan = quality.check_accepted_values_from_tables(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "payer_type" in read_schema and "copay_amount" not in read_schema
