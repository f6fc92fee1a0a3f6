from pyspark.sql import functions as F

from pulsevault.plans import dashboards
from pulsevault.plans.history import RISK_COLUMNS, risk_history
from pulsevault.plans.marts import approx_orders_per_provider


def test_empty_history_gives_one_kpi_row(spark, sf001):
    empty = risk_history(spark, sf001).where(F.lit(False))
    row = dashboards.overview_kpis(empty).collect()
    assert len(row) == 1
    r = row[0]
    assert r.kpi_new_subs == 0 and r.kpi_churn_rate is None and r.kpi_lost_profit == 0.0
    assert dashboards.risk_kpis(empty).collect()[0] == (0, 0)


def test_tiles_are_consistent(spark, sf001):
    h = risk_history(spark, sf001)
    assert h.columns == list(RISK_COLUMNS)
    assert h.groupBy("provider_id", "period_month").count().where("count > 1").count() == 0
    by_month = dashboards.history_measures_by_month(h)
    total_rows = by_month.agg(F.sum("records_count")).first()[0]
    assert total_rows == h.count()
    bands = dashboards.churn_probability_band_counts(h).collect()
    assert sum(r.providers_by_band for r in bands) == h.count()
    assert [r.band_order for r in bands if r.band_order is not None] == sorted(
        r.band_order for r in bands if r.band_order is not None)
    pivot = dashboards.churn_rate_by_cycle(h).collect()
    assert len(pivot) == by_month.count()
    table = dashboards.churned_and_at_risk_table(h)
    assert table.where(~F.col("churn_label").isin("CHURNED", "AT_RISK")).count() == 0


def test_state_filter_narrows_rows(spark, sf001):
    h = risk_history(spark, sf001)
    state = h.where(F.col("state").isNotNull()).first().state
    all_months = dashboards.lost_profit_over_time(h).count()
    one_state = dashboards.lost_profit_over_time(h, state=state).count()
    assert 0 < one_state <= all_months


def test_metrics_pivot_and_sort_on_built_rows(spark):
    from pulsevault.operators.measures import metrics

    # Made-up history rows: two months, cycle lengths 3 and 6, one churned row.
    rows = [("V1", "2025-01-01", 3, "CHURNED"), ("V2", "2025-01-01", 3, "ACTIVE"), ("V3", "2025-01-01", 6, "ACTIVE"),
            ("V1", "2025-02-01", 6, "ACTIVE")]
    df = spark.createDataFrame(rows, "provider_id string, period_month string, cycle_length_months bigint, "
                                     "churn_label string").withColumn("period_month", F.to_date("period_month"))
    out = metrics(df, ["period_month"], ["overall_churn_rate"], pivot=("cycle_length_months", [3, 6, 9]),
                  sorts=["period_month"]).collect()
    assert [(r["3"], r["6"], r["9"]) for r in out] == [(0.5, 0.0, None), (None, 0.0, None)]


def test_order_estimates_are_close_and_take_memory_by_orders(spark):
    # Provider k has k * k orders, each twice; the null order does not count.
    fact = spark.range(1, 121).selectExpr("id provider", "explode(sequence(0, 2 * id * id)) n").selectExpr(
        "concat('D', provider) provider_id", "if(n = 0, null, concat(provider, '-', n div 2 * 2)) order_id", "provider")
    exact = {r.provider_id: r.n for r in fact.groupBy("provider_id").agg(F.countDistinct("order_id").alias("n")).collect()}
    found = approx_orders_per_provider(fact)
    assert all(abs(r.approx_orders - exact[r.provider_id]) <= max(2, 0.05 * exact[r.provider_id]) for r in found.collect())
    # Sketches of changing size, which are sorted to disk when there are many, not a full one for each provider in a hash map.
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
