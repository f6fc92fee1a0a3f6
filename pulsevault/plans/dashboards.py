"""Dashboard tiles and explore measures over the risk-banded history.

The month and state filters are optional; the three time-series tiles listen
to the state filter only. Each tile is one filtered aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.operators.measures import MEASURE_ORDER, metrics
from pulsevault.plans.history import band_order, risk_history

PIVOT_CYCLE_LENGTHS = (3, 6, 9)


def dashboard_filter(month: str | None = None, state: str | None = None) -> Column | None:
    cond = None
    if month is not None:
        cond = F.col("period_month") == F.to_date(F.lit(month))
    if state is not None:
        c = F.col("state") == F.lit(state)
        cond = c if cond is None else cond & c
    return cond


def _filtered(h: DataFrame, month=None, state=None) -> DataFrame:
    cond = dashboard_filter(month, state)
    return h if cond is None else h.where(cond)


def history_measures_by_month(h: DataFrame) -> DataFrame:
    return metrics(h, ["period_month"], MEASURE_ORDER).orderBy("period_month")


def history_measures_by_state_cycle(h: DataFrame) -> DataFrame:
    return metrics(h, ["state", "cycle_length_months"], MEASURE_ORDER)


def period_timeframes(h: DataFrame) -> DataFrame:
    """Date, 'yyyy-MM' text, English month name and year of each history month."""
    months = h.select("period_month").distinct()
    return months.select(
        "period_month",
        F.col("period_month").alias("period_date"),
        F.date_format("period_month", "yyyy-MM").alias("period_month_text"),
        F.date_format("period_month", "MMMM").alias("period_month_name"),
        F.year("period_month").cast("int").alias("period_year"),
    )


def overview_kpis(h: DataFrame, month: str | None = None, state: str | None = None) -> DataFrame:
    m = metrics(_filtered(h, month, state), [], [
        "new_subscriptions_count", "renewals_count", "reactivated_subscriptions_count",
        "frozen_subscriptions_count", "up_for_renewal_count", "expiring_this_month_count",
        "overall_churn_rate", "total_lost_profit"])
    return m.select(
        F.col("new_subscriptions_count").alias("kpi_new_subs"),
        F.col("renewals_count").alias("kpi_renewals"),
        F.col("reactivated_subscriptions_count").alias("kpi_reactivated"),
        F.col("frozen_subscriptions_count").alias("kpi_frozen"),
        F.col("up_for_renewal_count").alias("kpi_up_for_renewal"),
        F.col("expiring_this_month_count").alias("kpi_expiring_this_month"),
        F.col("overall_churn_rate").alias("kpi_churn_rate"),
        F.col("total_lost_profit").alias("kpi_lost_profit"),
    )


def churn_rate_over_time(h: DataFrame, state: str | None = None) -> DataFrame:
    return metrics(_filtered(h, None, state), ["period_month"], ["overall_churn_rate"]).orderBy("period_month")


def churn_rate_by_cycle(h: DataFrame, state: str | None = None) -> DataFrame:
    """Churn rate by month pivoted on cycle length; pivot values are given so no extra job runs."""
    pivoted = metrics(_filtered(h, None, state), ["period_month"], ["overall_churn_rate"],
                      pivot=("cycle_length_months", PIVOT_CYCLE_LENGTHS))
    return pivoted.select("period_month", *[F.col(str(n)).cast("double").alias(f"churn_rate_{n}m")
                                            for n in PIVOT_CYCLE_LENGTHS]).orderBy("period_month")


def lost_profit_over_time(h: DataFrame, state: str | None = None) -> DataFrame:
    return metrics(_filtered(h, None, state), ["period_month"], ["total_lost_profit"]).orderBy("period_month")


def risk_kpis(h: DataFrame, month: str | None = None, state: str | None = None) -> DataFrame:
    m = metrics(_filtered(h, month, state), [], ["providers_in_grace_period_count", "expiring_this_month_count"])
    return m.select(F.col("providers_in_grace_period_count").alias("kpi_grace_period"),
                    F.col("expiring_this_month_count").alias("kpi_expiring_this_month"))


def churn_probability_band_counts(h: DataFrame, month: str | None = None, state: str | None = None) -> DataFrame:
    f = _filtered(h, month, state)
    return (f.groupBy("churn_probability_band").agg(F.count(F.lit(1)).cast("bigint").alias("providers_by_band"))
            .select("churn_probability_band", band_order(F.col("churn_probability_band")).alias("band_order"),
                    "providers_by_band")
            .orderBy(F.col("band_order").asc_nulls_last()))


def high_risk_lost_profit_by_cycle(h: DataFrame, month: str | None = None, state: str | None = None) -> DataFrame:
    return metrics(_filtered(h, month, state), ["cycle_length_months"], ["high_risk_lost_profit"]) \
        .orderBy(F.col("cycle_length_months").asc_nulls_first())


CHURN_TABLE_COLUMNS = ("provider_id", "provider_name", "state", "program_name", "cycle_length_months",
                       "subscription_status", "churn_label", "churn_probability", "lost_profit_expected")


def churned_and_at_risk_table(h: DataFrame, month: str | None = None, state: str | None = None) -> DataFrame:
    f = _filtered(h, month, state).where(F.col("churn_label").isin("CHURNED", "AT_RISK"))
    return f.select(*CHURN_TABLE_COLUMNS).distinct().orderBy(F.col("churn_probability").desc_nulls_last())


def approx_active_providers_by_month(h: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct providers per month (1% standard error)."""
    return (h.groupBy("period_month")
            .agg(F.approx_count_distinct("provider_id", relative_sd).cast("bigint").alias("approx_providers"))
            .orderBy("period_month"))


# Entry points over a folder of raw tables.

def history_measures_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_measures_by_month(risk_history(spark, tables_dir))


def history_measures_by_state_cycle_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_measures_by_state_cycle(risk_history(spark, tables_dir))


def period_timeframes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_timeframes(risk_history(spark, tables_dir)).orderBy("period_month")


def overview_kpis_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                              state: str | None = None) -> DataFrame:
    return overview_kpis(risk_history(spark, tables_dir), month, state)


def churn_rate_over_time_from_tables(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return churn_rate_over_time(risk_history(spark, tables_dir), state)


def churn_rate_by_cycle_from_tables(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return churn_rate_by_cycle(risk_history(spark, tables_dir), state)


def lost_profit_over_time_from_tables(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    return lost_profit_over_time(risk_history(spark, tables_dir), state)


def risk_kpis_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                          state: str | None = None) -> DataFrame:
    return risk_kpis(risk_history(spark, tables_dir), month, state)


def churn_probability_band_counts_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                                              state: str | None = None) -> DataFrame:
    return churn_probability_band_counts(risk_history(spark, tables_dir), month, state)


def high_risk_lost_profit_by_cycle_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                                               state: str | None = None) -> DataFrame:
    return high_risk_lost_profit_by_cycle(risk_history(spark, tables_dir), month, state)


def churned_and_at_risk_table_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                                          state: str | None = None) -> DataFrame:
    return churned_and_at_risk_table(risk_history(spark, tables_dir), month, state)


def approx_active_providers_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pulsevault.plans.history import provider_subscription_history_from_tables

    return approx_active_providers_by_month(provider_subscription_history_from_tables(spark, tables_dir))
