"""Marts: churn by month, provider risk snapshot, daily provider metrics.

Payment-side sums are reduced to (provider, day) or (provider, month) grain
with a partial aggregate before they meet any provider-level table, so the
hot provider costs one row per map task, not one row per payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.operators.dedup import latest_per_key
from pulsevault.operators.measures import churn_rate, churned_rows, providers_count
from pulsevault.operators.sinks import write_table
from pulsevault.plans.history import history_frames, risk_banded_history
from pulsevault.plans.subscriptions import (
    SubscriptionInputs,
    as_date,
    dim_program_cycle,
    payments_in_cycle,
)
from pulsevault.session import stable_work_dir
from pulsevault.sources.tables import read_table

def zero_money():
    return F.lit(0).cast("decimal(38,9)")


def _sum_money(c: str) -> Column:
    return F.coalesce(F.sum(c).cast("decimal(38,9)"), zero_money())


def provider_daily_metrics(fact: DataFrame) -> DataFrame:
    """Payments, orders, revenue, profit and refunds per provider and payment day."""
    f = fact.where(F.col("provider_id").isNotNull() & F.col("payment_date").isNotNull())
    refund = F.coalesce(F.col("is_refund"), F.lit(False))
    return f.groupBy("provider_id", "payment_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments_count"),
        F.countDistinct("order_id").cast("bigint").alias("orders_count"),
        _sum_money("total_amount").alias("revenue"),
        _sum_money("profit_amount").alias("profit"),
        F.count_if(refund).cast("bigint").alias("refunds_count"),
        F.coalesce(F.sum(F.when(refund, F.col("total_amount"))).cast("decimal(38,9)"), zero_money())
        .alias("refund_amount"),
    )


def churn_monthly(risk: DataFrame, fact: DataFrame) -> DataFrame:
    """Churn and revenue by month, cycle length and state."""
    keys = ["period_month", "cycle_length_months", "state"]
    monthly_pay = (fact.where(F.col("provider_id").isNotNull() & F.col("payment_date").isNotNull())
                   .groupBy("provider_id", F.trunc("payment_date", "MM").alias("period_month"))
                   .agg(F.sum("total_amount").alias("m_rev"), F.sum("profit_amount").alias("m_profit")))
    rows = risk.join(monthly_pay, ["provider_id", "period_month"], "left")
    out = rows.groupBy(*keys).agg(
        providers_count().alias("providers"),
        churned_rows().alias("churned_rows"),
        _sum_money("cycle_revenue").alias("cycle_revenue_total"),
        F.coalesce(F.sum("lost_profit_expected"), F.lit(0.0)).alias("lost_profit_total"),
        _sum_money("m_rev").alias("monthly_revenue"),
        _sum_money("m_profit").alias("monthly_profit"),
    )
    return out.select(*keys, "providers", "churned_rows",
                      churn_rate(F.col("churned_rows"), F.col("providers")).alias("churn_rate"),
                      "cycle_revenue_total", "lost_profit_total", "monthly_revenue", "monthly_profit")


def provider_risk_snapshot(risk: DataFrame, fact_as_of: DataFrame, as_of: Column | str = "2026-01-01") -> DataFrame:
    """Each provider's latest history row before the as-of month, with revenue to date."""
    d = as_date(as_of)
    before = risk.where(F.col("period_month") < F.trunc(d, "MM"))
    latest = latest_per_key(before, ["provider_id"], ["period_month"]).select(
        "provider_id", "period_month", "subscription_status", "churn_label", "churn_probability",
        "churn_probability_band", "is_in_grace_period", "lost_profit_expected")
    revenue = (fact_as_of.where(F.col("provider_id").isNotNull() & (F.col("payment_date") < d))
               .groupBy("provider_id").agg(F.sum("total_amount").alias("rev")))
    return latest.join(revenue, "provider_id", "left").select(
        "provider_id", "period_month", "subscription_status", "churn_label", "churn_probability",
        "churn_probability_band", "is_in_grace_period", "lost_profit_expected",
        F.coalesce(F.col("rev").cast("decimal(38,9)"), zero_money()).alias("revenue_to_date"))


def approx_orders_per_provider(fact: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate of distinct orders per provider from HyperLogLog sketches (0.8% standard error).

    A sketch holds single orders until a provider has thousands of them, so memory follows the orders and not the
    number of providers times the full sketch.
    """
    return (fact.where(F.col("provider_id").isNotNull())
            .groupBy("provider_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log2_registers)).cast("bigint").alias("approx_orders")))


# Entry points over a folder of raw tables.

def _risk(s: SubscriptionInputs) -> DataFrame:
    cycles, hist = history_frames(s)
    return risk_banded_history(hist, read_table(s.spark, s.tables_dir, "churn_scores"), cycles)


def provider_daily_metrics_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_daily_metrics(SubscriptionInputs(spark, tables_dir).fact())


def churn_monthly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SubscriptionInputs(spark, tables_dir)
    return churn_monthly(_risk(s), s.fact())


def provider_risk_snapshot_from_tables(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    s = SubscriptionInputs(spark, tables_dir)
    return provider_risk_snapshot(_risk(s), s.fact(as_of), as_of)


def approx_orders_per_provider_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_orders_per_provider(SubscriptionInputs(spark, tables_dir).fact())


def build_subscription_marts(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write cycles, payments in cycle, the risk history (by month), churn marts and metrics.

    Each table replaces its previous version, so a rerun rewrites the same rows.
    Returns one row per written table with its row count.
    """
    out = output_dir.rstrip("/")
    s = SubscriptionInputs(spark, tables_dir)
    fact = write_table(s.fact(), f"{out}/_fact_current")
    cycles = write_table(s.cycles(), f"{out}/subscription_cycles")
    in_cycle = write_table(payments_in_cycle(fact, cycles), f"{out}/payments_in_cycle")
    from pulsevault.plans.history import cycle_freezes, provider_subscription_history

    hist = provider_subscription_history(cycles, cycle_freezes(s.crm_rows()), s.conformed(), s.programs, fact,
                                         in_cycle)
    risk = write_table(risk_banded_history(hist, read_table(spark, tables_dir, "churn_scores"), cycles)
                       .repartitionByRange("period_month", "provider_id"),
                       f"{out}/risk_banded_history", partition_by=["period_month"])
    tables = {
        "subscription_cycles": cycles,
        "payments_in_cycle": in_cycle,
        "risk_banded_history": risk,
        "churn_monthly": write_table(churn_monthly(risk, fact), f"{out}/churn_monthly"),
        "provider_risk_snapshot": write_table(provider_risk_snapshot(risk, s.fact("2026-01-01")),
                                              f"{out}/provider_risk_snapshot"),
        "provider_daily_metrics": write_table(provider_daily_metrics(fact), f"{out}/provider_daily_metrics"),
        "dim_program_cycle": write_table(dim_program_cycle(s.programs, cycles), f"{out}/dim_program_cycle"),
    }
    return table_counts(tables)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, computed by Spark from the written files."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_subscription_marts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_subscription_marts(spark, tables_dir, stable_work_dir(spark, "subscription_marts", tables_dir))
