"""Point-in-time churn features per provider at a snapshot date S.

Only data before S counts: cycles come from CRM rows updated before S and
outcomes are evaluated as of S, payments are each payment's newest version
updated before S with a payment date before S, and activities and calls are
those before S. An N-day window is [S - N days, S).

Every group is a conditional aggregate per provider (partial aggregation, so
a hot provider costs one row per map task). The order-cadence group first
reduces orders to (provider, day) counts, so its per-provider window spans at
most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsevault.operators.dedup import latest_per_key
from pulsevault.plans.subscriptions import CHURN_OUTCOMES, SubscriptionInputs, as_date, as_midnight
from pulsevault.sources.tables import read_table

DEFAULT_SNAPSHOT = "2026-01-01"
def zero_money():
    return F.lit(0).cast("decimal(38,9)")


class FeatureBase:
    """Population, cycles, current cycle and payments of one snapshot."""

    def __init__(self, inputs: SubscriptionInputs, snapshot: str = DEFAULT_SNAPSHOT):
        self.inputs = inputs
        self.snapshot = snapshot
        self.S = as_date(snapshot)
        self.crm_rows = inputs.crm_rows(snapshot)
        all_cycles = inputs.cycles(snapshot)
        self.cycles = all_cycles.where(F.col("cycle_start_date") < self.S)
        self.population = self.cycles.select("provider_id").distinct()
        self.current = latest_per_key(self.cycles, ["provider_id"], ["cycle_start_date"])
        self.payments = inputs.fact(snapshot).where(
            F.col("provider_id").isNotNull() & (F.col("payment_date") < self.S))
        self.all_cycles = all_cycles

    def days_before(self, d: Column) -> Column:
        return F.datediff(self.S, d).cast("bigint")

    def in_window(self, d: Column, days: int) -> Column:
        """``d`` in [S - days, S)."""
        return (d >= F.date_sub(self.S, days)) & (d < self.S)

    def assigned(self) -> DataFrame:
        """Base payments with the cycle (of all cycles evaluated at S) they fall in."""
        return self.inputs.in_cycle(self.snapshot, self.snapshot).where(F.col("payment_date") < self.S)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def _sum_money(c: Column) -> Column:
    return F.coalesce(F.sum(c).cast("decimal(38,9)"), zero_money())


def _ratio(num: str, den: str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def _per_order(total: str, orders: str) -> Column:
    """total / orders rounded half up to 9 decimals; NULL without orders."""
    q = F.col(total).cast("decimal(28,9)") / F.col(orders).cast("decimal(18,0)")
    return F.when(F.col(orders) > 0, F.round(q, 9).cast("decimal(38,9)"))


def _fill(df: DataFrame, zeros: dict[str, Column]) -> DataFrame:
    return df.withColumns({k: F.coalesce(F.col(k), v) for k, v in zeros.items()})


def features_profile(b: FeatureBase) -> DataFrame:
    ids = b.inputs.conformed(b.snapshot).where(F.col("provider_id").isNotNull()).select(
        "provider_id", "npi", "state", "city")
    onboard = b.cycles.groupBy("provider_id").agg(F.min("cycle_start_date").alias("provider_onboard_date"))
    return (b.population.join(ids, "provider_id", "left").join(onboard, "provider_id", "left")
            .select("provider_id", "npi", "state", "city", "provider_onboard_date",
                    b.days_before(F.col("provider_onboard_date")).alias("provider_tenure_days")))


def features_current_cycle(b: FeatureBase) -> DataFrame:
    cur = b.current
    latest_row = latest_per_key(b.crm_rows, ["provider_id"], ["updated_at", "created_at"]).select(
        "provider_id", F.col("current_subscription_status").alias("current_subscription_status"))
    freezes = (b.crm_rows.where(F.col("frozen_from_date") < b.S)
               .select("provider_id", F.col("current_cycle_start_date").alias("cycle_start_date"),
                       "frozen_from_date")
               .join(cur.select("provider_id", "cycle_start_date"), ["provider_id", "cycle_start_date"], "inner")
               .groupBy("provider_id").agg(F.max("frozen_from_date").alias("last_freeze")))
    end, start, grace = F.col("cycle_end_date"), F.col("cycle_start_date"), F.col("grace_period_days")
    in_grace = F.coalesce((end <= b.S) & (b.S <= F.date_add(end, grace.cast("int"))), F.lit(False))
    return (cur.join(latest_row, "provider_id", "left").join(freezes, "provider_id", "left")
            .select("provider_id", "program_id", "cycle_length_months", "cycle_start_date", "cycle_end_date",
                    F.trunc("cycle_start_date", "MM").alias("cycle_start_month"),
                    F.trunc("cycle_end_date", "MM").alias("cycle_end_month"),
                    "grace_period_days",
                    F.datediff(end, start).cast("bigint").alias("days_in_cycle"),
                    F.col("cycle_number").alias("cycle_number_for_provider"),
                    b.days_before(start).alias("days_since_cycle_start"),
                    F.datediff(end, b.S).cast("bigint").alias("days_to_cycle_end"),
                    in_grace.alias("is_in_grace_period"),
                    "current_subscription_status",
                    b.days_before(F.col("last_freeze")).alias("days_since_freeze")))


def features_previous_cycle(b: FeatureBase) -> DataFrame:
    cur = b.current.select("provider_id", F.col("cycle_number").alias("cur_n"))
    prior = (b.cycles.join(cur, "provider_id")
             .groupBy("provider_id")
             .agg(_count_if((F.col("cycle_number") < F.col("cur_n")) & F.col("outcome").isin(*CHURN_OUTCOMES))
                  .alias("prior_churn_events_count")))
    prev = (b.cycles.join(cur, "provider_id").where(F.col("cycle_number") == F.col("cur_n") - 1)
            .select("provider_id", "cycle_number", F.col("cycle_length_months").alias("previous_cycle_length_months"),
                    F.col("outcome").isin(*CHURN_OUTCOMES).alias("previous_cycle_churned")))
    profit = (b.assigned().join(prev.select("provider_id", "cycle_number"), ["provider_id", "cycle_number"], "inner")
              .groupBy("provider_id").agg(F.sum("profit_amount").alias("prev_profit")))
    out = (cur.join(prior, "provider_id", "left").join(prev, "provider_id", "left")
           .join(profit, "provider_id", "left"))
    has_prev = F.col("cur_n") > 1
    prior_n = F.coalesce(F.col("prior_churn_events_count"), F.lit(0).cast("bigint"))
    return out.select(
        "provider_id", prior_n.alias("prior_churn_events_count"), (prior_n > 0).alias("has_prior_churn"),
        has_prev.alias("has_previous_cycle"),
        "previous_cycle_length_months",
        F.when(F.col("cycle_number").isNotNull(), F.coalesce(F.col("prev_profit").cast("decimal(38,9)"), zero_money()))
        .alias("previous_cycle_profit_total"),
        "previous_cycle_churned")


def _payment_totals(payments: DataFrame, prefix: str) -> DataFrame:
    refund = F.coalesce(F.col("is_refund"), F.lit(False))
    return payments.groupBy("provider_id").agg(
        F.countDistinct("order_id").cast("bigint").alias(f"{prefix}_orders_count"),
        F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_payments_count"),
        _sum_money(F.col("total_amount")).alias("rev"),
        _sum_money(F.col("profit_amount")).alias("profit"),
        _sum_money(F.col("copay_amount")).alias("copay"),
        _sum_money(F.col("insurance_amount")).alias("insurance"),
        _sum_money(F.when(refund, F.col("total_amount"))).alias("refund_amount"),
        _count_if(refund).alias("refund_count"),
    )


_TOTAL_ZEROS = ("rev", "profit", "copay", "insurance", "refund_amount")


def features_lifetime(b: FeatureBase) -> DataFrame:
    t = b.population.join(_payment_totals(b.payments, "lifetime"), "provider_id", "left")
    t = _fill(t, {**{c: zero_money() for c in _TOTAL_ZEROS},
                  **{c: F.lit(0).cast("bigint") for c in ("lifetime_orders_count", "lifetime_payments_count",
                                                          "refund_count")}})
    return t.select(
        "provider_id", "lifetime_orders_count", "lifetime_payments_count",
        F.col("rev").alias("lifetime_revenue_total"), F.col("profit").alias("lifetime_profit_total"),
        F.col("refund_amount").alias("lifetime_refund_amount"), F.col("refund_count").alias("lifetime_refund_count"),
        _ratio("profit", "rev").alias("lifetime_profit_margin_pct"),
        _per_order("rev", "lifetime_orders_count").alias("lifetime_avg_order_value"),
        _ratio("copay", "rev").alias("lifetime_copay_share_pct"),
        _ratio("insurance", "rev").alias("lifetime_insurance_share_pct"))


def features_cycle_payments(b: FeatureBase) -> DataFrame:
    cur = b.current.select("provider_id", "cycle_number")
    in_cur = b.assigned().join(cur, ["provider_id", "cycle_number"], "inner")
    t = b.population.join(_payment_totals(in_cur, "cycle"), "provider_id", "left")
    t = _fill(t, {**{c: zero_money() for c in _TOTAL_ZEROS},
                  **{c: F.lit(0).cast("bigint") for c in ("cycle_orders_count", "cycle_payments_count",
                                                          "refund_count")}})
    return t.select(
        "provider_id", "cycle_orders_count", "cycle_payments_count",
        F.col("rev").alias("cycle_revenue_total"), F.col("profit").alias("cycle_profit_total"),
        _ratio("profit", "rev").alias("cycle_profit_margin_pct"),
        F.col("copay").alias("cycle_copay_total"), F.col("insurance").alias("cycle_insurance_total"),
        _ratio("copay", "rev").alias("cycle_copay_share_pct"),
        _ratio("insurance", "rev").alias("cycle_insurance_share_pct"),
        F.col("refund_amount").alias("cycle_refund_amount"), F.col("refund_count").alias("cycle_refund_count"),
        _per_order("rev", "cycle_orders_count").alias("cycle_avg_order_value"),
        _per_order("profit", "cycle_orders_count").alias("cycle_avg_profit_per_order"))


def order_dates(b: FeatureBase) -> DataFrame:
    """Each (provider, order) dated by its earliest base payment."""
    return (b.payments.where(F.col("order_id").isNotNull())
            .groupBy("provider_id", "order_id").agg(F.min("payment_date").alias("order_date")))


def _half_up_mean(total: Column, count: Column) -> Column:
    q = total.cast("decimal(28,0)") / count.cast("decimal(28,0)")
    return F.when(count > 0, F.round(q, 0).cast("bigint"))


def features_order_cadence(b: FeatureBase) -> DataFrame:
    days = order_dates(b).groupBy("provider_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("provider_id").orderBy("order_date")
    days = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)).cast("bigint"))
    # Orders sharing a day give n - 1 zero gaps; the day's first order closes the gap from the previous day.
    gaps_here = (F.col("n") - 1) + F.when(F.col("gap").isNotNull(), 1).otherwise(0)
    gap = F.coalesce(F.col("gap"), F.lit(0))
    in180 = b.in_window(F.col("order_date"), 180)
    in365 = b.in_window(F.col("order_date"), 365)
    agg = days.groupBy("provider_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.sum(gaps_here).alias("g_n"), F.sum(gap).alias("g_sum"),
        F.sum(F.when(in180, gaps_here).otherwise(0)).alias("g180_n"),
        F.sum(F.when(in180, gap).otherwise(0)).alias("g180_sum"),
        F.sum(F.when(in180, gap * gap).otherwise(0)).alias("g180_sq"),
        F.max(in365 & (F.col("gap") >= 60)).alias("long_gap"),
    )
    n, s, sq = F.col("g180_n").cast("double"), F.col("g180_sum").cast("double"), F.col("g180_sq").cast("double")
    var = (sq - s * s / n) / (n - 1)
    out = b.population.join(agg, "provider_id", "left")
    return out.select(
        "provider_id", b.days_before(F.col("last_order_date")).alias("days_since_last_order"), "last_order_date",
        _half_up_mean(F.col("g_sum"), F.col("g_n")).alias("avg_days_between_orders_lifetime"),
        _half_up_mean(F.col("g180_sum"), F.col("g180_n")).alias("avg_days_between_orders_180d"),
        F.when(F.col("g180_n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev_days_between_orders_180d"),
        F.coalesce(F.col("long_gap"), F.lit(False)).alias("has_gap_over_60d_without_orders"))


def features_recent_windows(b: FeatureBase) -> DataFrame:
    d = F.col("payment_date")
    refund = F.coalesce(F.col("is_refund"), F.lit(False))
    aggs = []
    for n in (30, 60, 90):
        aggs.append(_count_if(b.in_window(d, n)).alias(f"payments_{n}d_count"))
    for n in (30, 60, 90):
        aggs.append(_sum_money(F.when(b.in_window(d, n), F.col("total_amount"))).alias(f"revenue_{n}d_total"))
    for n in (30, 60, 90):
        aggs.append(_sum_money(F.when(b.in_window(d, n), F.col("profit_amount"))).alias(f"profit_{n}d_total"))
    aggs.append(_count_if(b.in_window(d, 90) & refund).alias("refunds_90d_count"))
    aggs.append(_sum_money(F.when(b.in_window(d, 90) & refund, F.col("total_amount"))).alias("refunds_90d_amount"))
    names = [a for a in (f"payments_{n}d_count" for n in (30, 60, 90))]
    t = b.population.join(b.payments.groupBy("provider_id").agg(*aggs), "provider_id", "left")
    zeros = {c: F.lit(0).cast("bigint") for c in names + ["refunds_90d_count"]}
    zeros.update({f"{k}_{n}d_total": zero_money() for k in ("revenue", "profit") for n in (30, 60, 90)})
    zeros["refunds_90d_amount"] = zero_money()
    return _fill(t, zeros).select(
        "provider_id", *names, *[f"revenue_{n}d_total" for n in (30, 60, 90)],
        *[f"profit_{n}d_total" for n in (30, 60, 90)], "refunds_90d_count", "refunds_90d_amount")


def features_trend(b: FeatureBase) -> DataFrame:
    m3, m6 = F.add_months(b.S, -3), F.add_months(b.S, -6)

    def last(d):
        return (d >= m3) & (d < b.S)

    def prev(d):
        return (d >= m6) & (d < m3)

    rev = b.payments.groupBy("provider_id").agg(
        F.sum(F.when(last(F.col("payment_date")), F.col("total_amount"))).alias("rev_last"),
        F.sum(F.when(prev(F.col("payment_date")), F.col("total_amount"))).alias("rev_prev"))
    orders = order_dates(b).groupBy("provider_id").agg(
        F.count_if(last(F.col("order_date"))).alias("ord_last"),
        F.count_if(prev(F.col("order_date"))).alias("ord_prev"))
    t = b.population.join(rev, "provider_id", "left").join(orders, "provider_id", "left")
    t = _fill(t, {"rev_last": zero_money(), "rev_prev": zero_money(), "ord_last": F.lit(0), "ord_prev": F.lit(0)})

    def trend(a, p):
        return F.when(F.col(p) != 0, (F.col(a).cast("double") - F.col(p).cast("double")) / F.col(p).cast("double"))

    return t.select("provider_id", trend("rev_last", "rev_prev").alias("revenue_trend_3m_vs_prev3m"),
                    trend("ord_last", "ord_prev").alias("orders_trend_3m_vs_prev3m"))


def _norm(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def features_crm_engagement(b: FeatureBase, activities: DataFrame) -> DataFrame:
    acts = (activities.where(F.col("activity_at") < as_midnight(b.snapshot))
            .dropDuplicates(["activity_id"])
            .join(b.population, "provider_id", "inner")
            .withColumns({"kind_n": _norm("kind"), "outcome_n": _norm("outcome"), "topic_n": _norm("topic"),
                          "day": F.to_date("activity_at")}))
    day = F.col("day")
    in90 = b.in_window(day, 90)
    open_task = (F.col("kind_n") == "TASK") & (F.col("closed_at").isNull()
                                               | (F.col("closed_at") >= as_midnight(b.snapshot)))
    agg = acts.groupBy("provider_id").agg(
        F.max("day").alias("crm_last_contact_date"),
        _count_if(b.in_window(day, 30)).alias("crm_interactions_30d_count"),
        _count_if(in90).alias("crm_interactions_90d_count"),
        _count_if(b.in_window(day, 180)).alias("crm_interactions_180d_count"),
        _count_if(in90 & (F.col("kind_n") == "MEETING")).alias("crm_meetings_90d_count"),
        _count_if(in90 & (F.col("kind_n") == "EMAIL")).alias("crm_emails_90d_count"),
        _count_if(in90 & (F.col("kind_n") == "CALL")).alias("crm_calls_logged_90d_count"),
        _count_if(open_task).alias("crm_open_tasks_count"),
        _count_if(open_task & (F.col("due_date") < b.S)).alias("crm_overdue_tasks_count"),
        F.max(F.coalesce(in90 & (F.col("kind_n") == "MEETING") & (F.col("outcome_n") == "SUCCESSFUL"),
                         F.lit(False))).alias("has_recent_successful_meeting"),
        F.max(F.coalesce(in90 & (F.col("topic_n") == "RENEWAL") & (F.col("outcome_n") == "FAILED"),
                         F.lit(False))).alias("has_recent_failed_renewal_conversation"),
    )
    counts = ["crm_interactions_30d_count", "crm_interactions_90d_count", "crm_interactions_180d_count",
              "crm_meetings_90d_count", "crm_emails_90d_count", "crm_calls_logged_90d_count",
              "crm_open_tasks_count", "crm_overdue_tasks_count"]
    flags = ["has_recent_successful_meeting", "has_recent_failed_renewal_conversation"]
    t = b.population.join(agg, "provider_id", "left")
    t = _fill(t, {**{c: F.lit(0).cast("bigint") for c in counts}, **{c: F.lit(False) for c in flags}})
    return t.select("provider_id", "crm_last_contact_date",
                    b.days_before(F.col("crm_last_contact_date")).alias("days_since_last_crm_contact"),
                    *counts, *flags)


def features_call_center(b: FeatureBase, calls: DataFrame) -> DataFrame:
    c = (calls.where(F.col("call_at") < as_midnight(b.snapshot))
         .join(b.population, "provider_id", "inner")
         .withColumns({"dir": _norm("direction"), "day": F.to_date("call_at")}))
    day = F.col("day")
    in30, in90 = b.in_window(day, 30), b.in_window(day, 90)
    inbound, outbound = F.col("dir") == "INBOUND", F.col("dir") == "OUTBOUND"
    agg = c.groupBy("provider_id").agg(
        F.max("day").alias("cc_last_call_date"),
        _count_if(in30 & inbound).alias("cc_calls_inbound_30d_count"),
        _count_if(in90 & inbound).alias("cc_calls_inbound_90d_count"),
        _count_if(in30 & outbound).alias("cc_calls_outbound_30d_count"),
        _count_if(in90 & outbound).alias("cc_calls_outbound_90d_count"),
        F.avg(F.when(in90, F.col("duration_sec"))).alias("cc_avg_call_duration_90d_sec"),
        F.sum(F.when(in90, F.col("duration_sec"))).cast("bigint").alias("cc_total_call_duration_90d_sec"),
        _count_if(in90 & F.col("is_issue")).alias("cc_calls_with_issue_tag_90d_count"),
        _count_if(in90 & F.col("used_retention_script")).alias("cc_calls_retention_script_90d_count"),
        _count_if(in90 & F.col("led_to_renewal")).alias("cc_calls_successful_renewal_90d_count"),
    )
    counts = ["cc_calls_inbound_30d_count", "cc_calls_inbound_90d_count", "cc_calls_outbound_30d_count",
              "cc_calls_outbound_90d_count"]
    tail = ["cc_calls_with_issue_tag_90d_count", "cc_calls_retention_script_90d_count",
            "cc_calls_successful_renewal_90d_count"]
    t = b.population.join(agg, "provider_id", "left")
    t = _fill(t, {c2: F.lit(0).cast("bigint") for c2 in counts + tail + ["cc_total_call_duration_90d_sec"]})
    return t.select("provider_id", "cc_last_call_date",
                    b.days_before(F.col("cc_last_call_date")).alias("days_since_last_call"), *counts,
                    "cc_avg_call_duration_90d_sec", "cc_total_call_duration_90d_sec", *tail)


def features_program_mix(b: FeatureBase) -> DataFrame:
    agg = b.cycles.groupBy("provider_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_cycles_for_provider"),
        F.countDistinct("program_id").cast("bigint").alias("distinct_programs_count"))
    return agg.select("provider_id", "total_cycles_for_provider", "distinct_programs_count",
                      (F.col("distinct_programs_count") == 1).alias("is_single_program_provider"))


def churn_feature_table(b: FeatureBase, activities: DataFrame, calls: DataFrame) -> DataFrame:
    """All feature groups joined on provider, with the snapshot date."""
    groups = [features_current_cycle(b), features_previous_cycle(b), features_lifetime(b),
              features_cycle_payments(b), features_order_cadence(b), features_recent_windows(b),
              features_trend(b), features_crm_engagement(b, activities), features_call_center(b, calls),
              features_program_mix(b)]
    out = features_profile(b)
    for g in groups:
        out = out.join(g, "provider_id", "left")
    return out.withColumn("snapshot_date", b.S)


# Entry points over a folder of raw tables.

def _base(spark: SparkSession, tables_dir: str, snapshot: str) -> FeatureBase:
    return FeatureBase(SubscriptionInputs(spark, tables_dir), snapshot)


def features_profile_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_profile(_base(spark, tables_dir, snapshot))


def features_current_cycle_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_current_cycle(_base(spark, tables_dir, snapshot))


def features_previous_cycle_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_previous_cycle(_base(spark, tables_dir, snapshot))


def features_lifetime_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_lifetime(_base(spark, tables_dir, snapshot))


def features_cycle_payments_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_cycle_payments(_base(spark, tables_dir, snapshot))


def features_order_cadence_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_order_cadence(_base(spark, tables_dir, snapshot))


def features_recent_windows_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_recent_windows(_base(spark, tables_dir, snapshot))


def features_trend_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_trend(_base(spark, tables_dir, snapshot))


def features_crm_engagement_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_crm_engagement(_base(spark, tables_dir, snapshot),
                                   read_table(spark, tables_dir, "crm_activities"))


def features_call_center_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_call_center(_base(spark, tables_dir, snapshot), read_table(spark, tables_dir, "call_logs"))


def features_program_mix_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return features_program_mix(_base(spark, tables_dir, snapshot))


def churn_feature_table_from_tables(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_SNAPSHOT):
    return churn_feature_table(_base(spark, tables_dir, snapshot), read_table(spark, tables_dir, "crm_activities"),
                               read_table(spark, tables_dir, "call_logs"))
