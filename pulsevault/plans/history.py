"""Monthly provider subscription history and its churn-risk view.

One row per provider and month, evaluated at the month's last day. Revenue to
date is aggregated to (provider, month) grain before it meets the history, so
the payment table is reduced by a partial aggregate and never joined row by
row to the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsevault.operators.dedup import latest_per_key
from pulsevault.operators.joins import join_dimension
from pulsevault.plans.subscriptions import (
    DEFAULT_AS_OF,
    SubscriptionInputs,
    as_date,
    cycle_freezes,
)
from pulsevault.sources.tables import read_table

HISTORY_COLUMNS = (
    "provider_id", "provider_name", "npi", "state", "program_name", "cycle_length_months", "period_month",
    "subscription_event_type", "subscription_status", "is_in_grace_period", "days_to_cycle_end",
    "current_cycle_start_date", "current_cycle_end_date", "cycle_revenue", "lifetime_revenue",
)
RISK_COLUMNS = (
    "provider_id", "period_month", "provider_name", "npi", "state", "program_name", "cycle_length_months",
    "subscription_event_type", "subscription_status", "is_in_grace_period", "days_to_cycle_end",
    "current_cycle_start_date", "current_cycle_end_date", "cycle_revenue", "lifetime_revenue",
    "churn_probability", "churn_probability_band", "churn_label", "lost_profit_expected",
)

# Churn probability bands: label, lower bound, upper bound, upper bound included, display order.
BANDS = (
    ("<15%", 0.0, 0.15, False, 1),
    ("15–35%", 0.15, 0.35, False, 2),
    ("35–60%", 0.35, 0.60, True, 3),
    (">60%", 0.60, 1.0, True, 4),
)
HIGH_RISK_BAND = ">60%"
HIGH_RISK_THRESHOLD = 0.60


def _in_month(d: Column, month: Column) -> Column:
    return F.coalesce(F.trunc(d, "MM") == month, F.lit(False))


def cycle_months(cycles: DataFrame, as_of: Column | str = DEFAULT_AS_OF) -> DataFrame:
    """The months each cycle is current, up to the month before ``as_of``.

    A cycle covers the months from its start to the month before the next
    cycle's start; a churned cycle stops at its churn month, so the months
    between a churn and a reactivation have no row.
    """
    last_month = F.trunc(F.date_sub(as_date(as_of), 1), "MM")
    end_month = F.least(last_month,
                        F.add_months(F.trunc("next_cycle_start_date", "MM"), -1),
                        F.trunc("churn_date", "MM"))
    return (cycles.withColumn("__end", end_month)
            .withColumn("__start", F.trunc("cycle_start_date", "MM"))
            .where(F.col("__start") <= F.col("__end"))
            .withColumn("period_month", F.explode(F.sequence("__start", "__end", F.expr("interval 1 month"))))
            .drop("__start", "__end"))


def _revenue_to_date(rows: DataFrame, monthly: DataFrame, keys, value_cols) -> DataFrame:
    """For each history row, running sums of the monthly totals up to its period month."""
    known = monthly.dropna(subset=[*keys, "month"])
    totals = known.select(*keys, F.col("month").alias("period_month"), *value_cols, F.lit(False).alias("wanted"))
    wanted = rows.select(*keys, "period_month", F.lit(True).alias("wanted"))
    to_date = Window.partitionBy(*keys).orderBy("period_month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = totals.unionByName(wanted, allowMissingColumns=True).withColumns(
        {v: F.sum(v).over(to_date) for v in value_cols})
    return summed.where("wanted").groupBy("provider_id", "period_month").agg(*[F.sum(v).alias(v) for v in value_cols])


def provider_subscription_history(cycles: DataFrame, freezes: DataFrame, conformed: DataFrame,
                                  programs: DataFrame, fact: DataFrame, in_cycle: DataFrame,
                                  as_of: Column | str = DEFAULT_AS_OF) -> DataFrame:
    """Provider-month rows with event, status, grace flag, current cycle and revenue to date.

    Also carries ``cycle_profit`` (current cycle profit to date) for the risk view.
    """
    rows = cycle_months(cycles, as_of).withColumn("eval_date", F.last_day("period_month"))
    churned = F.coalesce(F.col("churn_date") <= F.col("eval_date"), F.lit(False))

    fz = freezes.select("provider_id", "cycle_start_date", "frozen_from_date", "frozen_to_date")
    flags = (rows.select("provider_id", "period_month", "cycle_start_date", "eval_date")
             .join(fz, ["provider_id", "cycle_start_date"], "inner")
             .groupBy("provider_id", "period_month")
             .agg(F.max((F.col("frozen_from_date") <= F.col("eval_date"))
                        & (F.col("frozen_to_date").isNull() | (F.col("frozen_to_date") > F.col("eval_date"))))
                  .alias("frozen_at_eval"),
                  F.max(_in_month(F.col("frozen_from_date"), F.col("period_month"))).alias("freeze_began")))
    rows = rows.join(flags, ["provider_id", "period_month"], "left")

    in_grace = (~churned) & F.coalesce(
        (F.col("cycle_end_date") < F.col("eval_date")) & (F.col("eval_date") <= F.col("grace_end_date")),
        F.lit(False))
    status = (F.when(churned & (F.col("outcome") == "CANCELLED"), F.lit("CANCELLED"))
              .when(churned, F.lit("EXPIRED"))
              .when(F.coalesce(F.col("frozen_at_eval"), F.lit(False)), F.lit("FROZEN"))
              .otherwise(F.lit("ACTIVE")))
    churn_in_month = _in_month(F.col("churn_date"), F.col("period_month"))
    event = (F.when(churn_in_month & (F.col("outcome") == "CANCELLED"), F.lit("CANCELLED"))
             .when(churn_in_month & (F.col("outcome") == "CHURNED"), F.lit("EXPIRED"))
             .when(_in_month(F.col("cycle_start_date"), F.col("period_month")), F.col("start_event"))
             .when(F.coalesce(F.col("freeze_began"), F.lit(False)), F.lit("FROZEN"))
             .when(_in_month(F.col("cycle_end_date"), F.col("period_month")), F.lit("EXPIRING_THIS_MONTH"))
             .when(in_grace, F.lit("UP_FOR_RENEWAL")))
    rows = rows.withColumns({
        "subscription_status": status,
        "is_in_grace_period": in_grace,
        "subscription_event_type": event,
        "days_to_cycle_end": F.datediff("cycle_end_date", "eval_date").cast("bigint"),
    })

    cycle_monthly = (in_cycle.groupBy("provider_id", "cycle_number",
                                      F.trunc("payment_date", "MM").alias("month"))
                     .agg(F.sum("total_amount").alias("cycle_revenue"), F.sum("profit_amount").alias("cycle_profit")))
    life_monthly = (fact.where(F.col("provider_id").isNotNull() & F.col("payment_date").isNotNull())
                    .groupBy("provider_id", F.trunc("payment_date", "MM").alias("month"))
                    .agg(F.sum("total_amount").alias("lifetime_revenue")))
    cyc_rev = _revenue_to_date(rows, cycle_monthly, ["provider_id", "cycle_number"], ["cycle_revenue", "cycle_profit"])
    life_rev = _revenue_to_date(rows, life_monthly, ["provider_id"], ["lifetime_revenue"])

    names = conformed.where(F.col("provider_id").isNotNull()).select(
        "provider_id",
        F.when(F.col("first_name").isNull() & F.col("last_name").isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat_ws(" ", "first_name", "last_name")).alias("provider_name"),
        "npi", "state")
    prog = programs.select("program_id", "program_name")
    zero = F.lit(0).cast("decimal(38,9)")
    out = (rows.join(cyc_rev, ["provider_id", "period_month"], "left")
           .join(life_rev, ["provider_id", "period_month"], "left")
           .join(names, "provider_id", "left"))
    out = join_dimension(out, prog, "program_id")
    return out.select(
        "provider_id", "provider_name", "npi", "state", "program_name", "cycle_length_months", "period_month",
        "subscription_event_type", "subscription_status", "is_in_grace_period", "days_to_cycle_end",
        F.col("cycle_start_date").alias("current_cycle_start_date"),
        F.col("cycle_end_date").alias("current_cycle_end_date"),
        F.coalesce(F.col("cycle_revenue").cast("decimal(38,9)"), zero).alias("cycle_revenue"),
        F.coalesce(F.col("lifetime_revenue").cast("decimal(38,9)"), zero).alias("lifetime_revenue"),
        F.coalesce(F.col("cycle_profit").cast("decimal(38,9)"), zero).alias("cycle_profit"),
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per provider and month: the latest scored_at, then the highest probability."""
    return latest_per_key(scores, ["provider_id", "period_month"], ["scored_at", "churn_probability"]).select(
        "provider_id", "period_month", "churn_probability")


def probability_band(p: Column) -> Column:
    out = None
    for label, lo, hi, hi_inclusive, _ in BANDS:
        cond = (p >= lo) & ((p <= hi) if hi_inclusive else (p < hi))
        if label == HIGH_RISK_BAND:
            cond = (p > lo) & (p <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def band_order(band: Column) -> Column:
    out = None
    for label, *_, order in BANDS:
        out = F.when(band == label, F.lit(order)) if out is None else out.when(band == label, F.lit(order))
    return out.cast("int")


def risk_banded_history(history: DataFrame, scores: DataFrame, cycles: DataFrame,
                        weight_by_probability: bool = True) -> DataFrame:
    """History with churn probability, band, churn label and expected lost profit.

    Lost profit is the current cycle's profit to date times the probability
    (times 1 for a churned month); with ``weight_by_probability`` false it is
    the unweighted profit of churned or at-risk rows.
    """
    churn_months = (cycles.where(F.col("churn_date").isNotNull())
                    .select("provider_id", F.trunc("churn_date", "MM").alias("period_month"))
                    .distinct().withColumn("churn_in_month", F.lit(True)))
    p = F.col("churn_probability")
    h = (history.join(latest_scores(scores), ["provider_id", "period_month"], "left")
         .join(churn_months, ["provider_id", "period_month"], "left"))
    label = (F.when(F.coalesce(F.col("churn_in_month"), F.lit(False)), F.lit("CHURNED"))
             .when(F.col("is_in_grace_period") | (F.col("subscription_status") == "FROZEN")
                   | F.coalesce(p > HIGH_RISK_THRESHOLD, F.lit(False)), F.lit("AT_RISK"))
             .otherwise(F.lit("ACTIVE")))
    h = h.withColumns({"churn_probability_band": probability_band(p), "churn_label": label})
    profit = F.col("cycle_profit").cast("double")
    if weight_by_probability:
        factor = F.when(F.col("churn_label") == "CHURNED", F.lit(1.0)).otherwise(p)
    else:
        factor = F.when(F.col("churn_label").isin("CHURNED", "AT_RISK"), F.lit(1.0)).otherwise(F.lit(0.0))
    h = h.withColumn("lost_profit_expected", profit * factor)
    return h.select(*RISK_COLUMNS)


# Entry points over a folder of raw tables.

def history_frames(s: SubscriptionInputs, as_of: str = DEFAULT_AS_OF):
    """(cycles, history with cycle profit) built from the same inputs."""
    cycles = s.cycles(as_of)
    fact = s.fact()
    in_cycle = s.in_cycle(None, as_of)
    hist = provider_subscription_history(cycles, cycle_freezes(s.crm_rows(as_of)), s.conformed(),
                                         s.programs, fact, in_cycle, as_of)
    return cycles, hist


def risk_history(spark: SparkSession, tables_dir: str, s: SubscriptionInputs | None = None) -> DataFrame:
    s = s or SubscriptionInputs(spark, tables_dir)
    cycles, hist = history_frames(s)
    return risk_banded_history(hist, read_table(spark, tables_dir, "churn_scores"), cycles)


def provider_subscription_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, hist = history_frames(SubscriptionInputs(spark, tables_dir))
    return hist.select(*HISTORY_COLUMNS)


def risk_banded_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_history(spark, tables_dir)
