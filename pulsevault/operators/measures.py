"""Named measures of the churn explore, as aggregate Column expressions.

Each measure is a built-in aggregate, so a dashboard tile is one partial
aggregate, one shuffle of the group keys and one final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_RISK_BAND = ">60%"


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def _sum_or_zero(c: Column, zero: Column) -> Column:
    return F.coalesce(F.sum(c), zero)


def providers_count() -> Column:
    return F.countDistinct("provider_id").cast("bigint")


def churned_rows() -> Column:
    return _count_if(F.col("churn_label") == "CHURNED")


def churn_rate(churned: Column, providers: Column) -> Column:
    """CHURNED rows over distinct providers; NULL when there are no providers."""
    return F.when(providers > 0, churned.cast("double") / providers.cast("double"))


def explore_measures() -> dict[str, Column]:
    """All measures of the churn explore, keyed by output name."""
    zero_d = F.lit(0.0)
    zero_m = F.lit(0).cast("decimal(38,9)")
    high = F.col("churn_probability_band") == HIGH_RISK_BAND
    return {
        "providers_count": providers_count(),
        "records_count": F.count(F.lit(1)).cast("bigint"),
        "total_lost_profit": _sum_or_zero(F.col("lost_profit_expected"), zero_d),
        "total_cycle_revenue": _sum_or_zero(F.col("cycle_revenue"), zero_m).cast("decimal(38,9)"),
        "new_subscriptions_count": _count_if(F.col("subscription_event_type") == "NEW"),
        "renewals_count": _count_if(F.col("subscription_event_type") == "RENEWAL"),
        "reactivated_subscriptions_count": _count_if(F.col("subscription_event_type") == "REACTIVATED"),
        "frozen_subscriptions_count": _count_if(F.col("subscription_status") == "FROZEN"),
        "up_for_renewal_count": _count_if(F.col("subscription_event_type") == "UP_FOR_RENEWAL"),
        "expiring_this_month_count": _count_if(F.col("subscription_event_type") == "EXPIRING_THIS_MONTH"),
        "churned_providers_count": churned_rows(),
        "providers_in_grace_period_count": _count_if(F.col("is_in_grace_period")),
        "high_risk_providers_count": _count_if(high),
        "high_risk_lost_profit": _sum_or_zero(F.when(high, F.col("lost_profit_expected")), zero_d),
        "avg_churn_probability": F.avg("churn_probability"),
    }


MEASURE_ORDER = (
    "providers_count", "records_count", "total_lost_profit", "total_cycle_revenue", "new_subscriptions_count",
    "renewals_count", "reactivated_subscriptions_count", "frozen_subscriptions_count", "up_for_renewal_count",
    "expiring_this_month_count", "churned_providers_count", "overall_churn_rate",
    "providers_in_grace_period_count", "high_risk_providers_count", "high_risk_lost_profit",
    "avg_churn_probability",
)


def metrics(df: DataFrame, dims: Sequence[str] = (), measures: Sequence[str] = MEASURE_ORDER,
            filters: Column | None = None, sorts: Sequence[Column | str] = (),
            pivot: tuple[str, Sequence] | None = None) -> DataFrame:
    """Grouped (or global) aggregate of named explore measures over ``df``.

    ``overall_churn_rate`` is derived after aggregation from the CHURNED row
    count and the distinct provider count, as the explore defines it.
    ``pivot`` = (column, values) spreads one measure over the given values
    (passing the values avoids an extra job to find them); ``sorts`` orders
    the result.
    """
    if pivot is not None:
        column, values = pivot
        (measure,) = measures
        cells = metrics(df, [*dims, column], [measure], filters)
        out = cells.groupBy(*dims).pivot(column, list(values)).agg(F.first(measure))
        return out.orderBy(*sorts) if sorts else out
    if filters is not None:
        df = df.where(filters)
    defs = explore_measures()
    need = set(measures)
    if "overall_churn_rate" in need:
        need |= {"churned_providers_count", "providers_count"}
    aggs = [defs[m].alias(m) for m in MEASURE_ORDER if m in need and m in defs]
    grouped = df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)
    if "overall_churn_rate" in measures:
        grouped = grouped.withColumn("overall_churn_rate",
                                     churn_rate(F.col("churned_providers_count"), F.col("providers_count")))
    out = grouped.select(*dims, *measures)
    return out.orderBy(*sorts) if sorts else out
