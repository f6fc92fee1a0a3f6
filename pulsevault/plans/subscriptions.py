"""Subscriptions: cycles, events, status intervals and payment-to-cycle assignment.

CRM rows record a provider's subscription state after each change. They are
mapped to export provider ids through the NPI match, grouped into cycles by
start date, and turned into outcomes (renewed, churned, cancelled) that the
monthly history, the marts and the churn features share.

All windows here partition by provider over cycles or days, whose count per
provider is bounded by the calendar, never by payment volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsevault.functions.hashing import hash_key
from pulsevault.operators.dedup import latest_per_key
from pulsevault.operators.history import OPEN_END_DATE
from pulsevault.operators.joins import join_dimension
from pulsevault.operators.sinks import materialize
from pulsevault.plans.providers import conform_providers
from pulsevault.plans.staging import (
    latest_payment_versions,
    stage_crm_providers,
    stage_payments,
    stage_programs,
    stage_providers,
    typed_payment_versions,
)
from pulsevault.plans.vault import to_fact_columns
from pulsevault.sources.tables import read_table

DEFAULT_AS_OF = "2026-07-01"

CYCLE_COLUMNS = (
    "provider_id", "cycle_number", "program_id", "cycle_length_months", "grace_period_days", "cycle_start_date",
    "cycle_end_date", "grace_end_date", "next_cycle_start_date", "start_event", "outcome", "churn_date",
)
CHURN_OUTCOMES = ("CHURNED", "CANCELLED")


def as_date(value: Column | str) -> Column:
    return F.to_date(F.lit(value)) if isinstance(value, str) else value


def as_midnight(value: Column | str) -> Column:
    """The UTC instant at the start of a date."""
    return F.to_timestamp(as_date(value))


def mapped_crm_rows(staged_crm: DataFrame, conformed: DataFrame, before: Column | str | None = None) -> DataFrame:
    """CRM rows whose NPI maps to an export provider id, with that id attached."""
    rows = staged_crm
    if before is not None:
        rows = rows.where(F.col("updated_at") < as_midnight(before))
    ids = conformed.where(F.col("provider_id").isNotNull()).select("npi", "provider_id")
    return join_dimension(rows.where(F.col("npi").isNotNull()), ids, "npi", "inner")


def subscription_cycles(crm_rows: DataFrame, programs: DataFrame, as_of: Column | str = DEFAULT_AS_OF) -> DataFrame:
    """Numbered cycles per provider with end, grace end, start event and outcome."""
    as_of = as_date(as_of)
    rows = crm_rows.where(F.col("current_cycle_start_date").isNotNull())
    rows = rows.withColumn("cycle_start_date", F.col("current_cycle_start_date"))
    latest = latest_per_key(rows, ["provider_id", "cycle_start_date"], ["updated_at", "program_id"]).select(
        "provider_id", "cycle_start_date", "program_id", F.col("current_cycle_end_date").alias("cycle_end_date"),
        F.col("current_subscription_status").alias("latest_status"),
        F.col("frozen_to_date").alias("latest_frozen_to"))
    cancels = (rows.where(F.col("current_subscription_status") == "CANCELLED")
               .groupBy("provider_id", "cycle_start_date")
               .agg(F.to_date(F.min("updated_at")).alias("cancel_date")))
    prog = programs.select("program_id", "cycle_length_months", "grace_period_days")
    cyc = (latest.join(cancels, ["provider_id", "cycle_start_date"], "left")
           .transform(lambda d: join_dimension(d, prog, "program_id", "left")))
    w = Window.partitionBy("provider_id").orderBy("cycle_start_date")
    cyc = cyc.withColumns({
        "cycle_number": F.row_number().over(w).cast("bigint"),
        "next_cycle_start_date": F.lead("cycle_start_date").over(w),
        "grace_end_date": F.date_add("cycle_end_date", F.col("grace_period_days").cast("int")),
    })
    renewed = F.coalesce(F.col("next_cycle_start_date") <= F.col("grace_end_date"), F.lit(False))
    open_freeze = (F.col("latest_status") == "FROZEN") & F.col("latest_frozen_to").isNull()
    lapsed = F.col("next_cycle_start_date").isNotNull() | F.coalesce(as_of > F.col("grace_end_date"), F.lit(False))
    outcome = (F.when(F.col("cancel_date").isNotNull(), F.lit("CANCELLED"))
               .when(renewed, F.lit("RENEWED"))
               .when(F.coalesce(open_freeze, F.lit(False)), F.lit("FROZEN"))
               .when(lapsed, F.lit("CHURNED"))
               .otherwise(F.lit("OPEN")))
    cyc = cyc.withColumn("outcome", outcome).withColumn(
        "churn_date",
        F.when(F.col("outcome") == "CANCELLED", F.col("cancel_date"))
        .when(F.col("outcome") == "CHURNED", F.date_add("grace_end_date", 1)))
    prev = F.lag("outcome").over(w)
    cyc = cyc.withColumn("start_event", F.when(F.col("cycle_number") == 1, F.lit("NEW"))
                         .when(prev.isin(*CHURN_OUTCOMES), F.lit("REACTIVATED"))
                         .otherwise(F.lit("RENEWAL")))
    return cyc.select(*CYCLE_COLUMNS)


def cycle_freezes(crm_rows: DataFrame) -> DataFrame:
    """Distinct freeze periods recorded on each cycle's rows."""
    return (crm_rows.where(F.col("frozen_from_date").isNotNull() & F.col("current_cycle_start_date").isNotNull())
            .select("provider_id", F.col("current_cycle_start_date").alias("cycle_start_date"),
                    "frozen_from_date", "frozen_to_date")
            .distinct())


def payments_in_cycle(fact: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each payment with the provider's cycle running on its payment date.

    A cycle owns [start, min(end, next start)). The join is an equi-join on
    (provider, month) against the cycle's months, with the exact half-open
    range as a residual: the cycle side grows by at most a dozen rows per
    cycle, and a hot provider's payments spread over one join key per month
    instead of one per provider. The cycle table is broadcast only when its
    estimated size allows; otherwise AQE splits skewed partitions.
    """
    pays = (fact.where(F.col("provider_id").isNotNull() & F.col("payment_date").isNotNull())
            .withColumn("pay_month", F.trunc("payment_date", "MM")))
    end = F.least("cycle_end_date", "next_cycle_start_date")
    cyc = (cycles.where(F.col("cycle_start_date").isNotNull() & end.isNotNull() & (F.col("cycle_start_date") < end))
           .select(F.col("provider_id").alias("c_provider_id"), "cycle_number", "cycle_start_date",
                   end.alias("c_end"))
           .withColumn("c_month", F.explode(F.sequence(F.trunc("cycle_start_date", "MM"),
                                                       F.trunc(F.date_sub("c_end", 1), "MM"),
                                                       F.expr("interval 1 month")))))
    cond = ((F.col("provider_id") == F.col("c_provider_id")) & (F.col("pay_month") == F.col("c_month"))
            & (F.col("payment_date") >= F.col("cycle_start_date")) & (F.col("payment_date") < F.col("c_end")))
    joined = join_dimension(pays, cyc, cond, "inner")
    return joined.select("payment_id", "provider_id", "cycle_number", "order_id", "payment_date", "total_amount",
                         "profit_amount", "copay_amount", "insurance_amount", "is_refund")


def subscription_events(crm_rows: DataFrame) -> DataFrame:
    """OPEN, PAUSE, RESUME and CANCEL events implied by CRM state rows."""
    rows = crm_rows.withColumn("cycle_start_date", F.col("current_cycle_start_date"))
    def event(kind: str, day: Column, applies: Column) -> Column:
        return F.struct(F.lit(kind).alias("event_type"), day.alias("event_date"), applies.alias("applies"))

    implied = F.array(
        event("OPEN", F.col("current_cycle_start_date"), F.lit(True)),
        event("PAUSE", F.col("frozen_from_date"), F.col("frozen_from_date").isNotNull()),
        event("RESUME", F.col("frozen_to_date"), F.col("frozen_to_date").isNotNull()),
        event("CANCEL", F.to_date("updated_at"),
              F.coalesce(F.col("current_subscription_status") == "CANCELLED", F.lit(False))),
    )
    events = (rows.select("provider_id", "cycle_start_date", "updated_at", F.inline(implied))
              .where("applies")
              .groupBy("provider_id", "cycle_start_date", "event_type", "event_date")
              .agg(F.min("updated_at").alias("ldts")))
    programs = latest_per_key(rows, ["provider_id", "cycle_start_date"], ["updated_at", "program_id"]) \
        .select("provider_id", "cycle_start_date", "program_id")
    return (events.join(programs, ["provider_id", "cycle_start_date"], "left")
            .select("provider_id", "cycle_start_date", "event_type", "event_date", "program_id", "ldts"))


def provider_program_link(crm_rows: DataFrame) -> DataFrame:
    """Each (provider, program) subscription pair once, with its first load time."""
    return (crm_rows.where(F.col("program_id").isNotNull())
            .groupBy("provider_id", "program_id").agg(F.min("updated_at").alias("ldts"))
            .select("provider_id", "program_id",
                    hash_key([F.col("provider_id"), F.col("program_id")]).alias("link_hash_key"), "ldts"))


# Precedence of status changes that fall on the same day (higher wins).
STATUS_PRECEDENCE = {"CANCELLED": 4, "EXPIRED": 3, "FROZEN": 2, "ACTIVE": 1}


def subscription_status_intervals(events: DataFrame, cycles: DataFrame) -> DataFrame:
    """Day-level status intervals per provider, merged where the status repeats."""
    ev_status = (F.when(F.col("event_type").isin("OPEN", "RESUME"), F.lit("ACTIVE"))
                 .when(F.col("event_type") == "PAUSE", F.lit("FROZEN"))
                 .when(F.col("event_type") == "CANCEL", F.lit("CANCELLED")))
    changes = events.where(F.col("event_date").isNotNull()).select(
        "provider_id", F.col("event_date").alias("day"), ev_status.alias("status"))
    expiries = cycles.where((F.col("outcome") == "CHURNED") & F.col("churn_date").isNotNull()).select(
        "provider_id", F.col("churn_date").alias("day"), F.lit("EXPIRED").alias("status"))
    rank = F.create_map(*[x for k, v in STATUS_PRECEDENCE.items() for x in (F.lit(k), F.lit(v))])
    daily = (changes.unionByName(expiries)
             .groupBy("provider_id", "day")
             .agg(F.max_by("status", rank[F.col("status")]).alias("status")))
    w = Window.partitionBy("provider_id").orderBy("day")
    starts = (daily.withColumn("__prev", F.lag("status").over(w))
              .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("status"))))
    w2 = Window.partitionBy("provider_id").orderBy("day")
    nxt = F.lead("day").over(w2)
    return starts.select(
        "provider_id", F.col("day").alias("valid_from"),
        F.coalesce(nxt, F.to_date(F.lit(OPEN_END_DATE))).alias("valid_to"),
        "status", nxt.isNull().alias("is_current"))


def dim_program_cycle(programs: DataFrame, cycles: DataFrame) -> DataFrame:
    """Every program with the number of providers that had a cycle of it."""
    used = cycles.where(F.col("program_id").isNotNull()).groupBy("program_id").agg(
        F.countDistinct("provider_id").alias("providers_count"))
    return (programs.join(used, "program_id", "left")
            .select("program_id", "order_type", "program_name", "cycle_length_months", "grace_period_days",
                    "is_auto_renew", "is_active", F.coalesce("providers_count", F.lit(0)).cast("bigint")
                    .alias("providers_count")))


# Inputs shared by the subscription, mart and feature entry points.

class SubscriptionInputs:
    """Staged inputs of one query, each computed once and checkpointed.

    The provider-scale tables (staged providers and CRM rows, the NPI match,
    cycles) and the current payment fact feed many steps of one query;
    checkpointing them keeps each later plan small and avoids recomputing
    them per reader.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, current_fact: DataFrame | None = None):
        """``current_fact``: an already written payment fact (e.g. from the fact load) to use
        instead of deriving it from the raw payments again."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._memo: dict = {}
        if current_fact is not None:
            self._memo[("fact", None)] = current_fact

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = materialize(build())
        return self._memo[key]

    # Staging of the provider tables is a single cheap projection; it stays inline
    # in the plans that read it, and only the derived tables are written.
    @property
    def export(self) -> DataFrame:
        return stage_providers(read_table(self.spark, self.tables_dir, "providers_raw"))

    @property
    def crm(self) -> DataFrame:
        return stage_crm_providers(read_table(self.spark, self.tables_dir, "crm_providers_raw"))

    @property
    def programs(self) -> DataFrame:
        return stage_programs(read_table(self.spark, self.tables_dir, "order_types_raw"))

    @property
    def payments(self) -> DataFrame:
        """Staged payment versions (lazy; payment-scale)."""
        return stage_payments(read_table(self.spark, self.tables_dir, "payments_raw"))

    @property
    def typed_payments(self) -> DataFrame:
        """Typed payment rows before version deduplication (lazy; payment-scale)."""
        return typed_payment_versions(read_table(self.spark, self.tables_dir, "payments_raw"))

    def conformed(self, before: str | None = None) -> DataFrame:
        bound = as_midnight(before) if before is not None else None
        return self._once(("conformed", before), lambda: conform_providers(self.export, self.crm, bound))

    def crm_rows(self, before: str | None = None) -> DataFrame:
        return self._once(("crm_rows", before), lambda: mapped_crm_rows(self.crm, self.conformed(before), before))

    def cycles(self, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return self._once(("cycles", as_of),
                          lambda: subscription_cycles(self.crm_rows(as_of), self.programs, as_of))

    def fact(self, cutoff: str | None = None) -> DataFrame:
        """The payment fact: each payment's newest version (before ``cutoff``)."""
        def build():
            latest = latest_payment_versions(self.typed_payments, as_midnight(cutoff) if cutoff else None)
            return to_fact_columns(latest)
        return self._once(("fact", cutoff), build)

    def in_cycle(self, cutoff: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        """Payments of the fact (before ``cutoff``) assigned to cycles evaluated at ``as_of``."""
        return self._once(("in_cycle", cutoff, as_of), lambda: payments_in_cycle(self.fact(cutoff), self.cycles(as_of)))


def subscription_cycles_from_tables(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return SubscriptionInputs(spark, tables_dir).cycles(as_of)


def payments_in_cycle_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SubscriptionInputs(spark, tables_dir).in_cycle()


def subscription_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_events(SubscriptionInputs(spark, tables_dir).crm_rows())


def provider_program_link_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_program_link(SubscriptionInputs(spark, tables_dir).crm_rows())


def subscription_status_intervals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SubscriptionInputs(spark, tables_dir)
    return subscription_status_intervals(subscription_events(s.crm_rows()), s.cycles())


def dim_program_cycle_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SubscriptionInputs(spark, tables_dir)
    return dim_program_cycle(s.programs, s.cycles())
