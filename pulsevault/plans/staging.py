"""Staging: type, clean, pseudonymise and deduplicate the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.functions.hashing import sha256_email, sha256_phone
from pulsevault.functions.parsing import (
    parse_amount,
    parse_bool_token,
    parse_date,
    parse_timestamp,
    parse_timestamp_strict,
    parse_whole_number,
)
from pulsevault.functions.text import blank_to_null
from pulsevault.operators.dedup import first_per_key, latest_per_key
from pulsevault.sources.tables import read_table

PAYMENT_TIMESTAMPS = ("created_at", "updated_at", "payment_date", "posting_date")
PAYMENT_AMOUNTS = ("copay_amount", "insurance_amount", "cost_amount", "total_amount", "profit_amount")
STAGED_PAYMENT_COLUMNS = (
    "payment_id", "order_id", "provider_id", "created_at", "updated_at", "payment_date", "posting_date",
    "copay_amount", "insurance_amount", "cost_amount", "total_amount", "profit_amount", "payer_type",
    "payment_method", "status", "is_refund", "gcs_uri",
)
# Columns that break ties between versions with equal payment_id and updated_at,
# after the latest created_at and the greatest source file.
_VERSION_TIEBREAK = (
    "order_id", "provider_id", "payment_date", "posting_date", "copay_amount", "insurance_amount",
    "cost_amount", "total_amount", "profit_amount", "payer_type", "payment_method", "status", "is_refund",
)


def type_payments(raw: DataFrame) -> DataFrame:
    """Typed payment rows, one per raw row; values that fail typing become NULL."""
    return raw.select(
        "payment_id", "order_id", "provider_id",
        *[parse_timestamp(c).alias(c) for c in PAYMENT_TIMESTAMPS],
        *[parse_amount(c).alias(c) for c in PAYMENT_AMOUNTS],
        "payer_type", "payment_method", "status",
        parse_bool_token("is_refund", null_as=False).alias("is_refund"),
        "gcs_uri",
    ).select(*STAGED_PAYMENT_COLUMNS)


def version_preference() -> list:
    """Which of two rows of one payment version wins: latest created_at, greatest file, smallest values."""
    order = [F.col("created_at").desc_nulls_last(), F.col("gcs_uri").desc_nulls_last()]
    return order + [F.col(c).asc_nulls_first() for c in _VERSION_TIEBREAK]


def dedup_payment_versions(typed: DataFrame) -> DataFrame:
    """One row per (payment_id, updated_at); redeliveries collapse, versions stay."""
    return first_per_key(typed, ["payment_id", "updated_at"], version_preference())


def typed_payment_versions(raw: DataFrame) -> DataFrame:
    """Typed rows that can be versions: a payment id and a valid updated_at.

    Rows are hash-partitioned by payment_id before typing. Every later step
    on versions (dedup per version, latest per payment, satellite windows,
    joins on payment) needs exactly that clustering, so the whole version
    pipeline runs on this one shuffle, and typing runs in parallel after it.
    """
    clustered = raw.where(F.col("payment_id").isNotNull()).repartition("payment_id")
    return type_payments(clustered).where(F.col("updated_at").isNotNull())


def stage_payments(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated payment versions keyed by (payment_id, updated_at)."""
    return dedup_payment_versions(typed_payment_versions(raw))


def latest_payment_versions(typed: DataFrame, cutoff=None) -> DataFrame:
    """The newest version of each payment (before ``cutoff``) in a single top-1 pass.

    Equal to deduplicating versions and then taking the greatest updated_at,
    but with one shuffle instead of two: the version preference simply
    follows updated_at in the same ordering.
    """
    if cutoff is not None:
        typed = typed.where(F.col("updated_at") < cutoff)
    return first_per_key(typed, ["payment_id"], [F.col("updated_at").desc(), *version_preference()])


def payment_parse_failures(raw: DataFrame) -> DataFrame:
    """Raw values that are present but fail typing, one row per row and column."""
    checks = [(c, parse_timestamp(c)) for c in PAYMENT_TIMESTAMPS]
    checks += [(c, parse_amount(c)) for c in PAYMENT_AMOUNTS]
    checks.append(("is_refund", parse_bool_token("is_refund", null_as=False)))
    cells = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"),
                 (F.col(name).isNotNull() & typed.isNull()).alias("failed"))
        for name, typed in checks
    ])
    return (raw.select("payment_id", "gcs_uri", F.inline(cells))
            .where("failed")
            .select("payment_id", "gcs_uri", "column_name", "raw_value"))


def stage_providers(raw: DataFrame) -> DataFrame:
    """Prescriber export rows, cleaned, with phone and email replaced by SHA-256."""
    return raw.select(
        "provider_id",
        *[blank_to_null(c).alias(c) for c in ("npi", "first_name", "last_name", "city", "state")],
        sha256_phone("phone").alias("phone_sha256"),
        sha256_email("email").alias("email_sha256"),
        parse_bool_token("is_active").alias("is_active"),
        parse_timestamp_strict("created_at", "provider created_at").alias("created_at"),
        parse_timestamp_strict("updated_at", "provider updated_at").alias("updated_at"),
    )


def _normalise_status(c: str):
    s = F.upper(F.trim(F.col(c)))
    return F.when(s == F.lit("PAUSED"), F.lit("FROZEN")).otherwise(s)


def stage_crm_providers(raw: DataFrame) -> DataFrame:
    """CRM subscription state rows, cleaned and pseudonymised like the export."""
    return raw.distinct().select(
        "crm_provider_id",
        *[blank_to_null(c).alias(c) for c in ("npi", "first_name", "last_name", "city", "state")],
        sha256_email("email").alias("email_sha256"),
        sha256_phone("phone").alias("phone_sha256"),
        F.trim("current_order_id").alias("program_id"),
        parse_date("current_cycle_start_date").alias("current_cycle_start_date"),
        parse_date("current_cycle_end_date").alias("current_cycle_end_date"),
        _normalise_status("current_subscription_status").alias("current_subscription_status"),
        parse_bool_token("is_frozen").alias("is_frozen"),
        parse_date("frozen_from_date").alias("frozen_from_date"),
        parse_date("frozen_to_date").alias("frozen_to_date"),
        parse_timestamp_strict("created_at", "crm created_at").alias("created_at"),
        parse_timestamp_strict("updated_at", "crm updated_at").alias("updated_at"),
    )


def stage_programs(raw: DataFrame) -> DataFrame:
    """One row per program (order type) with typed cycle length and grace days."""
    typed = raw.distinct().select(
        F.trim("order_type_id").alias("program_id"),
        "order_type", "program_name",
        parse_whole_number("cycle_length_months").alias("cycle_length_months"),
        "program_category",
        parse_whole_number("grace_period_days").alias("grace_period_days"),
        parse_bool_token("is_auto_renew").alias("is_auto_renew"),
        parse_bool_token("is_active").alias("is_active"),
        parse_timestamp_strict("created_at", "program created_at").alias("created_at"),
        parse_timestamp_strict("updated_at", "program updated_at").alias("updated_at"),
    )
    return latest_per_key(typed, ["program_id"], ["updated_at", "created_at"])


def stage_payments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_payments(read_table(spark, tables_dir, "payments_raw"))


def payment_parse_failures_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_parse_failures(read_table(spark, tables_dir, "payments_raw"))


def stage_providers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_providers(read_table(spark, tables_dir, "providers_raw"))


def stage_crm_providers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_crm_providers(read_table(spark, tables_dir, "crm_providers_raw"))


def stage_programs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_programs(read_table(spark, tables_dir, "order_types_raw"))
