"""Raw vault over staged payments: hash stage, hubs, links, satellites, type-2 history.

Every model here partitions by ``payment_id`` (windows) or by a business key
(hub and link aggregates). Keeping ``payment_id`` as the join and window key
lets Spark reuse one hash partitioning across the satellite windows, the
interval closing and the fact's joins instead of shuffling per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.functions.hashing import hash_diff, hash_key
from pulsevault.operators.dedup import latest_per_key
from pulsevault.operators.history import close_intervals, keep_changes
from pulsevault.plans.staging import latest_payment_versions, stage_payments, stage_providers, typed_payment_versions
from pulsevault.sources.tables import read_table

RECORD_SOURCE = "pharmacy_feed/payments"

FINANCIAL_PAYLOAD = ("copay_amount", "insurance_amount", "total_amount", "cost_amount", "profit_amount")
CONTEXT_PAYLOAD = ("payment_date", "posting_date", "status", "payment_method", "payer_type", "is_refund")
TECHNICAL_PAYLOAD = ("created_at", "gcs_uri")

HASH_STAGE_COLUMNS = (
    "payment_id", "order_id", "provider_id", "updated_at", "ldts", "rsrc", "hk_payment_h", "hk_order_h",
    "hk_provider_h", "hk_payment_order_l", "hk_payment_provider_l", "hd_payment_financials_s",
    "hd_payment_context_s", "hd_payment_technical_s",
)

FACT_COLUMNS = (
    "payment_id", "order_id", "provider_id", "payment_datetime", "payment_date", "posting_date",
    "copay_amount", "insurance_amount", "total_amount", "cost_amount", "profit_amount", "payer_type",
    "payment_method", "status", "is_refund",
)

HUBS = (("payment", "payment_id"), ("order", "order_id"), ("provider", "provider_id"))
LINKS = (("payment_order", "order_id"), ("payment_provider", "provider_id"))
SATELLITES = {
    "financials": FINANCIAL_PAYLOAD,
    "context": CONTEXT_PAYLOAD,
    "technical": TECHNICAL_PAYLOAD,
}


def hash_stage(staged: DataFrame, record_source: str = RECORD_SOURCE) -> DataFrame:
    """Staged versions with load time, record source, hash keys and hash diffs."""
    return staged.withColumns({
        "ldts": F.col("updated_at"),
        "rsrc": F.lit(record_source),
        "hk_payment_h": hash_key(["payment_id"], staged),
        "hk_order_h": hash_key(["order_id"], staged),
        "hk_provider_h": hash_key(["provider_id"], staged),
        "hk_payment_order_l": hash_key(["payment_id", "order_id"], staged),
        "hk_payment_provider_l": hash_key(["payment_id", "provider_id"], staged),
        "hd_payment_financials_s": hash_diff(list(FINANCIAL_PAYLOAD), staged),
        "hd_payment_context_s": hash_diff(list(CONTEXT_PAYLOAD), staged),
        "hd_payment_technical_s": hash_diff(list(TECHNICAL_PAYLOAD), staged),
    })


def build_hub(keyed: DataFrame, business_key: str, ldts: str = "ldts") -> DataFrame:
    """Each non-NULL business key once, with its earliest load time.

    The minimum is a partial aggregate, so a hot key costs one row per map
    task in the shuffle; the hash is computed once per key after it.
    """
    return (keyed.where(F.col(business_key).isNotNull())
            .groupBy(F.col(business_key).alias("business_key"))
            .agg(F.min(ldts).alias("ldts"))
            .select("business_key", hash_key([F.col("business_key")]).alias("hash_key"), "ldts"))


def build_link(keyed: DataFrame, left_key: str, right_key: str, ldts: str = "ldts") -> DataFrame:
    """Each observed pair of non-NULL keys once, with its earliest load time."""
    return (keyed.where(F.col(left_key).isNotNull() & F.col(right_key).isNotNull())
            .groupBy(left_key, right_key)
            .agg(F.min(ldts).alias("ldts"))
            .select(left_key, F.col(right_key).alias("other_key"),
                    hash_key([F.col(left_key), F.col(right_key)]).alias("link_hash_key"), "ldts"))


def build_satellite(staged: DataFrame, payload, key: str = "payment_id", ldts: str = "updated_at") -> DataFrame:
    """Versions whose payload differs from the key's previous version.

    The fingerprint is added last: it is as long as a payload and hardly shrinks in a shuffle.
    """
    changes = keep_changes(staged.select(key, F.col(ldts).alias("ldts"), *payload), [key], ["ldts"], payload)
    return changes.withColumn("hash_diff", hash_diff(list(payload), changes))


def vault_hubs(staged_payments: DataFrame, staged_providers: DataFrame) -> DataFrame:
    """Payment, order and provider hubs in one table keyed by (hub, business_key)."""
    versions = staged_payments.select("payment_id", "order_id", "provider_id", F.col("updated_at").alias("ldts"))
    provider_rows = versions.select("provider_id", "ldts").unionByName(
        staged_providers.select("provider_id", F.col("updated_at").alias("ldts")))
    hubs = [build_hub(versions, "payment_id").withColumn("hub", F.lit("payment")),
            build_hub(versions, "order_id").withColumn("hub", F.lit("order")),
            build_hub(provider_rows, "provider_id").withColumn("hub", F.lit("provider"))]
    out = hubs[0].unionByName(hubs[1]).unionByName(hubs[2])
    return out.select("hub", "business_key", "hash_key", "ldts")


def vault_links(staged_payments: DataFrame) -> DataFrame:
    """Payment-order and payment-provider links keyed by (link, payment_id, other_key)."""
    versions = staged_payments.select("payment_id", "order_id", "provider_id", F.col("updated_at").alias("ldts"))
    parts = [build_link(versions, "payment_id", other).withColumn("link", F.lit(name)) for name, other in LINKS]
    return parts[0].unionByName(parts[1]).select("link", "payment_id", "other_key", "link_hash_key", "ldts")


def sat_payment_financials(staged: DataFrame) -> DataFrame:
    return build_satellite(staged, FINANCIAL_PAYLOAD).select("payment_id", "ldts", *FINANCIAL_PAYLOAD, "hash_diff")


def sat_payment_context(staged: DataFrame) -> DataFrame:
    return build_satellite(staged, CONTEXT_PAYLOAD).select("payment_id", "ldts", *CONTEXT_PAYLOAD, "hash_diff")


def sat_payment_technical(staged: DataFrame) -> DataFrame:
    return build_satellite(staged, TECHNICAL_PAYLOAD).select("payment_id", "ldts", *TECHNICAL_PAYLOAD, "hash_diff")


def satellite_scd2(sat: DataFrame, payload, key: str = "payment_id") -> DataFrame:
    """Satellite rows with half-open validity; the last row per key is current."""
    closed = close_intervals(sat, [key], "ldts")
    return closed.select(key, "valid_from", "valid_to", "is_current", *payload)


def payment_financials_scd2(staged: DataFrame) -> DataFrame:
    return satellite_scd2(sat_payment_financials(staged), FINANCIAL_PAYLOAD)


def current_rows(scd: DataFrame) -> DataFrame:
    """The open version of each key."""
    return scd.where(F.col("is_current"))


def current_payment_financials(staged: DataFrame) -> DataFrame:
    return current_rows(payment_financials_scd2(staged)).select("payment_id", "valid_from", *FINANCIAL_PAYLOAD)


def current_link_pairs(staged: DataFrame) -> DataFrame:
    """The order and provider named by each payment's latest version.

    A payment that moved has two rows in a link; the fact follows the pair of
    its newest version so it stays one row per payment.
    """
    return latest_per_key(staged.select("payment_id", "order_id", "provider_id", "updated_at"),
                          ["payment_id"], ["updated_at"]).drop("updated_at")


def fact_payment_events(hub_payment: DataFrame, financials_current: DataFrame, context_current: DataFrame,
                        links_current: DataFrame) -> DataFrame:
    """Payment hub left-joined to current financials, current context and current links."""
    hub = hub_payment.select(F.col("business_key").alias("payment_id"))
    fin = financials_current.select("payment_id", *FINANCIAL_PAYLOAD)
    ctx = context_current.select("payment_id", *CONTEXT_PAYLOAD)
    out = (hub.join(fin, "payment_id", "left")
           .join(ctx, "payment_id", "left")
           .join(links_current, "payment_id", "left"))
    return to_fact_columns(out)


def to_fact_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "payment_id", "order_id", "provider_id",
        F.col("payment_date").alias("payment_datetime"),
        F.to_date("payment_date").alias("payment_date"),
        "posting_date", "copay_amount", "insurance_amount", "total_amount", "cost_amount", "profit_amount",
        "payer_type", "payment_method", "status", "is_refund",
    )


def payment_fact_from_vault(staged: DataFrame) -> DataFrame:
    """The payment fact assembled from the vault models of ``staged``."""
    hub = build_hub(staged.select("payment_id", F.col("updated_at").alias("ldts")), "payment_id")
    fin = current_rows(satellite_scd2(sat_payment_financials(staged), FINANCIAL_PAYLOAD))
    ctx = current_rows(satellite_scd2(sat_payment_context(staged), CONTEXT_PAYLOAD))
    return fact_payment_events(hub, fin, ctx, current_link_pairs(staged))


def payment_fact_as_of(staged: DataFrame, cutoff: Column | str | None = None) -> DataFrame:
    """Each payment as its latest version before ``cutoff`` left it.

    Versions at or after the cutoff are filtered before the top-1 step, so
    later changes can never leak into point-in-time features.
    """
    bound = None
    if cutoff is not None:
        bound = F.to_timestamp(F.lit(cutoff)) if isinstance(cutoff, str) else cutoff
    return to_fact_columns(latest_payment_versions(staged, bound))


# Entry points over a folder of raw tables.

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_payments(read_table(spark, tables_dir, "payments_raw"))


def payment_hash_stage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hash_stage(_staged(spark, tables_dir)).select(*HASH_STAGE_COLUMNS)


def vault_hubs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    providers = stage_providers(read_table(spark, tables_dir, "providers_raw"))
    return vault_hubs(_staged(spark, tables_dir), providers)


def vault_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vault_links(_staged(spark, tables_dir))


def sat_payment_financials_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sat_payment_financials(_staged(spark, tables_dir))


def sat_payment_context_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sat_payment_context(_staged(spark, tables_dir))


def sat_payment_technical_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sat_payment_technical(_staged(spark, tables_dir))


def payment_financials_scd2_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_financials_scd2(_staged(spark, tables_dir))


def current_payment_financials_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_payment_financials(_staged(spark, tables_dir))


def payment_fact_as_of_from_tables(spark: SparkSession, tables_dir: str,
                                   cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    typed = typed_payment_versions(read_table(spark, tables_dir, "payments_raw"))
    return payment_fact_as_of(typed, cutoff)


def payment_fact_from_vault_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current payment fact assembled from hub, current satellites and current links."""
    return payment_fact_from_vault(_staged(spark, tables_dir))
