"""Providers: conform the prescriber export and the CRM on NPI, keep profile history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.functions.hashing import hash_diff
from pulsevault.operators.dedup import first_per_key, latest_per_key
from pulsevault.operators.history import close_intervals, keep_changes
from pulsevault.plans.staging import stage_crm_providers, stage_payments, stage_providers
from pulsevault.plans.vault import vault_hubs
from pulsevault.operators.sinks import write_table
from pulsevault.session import stable_work_dir
from pulsevault.sources.tables import read_table

PROFILE_ATTRIBUTES = ("first_name", "last_name", "city", "state", "email_sha256", "phone_sha256")
PROFILE_PAYLOAD = ("npi", "first_name", "last_name", "city", "state", "email_sha256", "phone_sha256", "is_active")


def _before(df: DataFrame, before: Column | str | None) -> DataFrame:
    if before is None:
        return df
    bound = F.to_timestamp(F.lit(before)) if isinstance(before, str) else before
    return df.where(F.col("updated_at") < bound)


def _one_id_per_npi(latest: DataFrame, id_col: str) -> DataFrame:
    """Latest rows with an NPI; when ids share an NPI the most recently updated id wins."""
    with_npi = latest.where(F.col("npi").isNotNull())
    return first_per_key(with_npi, ["npi"], [F.col("updated_at").desc_nulls_last(), F.col(id_col).asc()])


def provider_sides(staged_export: DataFrame, staged_crm: DataFrame, before=None):
    """The export and CRM sides of the NPI match, one row per NPI each."""
    export = latest_per_key(_before(staged_export, before), ["provider_id"], ["updated_at", "created_at"])
    crm = latest_per_key(_before(staged_crm, before), ["crm_provider_id"], ["updated_at", "created_at"])
    cols = ["npi", *PROFILE_ATTRIBUTES, "updated_at"]
    e = _one_id_per_npi(export, "provider_id").select("provider_id", *cols)
    c = _one_id_per_npi(crm, "crm_provider_id").select("crm_provider_id", *cols)
    return e, c


def _matched(staged_export: DataFrame, staged_crm: DataFrame, before=None) -> DataFrame:
    e, c = provider_sides(staged_export, staged_crm, before)
    e = e.select("npi", "provider_id", *[F.col(a).alias("e_" + a) for a in (*PROFILE_ATTRIBUTES, "updated_at")],
                 F.lit(True).alias("in_export"))
    c = c.select("npi", "crm_provider_id", *[F.col(a).alias("c_" + a) for a in (*PROFILE_ATTRIBUTES, "updated_at")],
                 F.lit(True).alias("in_crm"))
    return e.join(c, "npi", "full").withColumns({
        "in_export": F.coalesce("in_export", F.lit(False)),
        "in_crm": F.coalesce("in_crm", F.lit(False)),
    })


def conform_providers(staged_export: DataFrame, staged_crm: DataFrame, before=None) -> DataFrame:
    """One provider per NPI with the newest non-NULL attribute of either system."""
    m = _matched(staged_export, staged_crm, before)
    crm_newer = m["c_updated_at"] > m["e_updated_at"]
    attrs = []
    for a in PROFILE_ATTRIBUTES:
        e, c = F.col("e_" + a), F.col("c_" + a)
        attrs.append(F.when(m["in_export"] & ~m["in_crm"], e)
                     .when(m["in_crm"] & ~m["in_export"], c)
                     .when(crm_newer, F.coalesce(c, e))
                     .otherwise(F.coalesce(e, c)).alias(a))
    return m.select("npi", "provider_id", "crm_provider_id", *attrs, "in_export", "in_crm")


def provider_source_conflicts(staged_export: DataFrame, staged_crm: DataFrame, before=None) -> DataFrame:
    """NPIs on one side only, or on both with attributes that differ."""
    m = _matched(staged_export, staged_crm, before)
    diffs = F.array_compact(F.array(*[
        F.when(F.col("e_" + a).isNotNull() & F.col("c_" + a).isNotNull() & (F.col("e_" + a) != F.col("c_" + a)),
               F.lit(a)) for a in sorted(PROFILE_ATTRIBUTES)
    ]))
    issue = (F.when(~F.col("in_crm"), F.lit("EXPORT_ONLY"))
             .when(~F.col("in_export"), F.lit("CRM_ONLY"))
             .when(F.size(diffs) > 0, F.lit("CONFLICT")))
    empty = F.array().cast("array<string>")
    return (m.select("npi", "provider_id", "crm_provider_id", issue.alias("issue"),
                     F.when(F.col("in_export") & F.col("in_crm"), diffs).otherwise(empty).alias("differing_columns"))
            .where(F.col("issue").isNotNull()))


def provider_profile_history(staged_export: DataFrame) -> DataFrame:
    """Type-2 profile history per provider from the prescriber export."""
    from pyspark.sql import Window

    rows = staged_export.withColumn("__hd", hash_diff(list(PROFILE_PAYLOAD), staged_export))
    order = [F.col("updated_at").asc_nulls_first(), F.col("created_at").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in PROFILE_PAYLOAD]
    w = Window.partitionBy("provider_id").orderBy(*order)
    kept = (rows.withColumn("__prev", F.lag("__hd").over(w))
            .withColumn("__pos", F.row_number().over(w))
            .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("__hd"))))
    # Of kept rows sharing an updated_at, only the last in that order survives.
    last = first_per_key(kept, ["provider_id", "updated_at"], [F.col("__pos").desc()])
    closed = close_intervals(last, ["provider_id"], "updated_at")
    return closed.select("provider_id", "valid_from", "valid_to", "is_current", *PROFILE_PAYLOAD)


def _versions(staged: DataFrame, key: str) -> DataFrame:
    """One row per key and instant of change, with the instant at which the next replaces it."""
    latest = latest_per_key(staged, [key, "updated_at"], ["created_at"])
    return close_intervals(latest, [key], "updated_at", valid_from="since", valid_to="until")


def crm_matches(staged_crm: DataFrame) -> DataFrame:
    """For each NPI, which CRM row matched it when: contiguous intervals, from the beginning of time on."""
    rows = _versions(staged_crm.where(F.col("crm_provider_id").isNotNull()), "crm_provider_id").where(F.col("npi").isNotNull())
    beginning = rows.select("npi", F.to_timestamp(F.lit("0001-01-02 00:00:00")).alias("at"))
    points = rows.select("npi", F.col("since").alias("at")).union(rows.select("npi", F.col("until").alias("at"))).union(beginning).distinct()
    # An NPI has few CRM rows, all of which meet its few points.
    valid = points.join(rows, "npi").where((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")))
    best = first_per_key(valid, ["npi", "at"], [F.desc("updated_at"), F.asc("crm_provider_id")])
    row = F.struct("crm_provider_id", "updated_at", *PROFILE_ATTRIBUTES).alias("crm")
    matched = points.join(best.select("npi", "at", row), ["npi", "at"], "left")
    return close_intervals(matched, ["npi"], "at", valid_from="since", valid_to="until").select("npi", "since", "until", "crm")


def provider_dimension_history(staged_export: DataFrame, staged_crm: DataFrame) -> DataFrame:
    """Type-2 provider dimension: at each instant, the newest attribute of the export row and the CRM row matched by NPI.

    The change points of both histories are merged: every export version is cut where the CRM row behind its NPI
    changes, and neighbouring periods with the same attributes are joined again.
    """
    export = _versions(staged_export.where(F.col("provider_id").isNotNull()), "provider_id").alias("e")
    matches = crm_matches(staged_crm).alias("m")
    overlap = (F.col("e.npi") == F.col("m.npi")) & (F.col("e.since") < F.col("m.until")) & (F.col("m.since") < F.col("e.until"))
    periods = export.join(matches, overlap, "left")
    newer = F.coalesce(F.col("m.crm.updated_at") > F.col("e.updated_at"), F.lit(False))
    attributes = [F.when(newer, F.coalesce(F.col(f"m.crm.{a}"), F.col(f"e.{a}"))).otherwise(
        F.coalesce(F.col(f"e.{a}"), F.col(f"m.crm.{a}"))).alias(a) for a in PROFILE_ATTRIBUTES]
    periods = periods.select("e.provider_id", F.greatest("e.since", "m.since").alias("since"), "e.npi", *attributes, "e.is_active",
                             F.col("m.crm.crm_provider_id").alias("crm_provider_id"))
    values = ["npi", *PROFILE_ATTRIBUTES, "is_active", "crm_provider_id"]
    changes = keep_changes(periods.withColumn("fingerprint", hash_diff(values, periods)), ["provider_id"], ["since"], ["fingerprint"])
    return close_intervals(changes, ["provider_id"], "since").select("provider_id", "valid_from", "valid_to", "is_current", *values)


def provider_dimension(hub_provider: DataFrame, profile_history: DataFrame, conformed: DataFrame) -> DataFrame:
    """Current attributes of every provider key, with its CRM id when matched on NPI."""
    current = profile_history.where("is_current").select(
        "provider_id", *PROFILE_PAYLOAD, F.col("valid_from").alias("profile_valid_from"))
    crm = conformed.where(F.col("provider_id").isNotNull()).select("npi", "provider_id", "crm_provider_id")
    keys = hub_provider.select(F.col("business_key").alias("provider_id"))
    dim = keys.join(current, "provider_id", "left").join(crm, ["provider_id", "npi"], "left")
    return dim.select("provider_id", "npi", "first_name", "last_name", "city", "state", "email_sha256",
                      "phone_sha256", "is_active", "profile_valid_from", "crm_provider_id")


# Entry points over a folder of raw tables.

def _sides(spark: SparkSession, tables_dir: str):
    return (stage_providers(read_table(spark, tables_dir, "providers_raw")),
            stage_crm_providers(read_table(spark, tables_dir, "crm_providers_raw")))


def conform_providers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_providers(*_sides(spark, tables_dir))


def provider_source_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_source_conflicts(*_sides(spark, tables_dir))


def provider_profile_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_profile_history(stage_providers(read_table(spark, tables_dir, "providers_raw")))


def provider_dimension_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_dimension_history(*_sides(spark, tables_dir))


def build_provider_dimension(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write staged providers, CRM rows, the conformed table, profile history and the dimension.

    Returns the dimension as written. No clear phone or email reaches any table.
    """
    export, crm = _sides(spark, tables_dir)
    payments = stage_payments(read_table(spark, tables_dir, "payments_raw"))
    out = output_dir.rstrip("/")
    export_t = write_table(export, f"{out}/stg_providers")
    crm_t = write_table(crm, f"{out}/stg_crm_providers")
    conformed = write_table(conform_providers(export_t, crm_t), f"{out}/int_provider_conformed")
    history = write_table(provider_profile_history(export_t), f"{out}/sat_provider_profile")
    hub = vault_hubs(payments, export_t).where(F.col("hub") == "provider")
    return write_table(provider_dimension(hub, history, conformed), f"{out}/dim_provider")


def build_provider_dimension_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_provider_dimension(spark, tables_dir, stable_work_dir(spark, "provider_dimension", tables_dir))
