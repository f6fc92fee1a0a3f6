"""The declared source checks of raw payments and providers, and their report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.operators.dedup import latest_per_key
from pulsevault.operators.quality import (
    accepted_values_violations,
    balance_violations,
    duplicate_values,
    not_null_violations,
    ordered_timestamps_violations,
)
from pulsevault.operators.sinks import write_table
from pulsevault.plans.staging import stage_payments, stage_providers
from pulsevault.session import stable_work_dir
from pulsevault.sources.tables import read_table

PAYMENT_NOT_NULL = ("payment_id", "order_id", "provider_id", "created_at", "updated_at", "payment_date",
                    "total_amount", "profit_amount", "payer_type", "status", "is_refund")
PROVIDER_NOT_NULL = ("provider_id", "npi", "updated_at")
PROVIDER_UNIQUE = ("provider_id", "npi")

# Declared accepted values of the payments feed.
ACCEPTED_VALUES = {
    "payer_type": ("PATIENT", "INSURANCE", "OTHER"),
    "payment_method": ("CARD", "ACH", "CHECK", "CASH", "PORTAL"),
    "status": ("CAPTURED", "PENDING", "REFUNDED", "VOIDED"),
}


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


AMOUNT_RULE_NAMES = ("total_amount", "profit_amount")


def amount_rules() -> dict:
    """The two balance rules: total = copay + insurance, profit = total - cost (NULL as 0)."""
    return {
        "total_amount": (_z("total_amount"), _z("copay_amount") + _z("insurance_amount")),
        "profit_amount": (_z("profit_amount"), _z("total_amount") - _z("cost_amount")),
    }


def check_not_null(payments_raw: DataFrame, providers_raw: DataFrame) -> DataFrame:
    pay = not_null_violations(payments_raw, PAYMENT_NOT_NULL, "payment_id", [F.col("gcs_uri")])
    prov = not_null_violations(providers_raw, PROVIDER_NOT_NULL, "provider_id",
                               [F.lit(None).cast("string").alias("gcs_uri")])
    cols = ["table_name", "column_name", "record_id", "gcs_uri"]
    return (pay.withColumn("table_name", F.lit("payments_raw")).select(*cols)
            .unionByName(prov.withColumn("table_name", F.lit("providers_raw")).select(*cols)))


def latest_provider_rows(staged_providers: DataFrame) -> DataFrame:
    return latest_per_key(staged_providers, ["provider_id"], ["updated_at", "created_at"])


def check_unique_providers(staged_providers: DataFrame) -> DataFrame:
    """Ids and NPIs held by more than one provider, on each provider's latest row."""
    return duplicate_values(latest_provider_rows(staged_providers), PROVIDER_UNIQUE)


def check_accepted_values(payments_raw: DataFrame) -> DataFrame:
    return accepted_values_violations(payments_raw, ACCEPTED_VALUES)


def check_amount_balance(staged_payments: DataFrame) -> DataFrame:
    return balance_violations(staged_payments, amount_rules(), ["payment_id", "updated_at"])


def check_updated_not_before_created(staged_payments: DataFrame, staged_providers: DataFrame) -> DataFrame:
    cols = ["table_name", "record_id", "created_at", "updated_at"]
    pay = ordered_timestamps_violations(staged_payments, "created_at", "updated_at").select(
        F.lit("payments_raw").alias("table_name"), F.col("payment_id").alias("record_id"), "created_at", "updated_at")
    prov = ordered_timestamps_violations(staged_providers, "created_at", "updated_at").select(
        F.lit("providers_raw").alias("table_name"), F.col("provider_id").alias("record_id"), "created_at",
        "updated_at")
    return pay.unionByName(prov).select(*cols)


def quality_report(payments_raw: DataFrame, providers_raw: DataFrame) -> DataFrame:
    """Violation count of each of the 23 declared checks, zero included."""
    staged_pay = stage_payments(payments_raw)
    staged_prov = stage_providers(providers_raw)
    declared = (
        [("not_null", "payments_raw", c) for c in PAYMENT_NOT_NULL]
        + [("not_null", "providers_raw", c) for c in PROVIDER_NOT_NULL]
        + [("unique", "providers_raw", c) for c in PROVIDER_UNIQUE]
        + [("accepted_values", "payments_raw", c) for c in ACCEPTED_VALUES]
        + [("expression_is_true", "payments_raw", c) for c in AMOUNT_RULE_NAMES]
        + [("updated_not_before_created", "payments_raw", "updated_at"),
           ("updated_not_before_created", "providers_raw", "updated_at")]
    )
    spark = payments_raw.sparkSession
    checks = spark.createDataFrame(declared, "test_name string, table_name string, column_name string")
    nn = (check_not_null(payments_raw, providers_raw).groupBy("table_name", "column_name").count()
          .withColumn("test_name", F.lit("not_null")))
    uq = (check_unique_providers(staged_prov).groupBy("column_name").count()
          .withColumns({"test_name": F.lit("unique"), "table_name": F.lit("providers_raw")}))
    av = (check_accepted_values(payments_raw).groupBy("column_name").count()
          .withColumns({"test_name": F.lit("accepted_values"), "table_name": F.lit("payments_raw")}))
    ex = (check_amount_balance(staged_pay).groupBy("column_name").count()
          .withColumns({"test_name": F.lit("expression_is_true"), "table_name": F.lit("payments_raw")}))
    ts = (check_updated_not_before_created(staged_pay, staged_prov).groupBy("table_name").count()
          .withColumns({"test_name": F.lit("updated_not_before_created"), "column_name": F.lit("updated_at")}))
    counts = nn.unionByName(uq).unionByName(av).unionByName(ex).unionByName(ts)
    return (checks.join(counts, ["test_name", "table_name", "column_name"], "left")
            .select("test_name", "table_name", "column_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("violations")))


# Entry points over a folder of raw tables.

def check_not_null_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_null(read_table(spark, tables_dir, "payments_raw"), read_table(spark, tables_dir, "providers_raw"))


def check_unique_providers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique_providers(stage_providers(read_table(spark, tables_dir, "providers_raw")))


def check_accepted_values_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_accepted_values(read_table(spark, tables_dir, "payments_raw"))


def check_amount_balance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_amount_balance(stage_payments(read_table(spark, tables_dir, "payments_raw")))


def check_updated_not_before_created_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_updated_not_before_created(stage_payments(read_table(spark, tables_dir, "payments_raw")),
                                            stage_providers(read_table(spark, tables_dir, "providers_raw")))


def run_source_quality_checks(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the quality report table; the data itself is left untouched."""
    report = quality_report(read_table(spark, tables_dir, "payments_raw"),
                            read_table(spark, tables_dir, "providers_raw"))
    return write_table(report, f"{output_dir.rstrip('/')}/source_quality_report")


def run_source_quality_checks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_source_quality_checks(spark, tables_dir, stable_work_dir(spark, "quality", tables_dir))
