"""Churn features see only data before the snapshot."""

import datetime as dt

from pyspark.sql import functions as F

from pulsevault.plans import features as FT
from pulsevault.plans.subscriptions import SubscriptionInputs

SNAPSHOT = "2025-07-01"


class _Shifted(SubscriptionInputs):
    """Inputs with extra payment rows dated on or after the snapshot (made up for the test)."""

    def __init__(self, spark, tables_dir, extra):
        super().__init__(spark, tables_dir)
        self._extra = extra

    @property
    def typed_payments(self):
        return super().typed_payments.unionByName(self._extra)


def _payment_groups(base):
    return {
        "lifetime": FT.features_lifetime(base),
        "cycle": FT.features_cycle_payments(base),
        "cadence": FT.features_order_cadence(base),
        "recent": FT.features_recent_windows(base),
        "trend": FT.features_trend(base),
    }


def test_rows_at_or_after_snapshot_change_nothing(spark, sf001):
    plain = FT.FeatureBase(SubscriptionInputs(spark, sf001), SNAPSHOT)
    late = (plain.inputs.typed_payments.where(F.col("provider_id").isNotNull()).limit(50)
            .withColumn("payment_id", F.concat(F.lit("LATE-"), F.col("payment_id")))
            .withColumn("updated_at", F.to_timestamp(F.lit("2025-07-01 00:00:00")))
            .withColumn("payment_date", F.to_timestamp(F.lit("2025-06-30 12:00:00"))))
    future_dated = (plain.inputs.typed_payments.where(F.col("provider_id").isNotNull()).limit(50)
                    .withColumn("payment_id", F.concat(F.lit("FUT-"), F.col("payment_id")))
                    .withColumn("updated_at", F.to_timestamp(F.lit("2025-06-01 00:00:00")))
                    .withColumn("payment_date", F.to_timestamp(F.lit("2025-07-01 00:00:00"))))
    shifted = FT.FeatureBase(_Shifted(spark, sf001, late.unionByName(future_dated)), SNAPSHOT)
    a, b = _payment_groups(plain), _payment_groups(shifted)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0, name
        assert b[name].exceptAll(a[name]).count() == 0, name


def test_windows_are_half_open(spark, sf001):
    base = FT.FeatureBase(SubscriptionInputs(spark, sf001), SNAPSHOT)
    s = dt.date(2025, 7, 1)
    df = spark.createDataFrame([(s - dt.timedelta(days=30),), (s,), (s - dt.timedelta(days=31),)], "d date")
    got = [r[0] for r in df.select(base.in_window(F.col("d"), 30)).collect()]
    assert got == [True, False, False]


def test_feature_table_has_all_columns_once_per_provider(spark, sf001):
    base = FT.FeatureBase(SubscriptionInputs(spark, sf001), SNAPSHOT)
    table = FT.churn_feature_table(base, spark.read.parquet(f"{sf001}/crm_activities.parquet"),
                                   spark.read.parquet(f"{sf001}/call_logs.parquet"))
    assert len(table.columns) == 95
    assert table.count() == table.select("provider_id").distinct().count() == base.population.count()
