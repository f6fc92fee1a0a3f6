"""pulsevault: a Spark-native payments and subscription-churn warehouse.

Daily CSV exports of payments and providers are loaded idempotently, typed,
deduplicated and pseudonymised, kept as a raw data vault (hubs, links,
satellites) with type-2 history, and turned into payment and subscription
marts, churn measures, dashboard tiles and point-in-time churn features.

Every step is a function from DataFrames to a DataFrame built on Spark's own
operators, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["session"]
