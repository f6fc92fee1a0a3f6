"""Analyses against plain recounts of small tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pulsevault.plans import providers
from pulsevault.plans.providers import PROFILE_ATTRIBUTES


def test_dimension_history_equals_a_look_at_several_instants(spark, data_root):
    export, crm = providers._sides(spark, f"{data_root}/odd")
    history = providers.provider_dimension_history(export, crm).cache()
    assert history.where("is_current").count() == history.select("provider_id").distinct().count() == export.select("provider_id").distinct().count()
    columns = ["provider_id", "npi", "crm_provider_id", *PROFILE_ATTRIBUTES]
    for instant in ("2024-02-01 00:00:00", "2025-06-15 12:00:00", "2027-01-01 00:00:00"):
        at = F.to_timestamp(F.lit(instant))
        then = history.where((F.col("valid_from") < at) & (F.col("valid_to") >= at)).select(*columns)
        conformed = providers.conform_providers(export, crm, instant).where("in_export").select(*columns)
        assert conformed.count() > 0 and conformed.exceptAll(then).isEmpty(), instant
