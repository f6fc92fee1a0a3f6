import datetime as dt

from pyspark.sql import functions as F

from pulsevault.plans.history import probability_band

D = dt.date


def test_probability_bands_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.15,), (0.35,), (0.60,), (0.6000001,), (1.0,), (None,)], "p double")
    got = [r[0] for r in df.select(probability_band(F.col("p"))).collect()]
    assert got == ["<15%", "15–35%", "35–60%", "35–60%", ">60%", ">60%", None]


def test_payments_in_cycle_equals_brute_force(spark, data_root):
    from pulsevault.plans.subscriptions import SubscriptionInputs, payments_in_cycle

    for folder in ("sf0.01", "odd"):
        s = SubscriptionInputs(spark, f"{data_root}/{folder}")
        fact, cyc = s.fact(), s.cycles()
        got = payments_in_cycle(fact, cyc).select("payment_id", "cycle_number")
        p, c = fact.where("provider_id IS NOT NULL AND payment_date IS NOT NULL").alias("p"), cyc.alias("c")
        end = F.least("c.cycle_end_date", "c.next_cycle_start_date")
        brute = p.join(c, (F.col("p.provider_id") == F.col("c.provider_id"))
                       & (F.col("p.payment_date") >= F.col("c.cycle_start_date"))
                       & (F.col("p.payment_date") < end)).select("p.payment_id", "c.cycle_number")
        assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0
        assert got.groupBy("payment_id").count().where("count > 1").count() == 0
