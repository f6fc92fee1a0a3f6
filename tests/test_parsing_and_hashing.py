import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pulsevault.functions.hashing import hash_diff, hash_key, sha256_email, sha256_phone
from pulsevault.functions.parsing import parse_amount, parse_bool_token, parse_date, parse_timestamp


def _one(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_timestamps_accept_two_shapes_only(spark):
    got = _one(spark, ["2025-01-02T03:04:05", "2025-01-02 03:04:05", "2025-13-41T00:00:00", "2025",
                       "not recorded", "31/12/2024 10:00", "2023-02-29T00:00:00", None], parse_timestamp)
    assert got[:2] == [dt.datetime(2025, 1, 2, 3, 4, 5)] * 2
    assert got[2:] == [None] * 6


def test_amounts_are_exact_and_strict(spark):
    got = _one(spark, ["12.5", "12.50", "-3", "0.123456789", "N/A", "12,50", "$40.00", "-", "1.1234567891", None],
               parse_amount)
    assert got[:4] == [Decimal("12.5"), Decimal("12.50"), Decimal("-3"), Decimal("0.123456789")]
    assert got[4:] == [None] * 6


def test_boolean_tokens_are_untrimmed_and_case_insensitive(spark):
    values = ["true", "TRUE", "t", "1", "yes", "Y", " yes ", "false", "f", "0", "no", "N", "maybe", None]
    got = _one(spark, values, lambda c: parse_bool_token(c, null_as=False))
    assert got == [True] * 6 + [None] + [False] * 5 + [None, False]
    assert _one(spark, [None], parse_bool_token) == [None]


def test_dates_ignore_surrounding_spaces_and_reject_other_text(spark):
    assert _one(spark, [" 2024-02-29 ", "", "2023-02-29", None], parse_date) == [dt.date(2024, 2, 29), None, None,
                                                                                  None]


def test_hashes_separate_null_empty_and_shifted_parts(spark):
    df = spark.createDataFrame([("a;b", "c"), ("a", "b;c"), (None, "x"), ("", "x")], "p string, q string")
    hd = [r[0] for r in df.select(hash_diff(["p", "q"], df)).collect()]
    assert len(set(hd)) == 4
    hk = [r[0] for r in df.select(hash_key(["p", "q"], df)).collect()]
    assert hk[2] is None and hk[3] is not None


def test_hashes_compare_amounts_by_value(spark):
    df = spark.createDataFrame([("12.5",), ("12.50",), ("12.500000000",)], "a string").select(
        parse_amount("a").alias("a"))
    assert len({r[0] for r in df.select(hash_diff(["a"], df)).collect()}) == 1


def test_pseudonyms(spark):
    # Made-up contact details.
    df = spark.createDataFrame([(" Ana@Example.TEST ", "+1 (555) 010-0100"), ("", "n/a"), (None, "   ")],
                               "e string, p string")
    rows = df.select(sha256_email("e"), sha256_phone("p")).collect()
    import hashlib
    assert rows[0][0] == hashlib.sha256(b"ana@example.test").hexdigest()
    assert rows[0][1] == hashlib.sha256(b"15550100100").hexdigest()
    assert rows[1][0] is None and rows[1][1] == hashlib.sha256(b"").hexdigest()
    assert rows[2] == (None, None)
