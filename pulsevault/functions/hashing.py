"""Surrogate keys, change fingerprints and pseudonyms.

Hash keys and hash diffs digest an unambiguous rendering of their ordered
parts: each part is ``<length>:<text>`` or ``-`` when NULL, joined by ``;``.
So NULL differs from empty text and ('a;b', 'c') differs from ('a', 'b;c').
Decimals render at their fixed scale (12.5 and 12.50 alike once typed),
timestamps as epoch microseconds and dates as epoch days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _render(c: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("string")
    return c.cast("string")


def _part(c: Column, dtype: T.DataType | None) -> Column:
    text = _render(c, dtype)
    return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text))


def _resolve(cols, df: DataFrame | None):
    out = []
    for c in cols:
        if isinstance(c, str):
            dtype = df.schema[c].dataType if df is not None else None
            out.append((F.col(c), dtype))
        else:
            out.append((c, None))
    return out


def hash_diff(cols, df: DataFrame | None = None) -> Column:
    """Fingerprint of a payload; NULL parts are rendered, never dropped."""
    parts = [_part(c, t) for c, t in _resolve(cols, df)]
    return F.md5(F.concat_ws(";", *parts))


def hash_key(cols, df: DataFrame | None = None) -> Column:
    """Surrogate key of a business key or key tuple; NULL if any part is NULL."""
    resolved = _resolve(cols, df)
    any_null = None
    for c, _ in resolved:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, hash_diff(cols, df))


def sha256_email(c: Column | str) -> Column:
    """SHA-256 hex of the lower-cased, space-trimmed address; blank gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    norm = F.lower(F.trim(c))
    return F.when(norm != F.lit(""), F.sha2(norm, 256))


def sha256_phone(c: Column | str) -> Column:
    """SHA-256 hex of the phone's ASCII digits; blank gives NULL.

    A non-blank value without digits hashes the empty string. There is no
    country-code handling, so these are pseudonyms, not anonymous values.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(c) != F.lit(""), F.sha2(F.regexp_replace(c, "[^0-9]", ""), 256))
