"""Typing of delivered text.

Exports deliver every column as text. Spark's lenient casts would accept
values the feed does not allow (``' yes '`` as true, ``'2025'`` as a
timestamp), so each parser checks the text's shape first and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean tokens of the feeds, compared case-insensitively and untrimmed.
TRUE_TOKENS = ("true", "t", "1", "yes", "y")
FALSE_TOKENS = ("false", "f", "0", "no", "n")

MONEY_TYPE = "decimal(28,9)"

_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TS_T_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,9})?$"
_INT_SHAPE = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_instant(iso_text: Column) -> Column:
    # The text's shape is checked first; the explicit 'Z' makes the cast a UTC
    # instant whatever the session zone, and impossible dates give NULL.
    return F.concat(iso_text, F.lit("Z")).try_cast("timestamp")


def parse_timestamp(c: Column | str) -> Column:
    """UTC timestamp from 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss'; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_TS_SHAPE), _utc_instant(F.regexp_replace(c, " ", "T")))


def parse_timestamp_strict(c: Column | str, label: str = "timestamp") -> Column:
    """UTC timestamp from 'yyyy-MM-ddTHH:mm:ss'; malformed text fails the job.

    NULL stays NULL. Used where the feed guarantees the shape, so a bad value
    means a broken export rather than a dirty row.
    """
    c = _col(c)
    parsed = F.when(c.rlike(_TS_T_SHAPE), _utc_instant(c))
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {label}: "), c)).cast("timestamp"),
    ).otherwise(parsed)


def parse_date(c: Column | str) -> Column:
    """Date from 'yyyy-MM-dd' (surrounding spaces ignored); empty or malformed gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_amount(c: Column | str, type_name: str = MONEY_TYPE) -> Column:
    """Exact decimal from optional '-', digits and up to 9 decimals; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_AMOUNT_SHAPE), c.try_cast(type_name))


def parse_whole_number(c: Column | str) -> Column:
    """Whole number from digit text (spaces around ignored); else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_SHAPE), t.try_cast("bigint"))


def parse_bool_token(c: Column | str, null_as: bool | None = None) -> Column:
    """Boolean from the feed's tokens; other text NULL; NULL input gives ``null_as``."""
    c = _col(c)
    low = F.lower(c)
    return (
        F.when(c.isNull(), F.lit(null_as).cast("boolean"))
        .when(low.isin(*TRUE_TOKENS), F.lit(True))
        .when(low.isin(*FALSE_TOKENS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
