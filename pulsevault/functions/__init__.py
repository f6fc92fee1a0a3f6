"""Column functions: parsing of delivered text, cleaning, hashing."""

from pulsevault.functions.hashing import hash_diff, hash_key, sha256_email, sha256_phone
from pulsevault.functions.parsing import (
    FALSE_TOKENS,
    TRUE_TOKENS,
    parse_amount,
    parse_bool_token,
    parse_date,
    parse_timestamp,
    parse_timestamp_strict,
)
from pulsevault.functions.text import blank_to_null

__all__ = [
    "FALSE_TOKENS", "TRUE_TOKENS", "blank_to_null", "hash_diff", "hash_key", "parse_amount",
    "parse_bool_token", "parse_date", "parse_timestamp", "parse_timestamp_strict",
    "sha256_email", "sha256_phone",
]
