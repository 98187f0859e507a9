"""Column expressions: key cleaning, date parsing, time keys and row hashes."""

from tidemark.functions.casts import cast_numeric, round_half_away
from tidemark.functions.dates import (
    BAD_DATE,
    MISSING_DATETIME,
    date_key,
    is_blank_date_text,
    is_valid_compact_date,
    load_clock,
    retention_cutoff,
    safe_compact_date,
    strict_compact_datetime,
    time_key,
)
from tidemark.functions.hashing import NULL_TOKEN, canonical_text, row_hash
from tidemark.functions.keys import NOT_APPLICABLE, clean_key, pad_key, sequence_key, split_dependencies

__all__ = [
    "BAD_DATE",
    "MISSING_DATETIME",
    "NOT_APPLICABLE",
    "NULL_TOKEN",
    "canonical_text",
    "cast_numeric",
    "clean_key",
    "date_key",
    "is_blank_date_text",
    "is_valid_compact_date",
    "load_clock",
    "pad_key",
    "retention_cutoff",
    "round_half_away",
    "row_hash",
    "safe_compact_date",
    "sequence_key",
    "split_dependencies",
    "strict_compact_datetime",
    "time_key",
]
