"""Column expressions shared by every job. All are built-in Spark expressions (JVM side)."""

from cardwatch.functions.columns import (
    amount_of,
    batch_date_of,
    differs,
    expired,
    file_name_of,
    full_name,
    is_valid_amount,
    is_valid_trans_date,
    name_date_of,
    trans_ts_of,
)

__all__ = [
    "amount_of",
    "batch_date_of",
    "differs",
    "expired",
    "file_name_of",
    "full_name",
    "is_valid_amount",
    "is_valid_trans_date",
    "name_date_of",
    "trans_ts_of",
]
