"""Sources: the bank's tables, the landing folder, transaction text files and workbooks."""

from cardwatch.sources.feeds import (
    list_landing,
    parse_lines,
    read_transaction_files,
    rejected_transactions,
    route_feeds,
    valid_transactions,
)
from cardwatch.sources.tables import read_dimension, read_table
from cardwatch.sources.workbooks import decode_workbooks, read_blacklist_workbooks, read_terminal_workbooks

__all__ = [
    "decode_workbooks",
    "list_landing",
    "parse_lines",
    "read_blacklist_workbooks",
    "read_dimension",
    "read_table",
    "read_terminal_workbooks",
    "read_transaction_files",
    "rejected_transactions",
    "route_feeds",
    "valid_transactions",
]
