"""Table schemas and fixed values shared across the package."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# End marker of an open history version, and the one-second step used to close one.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)

# Attributes of a terminal whose change opens a new history version.
TERMINAL_ATTRS = ("terminal_type", "terminal_city", "terminal_address")

TERMINAL_LINE = ("terminal_id", *TERMINAL_ATTRS)

# Rule labels written to the fraud report.
ACCOUNT_RULE = "account"
PASSPORT_RULE = "passport"

# Feed names produced by routing.
FEED_TRANSACTIONS = "transactions"
FEED_TERMINALS = "terminals"
FEED_BLACKLIST = "blacklist"

# Default layout of the business date in feed file names (day, month, year).
NAME_DATE_FORMAT = "ddMMyyyy"

CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("patronymic", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("passport_num", T.StringType()),
        T.StructField("passport_valid_to", T.DateType()),
        T.StructField("phone", T.StringType()),
        T.StructField("create_dt", T.DateType()),
        T.StructField("update_dt", T.DateType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_num", T.StringType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("client", T.StringType()),
        T.StructField("create_dt", T.DateType()),
        T.StructField("update_dt", T.DateType()),
    ]
)

CARDS = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("account_num", T.StringType()),
        T.StructField("create_dt", T.DateType()),
        T.StructField("update_dt", T.DateType()),
    ]
)

# One line of a ';'-delimited transaction file, all text, bound by position.
TRANSACTION_LINE = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("trans_date", T.StringType()),
        T.StructField("amt", T.StringType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("amt", T.DecimalType(10, 2)),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("batch_date", T.DateType()),
    ]
)

BLACKLIST = T.StructType(
    [
        T.StructField("entry_dt", T.DateType()),
        T.StructField("passport_num", T.StringType()),
        T.StructField("batch_date", T.DateType()),
    ]
)

TERMINALS_HIST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("terminal_id", T.StringType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("terminal_city", T.StringType()),
        T.StructField("terminal_address", T.StringType()),
        T.StructField("effective_from", T.TimestampNTZType()),
        T.StructField("effective_to", T.TimestampNTZType()),
        T.StructField("deleted_flg", T.IntegerType()),
    ]
)

FRAUD_REPORT = T.StructType(
    [
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("report_dt", T.TimestampNTZType()),
    ]
)
