"""Parsing of feed text, file-name dates and display names."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from cardwatch.functions import amount_of, batch_date_of, full_name, trans_ts_of


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_transaction_times(spark):
    # made-up feed text, deliberately malformed in the ways landed files are
    values = ["2024-03-05 01:02:03", " 2024-03-05 01:02:03 ", "2024-02-30 10:00:00",
              "31.03.2024 10:15:00", "n/a", "  ", None, "2024-3-05 01:02:03", "2024-03-05 24:00:00",
              "2024-03-1O 09:00:00", "2024-02-29 23:59:59"]
    got = _one(spark, trans_ts_of(F.col("v")), values)
    assert got == [dt.datetime(2024, 3, 5, 1, 2, 3), dt.datetime(2024, 3, 5, 1, 2, 3), None, None, None,
                   None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_amounts(spark):
    # made-up amounts, including deliberately malformed ones
    values = ["1046,40", "1046.40", " 12.5 ", "-3", "n/a", "12,5,0", "1 200,00", "12.345,67", "-",
              "123456789,00", "99999999.99", "1.234", None, ""]
    got = _one(spark, amount_of(F.col("v")), values)
    D = decimal.Decimal
    assert got == [D("1046.40"), D("1046.40"), D("12.50"), D("-3.00"), None, None, None, None, None,
                   None, D("99999999.99"), None, None, None]


def test_batch_dates(spark):
    # made-up landing paths
    values = ["landing/branch_0003/transactions_15032024.txt", "x/passport_blacklist_08032024.xlsx",
              "x/terminals_x.txt", "x/transactions_30022024.txt", "a_b/readme.md",
              "x/archive/transactions_29022024.txt.backup", "x/TRANSACTIONS_07032024.TXT", "noname"]
    got = _one(spark, batch_date_of(F.col("v")), values)
    assert got == [dt.date(2024, 3, 15), dt.date(2024, 3, 8), None, None, None,
                   dt.date(2024, 2, 29), dt.date(2024, 3, 7), None]


def test_full_name_keeps_null_and_empty_parts(spark):
    df = spark.createDataFrame(
        [("A", "B", "C"), ("D", "E", None), ("", "F", "G"), ("Иванов", "Иван", "Иванович")], "a string, b string, c string"
    )
    got = [r[0] for r in df.select(full_name("a", "b", "c")).collect()]
    assert got == ["A B C", None, " F G", "Иванов Иван Иванович"]
