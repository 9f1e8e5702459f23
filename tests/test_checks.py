"""Key and arrival checks on small tables with planted faults."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators import arrivals, checks
from cardwatch.sources.tables import conform


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _one(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_repeated_and_null_keys(spark):
    table = _one(spark, "k", ["a", "b", "b", None, None, None])
    assert _rows(checks.duplicate_keys(table, ["k"])) == [("b", 2), (None, 3)]
    clean = _one(spark, "k", ["a"])
    got = checks.duplicate_dimension_keys({"x": (table, "k"), "y": (clean, "k")})
    assert _rows(got) == [("x", "b", 2), ("x", None, 3)]


def test_orphans_match_verbatim(spark):
    child, parent = _one(spark, "c", ["1", "1 ", "2", "2", None]), _one(spark, "p", ["1", "3", None])
    assert _rows(checks.orphans(child, parent, "c", "p")) == [("1 ",), ("2",), ("2",)]
    assert _rows(checks.unmatched_counts(child, "c", parent, "p")) == [("1 ", 1), ("2", 2)]


def test_repeated_transaction_ids(spark):
    lines = [("1", "f1", "5"), ("1", "f1", "5"), ("2", "f1", "5"), ("2", "f2", None), ("3", "f1", "5"), (None, "f1", "5"), (None, "f1", "5")]
    feed = spark.createDataFrame([(*x[:2], "d", x[2], "c", "t", "r", "m") for x in lines],
                                 "trans_id string, source_file string, trans_date string, amt string, card_num string, oper_type string, oper_result string, terminal string")
    assert _rows(checks.duplicate_transaction_ids(feed)) == [("1", 2, 1, 1), ("2", 2, 2, 2)]


def test_late_files_and_lines(spark):
    at = dt.datetime
    listing = spark.createDataFrame(
        [("a/transactions_01032024.txt", at(2024, 3, 3, 0, 0, 1)), ("a/transactions_02032024.txt", at(2024, 3, 4)),
         ("a/readme.md", at(2025, 1, 1)), ("a/transactions_x.txt", at(2025, 1, 1))], "path string, modified_ts timestamp_ntz")
    assert _rows(arrivals.late_landed_files(listing).select("path", "lag_days")) == [("a/transactions_01032024.txt", 2)]


def test_quality_summary_counts_each_fault(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))

    feed = table("source_file trans_id trans_date amt card_num oper_type oper_result terminal",
                 ("f", "1", "2024-03-01 10:00:00", "5", "c1", "P", "S", "t1"), ("f", "1", "2024-03-01 10:00:00", "5", "c1", "P", "S", "t1"),
                 ("f", "2", "n/a", "5", "lost", "P", "S", "t9"), ("f", "3", "2024-03-01 10:00:00", "x", None, "P", "S", None))
    terminals = table("terminal_id terminal_type terminal_city terminal_address", ("t1", "A", "B", "C"), (None, "A", "B", "C")).withColumn("snapshot_date", F.lit(dt.date(2024, 3, 1)))
    got = checks.data_quality_summary(
        feed, terminals, table("source_file passport_num", ("f", "P1"), ("f", "P9"), ("f", "P9")),
        table("client_id passport_num", ("1", "P1")), table("account_num client", ("a1", "1"), ("a2", "7")),
        table("card_num account_num", ("c1", "a1"), ("c2", "gone")))
    assert dict(_rows(got)) == {
        "rejected_transactions": 2, "repeated_transaction_ids": 1, "unknown_cards": 1, "unknown_terminals": 1,
        "accounts_without_client": 1, "cards_without_account": 1, "blacklist_without_client": 2, "rejected_snapshots": 1}


def test_conform_fills_missing_columns_from_defaults(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.DateType()), T.StructField("d", T.IntegerType())])
    got = conform(spark.createDataFrame([("7", "x")], "a string, z string"), schema, {"b": "none", "d": F.col("a") + 1})
    assert [f.dataType for f in got.schema] == [f.dataType for f in schema] and tuple(got.first()) == (7, "none", None, 8)
