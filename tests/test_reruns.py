"""Days run again with corrected, late, undated or missing files.  All rows are made up."""

import datetime as dt
from collections import Counter
from dataclasses import dataclass, field

import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.plans import daily
from cardwatch.plans.store import KeyViolation, VersionedTable, refresh_dimension
from cardwatch.sources.landing import LandingInputs

RUN = dt.datetime(2024, 5, 10, 6)
LINES = "source_file string, " + ", ".join(f"{c} string" for c in schemas.TRANSACTION_LINE.names)


def day(n):
    return dt.date(2024, 5, n)


def line(file, number, when, amount="10", card="c1"):
    return (file, str(number), when, amount, card, "PAYMENT", "SUCCESS", "t1")


def file(n):
    return f"in/transactions_{n:02d}052024.txt"


@dataclass
class Inputs:
    """A bank with one client whose account has expired, and the given transaction lines."""

    spark: object
    lines: list
    blacklist: list = field(default_factory=list)
    files: tuple = ()

    def clients(self):
        row = ("1", "A", "B", "C", None, "P1", None, "ph", None, None)
        return self.spark.createDataFrame([row], schemas.CLIENTS)

    def accounts(self):
        return self.spark.createDataFrame([("a1", dt.date(2024, 4, 1), "1", None, None)], schemas.ACCOUNTS)

    def cards(self):
        return self.spark.createDataFrame([("c1", "a1", None, None)], schemas.CARDS)

    def transaction_feed(self):
        return self.spark.createDataFrame(self.lines, LINES)

    def blacklist_feed(self):
        return self.spark.createDataFrame(self.blacklist, "source_file string, entry_dt date, passport_num string")

    def terminal_feed(self):
        return self.spark.createDataFrame([], "source_file string, " + ", ".join(f"{c} string" for c in schemas.TERMINAL_LINE))

    def landing_files(self):
        paths = {r[0] for r in self.lines + self.blacklist} | set(self.files)
        return self.spark.createDataFrame([(p,) for p in sorted(paths)] or [], "path string")


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def _tables(wh):
    quarantine = wh.spark.read.parquet(wh.rejected)
    report = wh.read(wh.report, daily.REPORT)
    return [
        _rows(wh.read(wh.transactions, schemas.TRANSACTIONS)),
        _rows(quarantine, "trans_id", "reason"),
        _rows(wh.read(wh.blacklist, schemas.BLACKLIST)),
        _rows(report, "event_dt", "passport", "event_type", "as_of"),
    ]


def _run(spark, folder, *inputs, n=1):
    wh = daily.Warehouse(spark, folder)
    for i in inputs:
        daily.run_daily(i, wh, day(n), RUN)
    return wh


def test_a_rerun_equals_a_fresh_load(spark, tmp_dir):
    first = Inputs(spark, [line(file(1), 1, "2024-05-01 10:00:00"), line(file(1), 2, "n/a")],
                   [("in/passport_blacklist_01052024.xlsx", None, "P9")])
    corrected = Inputs(spark, [line(file(1), 2, "2024-05-01 09:00:00", card="other")], files=("in/passport_blacklist_01052024.xlsx",))
    wh = _run(spark, tmp_dir + "/a", first)
    assert [sum(t.values()) for t in _tables(wh)] == [1, 1, 1, 1]
    wh = _run(spark, tmp_dir + "/a", corrected)
    assert _tables(wh) == _tables(_run(spark, tmp_dir + "/b", corrected))
    assert [sum(t.values()) for t in _tables(wh)] == [1, 0, 0, 0]


def test_later_reports_follow_a_redelivered_file(spark, tmp_dir):
    lines = [line(file(n), n, f"2024-05-{n:02d} 10:00:00") for n in range(1, 5)]
    wh = daily.Warehouse(spark, tmp_dir + "/a")
    daily.backfill(Inputs(spark, lines), wh, day(1), day(3))
    late = Inputs(spark, [*lines, line(file(1), 9, "2024-04-02 08:00:00")])
    daily.run_daily(late, wh, day(1), RUN)
    assert daily.finished_days(wh) == {day(1)}
    got = _rows(daily.backfill(late, wh, day(1), day(4)), "event_dt", "passport", "as_of")
    fresh = daily.backfill(late, daily.Warehouse(spark, tmp_dir + "/b"), day(1), day(4))
    assert got == _rows(fresh, "event_dt", "passport", "as_of")
    assert {r[0] for r in got} == {dt.datetime(2024, 4, 2, 8)} and len(got) == 4


def test_undated_files_and_batches_before_the_start_are_loaded(spark, tmp_dir):
    lines = [line("in/transactions_final.txt", 1, "2024-01-01 00:00:00"), line("in/transactions_final.txt", 2, "?"),
             line(file(1), 3, "2024-05-01 10:00:00"), line(file(3), 4, "2024-05-03 10:00:00")]
    wh = daily.Warehouse(spark, tmp_dir + "/a")
    report = daily.backfill(Inputs(spark, lines), wh, day(2), day(3))
    assert _rows(report, "event_dt", "as_of") == Counter((dt.datetime(2024, 5, 1, 10), day(n)) for n in (2, 3))
    assert _rows(wh.read(wh.transactions, schemas.TRANSACTIONS), "trans_id", "batch_date") == Counter(
        [("1", None), ("3", day(1)), ("4", day(3))])
    assert _rows(spark.read.parquet(wh.rejected), "trans_id") == Counter([("2",)])


def test_a_landing_folder_without_files_of_the_day_reads_none(spark, tmp_dir):
    header = ";".join(schemas.TRANSACTION_LINE.names)
    with open(f"{tmp_dir}/transactions_02052024.txt", "w") as out:
        out.write(f"{header}\n1;2024-05-02 10:00:00;5;c1;PAYMENT;SUCCESS;t1\n")
    bank = Inputs(spark, [])
    inputs = LandingInputs(spark, tmp_dir, tmp_dir)
    inputs.clients, inputs.accounts, inputs.cards = bank.clients, bank.accounts, bank.cards
    wh = daily.Warehouse(spark, tmp_dir + "/wh")
    assert daily.run_daily(inputs, wh, day(1), RUN).count() == 0
    assert wh.read(wh.transactions, schemas.TRANSACTIONS).count() == 0
    assert daily.run_daily(inputs, wh, day(2), RUN).count() == 1


def test_a_refused_dimension_leaves_the_old_one(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir + "/dim")
    refresh_dimension(spark.createDataFrame([("a",), ("b",)], "k string"), table, ["k"])
    for bad in (["a", "a"], ["a", None]):
        with pytest.raises(KeyViolation):
            refresh_dimension(spark.createDataFrame([(k,) for k in bad], "k string"), table, ["k"])
    assert _rows(table.read_latest().orderBy(F.col("k"))) == Counter([("a",), ("b",)])
