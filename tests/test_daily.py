"""The daily run: reruns replace instead of doubling, and the backfill resumes."""

import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from cardwatch.plans import daily
from cardwatch.sources.bank import BankInputs
from tests.conftest import data_root

DAY = dt.date(2024, 3, 11)
RUN = dt.datetime(2024, 3, 12, 6, 0, 0)


def _tables(spark, wh):
    out = {}
    for path in (wh.transactions, wh.rejected, wh.blacklist, wh.report):
        out[path] = collections.Counter(tuple(r) for r in spark.read.parquet(path).collect())
    out["hist"] = collections.Counter(tuple(r) for r in wh.terminals_hist.read_latest().collect())
    return out


def test_running_a_day_twice_changes_nothing(spark, tmp_dir):
    inputs = BankInputs(spark, os.path.join(data_root(), "sf0.001"))
    wh = daily.Warehouse(spark, tmp_dir + "/wh")
    daily.load_before(inputs, wh, DAY)
    first = collections.Counter(tuple(r) for r in daily.run_daily(inputs, wh, DAY, RUN).collect())
    state = _tables(spark, wh)
    second = collections.Counter(tuple(r) for r in daily.run_daily(inputs, wh, DAY, RUN).collect())
    assert first == second and sum(first.values()) > 0
    assert _tables(spark, wh) == state
    assert {r["batch_date"] for r in spark.read.parquet(wh.transactions).select("batch_date").distinct().collect()} == {
        DAY - dt.timedelta(days=i) for i in range(11)
    }


def test_backfill_resumes_from_first_unfinished_day(spark, tmp_dir):
    inputs = BankInputs(spark, os.path.join(data_root(), "sf0.001"))
    wh = daily.Warehouse(spark, tmp_dir + "/wh")
    start, stop = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    daily.backfill(inputs, wh, start, dt.date(2024, 3, 2))
    assert daily.finished_days(wh) == {start, dt.date(2024, 3, 2)}
    report = daily.backfill(inputs, wh, start, stop)
    assert daily.finished_days(wh) == {start, dt.date(2024, 3, 2), stop}
    per_day = {r["as_of"]: r["report_dt"] for r in report.select("as_of", "report_dt").distinct().collect()}
    assert all(ts == dt.datetime(d.year, d.month, d.day, 23) for d, ts in per_day.items())
    assert report.where(F.col("as_of") > stop).count() == 0


def test_daily_report_reads_state_not_fact_history(spark, tmp_dir):
    inputs = BankInputs(spark, os.path.join(data_root(), "sf0.001"))
    wh = daily.Warehouse(spark, tmp_dir + "/wh")
    first, second = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    daily.load_before(inputs, wh, first)
    daily.run_daily(inputs, wh, first, RUN)
    daily.run_daily(inputs, wh, second, RUN)
    state_days = {r["batch_date"] for r in spark.read.parquet(wh.card_firsts).select("batch_date").distinct().collect()}
    assert state_days == {dt.date(2024, 3, i) for i in range(1, 6)}
    plan = daily.report_for(wh, second, RUN)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "FileScan" in line and "fact_transactions" in line]
    assert [line for line in plan.splitlines() if "FileScan" in line and "state_card_firsts" in line]


def test_day_without_files_gives_an_empty_report(spark, tmp_dir):
    inputs = BankInputs(spark, os.path.join(data_root(), "sf0.001"))
    wh = daily.Warehouse(spark, tmp_dir + "/wh")
    day = dt.date(2023, 1, 1)
    out = daily.run_daily(inputs, wh, day, dt.datetime(2023, 1, 2))
    assert out.count() == 0
    assert out.columns == ["event_dt", "passport", "fio", "phone", "event_type", "report_dt", "as_of"]
    assert daily.finished_days(wh) == {day}
