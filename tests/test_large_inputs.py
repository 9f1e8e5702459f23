"""Plans and states that must stay small however large the tables grow.  All rows are made up."""

import contextlib
import datetime as dt
import io
import os

import pytest

from cardwatch import schemas
from cardwatch.functions import batch_date_of
from cardwatch.operators import arrivals, checks, compromise, fraud, spending
from cardwatch.sources.feeds import valid_transactions
from cardwatch.streaming.stateful import AccountAlertStream, TerminalHistoryStream

DAY = dt.date(2024, 3, 20)


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture()
def large(spark):
    """Plans as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _bank(spark):
    return [spark.createDataFrame([], schema) for schema in (schemas.TRANSACTIONS, schemas.CARDS, schemas.ACCOUNTS, schemas.CLIENTS)]


def test_stream_state_has_only_what_each_batch_brought(spark, tmp_dir):
    _, *dimensions = _bank(spark)
    job = AccountAlertStream(spark, *dimensions, DAY, tmp_dir + "/state")
    os.makedirs(tmp_dir + "/landing")
    for i in (1, 2):
        with open(f"{tmp_dir}/landing/transactions_0{i}032024.txt", "w", encoding="utf-8") as file:
            file.write(f"header\n{i};2024-03-0{i} 10:00:00;1,00;card{i};PAYMENT;SUCCESS;t1\n")
        job.start(tmp_dir + "/landing", tmp_dir + "/checkpoint").awaitTermination()
    paths = [r["path"] for r in spark.read.parquet(job.log).orderBy("epoch").collect()]
    assert [[r["card_num"] for r in spark.read.parquet(p).collect()] for p in paths] == [["card1"], ["card2"]]


def test_only_first_transactions_meet_the_flagged_cards(large):
    # as a tree, so what feeds the join stands below it; without this limit a busy card is sorted whole
    plan = _plan(fraud.account_fraud_report(*_bank(large), DAY, dt.datetime(2024, 3, 21)))
    assert "WindowGroupLimit" in plan[plan.index("Join [card_num"):]


def test_hits_are_found_without_sorting(large):
    assert "Sort" not in _plan(fraud.account_hits(*_bank(large), DAY))


def test_unmatched_values_are_found_without_sorting(large):
    transactions, cards, *_ = _bank(large)
    assert "Sort" not in _plan(checks.unmatched_counts(transactions, "card_num", cards, "card_num"))


def test_terminal_stream_leaves_applied_snapshots_alone(spark, tmp_dir):
    job = TerminalHistoryStream(spark, tmp_dir + "/history", tmp_dir + "/work")

    def land(day):
        row = (f"terminals_{day:02d}032024.xlsx", "T1", "ATM", "Omsk", f"Street {day}")
        job._batch(spark.createDataFrame([row], ["source_file", *schemas.TERMINAL_LINE]), day)

    land(1)
    land(2)
    with open(f"{job.pending}/snapshot_date=2024-03-01/epoch=1/part-damaged.parquet", "w") as f:
        f.write("made up for the test: whoever reads this folder again fails")
    land(3)
    job.drain()
    assert job.history().count() == 3


def test_first_times_stand_as_folded_for_each_date(spark):
    rows = [(f"c{i % 7}", dt.datetime(2024, 3, 1 + i * 5 % 4), 1 + i % 3, dt.date(2024, 3, 1 + i // 7)) for i in range(42) if i % 5]
    parts = spark.createDataFrame(rows, "card_num string, first_dt timestamp_ntz, n long, batch_date date")
    standing = fraud.standing_card_firsts(parts).cache()
    for day in sorted({r[3] for r in rows}):
        want = fraud.fold_card_firsts(parts.where(parts.batch_date <= day)).collect()
        got = standing.where((standing.batch_date <= day) & (standing.until.isNull() | (standing.until > day)))
        assert sorted(got.select("card_num", "first_dt", "n").collect()) == sorted(want)


def _lines(spark):
    return spark.createDataFrame([], "source_file string, " + ", ".join(f"{c} string" for c in schemas.TRANSACTION_LINE.names))


def test_lines_are_parsed_once(large):
    plan = valid_transactions(_lines(large))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp_ntz") == 1 and plan.count("as decimal(10,2)") == 1


def test_file_summary_groups_after_dealing_out(large):
    plan = _plan(arrivals.transaction_file_summary(_lines(large)))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]  # the last one is the lowest


def test_terminals_are_counted_without_moving_uses_again(large):
    transactions, cards, *_ = _bank(large)
    assert "Join" not in _plan(compromise.common_fraud_terminals(transactions, cards))


def test_spending_steps_move_once_for_baselines_and_sums(large, monkeypatch):
    plans, write = [], spending.materialize
    monkeypatch.setattr(spending, "materialize", lambda df, name: plans.append(_plan(df)) or write(df, name))
    large.conf.set("spark.sql.adaptive.enabled", "false")  # else plans name shared exchanges only once they have run
    try:
        spending.spending_changes(_bank(large)[0], DAY)
    finally:
        large.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plans[0]


def test_file_dates_are_searched_for_once(large):
    plan = _lines(large).select(batch_date_of("source_file").alias("day"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 1
