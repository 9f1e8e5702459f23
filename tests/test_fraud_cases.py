"""A hand-worked case for both fraud rules (cut-off 2024-01-15).

Clients, accounts, cards and transactions below are made up for the test.
"""

import datetime as dt
import os

import pytest

from cardwatch import schemas
from cardwatch.operators import fraud
from cardwatch.sources.bank import BankInputs
from tests.conftest import data_root

AS_OF = dt.date(2024, 1, 15)
RUN = dt.datetime(2024, 1, 16, 6, 0, 0)
FAR = dt.date(2030, 1, 1)


def d(m, day):
    return dt.date(2024, m, day)


def t(m, day, h):
    return dt.datetime(2024, m, day, h, 0, 0)


@pytest.fixture()
def bank(spark):
    clients = spark.createDataFrame(
        [
            ("1", "A", "B", "C", None, "P1", FAR, "ph1", None, None),
            ("VIP-2", "D", "E", None, None, "P2", d(1, 14), "ph2", None, None),
            ("3", "F", "G", "H", None, "P3", None, "ph3", None, None),
            ("4", "I", "J", "K", None, "P4", FAR, "ph4", None, None),
            ("5", "L", "M", "N", None, "P5", d(1, 15), "ph5", None, None),
        ],
        schemas.CLIENTS,
    )
    accounts = spark.createDataFrame(
        [
            ("a1", d(1, 14), "1", None, None),
            ("a2", FAR, "VIP-2", None, None),
            ("a3", FAR, "3", None, None),
            ("a4", d(1, 15), "4", None, None),
            ("a5", FAR, "5", None, None),
            ("a6", d(1, 1), "9", None, None),
        ],
        schemas.ACCOUNTS,
    )
    cards = spark.createDataFrame(
        [("k1", "a1", None, None), ("k7", "a1", None, None), ("k2", "a2", None, None), ("k3", "a3", None, None),
         ("k4", "a4", None, None), ("k5", "a5", None, None), ("k6", "a6", None, None)],
        schemas.CARDS,
    )
    rows = [
        ("k1", t(1, 10, 9)), ("k1", t(1, 15, 12)), ("k1", None), ("k7", t(1, 10, 9)),
        ("k4", t(1, 11, 8)), ("k4", t(1, 13, 8)), ("k6", t(1, 2, 8)),
        ("k2", t(1, 15, 8)), ("k3", t(1, 15, 8)), ("k5", t(1, 15, 8)),
    ]
    tx = spark.createDataFrame(
        [(f"{i:011d}", ts, None, card, "PAYMENT", "SUCCESS", "T1", d(1, 15)) for i, (card, ts) in enumerate(rows)],
        schemas.TRANSACTIONS,
    )
    blacklist = spark.createDataFrame(
        [(None, "P3", d(1, 14)), (None, "P4", d(1, 14)), (None, "P4", d(1, 15))], schemas.BLACKLIST
    )
    return tx, cards, accounts, clients, blacklist


def _report(df):
    return sorted((r["event_dt"], r["passport"], r["fio"]) for r in df.collect())


def test_account_rule(bank):
    tx, cards, accounts, clients, _ = bank
    hits = fraud.account_hits(tx, cards, accounts, clients, AS_OF)
    assert hits.count() == 5  # k1 x3, k7, and the orphan account's k6; a4 is still valid on its last day
    report = fraud.account_fraud_report(tx, cards, accounts, clients, AS_OF, RUN)
    assert _report(report) == [(t(1, 10, 9), "P1", "A B C")] * 2  # tie kept; orphan and NULL time dropped
    assert {r["event_type"] for r in report.collect()} == {"account"}
    assert {r["report_dt"] for r in report.collect()} == {RUN}


def test_passport_rule(bank):
    tx, cards, accounts, clients, blacklist = bank
    hits = fraud.passport_hits(tx, cards, accounts, clients, blacklist, AS_OF)
    assert hits.count() == 3
    report = fraud.passport_fraud_report(tx, cards, accounts, clients, blacklist, AS_OF, RUN)
    assert _report(report) == [(t(1, 11, 8), "P4", "I J K"), (t(1, 15, 8), "P2", None)]


def test_passport_rule_open_ended(bank):
    tx, cards, accounts, clients, blacklist = bank
    hits = fraud.passport_hits(tx, cards, accounts, clients, blacklist, AS_OF, include_open_ended=True)
    assert hits.count() == 4
    report = fraud.passport_fraud_report(tx, cards, accounts, clients, blacklist, AS_OF, RUN, include_open_ended=True)
    assert _report(report) == [(t(1, 11, 8), "P4", "I J K"), (t(1, 15, 8), "P2", None), (t(1, 15, 8), "P3", "F G H")]


def test_invalid_clients_one_row_each(bank):
    _, _, _, clients, blacklist = bank
    got = {r["client_id"]: (r["expired"], r["blacklisted"]) for r in fraud.invalid_clients(clients, blacklist, AS_OF).collect()}
    assert got == {"VIP-2": (True, False), "3": (False, True), "4": (False, True)}


def test_orphan_account_hits(bank):
    tx, cards, accounts, clients, _ = bank
    got = [tuple(r) for r in fraud.orphan_account_hits(tx, cards, accounts, clients, AS_OF).collect()]
    assert got == [("a6", "9", 1, t(1, 2, 8))]


def test_report_scans_once_and_limits_before_the_shuffle(spark):
    """A hot passport must shrink to its earliest hits within each task."""
    folder = os.path.join(data_root(), "sf0.001")
    b = BankInputs(spark, folder)
    report = fraud.fraud_report(b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), AS_OF, RUN)
    plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([x for x in plan if "FileScan" in x and "transaction_feed" in x]) == 1
    order = [x for x in plan if "WindowGroupLimit" in x or "Exchange hashpartitioning(event_type" in x]
    assert "Final" in order[0] and "Exchange" in order[1] and "Partial" in order[2]


def test_card_firsts_fold_equals_one_pass(spark):
    # made-up transactions over two batches, with ties and a late row in the second batch
    rows = [("c1", t(1, 3, 9)), ("c1", t(1, 3, 9)), ("c2", t(1, 4, 8)), ("c1", t(1, 5, 7)),
            ("c2", t(1, 2, 8)), ("c1", t(1, 3, 9)), ("c3", t(1, 6, 6)), (None, t(1, 1, 1))]
    tx = spark.createDataFrame(
        [(f"{i:011d}", ts, None, card, "P", "S", "T", d(1, 3) if i < 4 else d(1, 6)) for i, (card, ts) in enumerate(rows)],
        schemas.TRANSACTIONS,
    )
    whole = sorted(tuple(r) for r in fraud.card_firsts(tx).collect())
    first, second = tx.where("batch_date = date'2024-01-03'"), tx.where("batch_date = date'2024-01-06'")
    folded = fraud.combine_card_firsts(fraud.card_firsts(first), fraud.card_firsts(second))
    assert sorted(tuple(r) for r in folded.collect()) == whole == [
        ("c1", t(1, 3, 9), 3), ("c2", t(1, 2, 8), 1), ("c3", t(1, 6, 6), 1)]


def test_report_from_card_firsts_equals_report_from_hits(bank):
    tx, cards, accounts, clients, blacklist = bank
    direct = fraud.fraud_report(tx, cards, accounts, clients, blacklist, AS_OF, RUN)
    via_state = fraud.fraud_report_from_card_firsts(fraud.card_firsts(tx), cards, accounts, clients, blacklist, AS_OF, RUN)
    assert sorted(tuple(r) for r in direct.collect()) == sorted(tuple(r) for r in via_state.collect())


def test_findings_that_later_files_bring(spark, bank):
    """One made-up card: seen late, then earlier still in an undated file, then in time."""
    _, cards, accounts, clients, blacklist = bank
    rows = [
        ("k1", t(1, 12, 9), d(1, 17)),  # happened on the 12th, known on the 17th
        ("k1", t(1, 16, 9), d(1, 16)),
        ("k1", t(1, 18, 9), None),
        ("k4", t(1, 10, 9), None),  # its client is blacklisted from the 14th, its file has no date
        ("k4", t(1, 10, 9), d(1, 16)),
    ]
    tx = spark.createDataFrame(
        [(str(i), ts, None, card, "PAYMENT", "SUCCESS", "T1", batch) for i, (card, ts, batch) in enumerate(rows)],
        schemas.TRANSACTIONS,
    )
    found = fraud.late_findings(tx, cards, accounts, clients, blacklist, d(1, 14), d(1, 20))
    assert sorted(map(tuple, found.collect())) == [
        (d(1, 14), "P4", "passport", None, t(1, 10, 9), d(1, 16)),
        (d(1, 15), "P1", "account", None, t(1, 12, 9), d(1, 17)),
        (d(1, 15), "P4", "passport", None, t(1, 10, 9), d(1, 16)),
        (d(1, 16), "P1", "account", t(1, 16, 9), t(1, 12, 9), d(1, 17)),
    ]
    assert fraud.late_findings(tx.limit(0), cards, accounts, clients, blacklist, d(1, 14), d(1, 20)).isEmpty()
