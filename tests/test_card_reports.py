"""Reports on cards, terminals and passports against plain versions in Python."""

import collections
import datetime as dt
import itertools
import math
import os
from fractions import Fraction

import numpy as np
import pytest

from cardwatch.operators.compromise import chance_score
from cardwatch.operators.matching import one_character_apart
from cardwatch.operators.spending import spending_changes
from cardwatch.plans import jobs
from cardwatch.plans.profiles import DailyProfiles
from cardwatch.sources.bank import BankInputs
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_values_one_character_apart(spark):
    words = ["".join(w) for n in range(4) for w in itertools.product("ab", repeat=n)] + ["аб", "аб ", "аб ", "😀b", "ab😀"]
    frame = spark.createDataFrame([(w,) for w in words] + [(None,)], "left string")
    got = one_character_apart(frame, frame.withColumnRenamed("left", "right"), "left", "right")
    assert sorted(map(tuple, got.collect())) == sorted((a, b) for a in words for b in words if _near(a, b))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_likely_blacklist_matches(spark, scale):
    folder = os.path.join(data_root(), scale)
    b = BankInputs(spark, folder)
    listed = {r[0] for r in b.blacklist().select("passport_num").collect()} - {None}
    clients = b.clients().select("client_id", "passport_num").where("passport_num is not null").collect()
    want = sorted((c, p, x, p in listed) for c, p in clients for x in listed if _near(p, x))
    assert sorted(map(tuple, jobs.likely_blacklist_matches(spark, folder).collect())) == want


def test_chance_score_is_the_exact_tail():
    for n, k, drawn, hits in [(50, 10, 8, 4), (30, 29, 20, 20), (1000, 100, 40, 40), (7, 3, 7, 3)]:
        ways = [math.comb(k, i) * math.comb(n - k, drawn - i) for i in range(hits, min(k, drawn) + 1)]
        exact = Fraction(sum(ways), math.comb(n, drawn))
        assert chance_score(n, k, drawn, hits) == pytest.approx(-math.log10(exact), abs=1e-9)
    assert 3000 < chance_score(10**6, 10**5, 5000, 5000) < 10**4  # far below what a double can hold


def test_common_fraud_terminals(spark):
    cards = collections.defaultdict(set)
    for r in jobs.settled_transactions(spark, SMALL).collect():
        if r["card_num"] is not None and r["terminal"] is not None:
            cards[r["terminal"]].add(r["card_num"])
    flagged = {r["card_num"] for job in (jobs.cards_of_expired_accounts, jobs.cards_of_invalid_clients) for r in job(spark, SMALL).collect()}
    every = set().union(*cards.values())
    n, k = len(every), len(every & flagged)
    want = {t: (len(c), len(c & flagged)) for t, c in cards.items() if len(c & flagged) * n > k * len(c)}
    got = jobs.common_fraud_terminals(spark, SMALL).collect()
    assert {r["terminal"]: (r["cards"], r["flagged_cards"]) for r in got} == want and want
    assert all(r["score"] == pytest.approx(chance_score(n, k, r["cards"], r["flagged_cards"])) for r in got)


def _changes(rows, since):
    """The plain recursion, card by card."""
    steps = collections.defaultdict(lambda: collections.defaultdict(int))
    for card, when, amt, result in rows:
        if card is not None and result == "SUCCESS":
            steps[card][when] += amt
    out = {}
    for card, sums in steps.items():
        sums = {t: a for t, a in sorted(sums.items()) if a > 0}
        base = [a for t, a in sums.items() if t < since]
        if len(base) < 10 or len(set(base)) == 1:
            continue
        x = np.log([float(a) for a in base])
        total, started = 0.0, None
        for t, a in sums.items():
            if t < since:
                continue
            total = max(0.0, total + math.log(float(a)) - x.mean() - x.std() / 2)
            started = None if total == 0 else started or t
            if total > 5 * x.std():
                out[card] = (started, t, pytest.approx(math.exp(x.mean())))
                break
    return out


def test_spending_changes(spark):
    start = dt.datetime(2024, 3, 15)
    rows = [(r["card_num"], r["trans_date"], r["amt"], r["oper_result"]) for r in jobs.settled_transactions(spark, SMALL).collect()]
    got = jobs.card_spending_changes(spark, SMALL).collect()
    assert {r["card_num"]: tuple(r)[1:] for r in got} == _changes(rows, start)

    # Made-up cards whose amounts rise, fall back and rise again over many days.
    rng = np.random.default_rng(1)
    made = [
        (f"c{c}", dt.datetime(2024, 3, 1) + dt.timedelta(hours=int(h)), int(100 * math.exp(rng.normal(0.2 * c * math.sin(h / 90) if h > 336 else 0, 1))) + 1, "SUCCESS")
        for c in range(12) for h in rng.choice(740, 200, replace=False)
    ]
    frame = spark.createDataFrame(made, "card_num string, trans_date timestamp_ntz, amt long, oper_result string")
    found = {r["card_num"]: tuple(r)[1:] for r in spending_changes(frame.withColumn("amt", frame["amt"].cast("decimal(10,2)")), start.date()).collect()}
    assert found == _changes(made, start) and len(found) > 3


def test_period_profiles_keep_their_bounds(spark, tmp_dir):
    tx = BankInputs(spark, SMALL).transactions()
    profiles = DailyProfiles(spark, tmp_dir + "/profiles")
    profiles.load(tx)
    profiles.load(tx.where("batch_date = '2024-03-05'"))  # a day loaded again
    rows = [(r["batch_date"], r["card_num"], r["amt"]) for r in tx.where("batch_date is not null").collect()]
    got, days = profiles.periods().collect(), sorted({r[0] for r in rows})
    assert len(got) == len(days) * (len(days) + 1) // 2
    for p in got:
        own = [r for r in rows if p["first_date"] <= r[0] <= p["last_date"]]
        cards, amounts = len({c for _, c, _ in own} - {None}), np.array([float(a) for *_, a in own])
        assert (p["row_count"], p["amt_total"]) == (len(own), sum(a for *_, a in own))
        assert abs(p["cards"] - cards) <= (1 if cards < 20 else 0.05 * cards)
        for q, value in ((0.5, p["amt_median"]), (0.95, p["amt_p95"])):
            assert np.mean(amounts < value) <= q + 0.01 and np.mean(amounts <= value) >= q - 0.01


def test_card_statements(spark):
    cities = collections.defaultdict(set)
    for r in jobs.transactions_with_terminal(spark, SMALL).collect():
        cities[r["terminal"], r["trans_date"]].add(r["terminal_city"])
    accounts = {r["card_num"]: r["account_num"] for r in BankInputs(spark, SMALL).cards().collect()}
    months = collections.defaultdict(list)
    for r in jobs.settled_transactions(spark, SMALL).collect():
        if r["oper_result"] == "SUCCESS" and r["card_num"] in accounts:
            months[r["card_num"], r["trans_date"].date().replace(day=1)].append(r)
    want = []
    for (card, month), rows in months.items():
        rows.sort(key=lambda r: [(r[c] is not None, r[c]) for c in ("trans_date", "trans_id", "amt", "oper_type", "terminal") if r[c] is not None or c])
        total = 0
        for i, r in enumerate(rows, 1):
            total += r["amt"]
            city, = cities[r["terminal"], r["trans_date"]]
            want.append((card, accounts[card], month, i, r["trans_date"], r["trans_id"], r["oper_type"], r["amt"], city, total))
    got = jobs.card_statements(spark, SMALL)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
