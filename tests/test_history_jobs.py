"""History-derived jobs over the stored tables, against the plain-Python history model."""

import collections
import datetime as dt
import os

import pytest

from cardwatch.plans import jobs
from cardwatch.schemas import OPEN_END
from cardwatch.sources.bank import BankInputs
from tests.conftest import data_root
from tests.history_model import replay

AT = dt.datetime(2024, 3, 18, 12, 0, 0)


def _model(spark, folder, null_safe=False):
    snaps = collections.defaultdict(list)
    for r in BankInputs(spark, folder).terminal_snapshots().collect():
        if r["snapshot_date"] is not None:
            snaps[r["snapshot_date"]].append(
                (r["terminal_id"], r["terminal_type"], r["terminal_city"], r["terminal_address"])
            )
    return replay(snaps, null_safe)


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_jobs_match_model(spark, scale):
    folder = os.path.join(data_root(), scale)
    model = _model(spark, folder)
    assert _bag(jobs.load_terminal_history(spark, folder).collect()) == _bag(tuple(h.values()) for h in model)
    assert _bag(jobs.terminals_history_null_safe(spark, folder).collect()) == _bag(
        tuple(h.values()) for h in _model(spark, folder, null_safe=True)
    )
    assert _bag(jobs.terminals_current(spark, folder).collect()) == _bag(
        (h["terminal_id"], h["terminal_type"], h["terminal_city"], h["terminal_address"], h["effective_from"])
        for h in model if h["effective_to"] == OPEN_END
    )
    assert _bag(jobs.terminals_as_of(spark, folder).collect()) == _bag(
        tuple(h.values()) for h in model if h["effective_from"] <= AT <= h["effective_to"]
    )
    per = collections.defaultdict(list)
    for h in model:
        per[h["terminal_id"]].append(h)
    assert _bag(jobs.terminal_history_profile(spark, folder).collect()) == _bag(
        (t, len(v), any(h["effective_to"] == OPEN_END for h in v), sum(h["deleted_flg"] for h in v),
         min(h["effective_from"] for h in v))
        for t, v in per.items()
    )


def test_transactions_with_terminal_match_model(spark):
    folder = os.path.join(data_root(), "sf0.001")
    model = _model(spark, folder)
    versions = collections.defaultdict(list)
    for h in model:
        versions[h["terminal_id"]].append(h)
    want = collections.Counter()
    for r in BankInputs(spark, folder).transactions().select("trans_id", "trans_date", "terminal").collect():
        hit = [h for h in versions.get(r["terminal"], []) if h["effective_from"] <= r["trans_date"] <= h["effective_to"]]
        h = hit[0] if hit else None
        want[(r["trans_id"], r["trans_date"], r["terminal"],
              h and h["id"], h and h["terminal_type"], h and h["terminal_city"])] += 1
    assert _bag(jobs.transactions_with_terminal(spark, folder).collect()) == want
