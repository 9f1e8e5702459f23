"""History known on every day, whatever order the snapshots come in, against a replay for that day."""

import datetime as dt
import random

import pytest

from cardwatch.plans.known_history import STILL_KNOWN, KnownHistory, known_on, runs_in_order
from tests.history_model import replay

SCHEMA = "snapshot_date date, terminal_id string, terminal_type string, terminal_city string, terminal_address string"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _snapshots(seed, dates):
    """Made-up snapshots of a few terminals whose values change, vanish and come back."""
    rng = random.Random(seed)
    snaps = {
        _day(d): [(t, "ATM", rng.choice([None, "Omsk", "Perm"]), "a") for t in "pqrst" if rng.random() < 0.7]
        for d in dates
    }
    if seed == 0:
        snaps[_day(dates[2])] = [("p", "ATM", "Omsk", "a")] * 2  # a repeated id: to be rejected
    return snaps


@pytest.mark.parametrize("seed,recorded", [
    (0, {1: 1, 2: 2, 4: 4, 6: 6}),
    (1, {1: 9, 2: 2, 4: 4, 6: 6, 8: 8}),
    (2, {1: 5, 2: 7, 4: 4, 6: 6, 8: 8, 3: 8}),
    (3, {6: 6, 4: 7, 2: 8, 1: 9}),
])
def test_known_history_equals_a_replay_for_each_day(spark, tmp_dir, seed, recorded):
    snaps = _snapshots(seed, list(recorded))
    rows = spark.createDataFrame([(d, *r) for d, s in snaps.items() for r in s], SCHEMA)
    arrivals = spark.createDataFrame([(_day(d), _day(on)) for d, on in recorded.items()], "snapshot_date date, recorded_on date")
    history = KnownHistory(spark, tmp_dir + "/known")
    history.record(rows, arrivals.where("recorded_on <= '2024-01-06'"))
    history.record(rows, arrivals)  # only what the first call did not have
    history.record(rows, arrivals)  # nothing new
    got = history.versions().cache()
    for day in range(0, 11):
        known = {d: s for d, s in snaps.items() if recorded[(d - _day(0)).days] <= day}
        want = sorted(repr(tuple(h.values())[1:]) for h in replay(known))
        assert sorted(repr(tuple(r)) for r in known_on(got, _day(day)).collect()) == want, day
    # Spans are unbroken: equal versions known on neighbouring days are one row.
    spans = {}
    for r in got.collect():
        spans.setdefault(repr(tuple(r)[:-2]), []).append((r["recorded_from"], r["recorded_to"]))
    for found in spans.values():
        found.sort()
        assert all(a[1] + dt.timedelta(days=1) < b[0] for a, b in zip(found, found[1:]) if a[1] < STILL_KNOWN)
    if seed == 0:
        assert spark.read.parquet(history.rejected_path).count() == 1


def test_recordings_in_date_order_are_one_run():
    new = [(_day(d), _day(on)) for d, on in [(1, 1), (2, 2), (3, 5), (4, 4), (6, 6)]]
    assert [[d.day - 1 for d, _ in run] for run in runs_in_order(new, [])] == [[1, 2, 4], [3, 6]]


def test_a_recording_in_the_past_is_refused(spark, tmp_dir):
    rows = spark.createDataFrame([(_day(d), "p", "ATM", "Omsk", "a") for d in (1, 2)], SCHEMA)
    history = KnownHistory(spark, tmp_dir + "/known")
    history.record(rows, spark.createDataFrame([(_day(2), _day(2))], "snapshot_date date, recorded_on date"))
    with pytest.raises(ValueError, match="recorded later"):
        history.record(rows, spark.createDataFrame([(_day(1), _day(2))], "snapshot_date date, recorded_on date"))
