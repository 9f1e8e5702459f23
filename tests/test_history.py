"""Type-2 terminal history: a hand-worked case, properties and reruns."""

import datetime as dt
from hypothesis import strategies as st

from cardwatch.operators import history as H

SCHEMA = "snapshot_date date, terminal_id string, terminal_type string, terminal_city string, terminal_address string"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _snaps(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


# Made-up terminals over three daily snapshots: T1 moves city, T2 disappears and comes back,
# T3's city goes from NULL to a value, T4 appears on day 2.
CASE = [
    (D1, "T1", "ATM", "X", "a"), (D1, "T2", "ATM", "X", "a"), (D1, "T3", "ATM", None, "a"),
    (D2, "T1", "ATM", "Y", "a"), (D2, "T3", "ATM", "Z", "a"), (D2, "T4", "ATM", "X", "a"),
    (D3, "T1", "ATM", "Y", "a"), (D3, "T2", "ATM", "X", "a"), (D3, "T3", "ATM", "Z", "a"), (D3, "T4", "ATM", "X", "a"),
]


def test_diffs_between_snapshots(spark):
    old = _snaps(spark, [r for r in CASE if r[0] == D1]).drop("snapshot_date")
    new = _snaps(spark, [r for r in CASE if r[0] == D2]).drop("snapshot_date")
    assert {r["terminal_id"] for r in H.new_rows(new, old).collect()} == {"T4"}
    assert {r["terminal_id"] for r in H.deleted_rows(new, old).collect()} == {"T2"}
    assert {r["terminal_id"] for r in H.changed_rows(new, old).collect()} == {"T1"}
    assert {r["terminal_id"] for r in H.changed_rows(new, old, null_safe=True).collect()} == {"T1", "T3"}


values = st.sampled_from(["A", "B", None])
# Snapshots are never empty here: a date with no rows has no snapshot to apply.
snapshot = st.dictionaries(st.sampled_from(["T1", "T2", "T3", "T4"]), st.tuples(values, values), min_size=1, max_size=4)
