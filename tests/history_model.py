"""A plain-Python model of the type-2 terminal history, that gives the tests their expected results."""

from __future__ import annotations

import datetime as dt

OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)
ATTRS = ("terminal_type", "terminal_city", "terminal_address")


def _differs(old, new, null_safe: bool) -> bool:
    if null_safe:
        return old != new
    return old is not None and new is not None and old != new


def replay(snapshots: dict[dt.date, list[tuple]], null_safe: bool = False) -> list[dict]:
    """Apply snapshots ``{date: [(terminal_id, type, city, address), ...]}`` in date order."""
    hist: list[dict] = []
    next_id = 1
    for day in sorted(snapshots):
        rows = snapshots[day]
        ids = [r[0] for r in rows]
        if any(i is None for i in ids) or len(set(ids)) != len(ids):
            continue
        load = dt.datetime(day.year, day.month, day.day)
        close = load - dt.timedelta(seconds=1)
        open_ = {h["terminal_id"]: h for h in hist if h["effective_to"] == OPEN_END}
        snap = {r[0]: r for r in rows}
        new = sorted(i for i in snap if i not in open_)
        changed = []
        for tid, h in open_.items():
            if tid not in snap:
                h["effective_to"] = close
                h["deleted_flg"] = 1
            elif any(_differs(h[a], snap[tid][k + 1], null_safe) for k, a in enumerate(ATTRS)):
                h["effective_to"] = close
                changed.append(tid)
        for tid in new + sorted(changed):
            r = snap[tid]
            hist.append(
                {
                    "id": next_id,
                    "terminal_id": tid,
                    "terminal_type": r[1],
                    "terminal_city": r[2],
                    "terminal_address": r[3],
                    "effective_from": load,
                    "effective_to": OPEN_END,
                    "deleted_flg": 0,
                }
            )
            next_id += 1
    return hist
