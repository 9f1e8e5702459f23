"""Type-2 (slowly changing) history of terminals, kept from full snapshots.

A snapshot is every terminal row of one business date.  Merging it into the history:

* an id with no open version opens one (``effective_from`` = load time, open end);
* an open id missing from the snapshot closes one second before the load time and is
  flagged ``deleted_flg = 1`` (no new row);
* an open id whose type, city or address differs closes the same way (flag stays 0) and
  a version with the new values opens.  By default a comparison involving NULL is not a
  difference (SQL ``<>``); ``null_safe=True`` counts a change to or from NULL.

Any number of snapshots is applied at once, by one ordered fold per terminal (one shuffle on
``terminal_id``).  Ids continue from the history's maximum, load by load: new ids first, then
changed ones, each ordered by ``terminal_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import differs
from cardwatch.operators.ids import number_rows
from cardwatch.schemas import OPEN_END, TERMINAL_ATTRS, TERMINALS_HIST
from cardwatch.session import materialize

KEY = "terminal_id"
COLS = [KEY, *TERMINAL_ATTRS]


def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TERMINALS_HIST)


def is_open(col: str = "effective_to") -> F.Column:
    return F.col(col) == _ts(OPEN_END)


def snapshot_checks(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Per snapshot: rows, NULL ids, ids repeated within it, and whether it may be applied."""
    per_id = (
        snapshots.where(F.col(KEY).isNotNull())
        .groupBy(date_col, KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(date_col)
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    totals = snapshots.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(KEY).isNull()).alias("null_ids"),
    )
    return (
        totals.join(per_id, date_col, "left")
        .select(
            F.col(date_col).alias("snapshot_date"),
            "row_count",
            "null_ids",
            F.coalesce(F.col("repeated_ids"), F.lit(0)).cast("long").alias("repeated_ids"),
        )
        .withColumn("accepted", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0))
    )


def new_rows(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Snapshot rows whose id is not in ``current`` (a NULL id never matches)."""
    return snapshot.select(*COLS).join(current.select(KEY), KEY, "left_anti")


def deleted_rows(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``current`` whose id is missing from the snapshot, with their old values."""
    return current.select(*COLS).join(snapshot.select(KEY), KEY, "left_anti")


def changed_rows(snapshot: DataFrame, current: DataFrame, null_safe: bool = False) -> DataFrame:
    """Snapshot rows (new values) whose id is in ``current`` with a different attribute."""
    s = snapshot.select(*COLS).alias("s")
    c = current.select(*COLS).alias("c")
    cond = (F.col(f"s.{KEY}") == F.col(f"c.{KEY}")) & differs("c.{}", "s.{}", TERMINAL_ATTRS, null_safe)
    return s.join(c, cond, "inner").select(*[F.col(f"s.{a}").alias(a) for a in COLS])


def fold_snapshots(
    snapshots: DataFrame, loads: list[dt.datetime], opened: DataFrame | None = None, null_safe: bool = False
) -> DataFrame:
    """Versions that the snapshots of ``loads`` leave, from one ordered fold per terminal.

    ``snapshots`` has a ``snapshot_date`` beside the terminal columns; an id occurs at most once in each.
    ``loads`` are the snapshots' load times, those of snapshots without rows included, and one per date,
    so they are few.  ``opened`` has the versions open before the first of them.  The result has their rows
    as they are afterwards, and those of new versions with a NULL ``id``; ``opened_by`` is 0 where a terminal
    was new and 1 where it had changed.

    A terminal's rows, one per snapshot at most, are put in order and folded in one task.  The fold carries
    the open version and the load after the last one that listed the terminal; where the next row is not of
    that load, the terminal was gone in between.
    """
    spark = snapshots.sparkSession
    loads = sorted(loads)
    calendar = spark.createDataFrame(
        list(zip(loads, [*loads[1:], None])), "effective_from timestamp_ntz, following timestamp_ntz"
    )
    seen = (
        snapshots.withColumn("effective_from", F.col("snapshot_date").cast("timestamp_ntz"))
        .join(F.broadcast(calendar), "effective_from")
        .withColumn("id", F.lit(None).cast("long"))
    )
    columns = ["effective_from", "following", *TERMINAL_ATTRS, "id"]
    if opened is not None:
        seen = seen.select(KEY, *columns).unionByName(
            opened.withColumn("following", _ts(loads[0])).select(KEY, *columns)
        )
    steps = seen.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("steps"))

    def version(row: F.Column, opened_by: F.Column, until: F.Column, deleted: F.Column) -> F.Column:
        return F.struct(
            row["id"].alias("id"),
            *[row[a].alias(a) for a in TERMINAL_ATTRS],
            row["effective_from"].alias("effective_from"),
            until.alias("effective_to"),
            deleted.cast("int").alias("deleted_flg"),
            opened_by.alias("opened_by"),
        )

    def started(row: F.Column, opened_by: F.Column) -> F.Column:
        return version(row, opened_by, _ts(OPEN_END), F.lit(0))

    def closed(row: F.Column, load: F.Column, deleted: F.Column) -> F.Column:
        return version(row, row["opened_by"], load - F.expr("INTERVAL 1 SECOND"), deleted)

    def state(done: F.Column, live: F.Column, following: F.Column) -> F.Column:
        return F.struct(done.alias("done"), live.alias("live"), following.alias("following"))

    def step(before: F.Column, row: F.Column) -> F.Column:
        live = before["live"]
        gone = before["following"] < row["effective_from"]
        changed = F.lit(False)
        for a in TERMINAL_ATTRS:
            changed = changed | (~live[a].eqNullSafe(row[a]) if null_safe else F.coalesce(live[a] != row[a], F.lit(False)))
        ended = F.when(gone, closed(live, before["following"], F.lit(1))).otherwise(
            closed(live, row["effective_from"], F.lit(0))
        )
        return F.when(
            gone | changed,
            state(F.concat(before["done"], F.array(ended)), started(row, F.when(gone, 0).otherwise(1)), row["following"]),
        ).otherwise(state(before["done"], live, row["following"]))

    def finish(last: F.Column) -> F.Column:
        end = F.when(last["following"].isNull(), last["live"]).otherwise(
            closed(last["live"], last["following"], F.lit(1))
        )
        return F.concat(last["done"], F.array(end))

    first = started(F.col("steps")[0], F.lit(0))
    nothing = F.slice(F.array(first), 1, 0)
    later = F.slice("steps", F.lit(2), F.size("steps"))
    folded = F.aggregate(later, state(nothing, first, F.col("steps")[0]["following"]), step, finish)
    return steps.select(KEY, F.inline(folded)).select(*TERMINALS_HIST.names, "opened_by")


def number_versions(versions: DataFrame, next_id: int) -> tuple[DataFrame, int]:
    """Give the new ``versions`` of a fold their ids, by load, new terminals first, then by ``terminal_id``.

    Returns all versions and the first id free for the next load.
    """
    numbered, count = number_rows(
        versions.where(F.col("id").isNull()).drop("id"), ["effective_from", "opened_by", KEY], next_id
    )
    known = versions.where(F.col("id").isNotNull())
    return known.unionByName(numbered).select(*TERMINALS_HIST.names), next_id + count


def as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """Versions in force at ``ts`` (both ends inclusive), whatever their deleted flag."""
    return history.where(_ts(ts).between(F.col("effective_from"), F.col("effective_to")))


def current(history: DataFrame) -> DataFrame:
    """The open version of every live terminal."""
    return history.where(is_open()).select(*COLS, "effective_from")


def profile(history: DataFrame) -> DataFrame:
    """Per terminal: versions, whether one is open, deletions and first ``effective_from``."""
    return history.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(is_open().cast("int")).cast("boolean").alias("is_open"),
        F.count_if(F.col("deleted_flg") == 1).alias("deletions"),
        F.min("effective_from").alias("first_from"),
    )


def version_in_force(transactions: DataFrame, history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each transaction with the terminal version in force at its time (NULLs when none).

    Versions of one terminal never overlap, so at most one matches.  The join is an
    equi-join on the terminal id with a range condition on the time; the history is written
    first, so that Spark knows its size when it chooses the join.  ``keep`` names further
    transaction columns to return.
    """
    h = materialize(history.select(
        F.col(KEY).alias("_tid"),
        F.col("id").alias("terminal_version_id"),
        "terminal_type",
        "terminal_city",
        "effective_from",
        "effective_to",
    ), "terminal_versions")
    cond = (
        (F.col("terminal") == F.col("_tid"))
        & (F.col("trans_date") >= F.col("effective_from"))
        & (F.col("trans_date") <= F.col("effective_to"))
    )
    return transactions.select("trans_id", "trans_date", "terminal", *keep).join(h, cond, "left").select(
        "trans_id", "trans_date", "terminal", "terminal_version_id", "terminal_type", "terminal_city", *keep
    )


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)
