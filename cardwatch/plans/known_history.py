"""Terminal history on two time axes: when a version was in force, and when the bank knew of it.

Snapshots may be recorded in any order.  A late one changes what is known of the past: versions that
it splits, moves or removes stay in the table with the last day on which they were believed, and the
corrected ones follow from the day it came.  The history known on a day is therefore always at hand
(``known_on``), and that of today is what the snapshots in date order would have given.

``KnownHistory.record`` takes the snapshots that are new.  Those that come in date order are folded in
together.  A late one starts from the versions in force just before its date, so that only later
snapshots are read again and earlier versions are left alone.  Rows that are no longer believed are
written once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.history import fold_snapshots, midnight, snapshot_checks
from cardwatch.plans.store import VersionedTable, read_or_none, write_partitions
from cardwatch.schemas import OPEN_END, TERMINALS_HIST
from cardwatch.session import materialize

#: Last day of a version that is still believed.
STILL_KNOWN = dt.date(2999, 12, 31)

VERSION = [c for c in TERMINALS_HIST.names if c != "id"]
ARRIVALS = "snapshot_date date, recorded_on date"

Recording = tuple[dt.date, dt.date]  # a snapshot's date and the day it was recorded


def runs_in_order(new: list[Recording], known: list[Recording]) -> list[list[Recording]]:
    """``new`` in order of recording, parted where a snapshot is older than one recorded on an earlier day."""
    latest = max((day for day, _ in known), default=dt.date.min)
    runs: list[list[Recording]] = []
    for recorded_on in sorted({r for _, r in new}):
        together = sorted(x for x in new if x[1] == recorded_on)
        if not runs or together[0][0] < latest:
            runs.append([])
        runs[-1] += together
        latest = max(latest, together[-1][0])
    return runs


def known_on(known: DataFrame, day: dt.date) -> DataFrame:
    """The history as it was known at the end of ``day``."""
    return known.where(F.lit(day).between(F.col("recorded_from"), F.col("recorded_to"))).select(*VERSION)


class KnownHistory:
    """The table of known versions below ``root``, and the list of snapshots recorded in it."""

    def __init__(self, spark: SparkSession, root: str, null_safe: bool = False):
        self.spark = spark
        self.table = VersionedTable(spark, f"{root}/versions")
        self.recorded_path = f"{root}/recorded"
        self.rejected_path = f"{root}/rejected"
        self.null_safe = null_safe

    def recorded(self) -> DataFrame:
        """Snapshots recorded so far: ``snapshot_date, recorded_on``."""
        stored = read_or_none(self.spark, self.recorded_path, self.spark.createDataFrame([], ARRIVALS).schema)
        return self.spark.createDataFrame([], ARRIVALS) if stored is None else stored

    def versions(self) -> DataFrame:
        """Every version with the first and last day on which it was known."""
        stored = self.table.read_latest()
        schema = ", ".join(f"{c} {TERMINALS_HIST[c].dataType.simpleString()}" for c in VERSION)
        empty = self.spark.createDataFrame([], f"{schema}, recorded_from date, recorded_to date")
        return empty if stored is None else stored.select(*empty.columns)

    def record(self, snapshots: DataFrame, arrivals: DataFrame) -> None:
        """Take in the snapshots that ``arrivals`` (``snapshot_date, recorded_on``) lists and no earlier call had.

        ``snapshots`` has the rows of all snapshots, also of those recorded before.  A snapshot with a NULL or
        repeated id changes nothing and is written to ``rejected_path``.  Only the two dates of each snapshot
        reach the driver.  A recording before the last one is refused, for it would change what was known.
        """
        stored = [tuple(r) for r in self.recorded().collect()]
        news = arrivals.where(~F.col("snapshot_date").isin([day for day, _ in stored])) if stored else arrivals
        listed = (
            news.select("snapshot_date", "recorded_on").distinct()
            .join(snapshot_checks(snapshots), "snapshot_date", "left")
        )
        listed = materialize(listed.withColumn("accepted", F.coalesce("accepted", F.lit(True))), "arrivals")
        write_partitions(listed.where(~F.col("accepted")), self.rejected_path, ["snapshot_date"])
        new = [(r["snapshot_date"], r["recorded_on"]) for r in listed.where("accepted").collect()]
        last = max((on for _, on in stored), default=dt.date.min)
        if any(on <= last for _, on in new):
            raise ValueError(f"snapshots up to {last} have been recorded; new ones must be recorded later")
        for run in runs_in_order(new, stored):
            self._record_run(snapshots, run, stored)
            stored += run

    def _record_run(self, snapshots: DataFrame, run: list[Recording], stored: list[Recording]) -> None:
        first, began, ended = run[0][0], run[0][1], run[-1][1]
        # What was recorded before the run is known from its first day on.
        loads = {midnight(day): began for day, _ in stored if day >= first} | {midnight(day): on for day, on in run}
        current = self._current()
        touched = F.col("effective_to") >= F.lit(midnight(first)).cast("timestamp_ntz")
        before = current.where(touched & (F.col("effective_from") < F.lit(midnight(first)).cast("timestamp_ntz")))
        versions = fold_snapshots(
            snapshots, list(loads), before.withColumn("id", F.lit(None).cast("long")), self.null_safe
        )
        again = self._spans(versions, loads, began)
        old = current.where(touched).withColumn("recorded_to", F.date_sub(F.lit(began), 1))
        # A version believed both before and after the run has began is one row: its two spans adjoin.
        merged = old.unionByName(again).groupBy(*VERSION).agg(
            F.min("recorded_from").alias("recorded_from"), F.max("recorded_to").alias("recorded_to")
        )
        merged = materialize(merged, "known_versions")
        still = F.col("recorded_to") == F.lit(STILL_KNOWN)
        self.table.commit(
            current.where(~touched).unionByName(merged.where(still)), midnight(ended), settled=merged.where(~still)
        )
        self.spark.createDataFrame(run, ARRIVALS).coalesce(1).write.mode("append").parquet(self.recorded_path)

    def _current(self) -> DataFrame:
        last = self.table.latest()
        return self.spark.read.parquet(last[1]) if last else self.versions()

    def _spans(self, versions: DataFrame, loads: dict[dt.datetime, dt.date], began: dt.date) -> DataFrame:
        """Days on which each of ``versions`` was known as open, and from when on as closed."""
        days = self.spark.createDataFrame(list(loads.items()), "load timestamp_ntz, on date")
        opening = days.select(F.col("load").alias("effective_from"), F.col("on").alias("opened_on"))
        closing = days.select((F.col("load") - F.expr("INTERVAL 1 SECOND")).alias("effective_to"), F.col("on").alias("closed_on"))
        dated = (
            versions.join(F.broadcast(opening), "effective_from", "left")
            .join(F.broadcast(closing), "effective_to", "left")
            .withColumn("opened_on", F.coalesce("opened_on", F.lit(began)))
        )
        open_end, forever = F.lit(OPEN_END).cast("timestamp_ntz"), F.lit(STILL_KNOWN)

        def span(until, flag, first, last):
            return F.struct(
                until.alias("effective_to"), flag.cast("int").alias("deleted_flg"),
                first.alias("recorded_from"), last.alias("recorded_to"),
            )

        as_open = span(open_end, F.lit(0), F.col("opened_on"), F.coalesce(F.date_sub("closed_on", 1), forever))
        as_closed = span(F.col("effective_to"), F.col("deleted_flg"), F.col("closed_on"), forever)
        kept = [c for c in VERSION if c not in ("effective_to", "deleted_flg")]
        spans = F.when(F.col("closed_on").isNull(), F.array(as_open)).otherwise(F.array(as_open, as_closed))
        known = dated.withColumn("span", F.explode(spans)).select(*kept, "span.*")
        return known.where(F.col("recorded_from") <= F.col("recorded_to")).select(*VERSION, "recorded_from", "recorded_to")
