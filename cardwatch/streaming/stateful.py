"""Stateful streams kept with ``foreachBatch`` and epoch-stamped tables.

Each micro-batch reads the state written by the previous one and writes the next state
as a new folder named by its batch id, then records it in a commit log.  Spark replays
a failed batch with the same data and the same id, so rewriting that folder is
idempotent and a restart neither loses nor repeats input.

* Terminal history: landed snapshot rows wait in a pending table; a date is applied once
  a file of a later date has arrived (files land in date order), and ``drain`` applies
  what is left when the landing folder has been read to the end.
* Account alerts: per card the earliest transaction time and the number of lines at that
  time.  Each micro-batch adds a table of its own and leaves the earlier ones as they are;
  they are folded into one when the alerts are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch import schemas
from cardwatch.functions import batch_date_of
from cardwatch.operators import fraud
from cardwatch.operators.history import midnight
from cardwatch.plans.history import APPLIED, REJECTED, SKIPPED, apply_snapshot, history_or_empty
from cardwatch.plans.store import VersionedTable, read_or_none, write_partitions
from cardwatch.session import materialize
from cardwatch.sources.feeds import valid_transactions
from cardwatch.streaming.ingest import terminal_rows_stream, transaction_lines_stream


def _start(df: DataFrame, fn, checkpoint: str, once: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- terminal history

# What happened to a landed snapshot date.
OUTCOME = {APPLIED: "applied", REJECTED: "rejected", SKIPPED: "rejected_not_later"}
LATE = "late_file"  # it arrived when its date had been dealt with


class TerminalHistoryStream:
    """Applies terminal snapshot workbooks to a versioned history as they land."""

    def __init__(self, spark: SparkSession, history_root: str, work_root: str, null_safe: bool = False):
        self.spark = spark
        self.table = VersionedTable(spark, history_root)
        self.pending = f"{work_root}/pending"
        self.dates = f"{work_root}/dates"
        self.outcomes = f"{work_root}/outcomes"
        self.null_safe = null_safe

    def _apply_ready(self, through: dt.date | None) -> None:
        dates = read_or_none(self.spark, self.dates)
        if dates is None:
            return
        done = read_or_none(self.spark, self.outcomes)
        dates = dates.distinct()
        if done is not None:
            dates = dates.join(done.select("snapshot_date"), "snapshot_date", "left_anti")
        if through is not None:
            dates = dates.where(F.col("snapshot_date") < F.lit(through))
        for row in dates.orderBy("snapshot_date").collect():
            day = row["snapshot_date"]
            rows = self.spark.read.parquet(f"{self.pending}/snapshot_date={day}").select("terminal_id", *schemas.TERMINAL_ATTRS)
            status = OUTCOME[apply_snapshot(self.table, rows, day, null_safe=self.null_safe)]
            if status == OUTCOME[SKIPPED] and self.table.latest()[0] == midnight(day):
                status = OUTCOME[APPLIED]  # a run that stopped right after the merge left no note of it
            self._note([(day, status)])

    def _note(self, outcomes: list[tuple[dt.date, str]]) -> None:
        noted = self.spark.createDataFrame(outcomes, "snapshot_date date, status string")
        noted.write.mode("append").parquet(self.outcomes)

    def report(self) -> DataFrame:
        """What became of each snapshot date; ``late_file`` where one came after that."""
        noted = read_or_none(self.spark, self.outcomes)
        return self.spark.createDataFrame([], "snapshot_date date, status string") if noted is None else noted.distinct()

    def _batch(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(
            batch_date_of("source_file").alias("snapshot_date"),
            "terminal_id",
            *schemas.TERMINAL_ATTRS,
            F.lit(epoch_id).alias("epoch"),
        ).where(F.col("snapshot_date").isNotNull())
        write_partitions(rows, self.pending, ["snapshot_date", "epoch"])
        arrived = {row[0] for row in rows.select("snapshot_date").distinct().collect()}
        late = self.report().where(F.col("snapshot_date").isin(list(arrived))).select("snapshot_date").distinct().collect()
        if late:
            self._note([(row["snapshot_date"], LATE) for row in late])
        # The dates are kept apart, so that a batch need not list the files of all batches before it.
        noted = read_or_none(self.spark, self.dates)
        known = set() if noted is None else {row[0] for row in noted.distinct().collect()}
        if noted is None and (pending := read_or_none(self.spark, self.pending)) is not None:
            arrived = {row[0] for row in pending.select("snapshot_date").distinct().collect()}
        if arrived - known:
            new = [(day,) for day in sorted(arrived - known)]
            self.spark.createDataFrame(new, "snapshot_date date").coalesce(1).write.mode("append").parquet(self.dates)
        if arrived | known:
            self._apply_ready(through=max(arrived | known))

    def start(
        self, landing: str, checkpoint: str, once: bool = True, max_files: int | None = None, archive: str | None = None
    ) -> StreamingQuery:
        """Read ``landing``; ``archive`` (a folder outside it) takes each workbook once it is committed."""
        return _start(terminal_rows_stream(self.spark, landing, max_files, archive), self._batch, checkpoint, once)

    def drain(self) -> None:
        """Apply every pending date (call when the landing folder has been read to the end)."""
        self._apply_ready(through=None)

    def history(self) -> DataFrame:
        """The latest committed history; empty while no snapshot has been applied."""
        return history_or_empty(self.table)


# ---------------------------------------------------------------- account alerts


class AccountAlertStream:
    """Keeps each passport's first transaction on a card of an expired account.

    The state is one row per micro-batch and card: its earliest valid transaction time and how
    many lines share it (``fraud.card_firsts``).  It does not depend on the cut-off date; the
    alerts fold it and join it with the flagged cards when they are read.
    """

    def __init__(self, spark: SparkSession, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                 as_of: dt.date, state_root: str):
        self.spark = spark
        flagged = fraud.cards_of_expired_accounts(cards, accounts, clients, as_of)
        self.flagged = materialize(flagged.withColumn("event_type", F.lit(schemas.ACCOUNT_RULE)), "flagged_cards")
        self.state_root = state_root
        self.log = f"{state_root}/_commits"

    def _state(self) -> DataFrame | None:
        """The tables of all committed micro-batches, folded into one row per card."""
        log = read_or_none(self.spark, self.log)
        if log is None:
            return None
        paths = [row["path"] for row in log.select("path").distinct().collect()]
        return fraud.fold_card_firsts(self.spark.read.parquet(*paths))

    def _batch(self, batch: DataFrame, epoch_id: int) -> None:
        path = f"{self.state_root}/firsts_{epoch_id:012d}"
        fraud.card_firsts(valid_transactions(batch)).write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(epoch_id, path)], "epoch long, path string").coalesce(1).write.mode(
            "append"
        ).parquet(self.log)

    def start(self, landing: str, checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
        return _start(transaction_lines_stream(self.spark, landing, max_files), self._batch, checkpoint, once)

    def alerts(self) -> DataFrame:
        """Each passport's hits at its earliest time (all ties), as of the last committed batch."""
        state = self._state()
        if state is None:
            return self.spark.createDataFrame(
                [], "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string"
            )
        return fraud.report_from_card_firsts(state, self.flagged)
