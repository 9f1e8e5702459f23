"""The daily run and its backfill.

For one business date D the run routes the landed files, loads D's transaction and blacklist
files into date-partitioned facts (rejected lines to a quarantine table), merges D's terminal
snapshot into the versioned history when there is one, runs both fraud rules over every batch up
to D and writes the report partition ``as_of = D``.  Every write replaces exactly D's partitions,
so running D again changes nothing, and running it with corrected files leaves nothing behind.

Beside the facts, each batch keeps its cards' earliest transaction times.  Reports fold those of
all batches up to their date, so a report needs no scan of the transaction history and always
reflects the batches as they were last loaded.

Inputs are anything that offers ``landing_files()``, ``transaction_feed()``,
``terminal_feed()``, ``blacklist_feed()`` and the three dimensions - the stored tables
(``cardwatch.sources.bank.BankInputs``) or a landing folder of real files
(``cardwatch.sources.landing.LandingInputs``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions import batch_date_of
from cardwatch.operators import fraud
from cardwatch.plans.history import SKIPPED, UNREADABLE, apply_snapshot, load_history
from cardwatch.plans.store import VersionedTable, read_or_none, refresh_dimension, replace_partitions
from cardwatch.session import materialize
from cardwatch.sources.feeds import rejected_transactions, route_feeds, valid_transactions


# Stored report rows (partitioned by ``as_of``), quarantined lines and each batch's first times per card.
REPORT = T.StructType(schemas.FRAUD_REPORT.fields + [T.StructField("as_of", T.DateType())])
CARD_FIRSTS = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("first_dt", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_date", T.DateType()),
    ]
)


@dataclass
class Warehouse:
    """Folder layout of the warehouse the daily run maintains."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def clients(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("dim_clients"))

    @property
    def accounts(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("dim_accounts"))

    @property
    def cards(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("dim_cards"))

    @property
    def transactions(self) -> str:
        return self.path("fact_transactions")

    @property
    def rejected(self) -> str:
        return self.path("quarantine_transactions")

    @property
    def blacklist(self) -> str:
        return self.path("fact_passport_blacklist")

    @property
    def report(self) -> str:
        return self.path("rep_fraud")

    @property
    def card_firsts(self) -> str:
        return self.path("state_card_firsts")

    @property
    def runs(self) -> str:
        return self.path("_daily_runs")

    @property
    def rejected_snapshots(self) -> str:
        return self.path("rejected_terminal_snapshots")

    @property
    def terminals_hist(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("dim_terminals_hist"))

    def read(self, path: str, schema: T.StructType) -> DataFrame:
        df = read_or_none(self.spark, path, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)


def _routed(inputs, feed: str, days: F.Column) -> DataFrame:
    """Paths of ``feed`` files whose business date satisfies ``days``."""
    r = route_feeds(inputs.landing_files())
    return r.where((F.col("feed") == feed) & days).select(F.col("path").alias("source_file"))


def _lines(inputs, feed: str, days: F.Column, rows) -> DataFrame:
    """Rows of the routed ``feed`` files whose date satisfies ``days``.

    Inputs that can read a list of files (a landing folder) read only those files; stored
    feed tables (``rows`` returns one) are narrowed with a semi join on ``source_file``.
    """
    routed = _routed(inputs, feed, days)
    if hasattr(inputs, "read_files"):
        return inputs.read_files(feed, routed)
    return rows().join(routed, "source_file", "left_semi")


def refresh_dimensions(inputs, wh: Warehouse) -> None:
    """Full refresh of clients, accounts and cards, each after its key check."""
    refresh_dimension(inputs.clients(), wh.clients, ["client_id"])
    refresh_dimension(inputs.accounts(), wh.accounts, ["account_num"])
    refresh_dimension(inputs.cards(), wh.cards, ["card_num"])


def stage_batch(feed_rows: DataFrame, day: dt.date, staging_path: str) -> DataFrame:
    """Replace the staging table with every valid line of every file dated ``day``."""
    lines = feed_rows.where(batch_date_of("source_file") == F.lit(day))
    valid_transactions(lines).write.mode("overwrite").parquet(staging_path)
    return feed_rows.sparkSession.read.parquet(staging_path)


def load_transactions(lines: DataFrame, wh: Warehouse, days: Sequence[dt.date] = ()) -> None:
    """Write typed lines to the fact and rejected ones to quarantine, by ``batch_date``.

    ``days`` are the dates being loaded: their partitions end up with these lines only, even
    without any.  Lines whose file carries no date have a NULL ``batch_date``.
    """
    replace_partitions(valid_transactions(lines), wh.transactions, "batch_date", days)
    replace_partitions(rejected_transactions(lines), wh.rejected, "batch_date", days)


def load_blacklist(rows: DataFrame, wh: Warehouse, days: Sequence[dt.date] = ()) -> None:
    """Write blacklist rows to the fact by ``batch_date``, as ``load_transactions`` does."""
    out = rows.select("entry_dt", "passport_num", batch_date_of("source_file").alias("batch_date"))
    replace_partitions(out, wh.blacklist, "batch_date", days)


def load_feeds(inputs, wh: Warehouse, days: F.Column, dates: Sequence[dt.date]) -> None:
    """Load the transaction and blacklist files whose date satisfies ``days``.

    ``dates`` are the dates among them whose partitions must not keep older rows.
    """
    load_transactions(_lines(inputs, schemas.FEED_TRANSACTIONS, days, inputs.transaction_feed), wh, dates)
    load_blacklist(_lines(inputs, schemas.FEED_BLACKLIST, days, inputs.blacklist_feed), wh, dates)
    loaded = wh.read(wh.transactions, schemas.TRANSACTIONS).where(days & F.col("batch_date").isNotNull())
    replace_partitions(fraud.card_firsts(loaded, "batch_date"), wh.card_firsts, "batch_date", dates)


def report_for(wh: Warehouse, as_of: dt.date, report_ts: dt.datetime, standing: DataFrame | None = None) -> DataFrame:
    """Both rules over every loaded batch up to ``as_of``, from the batches' first times per card.

    ``standing`` has those times folded for every date already (``fraud.standing_card_firsts``).
    """
    up_to = F.col("batch_date") <= F.lit(as_of)
    if standing is None:
        firsts = fraud.fold_card_firsts(wh.read(wh.card_firsts, CARD_FIRSTS).where(up_to))
    else:
        firsts = standing.where(up_to & (F.col("until").isNull() | (F.col("until") > F.lit(as_of)))).select("card_num", "first_dt", "n")
    return fraud.fraud_report_from_card_firsts(
        firsts,
        wh.cards.read_latest(),
        wh.accounts.read_latest(),
        wh.clients.read_latest(),
        wh.read(wh.blacklist, schemas.BLACKLIST).where(up_to),
        as_of,
        report_ts,
    )


def write_report(report: DataFrame, wh: Warehouse, as_of: dt.date) -> None:
    """Store a day's findings; a rerun of the same ``as_of`` replaces them, even by none."""
    replace_partitions(report, wh.report, "as_of", [as_of])


def _mark_done(wh: Warehouse, day: dt.date) -> None:
    wh.spark.createDataFrame(
        [(day, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "day date, finished_at timestamp_ntz"
    ).coalesce(1).write.mode("append").parquet(wh.runs)


def finished_days(wh: Warehouse) -> set[dt.date]:
    """Dates whose report is up to date: those run after every earlier date's last run."""
    runs = read_or_none(wh.spark, wh.runs)
    if runs is None:
        return set()
    finished, latest = set(), dt.datetime.min
    for day, at in runs.groupBy("day").agg(F.max("finished_at")).orderBy("day").collect():
        latest = max(latest, at)
        if at == latest:
            finished.add(day)
    return finished


def merge_terminals(inputs, wh: Warehouse, day: dt.date) -> str:
    """Merge ``day``'s terminal snapshot into the history, if there is one.

    Files without rows are an empty snapshot, which closes every terminal; a day without files
    changes nothing, nor does one with a file that cannot be read.
    """
    routed = _routed(inputs, schemas.FEED_TERMINALS, F.col("batch_date") == F.lit(day))
    if routed.isEmpty():
        return SKIPPED
    if hasattr(inputs, "unreadable_files") and not inputs.unreadable_files(routed).isEmpty():
        return UNREADABLE
    snapshot = _lines(inputs, schemas.FEED_TERMINALS, F.col("batch_date") == F.lit(day), inputs.terminal_feed)
    return apply_snapshot(
        wh.terminals_hist, snapshot.select("terminal_id", *schemas.TERMINAL_ATTRS), day,
        rejected_path=wh.rejected_snapshots,
    )


def _finish_day(inputs, wh: Warehouse, day: dt.date, report_ts: dt.datetime, standing: DataFrame | None = None) -> None:
    merge_terminals(inputs, wh, day)
    write_report(report_for(wh, day, report_ts, standing), wh, day)
    _mark_done(wh, day)


def run_daily(
    inputs, wh: Warehouse, day: dt.date, report_ts: dt.datetime, refresh_dims: bool = True
) -> DataFrame:
    """The run for business date ``day``; returns that day's report rows.

    ``refresh_dims=False`` keeps the dimensions already in the warehouse.
    """
    if refresh_dims:
        refresh_dimensions(inputs, wh)
    load_feeds(inputs, wh, F.col("batch_date") == F.lit(day), [day])
    _finish_day(inputs, wh, day, report_ts)
    return wh.read(wh.report, REPORT).where(F.col("as_of") == F.lit(day))


def _load_earlier_terminals(inputs, wh: Warehouse, day: dt.date) -> None:
    before = F.col("batch_date") < F.lit(day)
    snapshots = _lines(inputs, schemas.FEED_TERMINALS, before, inputs.terminal_feed).select(
        batch_date_of("source_file").alias("snapshot_date"), "terminal_id", *schemas.TERMINAL_ATTRS
    )
    load_history(wh.terminals_hist, snapshots, rejected_path=wh.rejected_snapshots)


def load_before(inputs, wh: Warehouse, day: dt.date) -> None:
    """Bring a fresh warehouse up to the day before ``day`` in one pass per table.

    Files without a date are loaded too.  The terminal history replays the earlier snapshots in
    date order.
    """
    refresh_dimensions(inputs, wh)
    load_feeds(inputs, wh, (F.col("batch_date") < F.lit(day)) | F.col("batch_date").isNull(), [])
    _load_earlier_terminals(inputs, wh, day)


def backfill(
    inputs, wh: Warehouse, start: dt.date, end: dt.date, report_hour: int = 23
) -> DataFrame:
    """Run every date from ``start`` to ``end`` in order; resume after the last finished one.

    The feeds of all unfinished dates are loaded in one pass, in a fresh warehouse with all
    batches before ``start``; reports read no batch later than their own date.  Finished dates are
    recorded, so a stopped backfill picks up at the first unfinished one.
    """
    done = finished_days(wh)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    days = [day for day in days if day not in done]
    if days:
        refresh_dimensions(inputs, wh)
        dated = F.col("batch_date")
        load_feeds(inputs, wh, dated.isin(days) if done else (dated <= F.lit(end)) | dated.isNull(), days)
        if not done:
            _load_earlier_terminals(inputs, wh, start)
        # Folded once for all days: a fold for each would read the batches of all days before it again.
        batches = wh.read(wh.card_firsts, CARD_FIRSTS).where(F.col("batch_date") <= F.lit(end))
        standing = materialize(fraud.standing_card_firsts(batches), "standing_firsts")
    for day in days:
        _finish_day(inputs, wh, day, dt.datetime(day.year, day.month, day.day, report_hour), standing)
    return wh.read(wh.report, REPORT)
