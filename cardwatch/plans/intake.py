"""Intake of landed files: each into its feed's table, once.

The input is a table of landed files with their bytes.  One run reads every routed file that no
earlier run has loaded, writes the rows of readable ones to their feed's table, rejected lines to
quarantine and the files themselves to an archive, and reports what each file brought.  Damaged
files are reported and tried again by the next run.

All that a run writes lies under its own id.  The run counts once its report is written, which
comes last, so a run that stopped half-way leaves nothing that ``Intake.read`` returns.  The landed
files are left alone: whoever owns the landing folder may remove those the archive holds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.plans.store import read_or_none
from cardwatch.session import materialize
from cardwatch.sources.feeds import parse_lines, rejected_transactions, route_feeds, valid_transactions
from cardwatch.sources.workbooks import sheet_rows

REPORT_COLUMNS = (
    "path", "feed", "batch_date", "status", "accepted", "rejected", "amt_total", "first_day", "last_day", "archive_path",
)
ARCHIVE = "archive"


def line_fields(content: Column) -> Column:
    """Fields of each line of a transaction file below its header; NULL where it is no such file.

    The file is UTF-8 text whose header has a field for each column; blank lines are left out.
    """
    lines = F.split(F.try_validate_utf8(content.cast("string")), r"\r?\n")
    width = len(schemas.TRANSACTION_LINE.names)
    body = F.filter(F.slice(lines, 2, F.size(lines)), lambda line: F.trim(line) != "")
    fields = F.transform(body, lambda line: F.transform(F.split(line, ";"), lambda x: F.nullif(x, F.lit(""))))
    return F.when(F.size(F.split(lines[0], ";")) == width, fields)


@dataclass
class Intake:
    """The tables below ``root`` that landed files are loaded into."""

    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def reports(self) -> DataFrame | None:
        return read_or_none(self.spark, self._path("reports"))

    def read(self, name: str) -> DataFrame:
        """A feed's table, ``rejected`` or ``archive``, with the rows of finished runs."""
        finished = self.reports().select("run").distinct()
        return self.spark.read.parquet(self._path(name)).join(F.broadcast(finished), "run", "left_semi").drop("run")

    def run(self, files: DataFrame) -> DataFrame:
        """Load the files (``path, content``) that are new; return the report of this run."""
        run = uuid.uuid4().hex
        routed = route_feeds(files, keep=("content",))
        earlier = self.reports()
        if earlier is not None:
            routed = routed.join(earlier.where("status = 'loaded'").select("path"), "path", "left_anti")
        feed = F.col("feed")
        sheets = (
            F.when(feed == schemas.FEED_TRANSACTIONS, line_fields(F.col("content")))
            .when(feed == schemas.FEED_TERMINALS, sheet_rows(F.col("content"), len(schemas.TERMINAL_LINE)))
            .otherwise(sheet_rows(F.col("content"), 2, (0,)))
        )
        decoded = materialize(routed.withColumn("rows", sheets), "landed_files")
        cells = decoded.select(F.col("path").alias("source_file"), "feed", "batch_date", F.explode("rows").alias("row"))
        cells = cells.where(F.exists("row", lambda x: x.isNotNull()))

        def rows_of(name: str, columns) -> DataFrame:
            values = [F.get(F.col("row"), F.lit(i)).alias(c) for i, c in enumerate(columns)]
            return cells.where(feed == name).select("source_file", "batch_date", *values)

        lines = rows_of(schemas.FEED_TRANSACTIONS, schemas.TRANSACTION_LINE.names).drop("batch_date")
        blacklist = rows_of(schemas.FEED_BLACKLIST, ("entry_dt", "passport_num")).withColumn("entry_dt", F.try_to_date("entry_dt"))
        archive_path = F.concat(F.lit("archive/"), "path", F.lit(".backup"))
        tables = {
            schemas.FEED_TRANSACTIONS: valid_transactions(lines, keep_source=True),
            schemas.FEED_TERMINALS: rows_of(schemas.FEED_TERMINALS, schemas.TERMINAL_LINE),
            schemas.FEED_BLACKLIST: blacklist,
            "rejected": rejected_transactions(lines),
            ARCHIVE: decoded.where(F.col("rows").isNotNull()).select(archive_path.alias("path"), "content"),
        }
        for name, rows in tables.items():
            rows.write.mode("append").parquet(f"{self._path(name)}/run={run}")
        self._report(decoded, lines, tables, archive_path).write.mode("append").parquet(f"{self._path('reports')}/run={run}")
        return self.reports().where(F.col("run") == run).select(*REPORT_COLUMNS)

    def _report(self, decoded: DataFrame, lines: DataFrame, tables: dict[str, DataFrame], archive_path: Column) -> DataFrame:
        valid = F.col("ts").isNotNull() & F.col("amount").isNotNull()
        parts = [
            parse_lines(lines).select(
                "source_file", valid.alias("ok"), F.when(valid, F.col("amount")).alias("amt"),
                F.when(valid, F.to_date("ts")).alias("day"),
            )
        ]
        for name, day in ((schemas.FEED_TERMINALS, F.lit(None)), (schemas.FEED_BLACKLIST, F.col("entry_dt"))):
            parts.append(tables[name].select(
                "source_file", F.lit(True).alias("ok"), F.lit(None).cast("decimal(10,2)").alias("amt"), day.cast("date").alias("day")
            ))
        brought = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("source_file").agg(
            F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"),
            F.sum("amt").cast("decimal(20,2)").alias("amt_total"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        )
        loaded = F.col("loaded")
        return (
            decoded.select("path", "feed", "batch_date", F.col("rows").isNotNull().alias("loaded"))
            .join(brought, F.col("path") == F.col("source_file"), "left")
            .select(
                "path", "feed", "batch_date",
                F.when(loaded, "loaded").otherwise("unreadable").alias("status"),
                *[F.when(loaded, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("accepted", "rejected")],
                "amt_total", "first_day", "last_day",
                F.when(loaded, archive_path).alias("archive_path"),
            )
        )
