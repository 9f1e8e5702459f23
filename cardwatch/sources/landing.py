"""A landing folder of real feed files as the daily run's inputs.

Transaction files (``*.txt``) are read as ';'-delimited text, terminal and blacklist
workbooks are decoded on the executors, and the listing comes from ``binaryFile``
metadata; the three dimensions come from the bank's extract tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.sources.bank import ACCOUNTS_TABLE, CARDS_TABLE, CLIENTS_TABLE
from cardwatch.sources.feeds import list_landing, read_transaction_files
from cardwatch.sources.tables import read_dimension
from cardwatch.sources.workbooks import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
    unreadable_workbooks,
    workbook_files,
)


@dataclass
class LandingInputs:
    spark: SparkSession
    landing: str
    dimensions: str

    def clients(self) -> DataFrame:
        return read_dimension(self.spark, self.dimensions, CLIENTS_TABLE, "clients")

    def accounts(self) -> DataFrame:
        return read_dimension(self.spark, self.dimensions, ACCOUNTS_TABLE, "accounts")

    def cards(self) -> DataFrame:
        return read_dimension(self.spark, self.dimensions, CARDS_TABLE, "cards")

    def landing_files(self) -> DataFrame:
        return list_landing(self.spark, self.landing)

    def read_files(self, feed: str, routed: DataFrame) -> DataFrame:
        """Rows of just the routed files (``source_file`` column of ``routed``).

        Only the file paths reach the driver - a day's files, not their contents - so a run
        reads that day's files instead of the whole landing history.
        """
        paths = [r["source_file"] for r in routed.select("source_file").collect()]
        if not paths:
            names = {schemas.FEED_TRANSACTIONS: schemas.TRANSACTION_LINE.names, schemas.FEED_TERMINALS: schemas.TERMINAL_LINE}
            columns = names.get(feed, ["entry_dt", "passport_num"])
            kinds = [f"{c} {'date' if c == 'entry_dt' else 'string'}" for c in ["source_file", *columns]]
            return self.spark.createDataFrame([], ", ".join(kinds))
        if feed == schemas.FEED_TRANSACTIONS:
            return read_transaction_files(self.spark, paths)
        reader = read_terminal_workbooks if feed == schemas.FEED_TERMINALS else read_blacklist_workbooks
        return reader(self.spark, paths, name_glob=None)

    def unreadable_files(self, routed: DataFrame) -> DataFrame:
        """Which of the routed workbooks cannot be read."""
        paths = [r["source_file"] for r in routed.select("source_file").collect()]
        return unreadable_workbooks(workbook_files(self.spark, paths))

    def transaction_feed(self) -> DataFrame:
        """Lines of every ``*.txt`` file at any depth, header skipped, bound by position."""
        return (
            self.spark.read.schema(schemas.TRANSACTION_LINE)
            .option("sep", ";")
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("quote", "")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.txt")
            .csv(self.landing)
            .select(F.col("_metadata.file_path").alias("source_file"), *schemas.TRANSACTION_LINE.names)
        )

    def terminal_feed(self) -> DataFrame:
        return read_terminal_workbooks(self.spark, self.landing)

    def blacklist_feed(self) -> DataFrame:
        return read_blacklist_workbooks(self.spark, self.landing)
