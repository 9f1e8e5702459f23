"""The bank's inputs as stored tables: three dimensions and three feeds of landed rows.

``BankInputs`` reads them from one folder of Parquet tables and gives the typed views
the jobs use: valid transactions and blacklist rows tagged with their file's business
date, and terminal snapshot rows tagged with their snapshot date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions import batch_date_of
from cardwatch.sources.feeds import valid_transactions
from cardwatch.sources.tables import read_dimension, read_table

# Names of the stored tables in an input folder.
CLIENTS_TABLE = "bank_clients"
ACCOUNTS_TABLE = "bank_accounts"
CARDS_TABLE = "bank_cards"
TRANSACTION_FEED = "transaction_feed"
TERMINAL_FEED = "terminal_feed"
BLACKLIST_FEED = "blacklist_feed"
LANDING_FILES = "landing_files"
LANDING_CONTENTS = "landing_contents"
BRANCH_LANDINGS = "branch_landings"


@dataclass
class BankInputs:
    spark: SparkSession
    root: str

    def clients(self) -> DataFrame:
        return read_dimension(self.spark, self.root, CLIENTS_TABLE, "clients")

    def accounts(self) -> DataFrame:
        return read_dimension(self.spark, self.root, ACCOUNTS_TABLE, "accounts")

    def cards(self) -> DataFrame:
        return read_dimension(self.spark, self.root, CARDS_TABLE, "cards")

    def transaction_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, TRANSACTION_FEED)

    def terminal_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, TERMINAL_FEED)

    def blacklist_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, BLACKLIST_FEED)

    def landing_files(self) -> DataFrame:
        return read_table(self.spark, self.root, LANDING_FILES)

    def landing_contents(self) -> DataFrame:
        """Landed files with their bytes: ``path, content``."""
        return read_table(self.spark, self.root, LANDING_CONTENTS)

    def branch_landings(self) -> DataFrame:
        """Listing of the files that all branches sent: ``path, size_bytes, modified_ts``."""
        return read_table(self.spark, self.root, BRANCH_LANDINGS)

    def transactions(self) -> DataFrame:
        """Valid, typed transactions with their file's business date."""
        return valid_transactions(self.transaction_feed())

    def blacklist(self) -> DataFrame:
        """Blacklist rows ``entry_dt, passport_num, batch_date``."""
        return self.blacklist_feed().select(
            "entry_dt", "passport_num", batch_date_of("source_file").alias("batch_date")
        )

    def terminal_snapshots(self) -> DataFrame:
        """Terminal rows tagged with ``snapshot_date`` (their file's business date)."""
        return self.terminal_feed().select(
            batch_date_of("source_file").alias("snapshot_date"),
            "terminal_id",
            "terminal_type",
            "terminal_city",
            "terminal_address",
        )
