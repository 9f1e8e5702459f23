"""One job per report or check: ``job(spark, root) -> DataFrame``.

``root`` is a folder of the bank's stored inputs (see ``cardwatch.sources.bank``).  The
jobs only wire inputs to operators with the review's parameters
(``cardwatch.plans.params``); all the work is in the operators.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import arrivals, checks, compromise, fraud, matching, settled, spending
from cardwatch.operators import history as hist
from cardwatch.plans import daily
from cardwatch.plans import params as P
from cardwatch.plans.history import apply_workbooks, history_or_empty, load_history
from cardwatch.plans.intake import Intake
from cardwatch.plans.profiles import DailyProfiles
from cardwatch.plans.statements import StatementTable
from cardwatch.plans.statements import card_statements as statement_lines
from cardwatch.plans.store import VersionedTable, refresh_dimension
from cardwatch.session import scratch_path
from cardwatch.sources.bank import BankInputs
from cardwatch.sources.feeds import rejected_transactions as rejected_lines
from cardwatch.sources.feeds import route_feeds as route
from cardwatch.sources.feeds import valid_transactions


# ---------------------------------------------------------------- fraud rules


def expired_accounts(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.expired_accounts(b.accounts(), b.clients(), P.AS_OF)


def cards_of_expired_accounts(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.cards_of_expired_accounts(b.cards(), b.accounts(), b.clients(), P.AS_OF)


def account_hits(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.account_hits(b.transactions(), b.cards(), b.accounts(), b.clients(), P.AS_OF)


def first_hit_time(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.first_hit_time(b.transactions(), b.cards(), b.accounts(), b.clients(), P.AS_OF)


def account_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.account_fraud_report(
        b.transactions(), b.cards(), b.accounts(), b.clients(), P.AS_OF, P.REPORT_TS
    )


def client_full_names(spark: SparkSession, root: str) -> DataFrame:
    return fraud.client_full_names(BankInputs(spark, root).clients())


def invalid_clients(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.invalid_clients(b.clients(), b.blacklist(), P.AS_OF)


def blacklisted_clients(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.blacklisted_clients(b.clients(), b.blacklist())


def clients_with_expired_passport(spark: SparkSession, root: str) -> DataFrame:
    return fraud.clients_with_expired_passport(BankInputs(spark, root).clients(), P.AS_OF)


def accounts_of_invalid_clients(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.accounts_of_invalid_clients(b.accounts(), b.clients(), b.blacklist(), P.AS_OF)


def cards_of_invalid_clients(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.cards_of_invalid_clients(b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF)


def passport_hits(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.passport_hits(b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF)


def passport_hits_open_ended(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.passport_hits(
        b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF, include_open_ended=True
    )


def passport_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.passport_fraud_report(
        b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF, P.REPORT_TS
    )


def passport_fraud_report_open_ended(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.passport_fraud_report(
        b.transactions(),
        b.cards(),
        b.accounts(),
        b.clients(),
        b.blacklist(),
        P.AS_OF,
        P.REPORT_TS,
        include_open_ended=True,
    )


def fraud_rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.fraud_rule_overlap(b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF)


def orphan_account_hits(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return fraud.orphan_account_hits(b.transactions(), b.cards(), b.accounts(), b.clients(), P.AS_OF)


def fraud_report_new_findings(spark: SparkSession, root: str) -> DataFrame:
    """What each day's report of the month adds to the day before."""
    b = BankInputs(spark, root)
    return fraud.new_findings(
        b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.MONTH_START, P.MONTH_END,
        P.BACKFILL_REPORT_HOUR,
    )


def findings_missed_by_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Findings that each day's report of the month missed or dated too late, as transactions came in later files."""
    b = BankInputs(spark, root)
    return fraud.late_findings(
        b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.MONTH_START, P.MONTH_END
    )


def settled_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction once, in its latest state."""
    return settled.settled_transactions(BankInputs(spark, root).transactions())


def two_city_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """Each passport's first use of a card in two cities within an hour."""
    b = BankInputs(spark, root)
    uses = settled.two_city_uses(settled_transactions(spark, root), build_terminal_history(spark, root))
    return settled.first_uses(uses, b.cards(), b.accounts(), b.clients(), settled.CITY_RULE)


def amount_guessing_fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """Each passport's first success after a run of rejected, ever smaller amounts."""
    b = BankInputs(spark, root)
    uses = settled.guessed_amounts(settled_transactions(spark, root))
    return settled.first_uses(uses, b.cards(), b.accounts(), b.clients(), settled.AMOUNT_RULE)


def fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How much money moved on the cards behind each finding at the cut-off date."""
    b = BankInputs(spark, root)
    return settled.fraud_exposure(
        settled_transactions(spark, root), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF
    )


def common_fraud_terminals(spark: SparkSession, root: str) -> DataFrame:
    """Terminals that the cards behind both fraud rules share more often than chance explains."""
    b = BankInputs(spark, root)
    flagged = fraud.cards_of_expired_accounts(b.cards(), b.accounts(), b.clients(), P.AS_OF).select("card_num").unionByName(
        fraud.cards_of_invalid_clients(b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF).select("card_num")
    )
    return compromise.common_fraud_terminals(settled_transactions(spark, root), flagged)


def likely_blacklist_matches(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose passport is one character away from a blacklisted one."""
    b = BankInputs(spark, root)
    return matching.likely_blacklist_matches(b.clients(), b.blacklist())


def card_spending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose typical amount has risen since the middle of the month, and since when."""
    return spending.spending_changes(settled_transactions(spark, root), P.SPENDING_SINCE)


def card_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every card's monthly statements, written to a table that is laid out by card."""
    lines = statement_lines(settled_transactions(spark, root), BankInputs(spark, root).cards(), build_terminal_history(spark, root))
    table = StatementTable(spark, f"card_statements_{uuid.uuid4().hex[:12]}")
    table.write(lines)
    return table.read()


def period_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cards and amounts of every period, from one summary per business date."""
    profiles = DailyProfiles(spark, scratch_path(spark, "daily_profiles"))
    profiles.load(BankInputs(spark, root).transactions())
    return profiles.periods()


# ---------------------------------------------------------------- terminal history


def _snapshot(b: BankInputs, day) -> DataFrame:
    snaps = b.terminal_snapshots()
    return snaps.where(snaps["snapshot_date"] == day).drop("snapshot_date")


def terminals_new(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return hist.new_rows(_snapshot(b, P.NEW_SNAPSHOT), _snapshot(b, P.OLD_SNAPSHOT))


def terminals_deleted(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return hist.deleted_rows(_snapshot(b, P.NEW_SNAPSHOT), _snapshot(b, P.OLD_SNAPSHOT))


def terminals_changed(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return hist.changed_rows(_snapshot(b, P.NEW_SNAPSHOT), _snapshot(b, P.OLD_SNAPSHOT))


def terminals_changed_null_safe(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return hist.changed_rows(_snapshot(b, P.NEW_SNAPSHOT), _snapshot(b, P.OLD_SNAPSHOT), null_safe=True)


def parse_terminal_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return BankInputs(spark, root).terminal_snapshots()


def terminal_snapshot_checks(spark: SparkSession, root: str) -> DataFrame:
    return hist.snapshot_checks(BankInputs(spark, root).terminal_snapshots())


def build_terminal_history(spark: SparkSession, root: str, null_safe: bool = False) -> DataFrame:
    """Replay every snapshot into a fresh versioned history table; return its last version."""
    table = VersionedTable(spark, scratch_path(spark, "terminals_hist"))
    rejected = scratch_path(spark, "rejected_terminal_snapshots")
    load_history(table, BankInputs(spark, root).terminal_snapshots(), null_safe=null_safe, rejected_path=rejected)
    return history_or_empty(table)


def load_terminal_history(spark: SparkSession, root: str) -> DataFrame:
    return build_terminal_history(spark, root)


def terminals_history_null_safe(spark: SparkSession, root: str) -> DataFrame:
    return build_terminal_history(spark, root, null_safe=True)


def terminal_feed_empty_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """What each day's landed terminal workbooks, or their absence, did to a fresh history."""
    table = VersionedTable(spark, scratch_path(spark, "terminals_hist"))
    return apply_workbooks(table, BankInputs(spark, root).landing_contents())


def terminals_current(spark: SparkSession, root: str) -> DataFrame:
    return hist.current(build_terminal_history(spark, root))


def terminals_as_of(spark: SparkSession, root: str) -> DataFrame:
    return hist.as_of(build_terminal_history(spark, root), P.TERMINALS_AT)


def terminal_history_profile(spark: SparkSession, root: str) -> DataFrame:
    return hist.profile(build_terminal_history(spark, root))


def transactions_with_terminal(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return hist.version_in_force(b.transactions(), build_terminal_history(spark, root))


# ---------------------------------------------------------------- key and data checks


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    feed = BankInputs(spark, root).transaction_feed()
    return checks.duplicate_transaction_ids(feed)


def duplicate_terminal_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_terminal_keys(BankInputs(spark, root).terminal_snapshots())


def duplicate_blacklist_entries(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_blacklist_entries(BankInputs(spark, root).blacklist_feed())


def duplicate_client_passports(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_client_passports(BankInputs(spark, root).clients())


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.duplicate_dimension_keys(
        {"bank_clients": (b.clients(), "client_id"),
         "bank_accounts": (b.accounts(), "account_num"),
         "bank_cards": (b.cards(), "card_num")}
    )


def accounts_without_client(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.orphans(b.accounts(), b.clients(), "client", "client_id").select("account_num", "client")


def cards_without_account(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.orphans(b.cards(), b.accounts(), "account_num", "account_num").select("card_num", "account_num")


def transactions_without_card(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.unmatched_counts(b.transaction_feed(), "card_num", b.cards(), "card_num").select(
        "card_num", "row_count"
    )


def transactions_without_terminal(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.unmatched_counts(b.transaction_feed(), "terminal", b.terminal_feed(), "terminal_id").select(
        "terminal", "row_count"
    )


def blacklist_without_client(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.unmatched_counts(b.blacklist_feed(), "passport_num", b.clients(), "passport_num").select(
        "passport_num", "row_count"
    )


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    b = BankInputs(spark, root)
    return checks.data_quality_summary(
        b.transaction_feed(), b.terminal_snapshots(), b.blacklist_feed(), b.clients(), b.accounts(), b.cards()
    )


# ---------------------------------------------------------------- feeds as they arrive


def route_feeds(spark: SparkSession, root: str) -> DataFrame:
    return route(BankInputs(spark, root).landing_files())


def late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.late_landed_files(BankInputs(spark, root).landing_files())


def transaction_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Branches that sent no transaction file for a business day on which others did."""
    return arrivals.transaction_feed_gaps(BankInputs(spark, root).branch_landings())


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    return valid_transactions(BankInputs(spark, root).transaction_feed(), keep_source=True)


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    return rejected_lines(BankInputs(spark, root).transaction_feed()).drop("batch_date")


def stage_transactions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stage one business date: every valid line of every file carrying that date."""
    b = BankInputs(spark, root)
    return daily.stage_batch(b.transaction_feed(), P.STAGE_DATE, scratch_path(spark, "staging"))


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.late_transactions(BankInputs(spark, root).transaction_feed())


def transaction_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.transaction_file_summary(BankInputs(spark, root).transaction_feed())


def blacklisted_passports(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.blacklisted_passports(BankInputs(spark, root).blacklist(), P.AS_OF)


def intake_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file into its feed's table and report what each brought."""
    return Intake(spark, scratch_path(spark, "intake")).run(BankInputs(spark, root).landing_contents())


# ---------------------------------------------------------------- loads and daily runs


def _warehouse(spark: SparkSession) -> daily.Warehouse:
    return daily.Warehouse(spark, scratch_path(spark, "warehouse"))


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every routed transaction file into the fact, by batch date; rejected lines quarantined."""
    b, wh = BankInputs(spark, root), _warehouse(spark)
    daily.load_transactions(b.transaction_feed(), wh)
    return wh.read(wh.transactions, schemas.TRANSACTIONS).select(*TRANSACTION_COLUMNS)


def load_blacklist(spark: SparkSession, root: str) -> DataFrame:
    b, wh = BankInputs(spark, root), _warehouse(spark)
    daily.load_blacklist(b.blacklist_feed(), wh)
    return wh.read(wh.blacklist, schemas.BLACKLIST).select("entry_dt", "passport_num", "batch_date")


def _refresh(spark: SparkSession, df: DataFrame, key: str, name: str) -> DataFrame:
    return refresh_dimension(df, VersionedTable(spark, scratch_path(spark, name)), [key])


def refresh_clients(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, BankInputs(spark, root).clients(), "client_id", "dim_clients")


def refresh_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, BankInputs(spark, root).accounts(), "account_num", "dim_accounts")


def refresh_cards(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, BankInputs(spark, root).cards(), "card_num", "dim_cards")


def fraud_report(spark: SparkSession, root: str) -> DataFrame:
    """Both rules at the cut-off over all batches, appended to a report partitioned by as_of."""
    b, wh = BankInputs(spark, root), _warehouse(spark)
    rows = fraud.fraud_report(
        b.transactions(), b.cards(), b.accounts(), b.clients(), b.blacklist(), P.AS_OF, P.REPORT_TS
    )
    daily.write_report(rows, wh, P.AS_OF)
    return wh.read(wh.report, daily.REPORT).where(F.col("as_of") == F.lit(P.AS_OF)).select(*REPORT_COLUMNS)


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for the cut-off date, with every earlier date already loaded."""
    b, wh = BankInputs(spark, root), _warehouse(spark)
    daily.load_before(b, wh, P.AS_OF)
    return daily.run_daily(b, wh, P.AS_OF, P.REPORT_TS, refresh_dims=False).select(*REPORT_COLUMNS)


def backfill_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    b, wh = BankInputs(spark, root), _warehouse(spark)
    return daily.backfill(b, wh, P.MONTH_START, P.MONTH_END, P.BACKFILL_REPORT_HOUR).select(*REPORT_COLUMNS)


TRANSACTION_COLUMNS = [
    "trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "batch_date",
]
REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt", "as_of"]


def card_first_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each card's earliest valid transaction time and how many transactions share it.

    The daily run keeps the same for each batch and derives its report from that.
    """
    return fraud.card_firsts(BankInputs(spark, root).transactions()).select(
        "card_num", F.col("first_dt").alias("first_trans_date"), F.col("n").alias("transactions_at_first")
    )
