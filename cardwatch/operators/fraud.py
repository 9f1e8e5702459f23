"""The two fraud rules and their building blocks.

Account rule: every transaction on a card of an account that has expired at the cut-off
date.  Passport rule: every transaction by a client whose passport has expired or is on
the blacklist.  The report keeps, per passport, the hits at its earliest time (all ties).

Plan shape: the dimensions are filtered and joined first, and the flagged cards are written once,
so that Spark knows their size and chooses how to join them with the transaction fact.  The fact
is scanned once, with only ``card_num`` and ``trans_date``.  A report needs each card's earliest
transactions alone.  Those are of rank 1; Spark applies that limit within each task before the shuffle,
so a card that holds a large share of all transactions reaches its task with its earliest ones only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import expired, full_name
from cardwatch.schemas import ACCOUNT_RULE, PASSPORT_RULE
from cardwatch.session import materialize


def client_details(clients: DataFrame, *more: str) -> DataFrame:
    """``client_id, passport_num, fio, phone`` and columns ``more`` of each client."""
    return clients.select(
        "client_id",
        "passport_num",
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        *more,
    )


def client_full_names(clients: DataFrame) -> DataFrame:
    return clients.select("client_id", full_name("last_name", "first_name", "patronymic").alias("fio"))


def expired_accounts(accounts: DataFrame, clients: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts expired at ``as_of`` with their owner's details; unknown owners kept with NULLs."""
    acc = accounts.where(expired("valid_to", as_of)).select("account_num", "valid_to", "client")
    owners = client_details(clients)
    return acc.join(owners, acc["client"] == owners["client_id"], "left").select(
        "account_num", "valid_to", "client", "passport_num", "fio", "phone"
    )


def cards_of_expired_accounts(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of: dt.date
) -> DataFrame:
    """Cards on accounts expired at ``as_of``, with the owner's details (NULL if unknown)."""
    acc = expired_accounts(accounts, clients, as_of).select("account_num", "passport_num", "fio", "phone")
    return cards.select("card_num", "account_num").join(acc, "account_num").select(
        "card_num", "account_num", "passport_num", "fio", "phone"
    )


HIT = ("event_dt", "passport", "fio", "phone")


def _hits(transactions: DataFrame, flagged_cards: DataFrame, *more: str) -> DataFrame:
    """Every transaction on a flagged card, as ``event_dt, passport, fio, phone`` and columns ``more``."""
    tx = transactions.select("card_num", F.col("trans_date").alias("event_dt"))
    cards = materialize(
        flagged_cards.select("card_num", F.col("passport_num").alias("passport"), "fio", "phone", *more), "flagged_cards"
    )
    # Hashing the cards spares sorting the transactions, of which one card may hold a large share.
    return tx.join(cards.hint("shuffle_hash"), "card_num").select(*HIT, *more)


def account_hits(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of: dt.date
) -> DataFrame:
    """Every transaction on a card of an expired account.

    Expiry is tested against ``as_of``, not the transaction time, so the whole history of
    the card counts, rejected operations included.
    """
    return _hits(transactions, cards_of_expired_accounts(cards, accounts, clients, as_of))


def first_times(hits: DataFrame, key: str = "passport", ts: str = "event_dt") -> DataFrame:
    """Earliest ``ts`` per non-NULL ``key`` (NULL keys and times are ignored)."""
    return (
        hits.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.min(ts).alias(f"first_{ts}"))
    )


def first_events(hits: DataFrame, *keys: str, ts: str = "event_dt") -> DataFrame:
    """Whole hit rows at the earliest ``ts`` of their keys; every tie stays, identical rows too.

    Rows with a NULL key or time are left out.
    """
    known = hits.dropna(subset=[*keys, ts])
    place = F.rank().over(Window.partitionBy(*keys).orderBy(ts))
    return known.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def _first_hits(transactions: DataFrame, flagged: DataFrame, report_ts: dt.datetime) -> DataFrame:
    """First hits per rule (``event_type``) and passport on the ``flagged`` cards, with the run time.

    Only each card's earliest transactions can be a passport's first hit, so only those meet the flagged cards.
    """
    rows = report_from_card_firsts(card_firsts(transactions), flagged)
    return rows.withColumn("report_dt", F.lit(report_ts).cast("timestamp_ntz"))


def account_fraud_report(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    as_of: dt.date,
    report_ts: dt.datetime,
) -> DataFrame:
    flagged = cards_of_expired_accounts(cards, accounts, clients, as_of)
    return _first_hits(transactions, flagged.withColumn("event_type", F.lit(ACCOUNT_RULE)), report_ts)


def first_hit_time(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of: dt.date
) -> DataFrame:
    """Earliest expired-account transaction time per passport."""
    return first_times(account_hits(transactions, cards, accounts, clients, as_of))


def listed_passports(blacklist: DataFrame) -> DataFrame:
    """Distinct non-NULL blacklisted passport numbers (verbatim)."""
    return blacklist.where(F.col("passport_num").isNotNull()).select("passport_num").distinct()


def invalid_clients(clients: DataFrame, blacklist: DataFrame, as_of: dt.date) -> DataFrame:
    """Clients whose passport has expired at ``as_of`` or is blacklisted; one row each.

    Blacklist ``entry_dt`` is ignored; a passport listed many times still gives one row.
    """
    listed = listed_passports(blacklist).withColumn("blacklisted", F.lit(True))
    c = clients.join(listed, "passport_num", "left")
    return (
        c.select(
            "client_id",
            "passport_num",
            "passport_valid_to",
            full_name("last_name", "first_name", "patronymic").alias("fio"),
            "phone",
            F.coalesce(expired("passport_valid_to", as_of), F.lit(False)).alias("expired"),
            F.coalesce(F.col("blacklisted"), F.lit(False)).alias("blacklisted"),
        )
        .where(F.col("expired") | F.col("blacklisted"))
    )


def blacklisted_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clients whose passport is on the blacklist, with how many blacklist rows list it."""
    counts = (
        blacklist.where(F.col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(F.count(F.lit(1)).alias("times_listed"))
    )
    return clients.select("client_id", "passport_num").join(counts, "passport_num").select(
        "client_id", "passport_num", "times_listed"
    )


def clients_with_expired_passport(clients: DataFrame, as_of: dt.date) -> DataFrame:
    return clients.where(expired("passport_valid_to", as_of)).select(
        "client_id",
        "passport_num",
        "passport_valid_to",
        F.datediff(F.lit(as_of), F.col("passport_valid_to")).alias("days_expired"),
    )


def _rule_clients(
    clients: DataFrame, blacklist: DataFrame, as_of: dt.date, include_open_ended: bool
) -> DataFrame:
    inv = invalid_clients(clients, blacklist, as_of)
    if not include_open_ended:
        inv = inv.where(F.col("passport_valid_to").isNotNull())
    return inv.select("client_id", "passport_num", "fio", "phone")


def accounts_of_invalid_clients(
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
    include_open_ended: bool = False,
) -> DataFrame:
    """Accounts of invalid clients; by default only clients whose passport has an expiry."""
    inv = _rule_clients(clients, blacklist, as_of, include_open_ended)
    acc = accounts.select("account_num", "client")
    return acc.join(inv, acc["client"] == inv["client_id"]).select("account_num", "passport_num", "fio", "phone")


def cards_of_invalid_clients(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
    include_open_ended: bool = False,
) -> DataFrame:
    acc = accounts_of_invalid_clients(accounts, clients, blacklist, as_of, include_open_ended)
    return cards.select("card_num", "account_num").join(acc, "account_num").select(
        "card_num", "passport_num", "fio", "phone"
    )


def passport_hits(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
    include_open_ended: bool = False,
) -> DataFrame:
    """Every transaction by a client with an expired or blacklisted passport.

    A blacklisted client whose passport has no expiry date is left out unless
    ``include_open_ended`` is set.
    """
    flagged = cards_of_invalid_clients(cards, accounts, clients, blacklist, as_of, include_open_ended)
    return _hits(transactions, flagged)


def passport_fraud_report(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
    report_ts: dt.datetime,
    include_open_ended: bool = False,
) -> DataFrame:
    flagged = cards_of_invalid_clients(cards, accounts, clients, blacklist, as_of, include_open_ended)
    return _first_hits(transactions, flagged.withColumn("event_type", F.lit(PASSPORT_RULE)), report_ts)


def flagged_cards(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame, as_of: dt.date
) -> DataFrame:
    """Cards that either rule flags, once for each rule (``event_type``)."""
    columns = ("card_num", "passport_num", "fio", "phone")
    by_account = cards_of_expired_accounts(cards, accounts, clients, as_of).select(*columns)
    by_passport = cards_of_invalid_clients(cards, accounts, clients, blacklist, as_of).select(*columns)
    return by_account.withColumn("event_type", F.lit(ACCOUNT_RULE)).unionByName(
        by_passport.withColumn("event_type", F.lit(PASSPORT_RULE))
    )


def rule_hits(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """The hits of both rules from one scan of the transactions, labelled with ``event_type``."""
    return _hits(transactions, flagged_cards(cards, accounts, clients, blacklist, as_of), "event_type")


def fraud_report(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
    report_ts: dt.datetime,
) -> DataFrame:
    """Both rules for one cut-off date, with ``as_of`` added.

    Each rule takes its own first hits, so one passport may appear under both labels.
    """
    flagged = flagged_cards(cards, accounts, clients, blacklist, as_of)
    return _first_hits(transactions, flagged, report_ts).withColumn("as_of", F.lit(as_of))


def fraud_rule_overlap(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Passports both rules report, with each rule's first hit time."""

    def first(rule: str) -> F.Column:
        return F.min(F.when(F.col("event_type") == rule, F.col("event_dt"))).alias(f"{rule}_first_dt")

    hits = rule_hits(transactions, cards, accounts, clients, blacklist, as_of)
    return hits.dropna(subset=["passport"]).groupBy("passport").agg(first(ACCOUNT_RULE), first(PASSPORT_RULE)).dropna()


def orphan_account_hits(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, as_of: dt.date
) -> DataFrame:
    """Expired accounts whose owner is unknown but whose cards were used, with hit counts."""
    acc = accounts.where(expired("valid_to", as_of)).select("account_num", "client")
    known = clients.select(F.col("client_id").alias("client"))
    orphans = acc.join(known, "client", "left_anti")
    on_cards = materialize(cards.select("card_num", "account_num").join(orphans, "account_num"), "orphan_cards")
    tx = transactions.select("card_num", "trans_date")
    return (
        tx.join(on_cards, "card_num")
        .groupBy("account_num", "client")
        .agg(F.count(F.lit(1)).alias("hit_count"), F.min("trans_date").alias("first_event_dt"))
    )


# ---------------------------------------------------------------- per-card first times
#
# A passport's first hit is the earliest first hit of its flagged cards.  Which cards are flagged
# depends on the cut-off date, but a card's own earliest transaction in a batch does not.  So a
# table of each batch's earliest times per card stands in for the transaction history.


def card_firsts(transactions: DataFrame, *by: str) -> DataFrame:
    """``card_num, first_dt, n``: each card's earliest transaction time and how many share it.

    ``by`` names columns to keep apart, such as the batch.
    """
    first = first_events(transactions.select(*by, "card_num", "trans_date"), *by, "card_num", ts="trans_date")
    return first.groupBy(*by, "card_num", F.col("trans_date").alias("first_dt")).agg(F.count(F.lit(1)).alias("n"))


def fold_card_firsts(parts: DataFrame) -> DataFrame:
    """One row per card from several: the earliest time wins, equal times add their counts."""
    per_time = parts.groupBy("card_num", "first_dt").agg(F.sum("n").alias("n"))
    best = per_time.groupBy("card_num").agg(F.min(F.struct("first_dt", "n")).alias("m"))
    return best.select("card_num", F.col("m.first_dt").alias("first_dt"), F.col("m.n").alias("n"))


def standing_card_firsts(parts: DataFrame) -> DataFrame:
    """What ``fold_card_firsts`` gives for the batches up to each date, for all dates at once.

    ``parts`` has one row per card and ``batch_date``.  A result row holds from its ``batch_date`` until the day
    before ``until``, or for good where that is NULL.  Batches that change nothing for a card give no row.
    """
    so_far = Window.partitionBy("card_num").orderBy("batch_date")
    same_time = Window.partitionBy("card_num", "first_dt").orderBy("batch_date")
    changes = parts.withColumn("earliest", F.min("first_dt").over(so_far)).where(F.col("first_dt") == F.col("earliest"))
    return changes.select(
        "card_num", "first_dt", F.sum("n").over(same_time).alias("n"), "batch_date", F.lead("batch_date").over(so_far).alias("until")
    )


def combine_card_firsts(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Fold two per-card tables into one."""
    return fold_card_firsts(older.select("card_num", "first_dt", "n").unionByName(newer.select("card_num", "first_dt", "n")))


def report_from_card_firsts(firsts: DataFrame, flagged: DataFrame) -> DataFrame:
    """First hits per rule and passport, from per-card first times and flagged cards.

    ``flagged`` is as ``flagged_cards`` returns it.  Every flagged card whose first time is its
    passport's earliest gives ``n`` identical rows, exactly the hits at that time.
    """
    cards = flagged.select("card_num", F.col("passport_num").alias("passport"), "fio", "phone", "event_type")
    per_card = firsts.join(cards, "card_num").withColumnRenamed("first_dt", "event_dt")
    return first_events(per_card, "event_type", "passport").select(
        *HIT, "event_type", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("_copy")
    ).drop("_copy")


def fraud_report_from_card_firsts(
    firsts: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame,
    as_of: dt.date,
    report_ts: dt.datetime,
) -> DataFrame:
    """Both rules for ``as_of`` from per-card first times over the batches up to ``as_of``."""
    rows = report_from_card_firsts(firsts, flagged_cards(cards, accounts, clients, blacklist, as_of))
    return rows.select(
        "*", F.lit(report_ts).cast("timestamp_ntz").alias("report_dt"), F.lit(as_of).alias("as_of")
    )


# ---------------------------------------------------------------- findings by their first day


def flagged_since(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Cards that a rule flags on some cut-off date, with the first such date (``flagged_from``).

    A flagged card stays flagged: an expired account or passport remains so, and blacklist
    entries are never removed.
    """
    listed = (
        blacklist.where(F.col("passport_num").isNotNull() & F.col("batch_date").isNotNull())
        .groupBy("passport_num")
        .agg(F.min("batch_date").alias("listed_on"))
    )
    owners = client_details(clients, "passport_valid_to").join(listed, "passport_num", "left")
    held = cards.select("card_num", "account_num").join(
        accounts.select("account_num", "valid_to", F.col("client").alias("client_id")), "account_num"
    ).join(owners, "client_id")
    invalid_from = F.when(
        F.col("passport_valid_to").isNotNull(), F.least(F.date_add("passport_valid_to", 1), F.col("listed_on"))
    )
    rules = F.array(
        F.struct(F.lit(ACCOUNT_RULE).alias("event_type"), F.date_add("valid_to", 1).alias("flagged_from")),
        F.struct(F.lit(PASSPORT_RULE).alias("event_type"), invalid_from.alias("flagged_from")),
    )
    return (
        held.withColumn("rule", F.explode(rules))
        .select("card_num", F.col("passport_num").alias("passport"), "fio", "phone", "rule.*")
        .where(F.col("flagged_from").isNotNull() & F.col("passport").isNotNull())
    )


def new_findings(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame,
    start: dt.date, end: dt.date, report_hour: int = 23,
) -> DataFrame:
    """Report rows of each day from ``start`` to ``end`` that the day before did not have.

    A passport that a rule reports once is reported on every later day, so a finding is new on one
    day only: the first on which a batch and a flag of one of its cards meet.  Its rows are the
    earliest hits known that day.  On ``start`` all standing findings are new.
    """
    firsts = card_firsts(transactions.where(F.col("batch_date") <= F.lit(end)), "batch_date")
    flagged = materialize(flagged_since(cards, accounts, clients, blacklist), "flagged_cards")
    since = F.greatest(F.col("flagged_from"), F.col("batch_date"), F.lit(start))
    hits = (
        firsts.join(flagged, "card_num")
        .withColumn("as_of", since)
        .where(F.col("as_of") <= F.lit(end))
        .withColumn("found", F.struct("as_of", F.col("first_dt").alias("event_dt")))
    )
    new = first_events(hits, "event_type", "passport", ts="found")
    stamp = F.col("as_of").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(report_hour))
    return new.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))).select(
        "found.event_dt", "passport", "fio", "phone", "event_type", stamp.alias("report_dt"), "as_of"
    )


def late_findings(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame,
    start: dt.date, end: dt.date,
) -> DataFrame:
    """Findings that the report of a day from ``start`` to ``end`` missed, or dated too late, for want of a file.

    A day's report knows the transactions in files dated up to that day.  It should also have known
    those that had happened by then but came in a later or undated file.  One row per day, rule and
    passport where this changes the first hit: ``reported_dt`` (NULL where the report lacks the
    passport), ``actual_dt``, and the date of the file that brings it (``known_from``, NULL if undated).

    Both first hits only change on days when a file, a transaction or a flag is new.  They are carried
    from one such day to the next, and only days on which they differ are written out.
    """
    arrived = transactions.groupBy("card_num", "batch_date", F.to_date("trans_date").alias("day")).agg(
        F.min("trans_date").alias("event_dt")
    )
    flagged = materialize(flagged_since(cards, accounts, clients, blacklist), "flagged_cards")
    hit = F.struct("event_dt", F.isnull("batch_date").alias("undated"), "batch_date")
    views = F.array(
        F.struct(F.col("batch_date").alias("seen"), F.col("event_dt").alias("reported"), F.lit(None).alias("actual")),
        F.struct(F.least("batch_date", "day").alias("seen"), F.lit(None).alias("reported"), hit.alias("actual")),
    )
    changes = (
        arrived.withColumn("view", F.explode(views))
        .where(F.col("view.seen") <= F.lit(end))
        .join(flagged.where(F.col("flagged_from") <= F.lit(end)), "card_num")
        .groupBy("event_type", "passport", F.greatest("flagged_from", "view.seen", F.lit(start)).alias("since"))
        .agg(F.min("view.reported").alias("reported"), F.min("view.actual").alias("actual"))
    )
    days = Window.partitionBy("event_type", "passport").orderBy("since")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = changes.select(
        "event_type", "passport", "since",
        F.coalesce(F.date_sub(F.lead("since").over(days), 1), F.lit(end)).alias("until"),
        F.min("reported").over(so_far).alias("reported_dt"),
        F.min("actual").over(so_far).alias("actual"),
    )
    wrong = standing.where(F.col("reported_dt").isNull() | (F.col("actual.event_dt") < F.col("reported_dt")))
    return wrong.select(
        F.explode(F.sequence("since", "until")).alias("as_of"), "passport", "event_type", "reported_dt",
        F.col("actual.event_dt").alias("actual_dt"), F.col("actual.batch_date").alias("known_from"),
    )
