"""Key and data-quality checks that stand in for constraints Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import is_valid_amount, is_valid_trans_date
from cardwatch.operators.history import snapshot_checks
from cardwatch.session import materialize


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on two or more rows, plus one row (all keys NULL) counting NULL keys.

    Returns ``*keys, row_count``.  A clean table gives no rows.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    null_key = F.when(any_null, F.lit(True)).otherwise(F.lit(False))
    grouped = (
        df.select(*[F.when(~any_null, F.col(k)).alias(k) for k in keys], null_key.alias("_null"))
        .groupBy(*keys, "_null")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return grouped.where(F.col("_null") | (F.col("row_count") > 1)).drop("_null")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key (verbatim)."""
    p = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    c = child.where(F.col(child_key).isNotNull())
    return c.join(p, c[child_key] == p["_pk"], "left_anti")


def repeated_values(df: DataFrame, col: str, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Non-NULL values of ``col`` on two or more rows with ``row_count`` and extra aggregates."""
    aggs = [F.count(F.lit(1)).alias("row_count")] + [v.alias(k) for k, v in (extra or {}).items()]
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(*aggs).where(F.col("row_count") > 1)


def _unmatched(counts: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows of ``counts`` whose non-NULL ``col`` matches no parent value."""
    p = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull())
    c = counts.where(F.col(col).isNotNull())
    return c.join(p.hint("shuffle_hash"), c[col] == p["_pk"], "left_anti")  # no side needs sorting


def unmatched_counts(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Per distinct non-NULL ``col`` value matching no parent value: how many rows carry it.

    Child rows are counted per value first (a partial aggregate), so a value carried by a
    large share of the rows never reaches one task whole; only the distinct values meet
    the parent.
    """
    counts = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    return _unmatched(counts, col, parent, parent_col)


def duplicate_transaction_ids(feed: DataFrame) -> DataFrame:
    """Transaction ids on two or more feed lines, and whether those lines disagree.

    ``variants`` counts distinct line contents (time, amount, card, type, result and
    terminal as raw text, NULL equal to NULL); 1 means exact repeats only.
    """
    content = F.struct("trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
    repeated = feed.where(F.col("trans_id").isNotNull()).groupBy("trans_id").count().where("count > 1")
    # Only the lines of repeated ids take part in the distinct counts, which copy each line.
    lines = feed.join(materialize(repeated.select("trans_id"), "repeated_ids"), "trans_id", "left_semi")
    return lines.select("trans_id", "source_file", content.alias("_c")).groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct("_c").alias("variants"),
    )


def duplicate_terminal_keys(snapshots: DataFrame) -> DataFrame:
    """Terminal ids listed more than once within one snapshot."""
    return (
        snapshots.where(F.col("terminal_id").isNotNull())
        .groupBy("snapshot_date", "terminal_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def duplicate_blacklist_entries(blacklist_feed: DataFrame) -> DataFrame:
    """Passports listed more than once, within or across blacklist files."""
    return repeated_values(
        blacklist_feed, "passport_num", {"file_count": F.count_distinct("source_file")}
    ).select("passport_num", "row_count", "file_count")


def duplicate_client_passports(clients: DataFrame) -> DataFrame:
    """Passport numbers held by two or more clients."""
    return (
        clients.where(F.col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(
            F.count(F.lit(1)).alias("client_count"),
            F.min("client_id").alias("min_client_id"),
            F.max("client_id").alias("max_client_id"),
        )
        .where(F.col("client_count") > 1)
    )


def duplicate_dimension_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated or NULL primary keys across dimensions: ``table_name, key_value, row_count``."""
    out = None
    for name, (df, key) in tables.items():
        part = duplicate_keys(df.select(key), [key]).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_summary(
    feed: DataFrame,
    snapshots: DataFrame,
    blacklist_feed: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """One issue count per check, for a daily dashboard; a clean check counts 0.

    The transaction feed is read twice: once for the per-card / per-terminal / overall
    profile and once for repeated ids (which needs its own shuffle by id).  Each count is a
    small aggregate; ``unionByName`` gives one row per check.
    """
    def one(name: str, df: DataFrame, agg: F.Column) -> DataFrame:
        return df.agg(F.coalesce(agg, F.lit(0)).cast("long").alias("issue_count")).select(
            F.lit(name).alias("check_name"), "issue_count"
        )

    valid = is_valid_trans_date("trans_date") & is_valid_amount("amt")
    # One pass over the feed: per card, per terminal and overall line counts (grouping
    # sets), written once; it is small (distinct cards and terminals plus one row).  The
    # validity flag is computed before the grouping sets expand each line.
    flagged = feed.select("card_num", "terminal", valid.alias("_valid"))
    profile = materialize(
        flagged.groupingSets([["card_num"], ["terminal"], []], "card_num", "terminal").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(~F.col("_valid")).alias("rejected"),
            F.grouping_id().alias("gid"),
        ),
        "feed_profile",
    )
    per_card = profile.where(F.col("gid") == 1).select("card_num", "row_count")
    per_terminal = profile.where(F.col("gid") == 2).select("terminal", "row_count")
    overall = profile.where(F.col("gid") == 3)
    repeated = repeated_values(feed, "trans_id")
    unknown_cards = _unmatched(per_card, "card_num", cards, "card_num")
    unknown_terminals = _unmatched(per_terminal, "terminal", snapshots, "terminal_id")
    checks_ = snapshot_checks(snapshots)
    parts = [
        one("rejected_transactions", overall, F.sum("rejected")),
        one("repeated_transaction_ids", repeated, F.count(F.lit(1))),
        one("unknown_cards", unknown_cards, F.sum("row_count")),
        one("unknown_terminals", unknown_terminals, F.sum("row_count")),
        one("accounts_without_client", orphans(accounts, clients, "client", "client_id"), F.count(F.lit(1))),
        one("cards_without_account", orphans(cards, accounts, "account_num", "account_num"), F.count(F.lit(1))),
        one(
            "blacklist_without_client",
            unmatched_counts(blacklist_feed, "passport_num", clients, "passport_num"),
            F.sum("row_count"),
        ),
        one("rejected_snapshots", checks_, F.count_if(~F.col("accepted"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

