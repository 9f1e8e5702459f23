"""How feeds arrive: late rows, late and missing files, per-file load counts and the blacklist as of a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import batch_date_of
from cardwatch.schemas import FEED_TRANSACTIONS
from cardwatch.session import materialize
from cardwatch.sources.feeds import parse_lines, route_feeds


def late_transactions(raw: DataFrame) -> DataFrame:
    """Valid lines that happened on a calendar day before their file's business date."""
    p = parse_lines(raw).where(F.col("ts").isNotNull() & F.col("amount").isNotNull())
    day = F.to_date(F.col("ts"))
    return p.where(day < F.col("batch_date")).select(
        "source_file",
        "trans_id",
        F.col("ts").alias("trans_date"),
        "batch_date",
        F.datediff(F.col("batch_date"), day).alias("days_late"),
    )


def transaction_file_summary(raw: DataFrame) -> DataFrame:
    """Per transaction file: lines read, accepted, rejected and distinct transaction ids.

    Hardly any id repeats, so lines are dealt out by id before they are grouped.  Grouping them where they
    are read would hold nearly every line of a split in memory and save nothing.
    """
    valid = F.col("ts").isNotNull() & F.col("amount").isNotNull()
    lines = parse_lines(raw).select("source_file", "trans_id", valid.alias("valid")).repartition("source_file", "trans_id")
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("valid").alias("valid_count"),
        F.count_if(~F.col("valid")).alias("rejected_count"),
        F.count_distinct("trans_id").alias("distinct_ids"),
    )
    return per_file.select(
        "source_file", batch_date_of("source_file").alias("batch_date"), "row_count", "valid_count", "rejected_count", "distinct_ids"
    )


def late_landed_files(listing: DataFrame) -> DataFrame:
    """Routed files modified after the end of the day following their business date."""
    routed = route_feeds(listing, keep=("modified_ts",))
    deadline = F.date_add(F.col("batch_date"), 2).cast("timestamp_ntz")
    return routed.where(
        F.col("batch_date").isNotNull() & (F.col("modified_ts").cast("timestamp_ntz") > deadline)
    ).select(
        "path",
        "feed",
        "batch_date",
        F.col("modified_ts").cast("timestamp_ntz").alias("modified_ts"),
        F.datediff(F.to_date(F.col("modified_ts")), F.col("batch_date")).alias("lag_days"),
    )


def blacklisted_passports(blacklist: DataFrame, as_of: dt.date) -> DataFrame:
    """Passports listed in files dated on or before ``as_of``: first listing and count."""
    return (
        blacklist.where((F.col("batch_date") <= F.lit(as_of)) & F.col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(F.min("batch_date").alias("first_listed"), F.count(F.lit(1)).alias("times_listed"))
    )


def transaction_feed_gaps(listing: DataFrame) -> DataFrame:
    """Branches without a transaction file for a business day on which others sent one.

    ``listing`` has the ``path`` of every file; the branch is its second folder.  A day is a business day when
    any branch sent a file for it.  Days before a branch's first file are no gaps; days after its last are.
    Business days are numbered, so that gaps follow from neighbouring files without a join by range.
    """
    counted = route_feeds(listing).where(
        (F.col("feed") == FEED_TRANSACTIONS) & F.col("batch_date").isNotNull() & (F.size(F.split("path", "/")) > 2)
    )
    sent = counted.select(F.split_part("path", F.lit("/"), F.lit(2)).alias("branch"), "batch_date").distinct()
    days = materialize(
        sent.groupBy("batch_date").agg(F.count(F.lit(1)).alias("sent_by"))
        .withColumn("place", F.row_number().over(Window.orderBy("batch_date"))),  # one row per business day
        "business_days",
    )
    last = days.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    following = F.lead("place", 1, last + 1).over(Window.partitionBy("branch").orderBy("place"))
    gaps = (
        sent.join(days.select("batch_date", "place"), "batch_date")
        .select("branch", F.col("batch_date").alias("last_sent"), "place", following.alias("following"))
        .where(F.col("following") > F.col("place") + 1)
        .select("branch", "last_sent", F.explode(F.sequence(F.col("place") + 1, F.col("following") - 1)).alias("place"))
    )
    return gaps.join(days, "place").select("branch", "batch_date", "sent_by", "last_sent")
