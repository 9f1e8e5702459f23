"""Cards whose typical amount has risen, by a cumulative sum of how far each amount lies above normal.

A card's sum starts at 0, grows with amounts above its baseline, shrinks with those below and never goes
under 0; once it exceeds a limit, spending has changed.  Such a sum equals the plain running total less
the smallest total so far.  Totals and minima can be put together from parts, so each card's steps are
summed up day by day and the days then chained.  No window holds more than a card's day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize

#: Steps that a baseline needs, and how many deviations the sum must exceed.
LEAST_STEPS = 10
LIMIT = 5


def spending_changes(transactions: DataFrame, since: dt.date) -> DataFrame:
    """Cards that spend more since ``since``: ``card_num, since_dt, alarm_dt, baseline_amt``.

    Successful transactions of one card and time are one step.  Its value is the logarithm of their sum; sums
    of 0 or less are dropped.  Steps before ``since`` are the baseline.  Cards with fewer than ten of them,
    or with the same sum in all, are left out.
    """
    # Dealt out by card once: steps, baselines and each day's sums are all made where a card's rows then are.
    used = transactions.where((F.col("oper_result") == "SUCCESS") & F.col("card_num").isNotNull())
    steps = (
        used.select("card_num", "trans_date", "amt").repartition("card_num")
        .groupBy("card_num", "trans_date").agg(F.sum("amt").alias("amt"))
        .where(F.col("amt") > 0)
        .withColumn("x", F.ln(F.col("amt").cast("double")))
    )
    late = F.col("trans_date") >= F.lit(since).cast("timestamp_ntz")

    def early(column: str) -> F.Column:
        # Not a filter: Spark would move it below the exchange, and the steps could no longer share that.
        return F.when(~late, F.col(column))

    baseline = (
        steps.groupBy("card_num")
        .agg(F.avg(early("x")).alias("mean"), F.stddev_pop(early("x")).alias("spread"), F.count(early("x")).alias("n"), F.min(early("amt")).alias("low"), F.max(early("amt")).alias("high"))
        .where((F.col("n") >= LEAST_STEPS) & (F.col("low") < F.col("high")))
        .select("card_num", "mean", "spread")
    )
    above = F.when(late, F.col("x") - F.col("mean") - F.col("spread") / 2)
    later = steps.join(baseline.hint("shuffle_hash"), "card_num").withColumns({"day": F.to_date("trans_date"), "above": above})
    day = Window.partitionBy("card_num", "day").orderBy("trans_date")
    within = day.rowsBetween(Window.unboundedPreceding, 0)
    daily = (
        later.where(F.col("above").isNotNull())
        .withColumns({"total": F.sum("above").over(within), "next": F.lead("trans_date").over(day)})
        .withColumn("low", F.min("total").over(within))
        .select("card_num", "trans_date", "total", "low", F.when(F.col("next").isNull(), F.col("total")).alias("gain"), "mean", "spread")
    )
    daily = materialize(daily, "daily_sums").withColumn("day", F.to_date("trans_date"))

    before = Window.partitionBy("card_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        daily.groupBy("card_num", "day").agg(F.max("gain").alias("gain"), F.min("total").alias("day_low"))
        .withColumn("offset", F.coalesce(F.sum("gain").over(before), F.lit(0.0)))
        .withColumn("low_before", F.least(F.lit(0.0), F.min(F.col("offset") + F.col("day_low")).over(before)))
        .select("card_num", "day", "offset", "low_before")
    )
    total = F.col("offset") + F.col("total")
    sums = daily.join(days, ["card_num", "day"]).withColumn("sum", total - F.least("low_before", F.col("offset") + F.col("low")))
    # What follows asks only whether a sum is 0 or over the limit.
    summed = materialize(
        sums.select(
            "card_num", "trans_date", (F.col("sum") == 0).alias("reset"),
            F.when(F.col("sum") > LIMIT * F.col("spread"), F.col("mean")).alias("mean"),
        ),
        "cumulative_sums",
    )
    alarms = summed.where(F.col("mean").isNotNull()).groupBy("card_num").agg(
        F.min("trans_date").alias("alarm_dt"), F.first("mean").alias("mean")
    )
    until = summed.select("card_num", "trans_date", "reset").join(alarms, "card_num").where(F.col("trans_date") <= F.col("alarm_dt"))
    resets = until.where("reset").groupBy("card_num").agg(F.max("trans_date").alias("reset_dt"))
    run = until.join(resets, "card_num", "left").where(F.col("reset_dt").isNull() | (F.col("trans_date") > F.col("reset_dt")))
    return run.groupBy("card_num").agg(
        F.min("trans_date").alias("since_dt"), F.first("alarm_dt").alias("alarm_dt"), F.exp(F.first("mean")).alias("baseline_amt")
    )
