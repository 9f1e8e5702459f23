"""Answers about any period from one small summary per business date.

A summary holds exact counts and totals, and two sketches that can be merged: one for the number of
distinct cards (HyperLogLog, standard error 0.8 %) and one for quantiles of amounts (KLL, rank error
about 0.3 %).  Summaries take some 30 KB a date however many transactions it had.  A date that is loaded
again replaces only its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.plans.store import write_partitions

#: Size parameters of the sketches; only sketches of equal size can be merged.
CARD_SKETCH = 14
AMOUNT_SKETCH = 1000


def summarise(transactions: DataFrame) -> DataFrame:
    """One row per ``batch_date``; transactions without one are left out."""
    return transactions.where(F.col("batch_date").isNotNull()).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amt").cast("decimal(20,2)").alias("amt_total"),
        F.hll_sketch_agg("card_num", F.lit(CARD_SKETCH)).alias("cards"),
        F.kll_sketch_agg_double(F.col("amt").cast("double"), F.lit(AMOUNT_SKETCH)).alias("amounts"),
    )


class DailyProfiles:
    """The table of summaries at ``path``, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, transactions: DataFrame) -> None:
        """Write the summaries of the dates in ``transactions``, each of which must be whole."""
        write_partitions(summarise(transactions), self.path, ["batch_date"])

    def periods(self) -> DataFrame:
        """Every period between two dates that have a summary, both included.

        For each first date the later summaries are merged one after another.
        """
        days = self.spark.read.parquet(self.path)
        dates = days.withColumn("dates", F.collect_set("batch_date").over(Window.partitionBy()))  # one row per date
        within = dates.withColumn("first_date", F.explode(F.filter("dates", lambda d: d <= F.col("batch_date"))))
        so_far = Window.partitionBy("first_date").orderBy("batch_date")
        merged = within.select(
            "first_date",
            F.col("batch_date").alias("last_date"),
            F.sum("row_count").over(so_far).alias("row_count"),
            F.sum("amt_total").over(so_far).cast("decimal(20,2)").alias("amt_total"),
            F.hll_sketch_estimate(F.hll_union_agg("cards").over(so_far)).alias("cards"),
            F.kll_merge_agg_double("amounts").over(so_far).alias("amounts"),
        )
        quantile = F.kll_sketch_get_quantile_double
        return merged.select(
            "first_date", "last_date", "row_count", "amt_total", "cards",
            quantile("amounts", F.lit(0.5)).alias("amt_median"), quantile("amounts", F.lit(0.95)).alias("amt_p95"),
        )
