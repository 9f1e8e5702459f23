"""Terminals that flagged cards have in common more often than chance explains.

Cards copied at one terminal turn up later in fraud findings.  For each terminal the probability is
computed that so many of its cards would be flagged if its cards had been drawn at random from all cards
in use.  That is the upper tail of the hypergeometric distribution, summed term by term.
"""

from __future__ import annotations

from math import lgamma, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize


def chance_score(population: int, flagged: int, drawn: int, hits: int) -> float:
    """Minus the decimal logarithm of the chance to draw ``hits`` or more of the ``flagged`` among ``drawn``."""

    def ways(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    first = ways(flagged, hits) + ways(population - flagged, drawn - hits) - ways(population, drawn)
    # Each further term is the one before times a ratio that falls steadily.
    term = total = 1.0
    for i in range(hits, min(drawn, flagged)):
        term *= (flagged - i) * (drawn - i) / ((i + 1) * (population - flagged - drawn + i + 1))
        total += term
        if term < 1e-17 * total:
            break
    return max(0.0, -(first + log(total)) / log(10))


def common_fraud_terminals(transactions: DataFrame, flagged_cards: DataFrame) -> DataFrame:
    """Terminals whose share of flagged cards is above that of all cards: ``terminal, cards, flagged_cards, score``.

    How often a card was used does not matter.  Rows without a card or terminal are left out.
    """
    known = transactions.where(F.col("card_num").isNotNull() & F.col("terminal").isNotNull()).select("terminal", "card_num")
    marks = flagged_cards.select("card_num").distinct().withColumn("flagged", F.lit(1))
    # Dealt out by card once, uses are made distinct and marked where they are; both counts then need partial sums only.
    uses = known.repartition("card_num").distinct()
    marked = materialize(uses.join(marks.hint("shuffle_hash"), "card_num", "left"), "terminal_cards")
    cards = marked.groupBy("card_num").agg(F.max("flagged").alias("flagged"))
    population, flagged = cards.agg(F.count(F.lit(1)), F.count("flagged")).first()

    @F.arrow_udf("double")
    def score(drawn: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = zip(drawn.to_pylist(), hits.to_pylist())
        return pa.array([chance_score(population, flagged, n, k) for n, k in pairs], pa.float64())

    counts = marked.groupBy("terminal").agg(F.count(F.lit(1)).alias("cards"), F.count("flagged").alias("flagged_cards"))
    above = F.col("flagged_cards").cast("decimal(19,0)") * population > F.col("cards").cast("decimal(19,0)") * flagged
    return counts.where(above).withColumn("score", score("cards", "flagged_cards"))
