"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every node in ``links``.

    ``links`` has the columns ``a`` and ``b``; direction, order and repetition do not matter.
    Each round gives a node the smallest component seen among its neighbours and then that
    component's own component, so the number of rounds grows with the logarithm of the longest
    chain.  Only a count reaches the driver, and every round is a written table.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(both, "links")
    found = materialize(
        links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
        "components",
    )
    while True:
        near = (
            links.join(found.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = found.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via")
        )
        onward = found.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        after = materialize(
            hooked.join(onward, "via").select("node", "before", F.least("via", "onward").alias("component")),
            "components",
        )
        found = after.select("node", "component")
        if after.where(F.col("component") < F.col("before")).isEmpty():
            return found
