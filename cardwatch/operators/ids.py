"""Consecutive surrogate ids assigned in parallel.

A global ``row_number()`` with no partition runs in one task.  Instead the rows are
range-partitioned and sorted on the numbering order, each row's position inside its
partition comes from ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower 33), and each partition's offset is the running total of
the partition sizes (a table with one row per partition, broadcast back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize


def number_rows(
    df: DataFrame, order_cols: list[str], start: int, id_col: str = "id"
) -> tuple[DataFrame, int]:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order_cols`` order.

    Returns the numbered rows and how many there are.
    """
    ranged = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), 33), 33)
    numbered = (
        ranged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (F.lit(start) + F.col("_off") + local).cast("long"))
        .drop("_mid", "_part", "_off")
    )
    return numbered, ranged.count()
