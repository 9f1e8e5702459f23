"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where a label has fewer; NULL labels are left out.

    A row is taken when the hash of its id falls below its label's share, so the choice is
    repeatable, needs no sort and never gathers the rows of a label in one task.  Only one
    count per label reaches the driver.
    """
    rows = rows.where(F.col(label_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not sizes:
        return rows
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_label / n))])
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < share[F.col(label_col)])
