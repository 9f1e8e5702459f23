"""Writing tables: partition replacement, dimension refresh and versioned tables.

Parquet has no UPDATE or MERGE, and overwriting a folder that the same plan reads
destroys it.  So:

* facts and the report are partitioned by date; a rerun of a date replaces that date's
  partition and nothing else, also when it has no rows any more;
* dimensions and the terminal history are *versioned* tables: each change writes a new folder
  and then appends one row to the table's commit log; readers take the latest committed folder,
  so a failed write is never seen and the version being read is never overwritten;
* a dimension's key is checked before its new version is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.checks import duplicate_keys


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing exactly the partitions it contains (dynamic overwrite).

    The ``rebalance`` hint clusters rows by partition value so each partition gets few
    files, while adaptive execution still splits a partition value too large for one
    task.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, column: str, values: Sequence[dt.date]) -> None:
    """Write ``df`` so that the partitions ``values`` hold its rows only, or none where it has none.

    Partitions of other values in ``df`` are replaced as well; those it does not name stay.
    """
    def overwrite(rows: DataFrame, value: dt.date) -> None:
        rows.drop(column).hint("rebalance").write.mode("overwrite").parquet(f"{path}/{column}={value}")

    if len(values) == 1:
        overwrite(df.where(F.col(column) == F.lit(values[0])), values[0])
        return
    stored = read_or_none(df.sparkSession, path, df.schema) if values else None
    if stored is not None:
        for row in stored.where(F.col(column).isin(list(values))).select(column).distinct().collect():
            overwrite(stored.limit(0), row[0])
    write_partitions(df, path, [column])


# Conditions that Spark raises where nothing has been written yet.
_NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None where there is none yet; other failures are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in _NO_TABLE:
            return None
        raise


class KeyViolation(ValueError):
    """A table's primary key is repeated or NULL."""


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version_ts", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("next_id", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("settled_path", T.StringType()),
    ]
)


@dataclass
class VersionedTable:
    """A table whose every version is a folder of its own, listed in a commit log.

    Rows that no later version changes can be committed as *settled*: they are written once and
    belong to every later version as well.
    """

    spark: SparkSession
    root: str

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def latest(self) -> tuple[dt.datetime, str, int] | None:
        """``(version_ts, path, next_id)`` of the last committed version, or None.

        ``path`` holds the version's rows that are not settled.
        """
        log = read_or_none(self.spark, self.log_path, _LOG_SCHEMA)
        if log is None:
            return None
        row = log.orderBy(F.col("version_ts").desc(), F.col("committed_at").desc()).first()
        return (row["version_ts"], row["path"], row["next_id"]) if row else None

    def read_latest(self) -> DataFrame | None:
        """All rows of the last committed version, or None."""
        last = self.latest()
        if last is None:
            return None
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        settled = [r[0] for r in log.where(F.col("settled_path").isNotNull()).select("settled_path").collect()]
        return self.spark.read.parquet(last[1], *settled)

    def commit(self, df: DataFrame, version_ts: dt.datetime, next_id: int = 1, settled: DataFrame | None = None) -> str:
        """Write ``df`` as a new version stamped ``version_ts`` and record it in the log.

        ``next_id`` is the first surrogate id the next version may use; ``settled`` are further rows of
        this version, which all later ones keep.
        """
        path = f"{self.root}/v_{version_ts:%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        settled_path = None
        if settled is not None:
            settled_path = f"{path}_settled"
            settled.write.mode("errorifexists").parquet(settled_path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(version_ts, path, next_id, now, settled_path)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return path


def refresh_dimension(df: DataFrame, table: VersionedTable, key: list[str]) -> DataFrame:
    """Make ``df`` the dimension's new version, once ``key`` proves unique and never NULL; return it.

    Where the key is violated, the version before stays the latest.
    """
    bad = duplicate_keys(df, key).limit(5).collect()
    if bad:
        raise KeyViolation(f"key {key} of {table.root} is repeated or NULL: {[tuple(r) for r in bad]}")
    table.commit(df, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return table.read_latest()
