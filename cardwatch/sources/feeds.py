"""The landing folder and the transaction feed.

Routing works on a listing of file paths (a table, or ``binaryFile`` metadata when the
files are really there).  Transaction lines arrive as text; ``parse_lines`` types them
once and ``valid_transactions`` / ``rejected_transactions`` split the result so that
every line lands in exactly one of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import amount_of, batch_date_of, file_name_of, name_date_of, trans_ts_of

BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` (any depth) as ``path, size_bytes, modified_ts``.

    File contents are never selected, so only metadata is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts"),
        )
    )


def feed_of(name: F.Column) -> F.Column:
    """Feed of a file by its base name; case-sensitive, first match wins, NULL = ignore."""
    return (
        F.when(name.endswith(".txt"), F.lit(schemas.FEED_TRANSACTIONS))
        .when(name.startswith("terminals_"), F.lit(schemas.FEED_TERMINALS))
        .when(name.startswith("passport_blacklist_"), F.lit(schemas.FEED_BLACKLIST))
    )


def route_feeds(listing: DataFrame, path_col: str = "path", keep: tuple[str, ...] = ()) -> DataFrame:
    """Route landed files to their feed by name, with the business date the name carries.

    Returns ``path, file_name, feed, batch_date`` for routed files only; other files
    (readme, lock files, backups, upper-case names) give no row.  ``batch_date`` is NULL
    when the name carries no valid date.  ``keep`` names columns of the listing to keep.
    """
    name = file_name_of(F.col(path_col))
    return (
        listing.select(F.col(path_col).alias("path"), name.alias("file_name"), *keep)
        .withColumn("feed", feed_of(F.col("file_name")))
        .where(F.col("feed").isNotNull())
        .withColumn("batch_date", name_date_of(F.col("file_name")))
    )


def read_transaction_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ';'-delimited transaction files by position with an all-text schema.

    The header line of each file is skipped and its text ignored; ``source_file`` is the
    path of the file each line came from.
    """
    return (
        spark.read.schema(schemas.TRANSACTION_LINE)
        .option("sep", ";")
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(paths if isinstance(paths, str) else list(paths))
        .select(F.col("_metadata.file_path").alias("source_file"), *schemas.TRANSACTION_LINE.names)
    )


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add parsed ``ts``, ``amount`` and ``batch_date`` to raw transaction lines.

    Time and amount come from a generator: as plain columns they would be parsed once for a filter on
    them and again for the result.
    """
    parsed = F.struct(trans_ts_of("trans_date").alias("ts"), amount_of("amt").alias("amount"))
    return raw.select("*", F.inline(F.array(parsed))).withColumn("batch_date", batch_date_of("source_file"))


def valid_transactions(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed transactions: lines whose time and amount both parse.

    Identifiers and codes are copied verbatim (case, spaces, leading zeros and NULLs
    kept); ``trans_date`` and ``amt`` are the parsed values.
    """
    cols = [
        "trans_id",
        F.col("ts").alias("trans_date"),
        F.col("amount").alias("amt"),
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
        "batch_date",
    ]
    if keep_source:
        cols = ["source_file"] + cols
    return parse_lines(raw).where(F.col("ts").isNotNull() & F.col("amount").isNotNull()).select(*cols)


def rejected_transactions(raw: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with their raw text and the reason.

    ``bad_date`` when the time is NULL or invalid, otherwise ``bad_amount``.
    """
    return (
        parse_lines(raw)
        .where(F.col("ts").isNull() | F.col("amount").isNull())
        .select(
            "source_file",
            "trans_id",
            "trans_date",
            "amt",
            F.when(F.col("ts").isNull(), F.lit(BAD_DATE)).otherwise(F.lit(BAD_AMOUNT)).alias("reason"),
            "batch_date",
        )
    )
