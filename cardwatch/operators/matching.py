"""Passports that differ from a blacklisted one by a single character.

Comparing every client with every entry would take a cross join.  Instead each number gives its
deletion neighbourhood, the texts that are left when one character goes:

* two numbers that differ in one place are equal once that place is deleted from both;
* a number that has one character more than another equals it once that character is deleted.

So near pairs meet in an equality join, on as many keys as a number has characters, and only they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.fraud import listed_passports


def _neighbourhood(text: str, inserted: str, whole: str) -> Column:
    """Keys of a text: ``place`` tells which character was deleted, or which side has one more."""
    number = F.col(text)

    def without(i: Column) -> Column:
        return F.concat(F.substring(number, F.lit(1), i - 1), F.substring(number, i + 1, F.length(number)))

    def key(rest: Column, place: Column) -> Column:
        return F.struct(rest.alias("rest"), place.cast("string").alias("place"))

    places = F.when(F.length(number) > 0, F.sequence(F.lit(1), F.length(number))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(
        F.transform(places, lambda i: key(without(i), i)),
        F.transform(places, lambda i: key(without(i), F.lit(inserted))),
        F.array(key(number, F.lit(whole))),
    ))


def one_character_apart(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Pairs of distinct values of ``left_col`` and ``right_col`` that one insertion, deletion or replacement parts.

    Characters are Unicode code points; NULLs match nothing.
    """
    a = left.where(F.col(left_col).isNotNull()).select(left_col).distinct()
    b = right.where(F.col(right_col).isNotNull()).select(right_col).distinct()
    a = a.select(left_col, F.explode(_neighbourhood(left_col, "left longer", "right longer")).alias("key"))
    b = b.select(right_col, F.explode(_neighbourhood(right_col, "right longer", "left longer")).alias("key"))
    return a.join(b, "key").where(F.col(left_col) != F.col(right_col)).select(left_col, right_col).distinct()


def likely_blacklist_matches(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clients whose passport is one character away from a listed one.

    ``already_listed`` tells whether their own number is on the list as well.
    """
    listed = listed_passports(blacklist)
    near = one_character_apart(clients, listed.withColumnRenamed("passport_num", "listed_num"), "passport_num", "listed_num")
    known = listed.withColumn("already_listed", F.lit(True))
    return (
        clients.select("client_id", "passport_num")
        .join(near.join(known, "passport_num", "left"), "passport_num")
        .select("client_id", "passport_num", "listed_num", F.coalesce("already_listed", F.lit(False)).alias("already_listed"))
    )
