"""Consecutive ids assigned across partitions."""

from cardwatch.operators.ids import number_rows


def test_number_rows_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 2 as int) as kind", "format_string('T%05d', id) as key")
    numbered, n = number_rows(df.repartition(7), ["kind", "key"], 101)
    rows = sorted((r["id"], r["kind"], r["key"]) for r in numbered.collect())
    assert n == 5000
    assert [r[0] for r in rows] == list(range(101, 5101))
    assert [(r[1], r[2]) for r in rows] == sorted((r[1], r[2]) for r in rows)
