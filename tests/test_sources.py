import os

from pyspark.sql import functions as F

from loupe.operators.ranking import number_rows


def test_number_rows_spans_partitions(spark):
    words = spark.range(5000).select(F.format_string("w%05d", (F.col("id") * 7919) % 5000).alias("line")).repartition(9)
    got = number_rows(words, ["line"], "pos").collect()
    ordered = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, 5001))
    assert [r.line for r in ordered] == sorted(r.line for r in got)


def test_first_per_group_generic(spark):
    from loupe.operators.ranking import first_per_group

    df = spark.createDataFrame([("a", 2, 10, "x"), ("a", 1, 20, "y"), ("a", 1, 5, "z"), ("b", 3, 1, "w")],
                               "g string, t bigint, id bigint, v string")
    got = {r.g: (r.t, r.id, r.v) for r in first_per_group(df, ["g"], ["t", "id"], ["v"]).collect()}
    assert got == {"a": (1, 5, "z"), "b": (3, 1, "w")}
