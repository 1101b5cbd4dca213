"""Property checks against brute-force Python on small generated inputs."""

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loupe.operators.aggregates import histogram, lower_median_from_counts, median_from_counts
from loupe.operators.clustering import center_stats, lloyd_kmeans
from loupe.operators.sampling import sample_n, split_by_key
from loupe.plans import reviews
from loupe.streaming import feed

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=-5, max_value=120), min_size=1, max_size=60))
def test_medians_match_brute_force(spark, values):
    counts = spark.createDataFrame([(v,) for v in values], "v bigint").groupBy("v").count()
    assert median_from_counts(counts, "v", "count").first()["median"] == statistics.median(values)
    ordered = sorted(values)
    lower = next(s for s in ordered if 2 * sum(1 for x in values if x <= s) >= len(values))
    assert lower_median_from_counts(counts, "v", "count").first()["v"] == lower


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=120), max_size=60))
def test_histogram_counts_sum_to_in_range_rows(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    bins = {r.bin: r.n for r in histogram(df, "age", 30, 20, 90).collect()}
    assert len(bins) == 30 and sum(bins.values()) == sum(1 for a in ages if 20 <= a <= 90)
    for a in ages:
        if 20 <= a <= 90:
            assert bins[min(29, (a - 20) * 30 // 70)] > 0


def test_split_is_disjoint_and_complete(spark):
    df = spark.range(3000).select(F.format_string("id%d", "id").alias("review_id"))
    sides = split_by_key(df, "review_id", (0.7, 0.3), 1000)
    assert sides.count() == 3000 and sides.select("review_id").distinct().count() == 3000
    share = sides.where(F.col("side") == "test").count() / 3000
    assert abs(share - 0.3) < 0.03


def test_sample_is_exact_and_partition_free(spark):
    df = spark.range(5000).withColumnRenamed("id", "point_id")
    a = sorted(r.point_id for r in sample_n(df, 100, "point_id", 1).collect())
    b = sorted(r.point_id for r in sample_n(df.repartition(13), 100, "point_id", 1).collect())
    assert a == b and len(set(a)) == 100


@SETTINGS
@given(st.lists(st.text(alphabet="ab c.,!'é", max_size=12), min_size=1, max_size=20))
def test_batch_counts_sum_to_token_count(spark, texts):
    import datetime as dt
    import re

    rows = [(i, dt.datetime(2017, 6, 5, 0, 0, i % 30), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, feed.FEED_SCHEMA)
    total = feed.feed_word_counts(df).agg(F.sum("n")).first()[0] or 0
    pattern = re.compile(r"[\w']+|[.,!?;]")
    assert total == sum(len(pattern.findall(t)) for t in texts)


def test_results_survive_repartitioning(spark, sf01):
    lines = spark.read.parquet(sf01 + "/review_lines.parquet")
    stop = spark.read.parquet(sf01 + "/stop_words.parquet")
    a = reviews.top_words(reviews.rated_reviews(lines), stop).collect()
    b = reviews.top_words(reviews.rated_reviews(lines.repartition(11)), stop).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_lloyd_squared_error_never_rises(spark, sf01):
    pts = spark.read.parquet(sf01 + "/points.parquet")
    centers = [(1, [0.0, 0.0]), (2, [1.0, 1.0])]
    previous = math.inf
    for _ in range(6):
        stats = {r.center_id: r for r in center_stats(pts, centers).collect()}
        sq = sum(r.squared_error for r in stats.values())
        assert sq <= previous + 1e-6
        previous = sq
        centers = [(c, [stats[c].mean_x, stats[c].mean_y] if c in stats else xy) for c, xy in centers]
    assert lloyd_kmeans(pts, k=2).rounds >= 1


@SETTINGS
@given(st.lists(st.text(max_size=6), min_size=1, max_size=40))
def test_sorted_positions_follow_code_points(spark, lines):
    from loupe.plans.books import sorted_unique_lines

    df = spark.createDataFrame([("b", i, t) for i, t in enumerate(lines)], "book_id string, line_no bigint, line string")
    got = {r.line: r.pos for r in sorted_unique_lines(df.repartition(3)).collect()}
    expected = {t: i + 1 for i, t in enumerate(sorted(set(lines)))}
    assert got == expected


def test_sample_is_the_top_k_by_hash_and_keeps_null_keys(spark):
    from loupe.operators import sampling

    df = spark.range(20000).withColumnRenamed("id", "point_id").repartition(7)
    df = df.union(spark.sql("select cast(null as bigint) as point_id"))
    least = df.orderBy(sampling.hash_unit("point_id", 5), "point_id").limit(3000)
    found = sampling.sample_n(df, 3000, "point_id", 5)
    assert found.count() == 3000 and found.exceptAll(least).count() == 0


@SETTINGS
@given(st.lists(st.floats(min_value=0, max_value=120, allow_nan=False), max_size=40))
def test_fractional_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "age double")
    bins = {r.bin: r.n for r in histogram(df, "age", 30, 20, 90).collect()}
    expected = [0] * 30
    for v in values:
        if 20 <= v <= 90:
            expected[min(29, math.floor((v - 20) * 30 / 70))] += 1
    assert [bins[b] for b in range(30)] == expected


def test_split_rows_random_and_keyed(spark):
    from loupe.operators.sampling import split_rows

    df = spark.range(2000).select(F.col("id"), F.format_string("k%d", F.col("id") % 500).alias("k"))
    parts = split_rows(df, (0.7, 0.3), seed=1000)
    assert sum(p.count() for p in parts) == 2000
    keyed = split_rows(df, (0.7, 0.3), seed=1000, key="k")
    sides = [set(r.k for r in p.select("k").distinct().collect()) for p in keyed]
    assert sum(p.count() for p in keyed) == 2000 and not (sides[0] & sides[1])
