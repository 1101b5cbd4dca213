import math

import pytest
from pyspark.sql import functions as F

from loupe.plans import trips
from tests.compare import assert_same, duck_rows

CASES = [
    ("run_ingest_bike_trips", "INGEST_BIKE_TRIPS_SQL"),
    ("run_median_rider_age", "MEDIAN_RIDER_AGE_SQL"),
    ("run_median_subscriber_age", "MEDIAN_SUBSCRIBER_AGE_SQL"),
    ("run_rider_age_counts", "RIDER_AGE_COUNTS_SQL"),
    ("run_rider_age_histogram", "RIDER_AGE_HISTOGRAM_SQL"),
    ("run_cumulative_trips_by_age", "CUMULATIVE_TRIPS_BY_AGE_SQL"),
    ("run_trips_by_start_hour", "TRIPS_BY_START_HOUR_SQL"),
    ("run_trips_by_weekday_hour", "TRIPS_BY_WEEKDAY_HOUR_SQL"),
    ("run_trips_by_birth_year", "TRIPS_BY_BIRTH_YEAR_SQL"),
    ("run_trips_by_gender_code", "TRIPS_BY_GENDER_CODE_SQL"),
    ("run_first_rider_per_day", "FIRST_RIDER_PER_DAY_SQL"),
    ("run_top_start_stations", "TOP_START_STATIONS_SQL"),
    ("run_quarantined_trips", "QUARANTINED_TRIPS_SQL"),
    ("run_bikes_in_use", "BIKES_IN_USE_SQL"),
    ("run_trip_duration_percentiles", "TRIP_DURATION_PERCENTILES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_equivalent_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert assert_same(getattr(trips, job)(spark, d), getattr(trips, sql), d) > 0


def test_approx_quantiles_within_one_percent_of_rank(spark, sf01, odd):
    for d in (sf01, odd):
        got = {r.q: r.age for r in trips.run_approx_rider_age_quantiles(spark, d).collect()}
        _, rows = duck_rows(trips._TRIPS + " SELECT 2023 - valid_year FROM t WHERE valid_year IS NOT NULL ORDER BY 1", d)
        ages = [r[0] for r in rows]
        n = len(ages)
        for q, a in got.items():
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ages) if v == a]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_medians_and_bins(spark):
    from loupe.operators.aggregates import histogram, lower_median_from_counts, median_from_counts

    vals = spark.createDataFrame([(1,), (2,), (5,), (9,)], "v bigint").groupBy("v").count()
    assert median_from_counts(vals, "v", "count").first()["median"] == 3.5
    assert lower_median_from_counts(vals, "v", "count").first()["v"] == 2
    ages = spark.createDataFrame([(19,), (20,), (27,), (90,), (91,)], "age bigint")
    bins = {r.bin: r.n for r in histogram(ages, "age", 30, 20, 90).collect()}
    assert len(bins) == 30 and bins[0] == 1 and bins[3] == 1 and bins[29] == 1 and sum(bins.values()) == 3


def test_time_parsing_keeps_written_hour(spark):
    from loupe.functions.parse import wallclock_time

    rows = [("2016-03-13 02:30:00",), ("3/13/2016 02:30:00",), ("2016-01-01 06:03:01.1234",), ("2016-02-30 01:00:00",),
            ("",), (None,), ("2016-01-01",)]
    df = spark.createDataFrame(rows, "s string").select(wallclock_time("s").alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0].hour == 2 and got[1].hour == 2 and got[1].month == 3 and got[2].microsecond == 123400
    assert got[3:] == [None, None, None, None]


def test_first_rider_ties_go_to_lower_id(spark):
    rows = [(5, "2016-01-01 08:00:00", "1980"), (3, "2016-01-01 08:00:00", "1970"), (1, "2016-01-01 09:00:00", "1990"),
            (3, "2016-01-01 08:00:00", "1970")]
    raw = spark.createDataFrame(rows, "trip_id bigint, starttime string, birth_year string")
    got = trips.first_rider_per_day(raw).collect()
    assert [(r.trip_id, r.birth_year) for r in got] == [(3, 1970)]


def test_ingest_writes_partitions(spark, tmp_path):
    raw = spark.read.parquet(__import__("os").environ["TEST_DATA_DIR"] + "/sf0.001/bike_trips.parquet")
    ing = trips.ingest_bike_trips(raw)
    out = str(tmp_path / "trips")
    trips.write_trips(ing, out)
    back = spark.read.parquet(out + "/trips")
    assert back.count() == raw.select("trip_id").distinct().count()
    assert spark.read.parquet(out + "/quarantine").where(F.col("start_ts").isNotNull()).count() == 0


def test_first_rider_orders_fractions_and_negative_ids(spark):
    rows = [(1, "2016-01-01 08:00:00.5", "1980"), (9, "2016-01-01 08:00:00.25", "1970"), (-5, "2016-01-02 23:59:59", None),
            (-7, "2016-01-02 23:59:59", "1990"), (3, "1/2/2016 00:00:01", "2000")]
    raw = spark.createDataFrame(rows, "trip_id bigint, starttime string, birth_year string")
    got = {str(r.day): (r.trip_id, r.birth_year) for r in trips.first_rider_per_day(raw).collect()}
    assert got == {"2016-01-01": (9, 1970), "2016-01-02": (3, 2000)}
    rows = [(-5, "2016-01-03 10:00:00", None), (-7, "2016-01-03 10:00:00", "1990")]
    raw = spark.createDataFrame(rows, "trip_id bigint, starttime string, birth_year string")
    assert [(r.trip_id, r.birth_year) for r in trips.first_rider_per_day(raw).collect()] == [(-7, 1990)]
