"""Bike-share trips: typed ingestion, rider ages, medians, histograms and time counts.

A trip is a distinct ``trip_id``; repeated rows are exact copies, so every job
first keeps one row per trip: it derives the few narrow values it needs (an
hour, an age) and takes distinct (trip id, value) pairs. That is one hash
aggregate that combines map-side, and only those pairs are shuffled. Times are
wall-clock and never pass through a time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.parse import age, digits_year, wallclock_time
from loupe.operators.aggregates import count_where, histogram, median_from_counts, running_total
from loupe.operators.ranking import exact_percentiles, running_totals, top_k
from loupe.sources.files import read_csv
from loupe.sources.tables import read_table

RAW_TRIP_SCHEMA = (
    "trip_id bigint, tripduration bigint, starttime string, stoptime string, start_station_id bigint, "
    "start_station_name string, start_station_latitude double, start_station_longitude double, "
    "end_station_id bigint, end_station_name string, end_station_latitude double, end_station_longitude double, "
    "bikeid bigint, usertype string, birth_year string, gender bigint"
)

AGE_QUANTILES = (0.25, 0.5, 0.75)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips from header CSV files under the declared schema (times and birth year as text)."""
    return read_csv(spark, path, RAW_TRIP_SCHEMA)


def distinct_trips(raw: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """One row per trip id, carrying only ``cols``.

    Rows sharing an id are identical, so values derived from them are too and
    distinct (id, values) rows are one per trip. Grouping on all columns keeps
    the hash aggregate (``first`` over strings would force a sort).
    """
    return raw.select("trip_id", *cols).distinct()


def typed_trips(raw: DataFrame) -> DataFrame:
    """Parsed trip table: start_ts, stop_ts, valid birth year, empty usertype as NULL."""
    return raw.select(
        "trip_id", "tripduration",
        wallclock_time("starttime").alias("start_ts"),
        wallclock_time("stoptime").alias("stop_ts"),
        "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude",
        "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
        "bikeid",
        F.when(F.col("usertype") != "", F.col("usertype")).alias("usertype"),
        digits_year("birth_year").alias("birth_year"),
        "gender",
    )


@dataclass
class IngestedTrips:
    trips: DataFrame
    quarantine: DataFrame


def ingest_bike_trips(raw: DataFrame) -> IngestedTrips:
    """One typed row per trip, and the trips whose start time is missing."""
    trips = typed_trips(raw).distinct()
    return IngestedTrips(trips, trips.where(F.col("start_ts").isNull()))


def write_trips(ingested: IngestedTrips, out_dir: str) -> None:
    """Write trips partitioned by start date (missing starts land in the default partition)
    and the quarantine beside them.

    Trips are first ranged by date and id, so a task writes into few folders and a busy
    date can span several tasks.
    """
    dated = ingested.trips.withColumn("start_date", F.to_date("start_ts")).repartitionByRange("start_date", "trip_id")
    dated.write.mode("errorifexists").partitionBy("start_date").parquet(f"{out_dir}/trips")
    ingested.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def rider_ages(raw: DataFrame, as_of: int, where: Column | None = None) -> DataFrame:
    """Age of every trip with a valid birth year (one row per trip)."""
    rows = raw.where(where) if where is not None else raw
    year = digits_year("birth_year", "bigint")
    ages = distinct_trips(rows.where(year.isNotNull()), [age(year, as_of).alias("age")])
    return ages.select("age")


def age_counts(ages: DataFrame) -> DataFrame:
    """Trips per age."""
    return ages.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def median_age(raw: DataFrame, as_of: int = 2023, where: Column | None = None) -> DataFrame:
    """Exact median age over trips; computed from per-age counts, never from raw rows in one task."""
    counts = age_counts(rider_ages(raw, as_of, where))
    return median_from_counts(counts, "age", "n").select(
        F.col("median").cast("double").alias("median_age"), F.col("n").alias("n_trips")
    )


def approx_age_quantiles(raw: DataFrame, as_of: int = 2023, quantiles: Sequence[float] = AGE_QUANTILES,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate age quantiles (rank error about 1/accuracy of the rows), mergeable per partition."""
    ages = rider_ages(raw, as_of)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    got = ages.agg(F.percentile_approx("age", qs, accuracy).alias("ages"))
    return got.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("ages").alias("age"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.age").cast("bigint").alias("age")
    )


def cumulative_by_age(raw: DataFrame, as_of: int = 2023) -> DataFrame:
    """Trips per age with the running total and share; the ordered pass runs over distinct ages only."""
    counts = running_total(age_counts(rider_ages(raw, as_of)), "age", "n")
    everything = Window.partitionBy(F.lit(0))
    return counts.select("age", "n", "running", (F.col("running") / F.sum("n").over(everything)).alias("share"))


def starts(raw: DataFrame) -> DataFrame:
    """Distinct trips with a parsed start time: trip_id, start_ts."""
    parsed = raw.select("trip_id", wallclock_time("starttime").alias("start_ts")).where(F.col("start_ts").isNotNull())
    return parsed.distinct()


def trips_by_start_hour(raw: DataFrame) -> DataFrame:
    """Trips per written start hour (0-23); trips without a parsable start are left out."""
    return starts(raw).groupBy(F.hour("start_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def trips_by_weekday_hour(raw: DataFrame) -> DataFrame:
    """Trips per weekday (Monday 0) and written start hour."""
    return starts(raw).groupBy(F.weekday("start_ts").alias("weekday"), F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )


def trips_by_birth_year(raw: DataFrame) -> DataFrame:
    """Trips per birth year exactly as written; NULL and empty are left out."""
    trips = distinct_trips(raw, ["birth_year"])
    return trips.where(F.col("birth_year").isNotNull() & (F.col("birth_year") != "")).groupBy("birth_year").agg(
        F.count(F.lit(1)).alias("n")
    )


def trips_by_gender_code(raw: DataFrame) -> DataFrame:
    """Trips with gender code 1 and with code 2, in one pass."""
    trips = distinct_trips(raw, ["gender"])
    return count_where(trips, n_gender_1=F.col("gender") == 1, n_gender_2=F.col("gender") == 2)


def first_rider_per_day(raw: DataFrame) -> DataFrame:
    """Earliest trip of each written calendar date (ties to the lowest id) and its rider's birth year.

    Within a day the order (time of day, then trip id) packs exactly into one
    decimal: microseconds since midnight times 10^20 plus the id shifted to be
    non-negative. ``min_by`` over that key is a hash aggregate that combines
    map-side, so a busy day costs one partial row per task and nothing is
    sorted. Copies of a trip share their key and their values.
    """
    start = wallclock_time("starttime")
    trips = raw.select(
        "trip_id", start.alias("start_ts"), digits_year("birth_year").alias("birth_year")
    ).where(F.col("start_ts").isNotNull())
    micros_of_day = (
        (F.hour("start_ts") * 3600 + F.minute("start_ts") * 60).cast("decimal(38,0)") * 1_000_000
        + F.date_part(F.lit("SECOND"), F.col("start_ts")) * 1_000_000
    ).cast("decimal(38,0)")
    shifted_id = F.col("trip_id").cast("decimal(38,0)") + F.lit(Decimal(2**63))
    order_key = (micros_of_day * F.lit(Decimal(10**20)) + shifted_id).cast("decimal(38,0)")
    keyed = trips.select(F.to_date("start_ts").alias("day"), order_key.alias("_key"), "trip_id", "start_ts", "birth_year")
    return keyed.groupBy("day").agg(
        F.min_by("trip_id", "_key").alias("trip_id"),
        F.min_by("start_ts", "_key").alias("start_ts"),
        F.min_by("birth_year", "_key").alias("birth_year"),
    )


def top_start_stations(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k start stations with most trips; ties to the lower station id."""
    trips = distinct_trips(raw, ["start_station_id", "start_station_name"])
    # the name is constant per station id, so grouping on both keeps one row per station
    counts = trips.groupBy("start_station_id", "start_station_name").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("start_station_id")])
    return ranked.select(F.col("rank").cast("int"), "start_station_id", "start_station_name", "n")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def bikes_in_use(raw: DataFrame) -> DataFrame:
    """Starts, stops and bikes on the road at every instant at which a trip starts or stops.

    Trips need both times and a stop after the start. A bike is in use up to, but not including, its stop.
    """
    times = distinct_trips(raw, [wallclock_time("starttime").alias("start"), wallclock_time("stoptime").alias("stop")]).where("stop > start")
    ends = F.array(F.struct(F.col("start").alias("instant"), F.lit(1).alias("step")), F.struct(F.col("stop").alias("instant"), F.lit(-1).alias("step")))
    steps = times.select(F.inline(ends)).groupBy("instant").agg(
        F.count_if(F.col("step") == 1).alias("starts"), F.count_if(F.col("step") == -1).alias("stops"), F.sum("step").alias("change")
    )
    return running_totals(steps, "instant", {"change": "in_use"}).select("instant", "starts", "stops", "in_use")


def trip_duration_percentiles(raw: DataFrame) -> DataFrame:
    """Exact percentiles 1 to 99 of trip duration in seconds, each a duration that occurs, and the number of trips."""
    found = exact_percentiles(distinct_trips(raw, [F.col("tripduration").alias("seconds")]), "seconds")
    return found.select("p", "seconds", F.col("n").alias("n_trips"))


def run_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes_in_use(read_table(spark, data_dir, "bike_trips"))


def run_trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_percentiles(read_table(spark, data_dir, "bike_trips"))


def run_ingest_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_bike_trips(_raw(spark, data_dir)).trips


def run_quarantined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_bike_trips(_raw(spark, data_dir)).quarantine


def run_median_rider_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_age(_raw(spark, data_dir), 2023)


def run_median_subscriber_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_age(_raw(spark, data_dir), 2023, F.col("usertype") == "Subscriber")


def run_approx_rider_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_age_quantiles(_raw(spark, data_dir), 2023)


def run_rider_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_counts(rider_ages(_raw(spark, data_dir), 2015))


def run_rider_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(rider_ages(_raw(spark, data_dir), 2023), "age", 30, 20, 90)


def run_cumulative_trips_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_by_age(_raw(spark, data_dir), 2023)


def run_trips_by_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_start_hour(_raw(spark, data_dir))


def run_trips_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_weekday_hour(_raw(spark, data_dir))


def run_trips_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_birth_year(_raw(spark, data_dir))


def run_trips_by_gender_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_gender_code(_raw(spark, data_dir))


def run_first_rider_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rider_per_day(_raw(spark, data_dir))


def run_top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_start_stations(_raw(spark, data_dir))


# Equivalent DuckDB SQL for the jobs above.
def _ts(col: str) -> str:
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    us = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})"
    return (
        f"CASE WHEN regexp_full_match({col}, '{iso}') THEN TRY_CAST({col} AS TIMESTAMP) "
        f"WHEN regexp_full_match({col}, '{us}') THEN TRY_CAST(regexp_extract({col}, '{us}', 3) || '-' || "
        f"lpad(regexp_extract({col}, '{us}', 1), 2, '0') || '-' || lpad(regexp_extract({col}, '{us}', 2), 2, '0') "
        f"|| ' ' || regexp_extract({col}, '{us}', 4) AS TIMESTAMP) END"
    )


_YEAR = "CASE WHEN regexp_full_match(birth_year, '[0-9]+') THEN TRY_CAST(birth_year AS INTEGER) END"
_TRIPS = f"""
WITH d AS (SELECT DISTINCT * FROM bike_trips),
t AS (SELECT *, {_ts('starttime')} AS start_ts, {_ts('stoptime')} AS stop_ts, {_YEAR} AS valid_year FROM d)
"""

# The start of a query over distinct trips with a start time.
STARTED_TRIPS_SQL = _TRIPS + ", started AS (SELECT * FROM t WHERE start_ts IS NOT NULL)"

INGEST_BIKE_TRIPS_SQL = _TRIPS + """
SELECT trip_id, tripduration, start_ts, stop_ts, start_station_id, start_station_name, start_station_latitude,
       start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude,
       bikeid, nullif(usertype, '') AS usertype, valid_year AS birth_year, gender
FROM t
"""

MEDIAN_RIDER_AGE_SQL = _TRIPS + """
SELECT median(2023 - valid_year)::DOUBLE AS median_age, count(*)::BIGINT AS n_trips FROM t WHERE valid_year IS NOT NULL
"""

MEDIAN_SUBSCRIBER_AGE_SQL = _TRIPS + """
SELECT median(2023 - valid_year)::DOUBLE AS median_age, count(*)::BIGINT AS n_trips
FROM t WHERE valid_year IS NOT NULL AND usertype = 'Subscriber'
"""

RIDER_AGE_COUNTS_SQL = _TRIPS + """
SELECT (2015 - valid_year)::BIGINT AS age, count(*)::BIGINT AS n FROM t WHERE valid_year IS NOT NULL GROUP BY 1
"""

RIDER_AGE_HISTOGRAM_SQL = _TRIPS + """
, a AS (SELECT 2023 - valid_year AS age FROM t WHERE valid_year IS NOT NULL),
b AS (SELECT least(29, (age - 20) * 30 // 70) AS bin, count(*) AS n FROM a WHERE age BETWEEN 20 AND 90 GROUP BY 1)
SELECT g.bin::INTEGER AS bin, 20 + g.bin * 70 / 30 AS lo, 20 + (g.bin + 1) * 70 / 30 AS hi, coalesce(n, 0)::BIGINT AS n
FROM range(30) g(bin) LEFT JOIN b USING (bin)
"""

CUMULATIVE_TRIPS_BY_AGE_SQL = _TRIPS + """
, c AS (SELECT (2023 - valid_year)::BIGINT AS age, count(*) AS n FROM t WHERE valid_year IS NOT NULL GROUP BY 1)
SELECT age, n::BIGINT AS n, (sum(n) OVER (ORDER BY age))::BIGINT AS running, sum(n) OVER (ORDER BY age) / sum(n) OVER () AS share
FROM c
"""

TRIPS_BY_START_HOUR_SQL = _TRIPS + """
SELECT hour(start_ts)::INTEGER AS hour, count(*)::BIGINT AS n FROM t WHERE start_ts IS NOT NULL GROUP BY 1
"""

TRIPS_BY_WEEKDAY_HOUR_SQL = _TRIPS + """
SELECT (isodow(start_ts) - 1)::INTEGER AS weekday, hour(start_ts)::INTEGER AS hour, count(*)::BIGINT AS n
FROM t WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""

TRIPS_BY_BIRTH_YEAR_SQL = _TRIPS + """
SELECT birth_year, count(*)::BIGINT AS n FROM t WHERE birth_year IS NOT NULL AND birth_year <> '' GROUP BY 1
"""

TRIPS_BY_GENDER_CODE_SQL = _TRIPS + """
SELECT count_if(gender = 1)::BIGINT AS n_gender_1, count_if(gender = 2)::BIGINT AS n_gender_2 FROM t
"""

FIRST_RIDER_PER_DAY_SQL = _TRIPS + """
SELECT day, trip_id, start_ts, birth_year FROM (
  SELECT CAST(start_ts AS DATE) AS day, trip_id, start_ts, valid_year AS birth_year,
         row_number() OVER (PARTITION BY CAST(start_ts AS DATE) ORDER BY start_ts, trip_id) AS rk
  FROM t WHERE start_ts IS NOT NULL) WHERE rk = 1
"""

TOP_START_STATIONS_SQL = _TRIPS + """
, c AS (SELECT start_station_id, min(start_station_name) AS start_station_name, count(*) AS n FROM t GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, start_station_id, start_station_name, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, start_station_id) AS rk FROM c) WHERE rk <= 10
"""

QUARANTINED_TRIPS_SQL = INGEST_BIKE_TRIPS_SQL.replace("FROM t\n", "FROM t WHERE start_ts IS NULL\n")

BIKES_IN_USE_SQL = _TRIPS + """
, e AS (SELECT start_ts AS instant, 1 AS step FROM t WHERE stop_ts > start_ts UNION ALL SELECT stop_ts, -1 FROM t WHERE stop_ts > start_ts),
g AS (SELECT instant, count(*) FILTER (step = 1)::BIGINT AS starts, count(*) FILTER (step = -1)::BIGINT AS stops FROM e GROUP BY instant)
SELECT instant, starts, stops, (sum(starts - stops) OVER (ORDER BY instant))::BIGINT AS in_use FROM g
"""

TRIP_DURATION_PERCENTILES_SQL = _TRIPS + """
, r AS (SELECT tripduration, row_number() OVER (ORDER BY tripduration) AS i, count(*) OVER () AS n FROM t)
SELECT p::INTEGER AS p, min(tripduration)::BIGINT AS seconds, any_value(n)::BIGINT AS n_trips
FROM range(1, 100) s(p) JOIN r ON 100 * i >= p * n GROUP BY p
"""
