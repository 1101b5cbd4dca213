"""Bike stations: trips between pairs of them, daily balance, and bikes moved without a ride.

Rows that share a ``trip_id`` are copies, so each job first keeps one narrow row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.parse import wallclock_time
from loupe.operators.ranking import number_rows
from loupe.plans.trips import _TRIPS, distinct_trips
from loupe.sources.tables import read_table


def station_pair_counts(raw: DataFrame) -> DataFrame:
    """Trips for each start and end station, ranked from the busiest pair on; direction matters."""
    pairs = ["start_station_id", "end_station_id"]
    counts = distinct_trips(raw, pairs).groupBy(*pairs).agg(F.count("*").alias("n"))
    return number_rows(counts, [F.col("n").desc(), *pairs], "rank").select("rank", *pairs, "n")


def station_daily_balance(raw: DataFrame) -> DataFrame:
    """Departures and arrivals of each station and day, their difference and its running sum.

    A trip without a start (or stop) time is left out at that end alone. The running sum runs
    over one row per day of a station, never over trips.
    """
    times = [wallclock_time("starttime").alias("left"), wallclock_time("stoptime").alias("reached")]
    trips = distinct_trips(raw, ["start_station_id", "end_station_id", *times])
    left = F.struct(F.col("start_station_id").alias("station_id"), F.to_date("left").alias("day"), F.lit(-1).alias("step"))
    reached = F.struct(F.col("end_station_id").alias("station_id"), F.to_date("reached").alias("day"), F.lit(1).alias("step"))
    moves = trips.select(F.inline(F.array(left, reached))).where("day is not null")
    days = moves.groupBy("station_id", "day").agg(
        F.count_if(F.col("step") < 0).alias("departures"), F.count_if(F.col("step") > 0).alias("arrivals"), F.sum("step").alias("net")
    )
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_net", F.sum("net").over(so_far))


def bike_relocations(raw: DataFrame) -> DataFrame:
    """Trips that start at another station than the one where the bike's previous trip ended.

    Trips are ordered by start time, then id; those without a start time are left out.
    """
    start = wallclock_time("starttime").alias("start")
    trips = distinct_trips(raw, ["bikeid", "start_station_id", "end_station_id", start]).where("start is not null")
    order = Window.partitionBy("bikeid").orderBy("start", "trip_id")
    before = F.lag(F.struct("trip_id", "end_station_id")).over(order)
    return trips.withColumn("before", before).where("before.end_station_id != start_station_id").select(
        "trip_id",
        "bikeid",
        F.col("before.trip_id").alias("prev_trip_id"),
        F.col("before.end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
    )


def run_station_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_pair_counts(read_table(spark, data_dir, "bike_trips"))


def run_station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_daily_balance(read_table(spark, data_dir, "bike_trips"))


def run_bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_relocations(read_table(spark, data_dir, "bike_trips"))


# Equivalent DuckDB SQL for the jobs above.
STATION_PAIR_COUNTS_SQL = _TRIPS + """
SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_id, end_station_id) AS rank, start_station_id, end_station_id, count(*) AS n
FROM t GROUP BY start_station_id, end_station_id
"""

STATION_DAILY_BALANCE_SQL = _TRIPS + """
, m AS (SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS day, 1 AS departures, 0 AS arrivals FROM t WHERE start_ts IS NOT NULL
        UNION ALL SELECT end_station_id, CAST(stop_ts AS DATE), 0, 1 FROM t WHERE stop_ts IS NOT NULL),
b AS (SELECT station_id, day, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals FROM m GROUP BY 1, 2)
SELECT *, arrivals - departures AS net, (sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day))::BIGINT AS running_net FROM b
"""

BIKE_RELOCATIONS_SQL = _TRIPS + """
, o AS (SELECT trip_id, bikeid, lag(trip_id) OVER w AS prev_trip_id, lag(end_station_id) OVER w AS from_station_id, start_station_id AS to_station_id
        FROM t WHERE start_ts IS NOT NULL WINDOW w AS (PARTITION BY bikeid ORDER BY start_ts, trip_id))
SELECT * FROM o WHERE from_station_id <> to_station_id
"""
