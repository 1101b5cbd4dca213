"""A stored trip table that grows by deliveries which may overlap.

The table has one folder for each start date and one row for each trip. The column ``delivery`` names the
delivery that brought a trip. Deliveries only ever add files, so the files of earlier ones stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.plans.trips import typed_trips

DATE = "start_date"


def _columns(trips: DataFrame) -> T.StructType:
    return T.StructType([*(f for f in trips.schema if f.name != DATE), T.StructField(DATE, T.DateType())])


def delivered_trips(raw: DataFrame, delivery: str) -> DataFrame:
    """Typed trips of a delivery, once each; those without a start time are left out."""
    started = typed_trips(raw).where("start_ts is not null").distinct()
    return started.withColumns({"delivery": F.lit(delivery), DATE: F.to_date("start_ts")})


def _add(trips: DataFrame, path: str, mode: str) -> None:
    # ranged by date and id: a task writes into few folders, and a busy date can span several tasks
    trips.repartitionByRange(DATE, "trip_id").write.mode(mode).partitionBy(DATE).parquet(path)


def store_trips(raw: DataFrame, path: str, delivery: str) -> None:
    """Start a table at ``path``, where nothing may be yet, with the trips of its first delivery."""
    _add(delivered_trips(raw, delivery), path, "errorifexists")


def merge_trips(raw: DataFrame, path: str, delivery: str) -> None:
    """Add the trips of a delivery that the table at ``path`` doesn't have yet.

    Only the dates of the delivery are read from the table. A merge that is run again, also after one that
    stopped midway, adds what is missing and repeats nothing.
    """
    trips = delivered_trips(raw, delivery)
    dates = [row[0] for row in trips.select(DATE).distinct().collect()]  # as many as days on the calendar
    if not dates:
        return
    stored = trips.sparkSession.read.schema(_columns(trips)).parquet(path).where(F.col(DATE).isin(dates))
    _add(trips.join(stored.select(DATE, "trip_id"), [DATE, "trip_id"], "left_anti"), path, "append")


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def trips_added_by_day(table: DataFrame, delivery: str) -> DataFrame:
    """Per start date: trips that were there before ``delivery``, those it added, and all."""
    added = F.count_if(F.col("delivery") == delivery)
    total = F.count(F.lit(1))
    return table.groupBy(F.col(DATE).alias("day")).agg((total - added).alias("n_before"), added.alias("n_added"), total.alias("n_trips"))
