from loupe.plans import trip_table
from loupe.plans.trips import RAW_TRIP_SCHEMA


def trip(number, start):
    return (number, 60, start, None, 1, "A", 0.0, 0.0, 2, "B", 0.0, 0.0, 5, "", "1980", 1)


def files(path):
    return {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_deliveries_overlap_and_repeat(spark, tmp_path):
    path = tmp_path / "trips"
    first = [trip(1, "2016-11-01 08:00:00"), trip(2, "11/2/2016 09:00:00"), trip(2, "11/2/2016 09:00:00"), trip(3, None), trip(4, "soon")]
    second = [trip(2, "11/2/2016 09:00:00"), trip(5, "2016-11-02 10:00:00.25"), trip(6, "2016-11-03 00:00:00"), trip(6, "2016-11-03 00:00:00")]
    first, second = (spark.createDataFrame(rows, RAW_TRIP_SCHEMA) for rows in (first, second))
    trip_table.store_trips(first, str(path), "one")
    stored = files(path)
    for _ in range(2):
        trip_table.merge_trips(second, str(path), "two")
        table = trip_table.read_trip_table(spark, str(path))
        got = {str(r.day): tuple(r)[1:] for r in trip_table.trips_added_by_day(table, "two").collect()}
        assert got == {"2016-11-01": (1, 0, 1), "2016-11-02": (1, 1, 2), "2016-11-03": (0, 1, 1)}
    merged = files(path)
    assert stored.items() <= merged.items()
    assert len([p for p in merged if p.parent.name == "start_date=2016-11-01"]) == 1
    trip_table.merge_trips(second.where("false"), str(path), "three")
    assert files(path) == merged
