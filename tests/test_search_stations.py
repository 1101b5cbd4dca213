import pytest

from loupe.plans import search, stations
from tests.compare import assert_same

CASES = [
    (stations, "station_pair_counts"),
    (stations, "station_daily_balance"),
    (stations, "bike_relocations"),
    (search, "search_term_counts"),
    (search, "corpus_matched_parts"),
    (search, "rating_word_contrast"),
    (search, "corpus_pattern_matches"),
]


@pytest.mark.parametrize("module,job", CASES)
def test_matches_equivalent_sql(spark, sf01, odd, module, job):
    for d in (sf01, odd):
        assert_same(getattr(module, f"run_{job}")(spark, d), getattr(module, f"{job.upper()}_SQL"), d)


def test_stored_letter_runs_find_the_same_lines(spark, sf01):
    files = spark.read.parquet(f"{sf01}/topic_files.parquet")
    patterns = [*search.PATTERNS, search.Pattern(5, "Subject: .*", "Subject"), search.Pattern(6, "^$")]
    whole = search.corpus_pattern_matches(files, patterns).collect()
    found = search.corpus_pattern_matches(files, patterns, search.letter_runs(files)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, whole)) and {r.pattern_no for r in whole} >= {1, 5, 6}


def test_relocations_follow_start_times(spark):
    rows = [
        (3, 1, "2016-01-02 08:00:00.5", 7, 8),
        (4, 1, "2016-01-02 08:00:00", 5, 6),
        (1, 1, "1/1/2016 09:00:00", 5, 5),
        (1, 1, "1/1/2016 09:00:00", 5, 5),
        (2, 1, None, 9, 9),
        (5, 2, "2016-01-01 00:00:00", 1, 2),
    ]
    trips = spark.createDataFrame(rows, "trip_id long, bikeid long, starttime string, start_station_id long, end_station_id long")
    assert [tuple(r) for r in stations.bike_relocations(trips).collect()] == [(3, 1, 4, 6, 7)]


def test_terms_are_counted_in_lines_and_tokens(spark):
    lines = spark.createDataFrame([("hatehate whatever, Hate",), ("",), ("love hate",)], "line string")
    found = {r["term"]: (r["n_lines"], r["n_tokens"]) for r in search.search_term_counts(lines).collect()}
    assert found == {"love": (1, 1), "hate": (2, 3), "murder": (0, 0), "faith": (0, 0)}
    assert [tuple(r)[1:] for r in search.search_term_counts(lines.limit(0)).collect()] == [(0, 0)] * 4
