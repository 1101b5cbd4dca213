import pytest

from loupe.plans import business
from tests.compare import assert_same

CASES = [
    ("run_business_states", "BUSINESS_STATES_SQL"),
    ("run_us_restaurants", "US_RESTAURANTS_SQL"),
    ("run_tag_cuisine", "TAG_CUISINE_SQL"),
    ("run_cuisines_found", "CUISINES_FOUND_SQL"),
    ("run_cuisine_review_stats", "CUISINE_REVIEW_STATS_SQL"),
    ("run_business_review_counts", "BUSINESS_REVIEW_COUNTS_SQL"),
    ("run_review_ids_by_business", "REVIEW_IDS_BY_BUSINESS_SQL"),
    ("run_ingest_business_reviews", "INGEST_BUSINESS_REVIEWS_SQL"),
    ("run_business_review_length_by_stars", "BUSINESS_REVIEW_LENGTH_BY_STARS_SQL"),
    ("run_top_words_by_stars", "TOP_WORDS_BY_STARS_SQL"),
    ("run_clean_reviews_for_training", "CLEAN_REVIEWS_FOR_TRAINING_SQL"),
    ("run_export_extreme_reviews", "EXPORT_EXTREME_REVIEWS_SQL"),
    ("run_conflicting_review_ids", "CONFLICTING_REVIEW_IDS_SQL"),
    ("run_unparsed_business_reviews", "UNPARSED_BUSINESS_REVIEWS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_equivalent_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert assert_same(getattr(business, job)(spark, d), getattr(business, sql), d) > 0


def test_cuisine_rule_order(spark):
    rows = [
        ("1", "Papa Pizza", "AZ", "Restaurants"),
        ("2", "Papa Pizza", "AZ", "Restaurants;Italian"),
        ("3", "pizza hut", "AZ", "Restaurants"),
        ("4", "Sushi Tacos", "AZ", "Restaurants"),
    ]
    df = spark.createDataFrame(rows, "business_id string, name string, state string, categories string")
    got = {r.business_id: r.cuisine for r in business.tag_cuisine(df).collect()}
    assert got == {"1": "African", "2": "Italian", "3": None, "4": "Japanese"}


def test_training_and_export_presets(spark):
    rows = [("a", None, "4", 0, 0, 0), ("b", None, "5", 0, 0, 0), ("c", "ok", " 4.0 ", 1, 1, 1), ("d", "x", "n/a", 1, 1, 1)]
    df = spark.createDataFrame(rows, "review_id string, text string, stars string, useful bigint, funny bigint, cool bigint")
    assert [r.review_id for r in business.clean_reviews_for_training(df).collect()] == ["c"]
    assert [(r.text, r.label) for r in business.extreme_reviews(df).collect()] == [(None, 5.0)]


def test_ingest_reports(spark, odd):
    raw = spark.read.parquet(odd + "/business_reviews.parquet")
    res = business.ingest_business_reviews(raw)
    assert res.reviews.count() == raw.distinct().count()
    conflicting = res.conflicting_ids.count()
    assert conflicting > 0
    bad = res.unparsed.collect()
    assert all(r.stars is not None or r.date is not None for r in bad)


def test_read_multiline_csv(spark, tmp_path):
    # made-up CSV with a quoted multi-line field holding doubled quotes
    p = tmp_path / "r.csv"
    p.write_text(
        'review_id,user_id,business_id,stars,date,text,useful,funny,cool\n'
        'r1,u1,b1,4,2016-01-02,"He said ""great"", then\nleft",1,0,0\n'
        'r2,u2,b1,n/a,,"",0,0,0\n'
    )
    df = business.read_business_reviews_csv(spark, str(p))
    rows = sorted(df.collect(), key=lambda r: r.review_id)
    assert rows[0].text == 'He said "great", then\nleft'
    assert rows[1].stars == "n/a"
