from loupe.plans import phrases, ratings
from tests.compare import assert_same


def test_matches_equivalent_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert assert_same(ratings.run_reviewer_leanings(spark, d), ratings.REVIEWER_LEANINGS_SQL, d) > 0
        assert assert_same(ratings.run_business_rating_trend(spark, d), ratings.BUSINESS_RATING_TREND_SQL, d) > 0
        assert assert_same(phrases.run_review_phrases(spark, d), phrases.REVIEW_PHRASES_SQL, d) > 0


def reviews(spark, rows):
    return spark.createDataFrame(rows, "user_id string, business_id string, stars string, date string, text string")


def test_leanings_compare_with_other_users_only(spark):
    rows = [("a", "x", "1", None, ""), ("a", "x", " 3.0 ", None, ""), ("b", "x", "5", None, ""), ("b", "x", "5", None, None)]
    rows += [("b", "x", "5", None, None), ("c", "alone", "4", None, ""), ("a", "x", "n/a", None, ""), ("d", "x", None, None, "")]
    got = {r.user_id: tuple(r)[1:] for r in ratings.reviewer_leanings(reviews(spark, rows)).collect()}
    # the two equal rows of b count once; empty and missing text make two ratings
    assert got == {"a": (2, 2.0, 5.0), "b": (2, 5.0, 2.0)}


def test_trend_spans_twelve_calendar_months(spark):
    rows = [("a", "x", "1", "2015-01-31", ""), ("b", "x", "5", "2015-12-01", ""), ("c", "x", "4", "2016-01-01", ""), ("c", "x", "4", "2016-02-30", "")]
    got = [tuple(r)[2:] for r in ratings.business_rating_trend(reviews(spark, rows)).orderBy("month").collect()]
    assert got == [(1, 1.0, 1, 1.0), (1, 5.0, 2, 3.0), (1, 4.0, 2, 4.5)]


def test_pairs_of_odd_texts(spark):
    texts = spark.createDataFrame([("So so, SO",), ("İlka one",), ("one",), ("",), ("?!",), (None,)], "text string")
    got = {(r.word1, r.word2): (r.n, r.lift) for r in phrases.review_phrases(texts).collect()}
    assert got == {("so", "so"): (2, 1.5), ("i̇lka", "one"): (1, 3.0)}
    assert phrases.review_phrases(texts.where("false")).count() == 0
