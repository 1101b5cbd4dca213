import pytest

from loupe.plans import reviews
from tests.compare import assert_same


def test_avg_review_length_by_rating(spark, sf01, odd):
    for d in (sf01, odd):
        n = assert_same(reviews.run_avg_review_length_by_rating(spark, d), reviews.AVG_REVIEW_LENGTH_BY_RATING_SQL, d, ordered=True)
        assert n == 5


def test_avg_review_length_by_product(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(reviews.run_avg_review_length_by_product(spark, d), reviews.AVG_REVIEW_LENGTH_BY_PRODUCT_SQL, d)


def test_top_words_by_rating(spark, sf01, odd):
    for d in (sf01, odd):
        assert assert_same(reviews.run_top_words_by_rating(spark, d), reviews.TOP_WORDS_BY_RATING_SQL, d) == 50


def test_ingest_review_lines(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(reviews.run_ingest_review_lines(spark, d), reviews.INGEST_REVIEW_LINES_SQL, d)


def test_length_edge_cases(spark):
    rows = [("well-made, isn't it",), ("?!",), ("",), (None,), ("café au lait",)]
    df = spark.createDataFrame(rows, "text string")
    from loupe.functions.text import length_in_words

    got = [r[0] for r in df.select(length_in_words("text")).collect()]
    assert got == [5, 1, 1, None, 3]


def test_short_line_is_quarantined(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", 0, "P1^R1^t^12 8, 2015^Y^good stuff^5.00"), ("f", 1, "P1^R2^broken"), ("f", 2, ""),
         ("f", 3, "P2^R3^t^01 15, 2016^^text^n/a")],
        "source_file string, line_no bigint, line string",
    )
    out = str(tmp_path / "ingest")
    typed = reviews.ingest_review_lines(lines, out)
    rows = sorted(typed.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [0, 3]
    assert rows[0].rating == 5.0 and rows[0].verified is True and str(rows[0].review_date) == "2015-12-08"
    assert rows[1].rating is None and rows[1].verified is None
    q = spark.read.parquet(out + "/quarantine").orderBy("line_no").collect()
    assert [r.line_no for r in q] == [1, 2]
    counts = sorted(r.value for r in spark.read.text(out + "/counts").collect())
    assert counts == ["parsed\t2", "quarantined\t2"]


def test_report_lines(spark, sf01):
    lengths = reviews.run_avg_review_length_by_rating(spark, sf01)
    lines = [r.value for r in reviews.review_length_report(lengths).collect()]
    assert lines[0].startswith("Rating: 1; average length of review: ")


def test_avg_review_length_sql_view(spark, sf01):
    n = assert_same(reviews.run_avg_review_length_by_rating_sql(spark, sf01), reviews.AVG_REVIEW_LENGTH_BY_RATING_SQL, sf01, ordered=True)
    assert n == 5


@pytest.mark.parametrize("job,sql", [("run_review_length_report", "REVIEW_LENGTH_REPORT_SQL"), ("run_review_line_counts", "REVIEW_LINE_COUNTS_SQL"),
                                     ("run_quarantined_review_lines", "QUARANTINED_REVIEW_LINES_SQL")])
def test_reports_match_equivalent_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert assert_same(getattr(reviews, job)(spark, d), getattr(reviews, sql), d) > 0
