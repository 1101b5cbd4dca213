import pytest

from loupe.plans import books
from tests.compare import assert_same

CASES = [
    ("run_search_lines", "SEARCH_LINES_SQL"),
    ("run_term_variants", "TERM_VARIANTS_SQL"),
    ("run_top_content_words", "TOP_CONTENT_WORDS_SQL"),
    ("run_word_frequency", "WORD_FREQUENCY_SQL"),
    ("run_strip_boilerplate_lines", "STRIP_BOILERPLATE_LINES_SQL"),
    ("run_sorted_unique_lines", "SORTED_UNIQUE_LINES_SQL"),
    ("run_sorted_unique_lines_ignore_case", "SORTED_UNIQUE_LINES_IGNORE_CASE_SQL"),
    ("run_book_tail", "BOOK_TAIL_SQL"),
    ("run_book_word_counts", "BOOK_WORD_COUNTS_SQL"),
    ("run_search_summary", "SEARCH_SUMMARY_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_equivalent_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert assert_same(getattr(books, job)(spark, d), getattr(books, sql), d) > 0


def test_content_word_rules(spark):
    lines = spark.createDataFrame([("b", 0, "Ann's well-made 3 boats didn't 3rd 2016 Café")], "book_id string, line_no bigint, line string")
    stop = spark.createDataFrame([("did",)], "word string")
    got = {r.word for r in books.top_content_words(lines, stop).collect()}
    assert got == {"ann", "boats", "café"}


def test_boilerplate_is_literal_and_blank_patterns_ignored(spark):
    lines = spark.createDataFrame(
        [("b", 0, "*** START here"), ("b", 1, "a.b c"), ("b", 2, "axb c"), ("b", 3, "   "), ("b", 4, "keep me")],
        "book_id string, line_no bigint, line string",
    )
    pats = spark.createDataFrame([(1, "*** START"), (2, "a.b"), (3, ""), (4, "  ")], "pattern_id bigint, pattern string")
    kept = [r.line_no for r in books.strip_boilerplate(lines, pats).orderBy("line_no").collect()]
    assert kept == [2, 4]


def test_search_and_write(spark, sf01, tmp_path):
    lines = spark.read.parquet(sf01 + "/book_lines.parquet")
    res = books.search_and_write(lines, str(tmp_path / "hits"))
    expected = books.search_lines(lines).orderBy("book_id", "line_no").first()
    assert res.n_matches == books.search_lines(lines).count()
    assert res.first == (expected.book_id, expected.line_no, expected.line)


def test_write_books_keeps_order(spark, tmp_path):
    rows = [("b1", i, f"line {i}") for i in range(50)] + [("b2", i, f"other {i}") for i in range(5)]
    df = spark.createDataFrame(rows, "book_id string, line_no bigint, line string")
    out = str(tmp_path / "books")
    books.write_books(df, out)
    import glob
    import os

    files = sorted(glob.glob(os.path.join(out, "book_id=b1", "part-*")))
    text = "".join(open(f).read() for f in files).splitlines()
    assert text == [f"line {i}" for i in range(50)]


def test_content_words_are_judged_as_written(spark):
    lines = spark.createDataFrame([("İlka DIDN'T see the well-made 3rd ilka's",)], "line string")
    found = books.top_content_words(lines, spark.createDataFrame([("the",)], "word string")).collect()
    assert {r.word for r in found} == {"i\u0307lka", "did", "see", "ilka"}


def test_stripped_books_and_matching_lines_are_written(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/book_lines.parquet")
    result = books.search_and_write(lines, f"{tmp_path}/found")
    assert result.n_matches == spark.read.text(f"{tmp_path}/found").count() == result.matches.count()
    books.write_books(lines, f"{tmp_path}/books")
    assert len(list(tmp_path.glob("books/book_id=*"))) == lines.select("book_id").distinct().count()
