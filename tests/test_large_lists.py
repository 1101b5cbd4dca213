"""Word and pattern lists of any length take the same joins."""

import pytest

from loupe.operators import filters


def test_listed_words_go_and_null_stays(spark):
    tokens = spark.createDataFrame([("a",), ("b",), ("c",), ("a",), (None,)], "word string")
    listed = spark.createDataFrame([("a",), ("c",), ("x",), ("a",), (None,)], "word string")
    assert sorted((r.word or "") for r in filters.remove_words(tokens, "word", listed).collect()) == ["", "b"]


@pytest.mark.parametrize("more", [0, 19, 5000])
@pytest.mark.parametrize("key", [None, ["n"]])
def test_lines_with_a_pattern_go(spark, more, key):
    texts = ["*** START here", "a.b c", "axb c", "nothing", None, "ends with zz", "a.b c", "", "é~", "START"]
    lines = spark.createDataFrame([(1 if t == "a.b c" else i + 10, t) for i, t in enumerate(texts)], "n long, line string")
    patterns = ["*** START", "a.b", "", "  ", "zzz", "th z", "~", *(f"pattern number {i}" for i in range(more))]
    out = filters.exclude_patterns(lines, "line", spark.createDataFrame([(p,) for p in patterns], "pattern string"), key=key)
    assert sorted(r.n for r in out.collect()) == [12, 13, 14, 17, 19]


def test_an_empty_pattern_list_keeps_all(spark):
    lines = spark.createDataFrame([("a",), (None,)], "line string")
    assert filters.exclude_patterns(lines, "line", spark.createDataFrame([(" ",)], "pattern string")).count() == 2
