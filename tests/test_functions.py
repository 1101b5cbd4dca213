from pyspark.sql import functions as F

from loupe.functions.geometry import euclidean_arrays
from loupe.functions.parse import decimal_number, digits_year, field, month_day_year, whole_number_in
from loupe.functions.text import map_chars, normalize_text, stream_tokens, word_tokens


def test_stream_tokens_keep_apostrophes_and_punctuation(spark):
    df = spark.createDataFrame([("Café, it's ok!",)], "t string")
    assert df.select(stream_tokens("t")).first()[0] == ["Café", ",", "it's", "ok", "!"]


def test_word_tokens_split_clitics(spark):
    df = spark.createDataFrame([("We didn't like like it",)], "t string")
    assert df.select(word_tokens("t")).first()[0] == ["we", "didn", "t", "like", "like", "it"]


def test_bad_input_becomes_null(spark):
    df = spark.createDataFrame([("n/a", "1980.0", "a^b^c"), (" 5.00 ", "1980", "a^b^c^d^e^f^g")], "s string, y string, l string")
    got = df.select(decimal_number("s"), whole_number_in("s", 1, 5), digits_year("y"), field("l", "^", 6)).collect()
    assert tuple(got[0]) == (None, None, None, None)
    assert tuple(got[1]) == (5.0, 5, 1980, "g")


def test_dates(spark):
    df = spark.createDataFrame([("12 8, 2015",), ("02 30, 2015",), ("",)], "d string")
    assert [str(r[0]) if r[0] else None for r in df.select(month_day_year("d")).collect()] == ["2015-12-08", None, None]


def test_map_and_squeeze(spark):
    df = spark.createDataFrame([("Hello,,  World",)], "t string")
    assert df.select(map_chars("t", "HW,", "hw ", squeeze=True)).first()[0] == "hello world"


def test_euclidean_arrays(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0], [1.0, 2.0, 2.0])], "a array<double>, b array<double>")
    assert df.select(euclidean_arrays(F.col("a"), F.col("b"))).first()[0] == 3.0


def test_normalized_text(spark):
    df = spark.createDataFrame([("  It's  Über-GOOD_1!? ",), ("?!",), (None,)], "t string")
    found = [tuple(r) for r in df.select(normalize_text("t"), normalize_text("t", lower=False)).collect()]
    assert found == [("it s über good_1", "It s Über GOOD_1"), ("", ""), (None, None)]
