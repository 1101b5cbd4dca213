"""Column parsers and tokenizers checked row by row against plain-Python versions of their rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loupe.functions.parse import decimal_number, digits_year, wallclock_time
from loupe.functions.text import candidate_words, content_word

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_wallclock(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?", s)
    if m:
        y, mo, d, h, mi, se, frac = m.groups()
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
        if not m:
            return None
        mo, d, y, h, mi, se = m.groups()
        frac = None
    try:
        micros = int((frac or "0").ljust(6, "0")[:6])
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), micros)
    except ValueError:
        return None


times = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, f: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" + (f".{f}" if f else ""),
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 59),
              st.integers(0, 59), st.sampled_from(["", "5", "25", "1234", "123456"])),
    st.builds(lambda mo, d, y, h, mi, s: f"{mo}/{d}/{y} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030), st.integers(0, 23), st.integers(0, 59),
              st.integers(0, 59)),
    st.sampled_from(["", "2016-01-01", "2016-01-01T06:00:00", "1/1/16 06:00:00", " 2016-01-01 06:00:00"]),
)


@SETTINGS
@given(st.lists(times, min_size=1, max_size=25))
def test_wallclock_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(wallclock_time("s")).collect()]
    assert got == [python_wallclock(v) for v in values]


def python_decimal(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    # a decimal number is written with ASCII digits
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


@SETTINGS
@given(st.lists(st.one_of(st.from_regex(r"\s?[+-]?[0-9٠-٩]{0,3}(\.[0-9]{0,2})?\s?", fullmatch=True),
                          st.sampled_from(["n/a", "", "5", "4.0", " 2 ", "1e3", "Infinity", "NaN", "."])), min_size=1, max_size=25))
def test_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(decimal_number("s")).collect()]
    assert got == [python_decimal(v) for v in values]


def python_content_words(text):
    out = []
    for w in re.findall(r"[^\W_]+(?:['-][^\W_]+)*", text):
        w = w.lower()
        w = re.sub(r"(?:n't|'s|'re|'ve|'ll|'d|'m)$", "", w)
        if w and all(c.isalpha() for c in w):
            out.append(w)
    return out


@SETTINGS
@given(st.lists(st.text(alphabet="abcAB é1-' .,n't", max_size=30), min_size=1, max_size=10))
def test_content_words_match_python(spark, texts):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", F.posexplode(candidate_words("t")).alias("p", "token")).select(
        "i", "p", content_word("token").alias("w")
    ).where("w is not null").collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.i, r.p)):
        got.setdefault(r.i, []).append(r.w)
    assert all(got.get(i, []) == python_content_words(t) for i, t in enumerate(texts))


def python_shell_words(text):
    cleaned = "".join(c for c in text if c not in '.,:?"')
    cleaned = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in cleaned)
    return [w for w in re.split(r"[ \n\r]", cleaned) if w]


def python_lines(text):
    if text == "":
        return []
    pieces = text.split("\n")
    return pieces[:-1] if text.endswith("\n") else pieces


@SETTINGS
@given(st.lists(st.text(alphabet='aBZ é.,:?"!;\n\r-', max_size=30), min_size=1, max_size=10))
def test_shell_words_and_lines_match_python(spark, texts):
    from loupe.functions.text import line_pieces, shell_words

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.w, r.l) for r in df.select("i", shell_words("t", r" \n\r").alias("w"), line_pieces("t").alias("l")).collect()}
    for i, t in enumerate(texts):
        words, lines = got[i]
        assert [w for w in words if w] == python_shell_words(t)
        assert list(lines) == python_lines(t)


def test_a_trailing_line_feed_is_not_part_of_a_number_or_time(spark):
    rows = spark.createDataFrame([("1980\n", "2016-01-02 03:04:05\n")], "year string, time string")
    assert rows.select(digits_year("year"), wallclock_time("time")).first() == (None, None)
