import datetime as dt

import pytest
from pyspark.sql import functions as F

from loupe.streaming import feed
from tests.compare import assert_same

CASES = [
    ("run_stream_word_counts", "STREAM_WORD_COUNTS_SQL"),
    ("run_filter_posts", "FILTER_POSTS_SQL"),
    ("run_stream_post_word_counts", "STREAM_POST_WORD_COUNTS_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_equivalent_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert assert_same(getattr(feed, job)(spark, d), getattr(feed, sql), d) > 0


def _stage(spark, rows, folder):
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(folder)


def test_counts_reset_every_batch(spark):
    t0 = dt.datetime(2017, 6, 5, 0, 0, 1)
    rows = [(1, t0, "u v u"), (2, t0 + dt.timedelta(seconds=12), "u w")]
    df = spark.createDataFrame(rows, feed.FEED_SCHEMA)
    got = sorted((r.batch_start.second, r.token, r.n) for r in feed.feed_word_counts(df).collect())
    assert got == [(0, "u", 2), (0, "v", 1), (10, "u", 1), (10, "w", 1)]


def test_raw_json_counts_keys(spark):
    # made-up feed line
    df = spark.createDataFrame([(1, dt.datetime(2017, 6, 5), '{"text":"hi there","lang":"en"}')], feed.FEED_SCHEMA)
    assert feed.feed_word_counts(df).agg(F.sum("n")).first()[0] == 6
    kept = feed.post_word_counts(spark.createDataFrame([(1, dt.datetime(2017, 6, 5), '{"id":1,"text":"hi hate","lang":"en"}')], feed.FEED_SCHEMA))
    assert kept.agg(F.sum("n")).first()[0] == 2


def test_stream_restart_loses_and_repeats_nothing(spark, sf01, tmp_path):
    table = spark.read.parquet(sf01 + "/feed_posts.parquet")
    rows = sorted((r.seq, r.received_at, r.value) for r in table.collect())
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    chunks = [rows[i : i + 300] for i in range(0, len(rows), 300)]
    for i, chunk in enumerate(chunks[:2]):
        _stage(spark, chunk, f"{src}/part{i}")
    q = feed.start_word_counts(feed.read_feed_stream(spark, src + "/*", max_files_per_trigger=1), out, ckpt)
    q.awaitTermination()
    first_batches = feed.read_batch_folders(spark, out).select("batch_start").distinct().count()
    assert first_batches > 0
    for i, chunk in enumerate(chunks[2:], start=2):
        _stage(spark, chunk, f"{src}/part{i}")
    q = feed.start_word_counts(feed.read_feed_stream(spark, src + "/*", max_files_per_trigger=2), out, ckpt)
    q.awaitTermination()
    got = feed.read_batch_folders(spark, out)
    latest = max(r[1] for r in rows)
    closed_before = latest - dt.timedelta(minutes=1)
    expected = feed.feed_word_counts(table).where(F.col("batch_start") + F.expr("INTERVAL 10 SECONDS") <= F.lit(closed_before))
    g = sorted(tuple(r) for r in got.collect())
    e = sorted(tuple(r) for r in expected.collect())
    assert len(g) == len(set((a, b) for a, b, _ in g))
    assert g == e


def test_filter_posts_stream_restart(spark, sf01, tmp_path):
    table = spark.read.parquet(sf01 + "/feed_posts.parquet")
    rows = sorted((r.seq, r.received_at, r.value) for r in table.collect())
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(rows) // 2
    _stage(spark, rows[:half], f"{src}/a")
    feed.start_filter_posts(feed.read_feed_stream(spark, src + "/*"), out, ckpt).awaitTermination()
    _stage(spark, rows[half:], f"{src}/b")
    feed.start_filter_posts(feed.read_feed_stream(spark, src + "/*"), out, ckpt).awaitTermination()
    got = sorted(r.seq for r in spark.read.parquet(out).collect())
    assert got == sorted(r.seq for r in feed.filter_posts(table).collect())


def test_post_counts_stream_matches_batch_form(spark, sf01, tmp_path):
    table = spark.read.parquet(sf01 + "/feed_posts.parquet")
    rows = sorted((r.seq, r.received_at, r.value) for r in table.collect())
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(0, len(rows), 500):
        _stage(spark, rows[i : i + 500], f"{src}/part{i}")
    feed.start_word_counts(feed.read_feed_stream(spark, src + "/*", 1), out, ckpt, posts_only=True).awaitTermination()
    # windows close as the counted rows (kept posts) move the watermark past them
    latest = feed.filter_posts(table).agg(F.max("received_at")).first()[0]
    closed = latest - dt.timedelta(minutes=1)
    expected = feed.post_word_counts(table).where(F.col("batch_start") + F.expr("INTERVAL 10 SECONDS") <= F.lit(closed))
    assert sorted(tuple(r) for r in feed.read_batch_folders(spark, out).collect()) == sorted(tuple(r) for r in expected.collect())


def test_partial_counts_stream_is_exact_across_restarts(spark, sf01, tmp_path):
    table = spark.read.parquet(sf01 + "/feed_posts.parquet")
    rows = sorted((r.seq, r.received_at, r.value) for r in table.collect())
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    chunks = [rows[i : i + 400] for i in range(0, len(rows), 400)]
    for i, chunk in enumerate(chunks[:2]):
        _stage(spark, chunk, f"{src}/part{i}")
    feed.start_partial_counts(feed.read_feed_stream(spark, src + "/*", 1), out, ckpt).awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        _stage(spark, chunk, f"{src}/part{i}")
    q = feed.start_partial_counts(feed.read_feed_stream(spark, src + "/*", 1), out, ckpt)
    q.awaitTermination()
    assert q.lastProgress is not None
    got = sorted(tuple(r) for r in feed.read_partial_counts(spark, out).collect())
    assert got == sorted(tuple(r) for r in feed.feed_word_counts(table).collect())


def test_empty_partial_output_reads_as_empty(spark, tmp_path):
    assert feed.read_partial_counts(spark, str(tmp_path / "nothing")).count() == 0


def test_a_retried_micro_batch_replaces_its_folders(spark, tmp_path):
    # made-up feed lines
    rows = [(i, dt.datetime(2017, 6, 5) + dt.timedelta(seconds=10 * i), "one two one") for i in range(40)]
    lines, tasks = spark.createDataFrame(rows, feed.FEED_SCHEMA), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            feed.write_partial_folders(f"{tmp_path}/out")(lines, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    # each batch has one plain file, without a process for its permissions or a checksum file beside it
    assert {tuple(p.name for p in folder.iterdir()) for folder in tmp_path.glob("out/micro_batch=0/batch=*")} == {("counts.txt",)}
    found = feed.read_partial_counts(spark, f"{tmp_path}/out")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, feed.feed_word_counts(lines).collect()))


def test_counts_of_kept_posts_lie_in_plain_files(spark, tmp_path):
    # made-up feed lines
    rows = [(1, dt.datetime(2017, 6, 5), '{"text":"tacos, tacos","lang":"en"}'), (2, dt.datetime(2017, 6, 5), "no post")]
    feed.write_partial_folders(f"{tmp_path}/out", posts_only=True)(spark.createDataFrame(rows, feed.FEED_SCHEMA), 0)
    found = {path.name: path.read_text() for path in tmp_path.glob("out/micro_batch=0/batch=*/*")}
    assert found == {"counts.txt": ",\t1\ntacos\t2\n"}


def test_text_file_stream_counts_every_token(spark, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    (src / "a.txt").write_text("u v u\nu w\n")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = feed.read_text_stream(spark, str(src))
    feed.start_partial_counts(stream, out, ckpt).awaitTermination()
    totals = {}
    for r in feed.read_partial_counts(spark, out).collect():
        totals[r.token] = totals.get(r.token, 0) + r.n
    assert totals == {"u": 3, "v": 1, "w": 1}


def test_feed_jobs_read_a_table_of_several_files(spark, sf01, tmp_path):
    spark.read.parquet(f"{sf01}/feed_posts.parquet").repartition(3).write.parquet(f"{tmp_path}/feed_posts.parquet")
    for job in (feed.run_filter_posts, feed.run_stream_word_counts):
        assert job(spark, str(tmp_path)).count() == job(spark, sf01).count() > 0


def test_only_lines_that_are_one_json_object_with_a_text_are_posts(spark):
    # made-up feed lines
    posts = ['{"id":1,"lang":"en","text":"a"}', '{"id":"x","lang":7,"text":"b","user":5}', ' {"text":""} ']
    others = ['{"text":{"a":1}}', '{"text":3}', '{"text":"a"} junk', "{'text':'a'}", '{"text":"a"},{"text":"b"}', '{"text":"a"', '["text"]', "plain", "", None]
    rows = [(i, None, line) for i, line in enumerate(posts + others)]
    found = feed.parse_posts(spark.createDataFrame(rows, feed.FEED_SCHEMA)).orderBy("seq").collect()
    assert [(r.post_id, r.lang, r.text) for r in found] == [(1, "en", "a"), (None, None, "b"), (None, None, "")]


def test_lines_are_parsed_once(spark, sf01, capsys):
    feed.filter_posts(spark.read.parquet(f"{sf01}/feed_posts.parquet")).explain("extended")
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    assert plan.lower().replace("_", "").count("parsejson") == 1


def test_batches_are_shown(spark, tmp_path, capsys):
    _stage(spark, [(1, dt.datetime(2017, 6, 5), "one line"), (2, dt.datetime(2017, 6, 5), "second")], f"{tmp_path}/src/a")
    feed.show_batches(1)(feed.feed_word_counts(spark.read.parquet(f"{tmp_path}/src/a")).orderBy("token"), 0)
    assert "only showing top 1 row" in capsys.readouterr().out
