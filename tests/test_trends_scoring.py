import datetime as dt
import json

from loupe.plans import business, learning
from loupe.streaming import feed, scoring, trends
from tests.compare import assert_same


def _post(at, text, lang="en"):
    return json.dumps({"created_at": at, "lang": lang, "text": text})


def _stage(spark, lines, folder):
    rows = [(i, dt.datetime(2017, 6, 5), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.parquet(folder)


def test_trends_match_equivalent_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert assert_same(trends.run_stream_keyword_trends(spark, d), trends.STREAM_KEYWORD_TRENDS_SQL, d) > 0


def test_trends_remember_lines_over_a_restart_and_take_late_posts(spark, tmp_path):
    # made-up feed lines
    first = _post("2017-06-05T10:59:59Z", "I hate tacos, hate them")
    src, out, ckpt = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    _stage(spark, [first, first, _post("2017-06-05T11:00:00Z", "Tacos!")], f"{src}/a")
    trends.start_keyword_trends(feed.read_feed_stream(spark, f"{src}/*"), out, ckpt).awaitTermination()
    late = _post("2016-01-01T00:30:00Z", "bikeshare", "es")
    others = [_post("2017-06-05 11:00:00", "tacos"), _post("2017-13-05T11:00:00Z", "tacos"), _post(None, "tacos"), _post("2017-06-05T11:00:00Z", "tacos", "fr"), "tacos"]
    _stage(spark, [late, first, _post("2017-06-05T11:30:00Z", "tacos"), *others], f"{src}/b")
    trends.start_keyword_trends(feed.read_feed_stream(spark, f"{src}/*"), out, ckpt).awaitTermination()
    found = sorted((r.hour, r.keyword, r.n_posts) for r in trends.read_keyword_trends(spark, out).collect())
    hours = [dt.datetime(2016, 1, 1), dt.datetime(2017, 6, 5, 10), dt.datetime(2017, 6, 5, 10), dt.datetime(2017, 6, 5, 11)]
    assert found == list(zip(hours, ["bikeshare", "hate", "tacos", "tacos"], [1, 1, 1, 2], strict=True))


def test_each_batch_has_a_folder_of_tab_separated_lines(spark, tmp_path):
    rows = [(i, dt.datetime(2017, 6, 5, 0, 0, s), text) for i, (s, text) in enumerate([(1, "u v u"), (12, "w"), (13, "w!")])]
    spark.createDataFrame(rows, feed.FEED_SCHEMA).write.parquet(f"{tmp_path}/src/a")
    feed.start_partial_counts(feed.read_feed_stream(spark, f"{tmp_path}/src/*"), f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    start = int(dt.datetime(2017, 6, 5, tzinfo=dt.timezone.utc).timestamp())
    found = {p.parent.name: sorted(p.read_text().splitlines()) for p in (tmp_path / "out").glob("micro_batch=0/batch=*/*.txt")}
    assert found == {f"batch={start}": ["u\t2", "v\t1"], f"batch={start + 10}": ["!\t1", "w\t2"]}


def test_arriving_reviews_get_the_saved_models_scores_once(spark, sf01, tmp_path):
    reviews = spark.read.parquet(f"{sf01}/business_reviews.parquet")
    model = learning.fit_star_model(business.clean_reviews_for_training(reviews))
    model.write().save(f"{tmp_path}/model")
    parts = reviews.randomSplit([0.5, 0.5], seed=1)
    for part, name in zip(parts, "ab", strict=True):
        part.write.parquet(f"{tmp_path}/src/{name}")
        arriving = spark.readStream.schema(business.BUSINESS_REVIEW_SCHEMA).parquet(f"{tmp_path}/src/*")
        scoring.start_scoring(arriving, f"{tmp_path}/model", f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    found = spark.read.schema(scoring.SCORE_SCHEMA).parquet(f"{tmp_path}/out").collect()
    expected = learning.predicted(model, reviews.where("text is not null")).select(*(f.split()[0] for f in scoring.SCORE_SCHEMA.split(", "))).collect()

    def rounded(rows):
        return sorted((*map(str, r[:4]), round(r.probability, 9)) for r in rows)

    assert rounded(found) == rounded(expected)
