from pyspark.sql import functions as F

from loupe.plans import learning
from tests.compare import assert_same


def test_split_matches_equivalent_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert assert_same(learning.run_split_train_test(spark, d), learning.SPLIT_TRAIN_TEST_SQL, d) > 0


def test_split_is_stable_and_keyed(spark, sf01):
    a = learning.run_split_train_test(spark, sf01)
    b = learning.run_split_train_test(spark, sf01).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sides = a.groupBy("review_id").agg(F.countDistinct("side").alias("k"))
    assert sides.where("k > 1").count() == 0
    share = a.select("review_id", "side").distinct().agg(F.avg((F.col("side") == "test").cast("double"))).first()[0]
    assert abs(share - 0.3) <= 0.10


def _separable(spark):
    # made-up review texts whose words separate the two labels
    good = ["great tasty friendly lovely", "lovely great place", "friendly staff great food", "tasty lovely great"]
    bad = ["awful cold rude dirty", "rude awful service", "dirty cold awful food", "cold rude dirty awful"]
    rows = [(f"g{i}", t, "4", 1, 1, 1) for i, t in enumerate(good * 5)] + [(f"b{i}", t, "2", 1, 1, 1) for i, t in enumerate(bad * 5)]
    return spark.createDataFrame(rows, "review_id string, text string, stars string, useful bigint, funny bigint, cool bigint")


def test_star_model_predicts_star_values(spark, tmp_path):
    reviews = _separable(spark)
    scored = learning.score_unseen_reviews(reviews, model_dir=str(tmp_path / "model"))
    model = learning.load_model(str(tmp_path / "model"))
    probe = spark.createDataFrame([("x", "great lovely tasty"), ("y", "awful rude cold")], "review_id string, text string")
    out = {r.review_id: r for r in model.transform(probe).collect()}
    assert out["x"].prediction == 4.0 and out["y"].prediction == 2.0
    assert len(out["x"].probability) == 5
    assert scored.scores.count() == 0


def test_holdout_rows_are_well_formed(spark, sf01):
    res = learning.predict_review_stars(learning._reviews(spark, sf01))
    rows = res.predictions.collect()
    assert rows and all(r.prediction in (2.0, 4.0) and 0.0 < r.probability <= 1.0 for r in rows)
    assert 0.0 <= res.accuracy <= 1.0


def test_unseen_scores_cover_one_and_five_star_rows(spark, sf01):
    scores = learning.run_score_unseen_reviews(spark, sf01)
    got = {r.stars for r in scores.select("stars").distinct().collect()}
    assert got == {1, 5}
    assert scores.where(~F.col("prediction").isin(2.0, 4.0)).count() == 0


def test_predict_topic_assigns_a_filed_topic(spark, sf01):
    files = spark.read.parquet(sf01 + "/topic_files.parquet")
    got = learning.run_predict_topic(spark, sf01).collect()
    topics = {r.topic for r in files.where(F.col("topic").isNotNull()).select("topic").distinct().collect()}
    assert len(got) == files.where(F.col("topic").isNull()).count()
    assert all(r.topic in topics for r in got)


def test_quality_bars_at_larger_scale(spark, data_root):
    """Hold-out quality on the 0.1 tables, where each side has enough rows to measure."""
    import os

    d = os.path.join(data_root, "sf0.1")
    reviews = learning._reviews(spark, d)
    assert learning.predict_review_stars(reviews).accuracy >= 0.80
    scores = learning.score_unseen_reviews(reviews).scores
    recall = {
        r.stars: r.hit
        for r in scores.groupBy("stars")
        .agg(F.avg((F.col("prediction") == F.when(F.col("stars") == 1, 2.0).otherwise(4.0)).cast("double")).alias("hit"))
        .collect()
    }
    assert recall[1] >= 0.85 and recall[5] >= 0.85
    files = spark.read.parquet(os.path.join(d, "topic_files.parquet"))
    assert learning.topic_holdout_accuracy(files) >= 0.80
