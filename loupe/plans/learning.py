"""Text classifiers on Spark MLlib: review stars from review text, topics from corpus files.

Star models follow the classic pipeline: lower-case white-space tokens,
hashed term counts, IDF weights and L2-regularised logistic regression with
labels kept as star values (so a prediction is a star). Rows are split into
train and test sides by a hash of the review id, which keeps the split stable
across runs and partitionings and keeps copies of a review on one side.

Topics are learned from filed corpus files as each topic's dominant vocabulary
(aggregates and joins keyed by word), with multinomial naive Bayes for files
that use none of those words.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, IndexToString, Normalizer, RegexTokenizer, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.parse import decimal_number
from loupe.operators.ranking import top_k_by_group
from loupe.operators.sampling import split_by_key
from loupe.plans.business import clean_reviews_for_training
from loupe.plans.corpus import topic_word_counts, topic_words
from loupe.session import scratch_path
from loupe.sources.tables import read_table

log = logging.getLogger(__name__)

SPLIT_SEED = 1000
TEST_SHARE = 0.3
# Hash buckets for term features: enough for the vocabulary of a review corpus
# while keeping the five-class coefficient matrix small.
NUM_FEATURES = 1 << 16
# Length to which each review's TF-IDF vector is scaled, so that long reviews and
# rare terms don't dominate the few optimiser steps.
VECTOR_LENGTH = 3.0
# A word belongs to a topic's vocabulary when at least this share of its
# occurrences in filed files fall in that topic.
DOMINANT_SHARE = 0.75


def star_classifier(num_features: int = NUM_FEATURES, max_iter: int = 10, reg: float = 0.001) -> Pipeline:
    """Tokenize, hash, weight by IDF and fit logistic regression on ``text``, ``label`` and the row's ``weight``.

    Every review's TF-IDF vector is scaled to one length. There is no per-feature
    standardisation: IDF already scales terms, and standardising would inflate rare ones.
    """
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tf_idf"),
            Normalizer(inputCol="tf_idf", outputCol="unit"),
            ElementwiseProduct(inputCol="unit", outputCol="features", scalingVec=Vectors.dense([VECTOR_LENGTH] * num_features)),
            LogisticRegression(
                maxIter=max_iter, regParam=reg, standardization=False, labelCol="label", featuresCol="features", weightCol="weight"
            ),
        ]
    )


def fit_star_model(train: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the star pipeline on (text, label) rows, with both labels of equal weight in total."""
    rows = train.select("text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = rows.groupBy("label").agg((1 / F.count("*")).alias("share"))
        mean = rows.count() / max(sizes.count(), 1)
        weighted = rows.join(F.broadcast(sizes), "label").select("text", "label", (F.col("share") * mean).alias("weight"))
        return star_classifier(num_features).fit(weighted)
    finally:
        rows.unpersist()


def predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted model; adds ``prediction`` and ``probability`` (of the predicted class)."""
    scored = model.transform(rows)
    return scored.withColumn("probability", F.array_max(vector_to_array("probability")))


def split_train_test(reviews: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Training rows with a ``side``: 'train' or 'test' by a hash of review id and seed."""
    rows = clean_reviews_for_training(reviews)
    return split_by_key(rows, "review_id", (1.0 - test_share, test_share), seed, ("train", "test"))


@dataclass
class HoldOut:
    predictions: DataFrame
    model: PipelineModel
    accuracy: float


def predict_review_stars(reviews: DataFrame, num_features: int = NUM_FEATURES) -> HoldOut:
    """Fit on the train side, predict the test side, and measure hold-out accuracy."""
    sides = split_train_test(reviews)
    train = sides.where(F.col("side") == "train").select("text", "label")
    test = sides.where(F.col("side") == "test").select("review_id", "text", "label")
    model = fit_star_model(train, num_features)
    out = predicted(model, test).select("review_id", "label", "prediction", "probability")
    accuracy = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    log.info("predict_review_stars hold-out accuracy %.4f", accuracy or 0.0)
    return HoldOut(out, model, float(accuracy or 0.0))


@dataclass
class Scored:
    scores: DataFrame
    model: PipelineModel


def score_unseen_reviews(reviews: DataFrame, model_dir: str | None = None, num_features: int = NUM_FEATURES) -> Scored:
    """Fit on all training rows, keep the model (saved to ``model_dir`` if given), and score
    every one- and five-star review with text."""
    model = fit_star_model(clean_reviews_for_training(reviews), num_features)
    if model_dir is not None:
        model.write().save(model_dir)
    stars = decimal_number("stars")
    unseen = reviews.where(stars.isin(1.0, 5.0) & F.col("text").isNotNull()).select(
        "review_id", stars.cast("int").alias("stars"), "text"
    )
    return Scored(predicted(model, unseen).select("review_id", "stars", "prediction", "probability"), model)


def load_model(path: str) -> PipelineModel:
    """Load a star model saved by :func:`score_unseen_reviews`."""
    return PipelineModel.load(path)


def topic_classifier(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Lower-cased white-space tokens, hashed counts and multinomial naive Bayes on ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            NaiveBayes(labelCol="label", featuresCol="features", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def _bayes_topics(filed: DataFrame, unfiled: DataFrame) -> DataFrame:
    """Naive Bayes topic of every unfiled file: path, bayes_topic."""
    indexer = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc").fit(filed)
    model = topic_classifier().fit(indexer.transform(filed.select("text", "topic")))
    scored = model.transform(unfiled.select("path", "text"))
    named = IndexToString(inputCol="prediction", outputCol="bayes_topic", labels=list(indexer.labels)).transform(scored)
    return named.select("path", "bayes_topic")


def dominant_vocabulary(filed: DataFrame, share: float = DOMINANT_SHARE) -> DataFrame:
    """(word, topic) for words whose occurrences in filed files fall at least ``share`` in one topic.

    With ``share`` above one half a word can dominate only one topic. Both
    steps are aggregates keyed by word; no topic's words are gathered in one place.
    """
    counts = topic_word_counts(filed)
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    return counts.join(totals, "word").where(F.col("n") >= share * F.col("total")).select("word", "topic")


def assign_topics(filed: DataFrame, unfiled: DataFrame, share: float = DOMINANT_SHARE) -> DataFrame:
    """Topic for every unfiled file, learned from filed files.

    The main signal is each topic's dominant vocabulary: a file takes the topic
    whose dominant words it uses most often, ties to the first topic. Files
    without a single such word fall back to a naive Bayes model over all of
    their words.
    """
    vocabulary = dominant_vocabulary(filed, share)
    used = topic_words(unfiled.select("path", F.lit(None).cast("string").alias("topic"), "text"))
    counts = used.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    scores = counts.join(vocabulary, "word").groupBy("path", "topic").agg(F.sum("n").alias("score"))
    best = top_k_by_group(scores, ["path"], 1, [F.col("score").desc(), F.col("topic")]).select("path", "topic")
    bayes = _bayes_topics(filed.where(F.length("text") > 0), unfiled)
    return (
        unfiled.select("path")
        .join(best, "path", "left")
        .join(bayes, "path", "left")
        .select("path", F.coalesce("topic", "bayes_topic").alias("topic"))
    )


def predict_topic(files: DataFrame) -> DataFrame:
    """Train on filed files and give every unfiled file one of the filed topics."""
    filed = files.where(F.col("topic").isNotNull())
    unfiled = files.where(F.col("topic").isNull())
    return assign_topics(filed, unfiled)


def topic_holdout_accuracy(files: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> float:
    """Accuracy on filed files held out by a path hash (``test_share`` of them), training on the rest."""
    filed = split_by_key(files.where(F.col("topic").isNotNull()), "path", (1 - test_share, test_share), seed)
    train = filed.where(F.col("side") == "train")
    test = filed.where((F.col("side") == "test") & (F.length("text") > 0))
    got = assign_topics(train, test.select("path", "text")).withColumnRenamed("topic", "predicted")
    scored = got.join(test.select("path", "topic"), "path")
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("topic")).cast("double"))).first()[0]
    return float(accuracy or 0.0)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_reviews")


def run_split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_train_test(_reviews(spark, data_dir))


def run_predict_review_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_review_stars(_reviews(spark, data_dir)).predictions


def run_score_unseen_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = scratch_path(spark, "star-model")
    scored = score_unseen_reviews(_reviews(spark, data_dir), model_dir=model_dir)
    log.info("score_unseen_reviews saved its model to %s", model_dir)
    return scored.scores


def run_predict_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "topic_files")
    log.info("predict_topic hold-out accuracy %.4f", topic_holdout_accuracy(files))
    return predict_topic(files)


# Equivalent DuckDB SQL for the split: the same MD5-derived draw per review id.
SPLIT_TRAIN_TEST_SQL = r"""
WITH s AS (SELECT review_id, text,
             CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN TRY_CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS label, useful, funny, cool
           FROM business_reviews)
SELECT review_id, text, label,
       CASE WHEN CAST(('0x' || substr(md5('1000:' || review_id), 1, 15))::BIGINT AS DOUBLE) / 1152921504606846976.0 < 0.7
            THEN 'train' ELSE 'test' END AS side
FROM s WHERE label IN (2.0, 4.0) AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
"""
