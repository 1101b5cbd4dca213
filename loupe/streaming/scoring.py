"""Stars for reviews as they arrive, from their text, by a model trained and saved beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loupe.plans.business import BUSINESS_REVIEW_SCHEMA, clean_reviews_for_training
from loupe.plans.learning import fit_star_model, load_model, predicted
from loupe.session import scratch_path
from loupe.sources.tables import read_table

# As a pattern, the path may name one file or a folder of part files.
REVIEW_TABLE = "business_reviews.parque[t]"
SCORE_SCHEMA = "review_id string, business_id string, stars string, prediction double, probability double"


def start_scoring(arriving: DataFrame, model_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start scoring a stream of reviews that have a text.

    The file sink notes in its log which files belong to a finished micro-batch, so a restart from the
    same checkpoint loses and repeats no row.
    """
    scored = predicted(load_model(model_dir), arriving.where("text is not null"))
    rows = scored.select("review_id", "business_id", "stars", "prediction", "probability")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", out_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_score_arriving_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then read the review table as a stream and return all scores."""
    folder = scratch_path(spark, "arriving-reviews")
    training = clean_reviews_for_training(read_table(spark, data_dir, "business_reviews"))
    fit_star_model(training).write().save(f"{folder}/model")
    arriving = spark.readStream.schema(BUSINESS_REVIEW_SCHEMA).parquet(f"{data_dir}/{REVIEW_TABLE}")
    start_scoring(arriving, f"{folder}/model", f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{folder}/out")
