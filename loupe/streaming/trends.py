"""Keyword trends of the feed: how many posts mention each keyword, by the hour in which they were written.

The feed delivers some lines again, at any distance, and posts arrive late. So the stream remembers
the SHA-256 digest of every kept line for good, in state that is keyed by the digest and spread over the
cluster (in RocksDB with ``loupe.session.tune_for_scale``); there is no watermark that would
forget a line or drop a late one. New posts are counted for each micro-batch and written to a
folder of its own. A retried micro-batch rewrites that folder, and readers add the folders up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loupe.functions.text import word_tokens
from loupe.session import scratch_path
from loupe.streaming.feed import _KEPT_POSTS, FEED_TABLE, KEYWORDS, LANGUAGES, filter_posts, read_feed_stream

TREND_SCHEMA = "hour timestamp, keyword string, n_posts bigint"
WRITTEN_AT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def hour_written(created_at: str) -> Column:
    """Start of the UTC hour of a time written 'YYYY-MM-DDTHH:MM:SSZ'; anything else gives NULL."""
    time = F.when(F.col(created_at).rlike(WRITTEN_AT), F.col(created_at).try_cast("timestamp"))
    return F.timestamp_seconds(F.unix_seconds(time) - F.pmod(F.unix_seconds(time), F.lit(3600)))


def new_mentions(feed: DataFrame, keywords: Sequence[str] = KEYWORDS, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """One row for each keyword of each post not seen before, with the hour of the post."""
    lines = feed.withColumn("digest", F.unhex(F.sha2("value", 256)))
    posts = filter_posts(lines, keywords, languages, strings=["created_at"], carry=["digest"])
    dated = posts.select("digest", "text", hour_written("created_at").alias("hour")).where("hour is not null")
    named = F.array_intersect(F.array(*map(F.lit, keywords)), word_tokens("text"))
    mentions = dated.select("digest", "hour", named.alias("keywords")).dropDuplicates(["digest"])
    return mentions.select("hour", F.explode("keywords").alias("keyword"))


def start_keyword_trends(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start counting new mentions; a restart from the same checkpoint loses and repeats no post."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("n_posts"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/micro_batch={batch_id}")

    writer = new_mentions(stream).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_keyword_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """Posts by hour and keyword over all micro-batches written so far."""
    parts = spark.read.schema(TREND_SCHEMA).parquet(f"{out_dir}/micro_batch=*")
    return parts.groupBy("hour", "keyword").agg(F.sum("n_posts").alias("n_posts"))


def run_stream_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed table as a stream and return the trends after its last row."""
    folder = scratch_path(spark, "keyword-trends")
    stream = read_feed_stream(spark, f"{data_dir}/{FEED_TABLE}")
    start_keyword_trends(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return read_keyword_trends(spark, f"{folder}/out")


# Equivalent DuckDB SQL for the job above.
STREAM_KEYWORD_TRENDS_SQL = _KEPT_POSTS.replace("FROM feed_posts)", "FROM (SELECT min(seq) AS seq, min(received_at) AS received_at, value FROM feed_posts GROUP BY value) f)", 1) + r"""
, w AS (SELECT seq, TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMP) AS moment, json_extract_string(j, '$.created_at') AS written FROM p)
SELECT date_trunc('hour', moment) AS hour, keyword, count(*)::BIGINT AS n_posts
FROM kept JOIN w USING (seq), unnest(['bikeshare', 'tacos', 'hate']) k(keyword)
WHERE list_contains(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'), keyword)
  AND regexp_full_match(written, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') AND moment IS NOT NULL
GROUP BY ALL
"""
