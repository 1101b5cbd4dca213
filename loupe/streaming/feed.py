"""A feed of received lines: post filtering and token counts per 10-second batch.

Each line carries its arrival time ``received_at``. A batch is the 10-second
interval of arrival time it falls in (aligned to the epoch), so counts are an
event-time tumbling window; they never carry over from one batch to the next.

The same transformations serve a static table and a stream. Two stream
runners are offered, both checkpointed so that restarts lose and repeat nothing:

- ``start_partial_counts`` is stateless: every micro-batch counts its own rows
  per (10-second batch, token) and writes each 10-second batch to a folder of its
  own below ``micro_batch=<id>``, as tab-separated lines. A retried micro-batch
  rewrites exactly its folders, and readers add the parts of a batch that arrived
  in two micro-batches. Results are exact as soon as the input has been read, with
  no state store.
- ``start_word_counts`` holds each 10-second window in state until the
  watermark passes it, then writes its final counts once to its own folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loupe.functions.text import stream_tokens, word_tokens
from loupe.session import local_path, scratch_path
from loupe.sources.tables import read_table

FEED_SCHEMA = "seq bigint, received_at timestamp, value string"
# As a pattern, the path may name one file or a folder of part files.
FEED_TABLE = "feed_posts.parque[t]"
KEPT_POST_SCHEMA = "seq bigint, received_at timestamp, post_id bigint, lang string, text string"
BATCH_INTERVAL = "10 seconds"
FILES = 1000  # files whose lines are held at once
KEYWORDS = ("bikeshare", "tacos", "hate")
LANGUAGES = ("en", "es")


def parse_posts(feed: DataFrame, strings: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Lines that parse as a JSON object with a string ``text``: seq, received_at, post_id, lang, text.

    ``strings`` names further string fields of the posts, and ``carry`` columns of the feed to keep.

    A parser may stop after the first value of a line. Inside brackets the whole line has to
    parse, and a line of several values shows as a longer array. An ``id`` that is no whole
    number, or a ``lang`` that is no string, counts as missing.
    """
    # as the element of an array, so that a line is parsed once rather than in every condition and field
    read = F.explode_outer(F.array(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))))
    posts = feed.select("seq", "received_at", *carry, read.alias("read"))

    def field(name: str, json_type: str, as_type: str) -> Column:
        value = F.try_variant_get("read", f"$[0].{name}", "variant")
        return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get("read", f"$[0].{name}", as_type)).alias(name)

    single = F.size(F.try_variant_get("read", "$", "array<variant>")) == 1
    texts = (field(name, "STRING", "string") for name in ("lang", "text", *strings))
    fields = posts.where(single).select("seq", "received_at", field("id", "BIGINT", "bigint").alias("post_id"), *texts, *carry)
    return fields.where(F.col("text").isNotNull())


def filter_posts(
    feed: DataFrame, keywords: Sequence[str] = KEYWORDS, languages: Sequence[str] = LANGUAGES, strings: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Posts in ``languages`` whose lower-cased words include one of ``keywords``; see :func:`parse_posts` for more columns."""
    posts = parse_posts(feed, strings, carry)
    wanted = F.array(*[F.lit(k) for k in keywords])
    return posts.where(F.col("lang").isin(list(languages)) & F.arrays_overlap(word_tokens("text"), wanted))


def batch_token_counts(rows: DataFrame, text: str) -> DataFrame:
    """Token counts per 10-second arrival batch: batch_start, token, n."""
    tokens = rows.select(
        F.window("received_at", BATCH_INTERVAL).alias("w"), F.explode(stream_tokens(text)).alias("token")
    )
    counts = tokens.groupBy("w", "token").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("batch_start"), "token", "n")


def feed_word_counts(feed: DataFrame) -> DataFrame:
    """Counts over raw lines, JSON keys and quotes included."""
    return batch_token_counts(feed, "value")


def post_word_counts(feed: DataFrame) -> DataFrame:
    """Counts over the text of kept posts only."""
    return batch_token_counts(filter_posts(feed), "text")


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, name_glob: str | None = None
) -> DataFrame:
    """The feed as a stream of Parquet files arriving in a folder (replayable, unlike a socket).

    ``name_glob`` keeps only files whose names match it, e.g. to follow one
    table among others in a shared folder.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in a folder, stamped with their arrival time (received_at, value)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.current_timestamp().alias("received_at"), "value")


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with arrival time (for live feeds; not replayable)."""
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.current_timestamp().alias("received_at"), "value")


def _batch_lines(counts: DataFrame) -> DataFrame:
    """Counts as tab-separated lines with the number of their batch.

    Batches are dealt to tasks, and each lies in one, which writes its folder once. Their number is
    fixed: the work lies in the folders, so tasks must not be merged for holding little data.
    """
    line = F.concat_ws("\t", "token", F.col("n").cast("string")).alias("value")
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.select(F.unix_seconds("batch_start").alias("batch"), line).repartition(tasks, "batch").sortWithinPartitions("batch")


def write_batch_folders(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer: each closed 10-second batch becomes folder ``batch=<epoch seconds>``
    of tab-separated ``token<TAB>n`` lines. Only folders present in the micro-batch are
    replaced, so a retried micro-batch rewrites exactly what it wrote before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            _batch_lines(batch)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .text(out_dir)
        )

    return write


def read_batch_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read folders written by :func:`write_batch_folders` back as batch_start, token, n.

    The pattern names the batch folders themselves, so that many tasks list them.
    """
    raw = spark.read.option("basePath", out_dir).text(f"{out_dir}/batch=*")
    parts = F.split("value", "\t")
    return raw.select(
        F.timestamp_seconds(F.col("batch").cast("bigint")).alias("batch_start"),
        parts[0].alias("token"),
        parts[1].cast("bigint").alias("n"),
    )


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, and the path inside it."""
    path = local_path(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1)) if "://" in path else (fs.LocalFileSystem(), path)


def _write_file(store: fs.FileSystem, folder: str, name: str, text: str) -> None:
    """Write a file that takes its name once it is whole, in place of any former one."""
    store.create_dir(folder)
    unfinished = f"{folder}/_{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as file:
        file.write(text.encode())
    store.move(unfinished, f"{folder}/{name}")


def write_partial_folders(out_dir: str, posts_only: bool = False) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer of counts: tab-separated lines in folder ``micro_batch=<id>/batch=<epoch seconds>``.

    A long feed has millions of these folders. Tasks write their files directly, since on local disks Spark's
    writer starts processes for each file to set its permissions. Each task also lists its batches in a file
    below ``_written``, so that readers needn't list all folders in one place.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # a large file may come as one task, and reading its lines takes longer than moving them
        lines = batch.repartition(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        rows = filter_posts(lines) if posts_only else lines
        counts = batch_token_counts(rows, "text" if posts_only else "value")
        files = _batch_lines(counts).groupBy("batch").agg(F.array_join(F.array_sort(F.collect_list("value")), "\n").alias("lines"))

        def put(batches: Iterator[Row]) -> None:
            store, root = _store(f"{out_dir}/micro_batch={batch_id}")
            written = []
            for start, lines in batches:
                _write_file(store, f"{root}/batch={start}", "counts.txt", f"{lines}\n")
                written.append(f"{start}\n")
            if written:
                _write_file(store, f"{root}/_written", f"{TaskContext.get().partitionId()}.txt", "".join(written))

        files.foreachPartition(put)

    return write


def start_partial_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    posts_only: bool = False,
    available_now: bool = True,
    processing_time: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start the stateless per-batch token counter over a feed stream."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_partial_folders(out_dir, posts_only)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_partial_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts per (batch_start, token) from folders written by :func:`start_partial_counts`.

    Parts of one 10-second batch written by different micro-batches are added
    together (a map-side-combined aggregate).
    """
    store, root = _store(out_dir)

    def inside(store: fs.FileSystem, folder: str) -> list[str]:
        return [found.path for found in store.get_file_info(fs.FileSelector(folder, allow_not_found=True))]

    # a micro-batch without lists was written by Spark's writer, and its folders are looked through
    lists = [(m, path) for m in inside(store, root) for path in inside(store, f"{m}/_written") or [None]]

    def files(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(out_dir)
        for micro_batch, path in (row for part in parts for row in part.itertuples(index=False)):
            if path:
                with store.open_input_stream(path) as file:
                    found = [(int(start), f"{micro_batch}/batch={start}/counts.txt") for start in file.read().decode().split()]
            else:
                folders = [f for f in inside(store, micro_batch) if "/batch=" in f]
                found = [(int(f.rpartition("=")[2]), name) for f in folders for name in inside(store, f) if name.endswith(".txt")]
            yield pd.DataFrame(found, columns=["start", "file"])

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(out_dir)
        for part in parts:
            for at in range(0, len(part), FILES):
                rows = []
                for start, path in part.iloc[at : at + FILES].itertuples(index=False):
                    with store.open_input_stream(path) as file:
                        rows += [(start, *line.split("\t")) for line in file.read().decode().splitlines()]
                yield pd.DataFrame(rows, columns=["start", "token", "n"]).astype({"n": "int64"})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.createDataFrame(lists, "micro_batch string, list string").repartition(tasks).mapInPandas(files, "start long, file string")
    # the work lies in the files, so tasks must not be merged for holding few names; a retry may have listed a batch again
    names = listed.repartition(tasks, "start", "file").distinct()
    counts = names.mapInPandas(read, "start long, token string, n long")
    return counts.groupBy(F.timestamp_seconds("start").alias("batch_start"), "token").agg(F.sum("n").alias("n"))


def start_word_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    posts_only: bool = False,
    watermark: str = "1 minute",
    available_now: bool = True,
    processing_time: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start per-batch token counts over a feed stream.

    Windows are held in state until the watermark (latest arrival minus
    ``watermark``) passes their end, then emitted once in append mode.
    """
    rows = filter_posts(stream) if posts_only else stream
    text = "text" if posts_only else "value"
    # the watermark follows the rows that are counted (the post filter runs before it)
    counts = batch_token_counts(rows.withWatermark("received_at", watermark), text)
    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_batch_folders(out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_filter_posts(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the post filter writing Parquet; the file sink's log makes output exactly-once."""
    kept = filter_posts(stream)
    writer = kept.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", out_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)
    return writer.start()


def show_batches(n: int = 10) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink printing the first ``n`` rows of every batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.show(n, truncate=False)

    return show


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_posts")


def _stream_counts(spark: SparkSession, data_dir: str, posts_only: bool) -> DataFrame:
    """Run the stateless counter over the feed table as a stream and read its output."""
    folder = scratch_path(spark, "feed-post-counts" if posts_only else "feed-counts")
    stream = read_feed_stream(spark, f"{data_dir}/{FEED_TABLE}")
    start_partial_counts(stream, f"{folder}/out", f"{folder}/checkpoint", posts_only=posts_only).awaitTermination()
    return read_partial_counts(spark, f"{folder}/out")


def run_stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_counts(spark, data_dir, posts_only=False)


def run_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post filter over the feed table as a stream into Parquet and read the kept posts."""
    folder = scratch_path(spark, "feed-posts")
    stream = read_feed_stream(spark, f"{data_dir}/{FEED_TABLE}")
    start_filter_posts(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(KEPT_POST_SCHEMA).parquet(f"{folder}/out")


def run_stream_post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_counts(spark, data_dir, posts_only=True)


# Equivalent DuckDB SQL for the batch forms of the jobs above. DuckDB's lower() uses
# Unicode's simple case mapping; Spark uses the full one ('İ' becomes 'i' plus U+0307).
_KEPT_POSTS = r"""
WITH p AS (SELECT seq, received_at, TRY_CAST(value AS JSON) AS j FROM feed_posts),
posts AS (SELECT seq, received_at, CAST(json_extract(j, '$.id') AS BIGINT) AS post_id,
                 json_extract_string(j, '$.lang') AS lang, json_extract_string(j, '$.text') AS text
          FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'),
kept AS (SELECT * FROM posts WHERE lang IN ('en', 'es') AND list_has_any(
           regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+'), ['bikeshare', 'tacos', 'hate']))
"""

_BATCH = "(to_timestamp(floor(epoch(received_at) / 10) * 10) AT TIME ZONE 'UTC')"

STREAM_WORD_COUNTS_SQL = f"""
SELECT batch_start, token, count(*)::BIGINT AS n FROM (
  SELECT {_BATCH} AS batch_start, unnest(regexp_extract_all(value, '[\\p{{L}}\\p{{N}}_'']+|[.,!?;]')) AS token
  FROM feed_posts) GROUP BY ALL
"""

FILTER_POSTS_SQL = _KEPT_POSTS + """
SELECT seq, received_at, post_id, lang, text FROM kept
"""

STREAM_POST_WORD_COUNTS_SQL = _KEPT_POSTS + f"""
SELECT batch_start, token, count(*)::BIGINT AS n FROM (
  SELECT {_BATCH} AS batch_start, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}_'']+|[.,!?;]')) AS token
  FROM kept) GROUP BY ALL
"""
