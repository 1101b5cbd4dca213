"""Aggregations: counts, means, conditional counts, medians, histograms, running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_where(df: DataFrame, **conds: Column) -> DataFrame:
    """Several conditional counts in a single pass."""
    return df.agg(*[F.count_if(c).cast("bigint").alias(name) for name, c in conds.items()])


def _running(counts: DataFrame, value: str, n: str) -> DataFrame:
    # the frequency table holds one row per distinct value, so one ordered pass is small
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(0))
    return counts.withColumn("_running", F.sum(n).over(w)).withColumn("_total", F.sum(n).over(total))


def lower_median_from_counts(counts: DataFrame, value: str, n: str) -> DataFrame:
    """Least value whose running count reaches half the total. One row: value, total."""
    r = _running(counts.where(F.col(value).isNotNull()), value, n)
    return r.agg(
        F.min(F.when(2 * F.col("_running") >= F.col("_total"), F.col(value))).alias(value),
        F.coalesce(F.max("_total"), F.lit(0)).cast("bigint").alias("n"),
    )


def median_from_counts(counts: DataFrame, value: str, n: str) -> DataFrame:
    """Exact median from a frequency table: the middle value, or the mean of the two middle ones.

    Raw rows are first reduced to one row per distinct value by a map-side
    combined count, so the ordered pass only ever sees distinct values.
    """
    r = _running(counts.where(F.col(value).isNotNull()), value, n)
    lo_rank = F.floor((F.col("_total") + 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2) + 1
    return r.agg(
        (
            (
                F.min(F.when(F.col("_running") >= lo_rank, F.col(value)))
                + F.min(F.when(F.col("_running") >= hi_rank, F.col(value)))
            )
            / 2.0
        ).alias("median"),
        F.coalesce(F.max("_total"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram(df: DataFrame, col: str, bins: int = 30, lo: float = 20, hi: float = 90) -> DataFrame:
    """Equal-width bin counts over [lo, hi]; the last bin includes hi; empty bins are kept.

    Whole-number values and bounds use integer division for the bin index, so
    edges at fractional widths cannot round the wrong way.
    """
    v = F.col(col)
    span = hi - lo
    in_range = df.where(v.isNotNull() & (v >= lo) & (v <= hi))
    integral = dict(df.dtypes)[col] in ("int", "bigint", "smallint", "tinyint")
    if integral and float(lo).is_integer() and float(span).is_integer():
        raw = F.expr(f"(`{col}` - {int(lo)}) * {int(bins)} div {int(span)}")
    else:
        raw = F.floor((v - F.lit(float(lo))) * F.lit(bins) / F.lit(float(span)))
    index = F.least(raw, F.lit(bins - 1)).cast("int")
    counts = in_range.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(float(span)) / F.lit(bins)).alias("lo"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(float(span)) / F.lit(bins)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def running_total(df: DataFrame, order: str, col: str, by: Sequence[str] = (), name: str = "running") -> DataFrame:
    """Cumulative sum of ``col`` in ``order`` within each ``by`` group."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    w = w.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(col).over(w))


def text_stats(df: DataFrame, col: str) -> DataFrame:
    """Line-feed, word (non-white-space run) and UTF-8 byte counts of a text column."""
    c = F.col(col)
    return df.withColumns(
        {
            "n_lines": F.coalesce(F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit(""))), F.lit(0)).cast("bigint"),
            "n_words": F.coalesce(F.regexp_count(c, F.lit(r"\S+")), F.lit(0)).cast("bigint"),
            "n_bytes": F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint"),
        }
    )
