"""Ordering operators: top-k, top-k per group, first per group, global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.session import checkpoint_root

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Spark turns ``row_number() <= k`` into a per-partition limit ahead of the
    single-partition exchange, so at most k rows per partition move.
    """
    w = Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k_by_group(df: DataFrame, by: Sequence[str], k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k.

    The rank filter becomes a group limit applied on each partition before the
    shuffle, so a group never ships more than k rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def last_n_by_group(df: DataFrame, by: Sequence[str], order: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``order`` value in every group."""
    return top_k_by_group(df, by, n, [F.col(order).desc()], rank="_tail_rank").drop("_tail_rank")


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """For each group, the row that is least in ``order`` (later columns break ties).

    A ``min`` over a struct combines map-side like any aggregate, so a very
    large group still reduces to one value per partition before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    best = df.groupBy(*by).agg(F.min(packed).alias("_first"))
    return best.select(*by, *[F.col(f"_first.{c}").alias(c) for c in list(order) + list(carry)])


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Attach 1-based positions in a total order, without funnelling rows through one task.

    Rows are range-partitioned and sorted, tagged with an in-partition index and
    written to the shared checkpoint folder, which fixes the tags even if a
    task is re-run. A per-partition count (one row per partition) then gives
    each partition its starting offset.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    index = F.col("_row_id").bitwiseAND(F.lit(_INDEX_MASK))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + index + 1).cast("bigint"))
        .drop("_row_id", "_part", "_offset")
    )


def running_totals(df: DataFrame, order: str, totals: dict[str, str]) -> DataFrame:
    """Add running sums over all rows in ``order``, without funnelling the rows through one task.

    ``totals`` names the column to add for each column to sum. Rows are ranged by ``order``, whose values
    must be different, and written to the shared checkpoint folder. Each range is summed by itself, and
    the sums of all earlier ranges (one row for each range) are added.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_range").agg(*(F.sum(c).alias(f"_sum_{c}") for c in totals))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_range", *(F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {name: F.col(f"_before_{c}") + F.sum(c).over(inside) for c, name in totals.items()}
    return ranged.join(F.broadcast(before), "_range").withColumns(added).select(*df.columns, *added)


def exact_percentiles(df: DataFrame, col: str, percents: range = range(1, 100)) -> DataFrame:
    """For each whole percent ``p``, the least value that at least ``p`` percent of all values do not exceed.

    Equal values are counted first. Their running total is taken range by range, and each value then finds the
    percents that it answers, so no task sees all values, however many different ones there are. NULLs are left out.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    running = running_totals(counts, "value", {"n": "upto"})
    whole = running.agg(F.max("upto").alias("total"))
    share = running.join(F.broadcast(whole))
    # p * total lies above 100 times the count of smaller values, and not above 100 times the count up to this one
    first, last = F.expr("100 * (upto - n) div total + 1"), F.expr("100 * upto div total")
    answered = share.where(first <= last).select(F.explode(F.sequence(first, last)).alias("p"), F.col("value").alias(col), F.col("total").alias("n"))
    return answered.where(F.col("p").between(percents.start, percents.stop - 1)).withColumn("p", F.col("p").cast("int"))


def sorted_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a result known to be small (bounded by its key domain) in a single task."""
    return df.coalesce(1).sortWithinPartitions(*order)
