"""Which items share members: shops visited by the same people, words used in the same documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one member that are paired in one place.
BLOCK = 500


def shared_members(seen: DataFrame, item: str, member: str, block: int = BLOCK) -> DataFrame:
    """For each two items ``a`` < ``b`` with members in common, their number ``n_common``.

    A member with m items gives m * m / 2 pairs. Those of a busy member are dealt over many
    tasks: the items fall into blocks by hash, and each two blocks meet under a key of their own.
    No list is longer than about two blocks. Pairs are counted map-side before they are shuffled.
    NULL items and members take no part, and a repeated row counts once.
    """
    rows = seen.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct()
    sizes = rows.groupBy("member").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = rows.join(sizes.select("member", F.ceil(F.col("n") / block).alias("blocks")), "member")
    own = F.pmod(F.xxhash64("item"), "blocks")
    meeting = dealt.select("member", "item", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    keyed = meeting.select("member", "item", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    lists = keyed.groupBy("member", "low", "high").agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), F.col("item"))).alias("left"),
        F.collect_list(F.when(F.col("own") == F.col("high"), F.col("item"))).alias("right"),
    )
    pairs = lists.select("low", "high", F.explode("left").alias("x"), "right").select("low", "high", "x", F.explode("right").alias("y"))
    once = pairs.where("low < high or x < y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return once.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
