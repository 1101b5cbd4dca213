"""Removal of repeated lines, exact and near, with a deletion-neighbourhood join.

A line goes if an earlier one (by document id, then place) has the same text, or turns into it when one word is
put in, taken out or replaced; the longer line must have ``WORDS_PER_EDIT`` words. Two lines with fewer words may
differ in one letter if the longer has ``MIN_LETTERS``. With ``growing``, one word in ``WORDS_PER_EDIT`` may differ,
which finds more changed lines and takes several times the work.

Where one edit is allowed, each line files a hashed key for every word (or letter) left out; lines meet
under equal keys, and the edit distance to the earliest is then verified. A single edit leaves one half
of a line as it was. So only lines that share a half with a different line file their keys, and for the
words of the other half alone. The halves are hashed along with the lines.

Keys for several words left out would be too many. Where more edits are allowed, lines file runs of ``RUN`` words instead. An
edit changes ``RUN`` of them at most, so each line files one more than all its edits can change, the first
ones by hash. Two lines within the bound then always share a key, and their edit distance is verified.

Lines without a letter, digit or sign are layout and stay. Null texts stay null. Rows that repeat an id
are judged alike, as one document; rows without an id stay as they are. Everything is a column expression.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.llm.columns import bound

WORDS_PER_EDIT = 10
MIN_LETTERS = 20
RUN = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _order() -> Column:
    return F.struct("id", "at")


def _running(words: Column, shift: int) -> Column:
    """Hashes of the first 0, 1, 2 ... words, each word counted ``shift`` places further left."""
    placed = F.transform(words, lambda w, i: F.xxhash64(w, i - shift))
    start = F.expr("array(0L)")
    return F.aggregate(placed, start, lambda done, h: F.concat(done, F.array(done[F.size(done) - 1].bitwiseXOR(h))))


def _halves(line: Column, size: Column) -> Column:
    """Hashes of the three parts that a line of ``size`` words can share with a line one edit away.

    These are the first and the last half, and one more for lines a word shorter or longer, whose
    halves are parted elsewhere: the last half with the middle word, or the first without its last word.
    """
    half, odd = F.floor(size / 2).cast("int"), size % 2 == 1

    def part(words: Column) -> Column:
        return F.xxhash64(words > 0, F.call_function("substring_index", line, F.lit(" "), words))

    return F.array(part(half), part(-half), part(F.when(odd, -half - 1).otherwise(half - 1)))


def _half_keys(halves: Column, size: Column, letters: bool) -> Column:
    """Each of ``halves`` with the range of words, or letters, that it leaves out; none if they are null."""
    half, odd = F.floor(size / 2).cast("int"), size % 2 == 1
    ranges = [(half, size), (F.lit(0), size - half), (F.when(odd, 0).otherwise(half - 1), F.when(odd, half).otherwise(size))]
    keys = (F.struct(halves[i].alias("half"), F.lit(letters).alias("letters"), a.alias("from"), b.alias("to")) for i, (a, b) in enumerate(ranges))
    return F.filter(F.array(*keys), lambda k: k["half"].isNotNull())


def _spelled(line: Column) -> Column:
    """The line with each letter as a word of its own."""
    return F.array_join(F.split(F.translate(line, " ", "\n"), ""), " ")


def _variants(words: Column, start: Column, stop: Column) -> Column:
    """Keys of a line: itself, and each word left out, once as a gap and once closed up."""
    size = F.size(words)

    def keys(running: Column) -> Column:
        before, after = running["before"], running["after"]

        def without(i: Column) -> Column:
            rest = before[i].bitwiseXOR(after[size]).bitwiseXOR(after[i + 1])
            gap = F.struct(F.xxhash64(i, rest).alias("key"), F.lit("gap").alias("kind"))
            return F.array(gap, F.struct(rest.alias("key"), F.lit("closed").alias("kind")))

        itself = F.array(F.struct(before[size].alias("key"), F.lit("whole").alias("kind")))
        return F.concat(itself, F.flatten(F.transform(F.sequence(start, stop - 1), without)))

    return bound(F.struct(_running(words, 0).alias("before"), _running(words, 1).alias("after")), keys)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays are one inserted, removed or replaced word apart, or none."""
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    same = F.zip_with(longer, shorter, lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, False).cast("int")  # from 1; 0 if equal
    rest = F.slice(longer, at + 1, F.size(longer))
    return (at == 0) | (rest == F.slice(shorter, at + F.size(shorter) - F.size(longer) + 1, F.size(longer)))


def _run_keys(words: Column) -> Column:
    """Hashes of the runs under which a line meets all others within the bound."""
    edits = F.floor(F.size(words) / (WORDS_PER_EDIT - 1)).cast("int")  # the other line may be longer
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - RUN), lambda i: F.xxhash64(*(words[i + j] for j in range(RUN))))
    return F.array_distinct(F.slice(F.sort_array(runs), 1, edits * RUN + 1))


def _within_bound(a: Column, b: Column) -> Column:
    """Whether two arrays of hashed words are no more edits apart than their length allows.

    The distance is taken between strings with one four-byte character for each word, twice with
    different bits of the hashes.
    """
    edits = F.floor(F.greatest(F.size(a), F.size(b)) / WORDS_PER_EDIT).cast("int")

    def coded(words: Column, start: int) -> Column:
        digits = F.transform(words, lambda w: F.concat(F.lit("F0"), F.substring(F.hex(w.bitwiseOR(F.lit(1 << 62))), start, 6)))
        return F.unhex(F.array_join(digits, "")).cast("string")

    close = (F.call_function("levenshtein", coded(a, start), coded(b, start), edits) >= 0 for start in (11, 5))
    return (F.abs(F.size(a) - F.size(b)) <= edits) & next(close) & next(close)


def _first_lines(docs: DataFrame, doc_id: str, text: str, growing: bool) -> DataFrame:
    """``id`` and ``at`` of the earliest place of each different line, its ``size`` in words, and the halves of its words or letters where one edit is allowed."""
    placed = docs.select(F.col(doc_id).alias("id"), F.posexplode(_lines(F.col(text))).alias("at", "line")).where(F.col("line").rlike(r"\S"))
    sized = placed.select("*", (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("size"))
    length = F.length("line")
    one_edit = (F.col("size") >= WORDS_PER_EDIT - 1) & (F.col("size") < 2 * WORDS_PER_EDIT if growing else F.lit(True))
    halves = F.when(one_edit, _halves(F.col("line"), F.col("size"))).alias("halves")
    spelled = F.struct(length.alias("size"), _halves(_spelled(F.col("line")), length).alias("halves"))
    letters = F.when((F.col("size") < WORDS_PER_EDIT) & (length >= MIN_LETTERS - 1), spelled).alias("letters")
    first = sized.groupBy(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(0), "line").alias("b")).agg(F.min(F.struct("id", "at", "size", halves, letters)).alias("first"))
    return first.select("first.*")


def _hashed_lines(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """``own``, the place of each wanted line, with its key range and its hashed words or letters.

    ``wanted`` has ``id`` and ``places``, structs of ``at``, ``letters``, ``from`` and ``to``.
    """

    def hashed(all_lines: Column) -> Column:
        def words(c: Column) -> Column:
            line = all_lines[c["at"]]
            parts = F.split(F.when(c["letters"], _spelled(line)).otherwise(line), " ")
            return F.struct(*(c[n].alias(n) for n in ("at", "letters", "from", "to")), F.transform(parts, lambda w: F.xxhash64(w, c["letters"])).alias("words"))

        return F.transform(wanted["places"], words)

    found = docs.join(wanted, docs[doc_id] == wanted["id"]).select(wanted["id"], F.inline(bound(_lines(docs[text]), hashed)))
    return found.select(_order().alias("own"), "letters", "from", "to", "words")


def _verified(pairs: DataFrame, words: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """``own`` of the pairs whose words are near."""
    both = pairs.join(words, ["own", "letters"]).join(words.select(F.col("own").alias("other"), "letters", F.col("words").alias("others")), ["other", "letters"])
    return both.where(near(F.col("words"), F.col("others"))).select("own")


def _one_edit_repeats(docs: DataFrame, doc_id: str, text: str, firsts: DataFrame) -> DataFrame:
    """``own``, the places among ``firsts`` that an earlier line comes within one edit of, where one is allowed."""
    halves = F.concat(_half_keys(F.col("halves"), F.col("size"), False), _half_keys(F.col("letters.halves"), F.col("letters.size"), True))
    keyed = firsts.where("halves is not null or letters is not null").select("id", "at", F.inline(halves))
    shared = keyed.groupBy("half").count().where("count > 1").select("half")
    likely = keyed.join(shared, "half").groupBy("id").agg(F.collect_set(F.struct("at", "letters", "from", "to")).alias("places"))
    found = _hashed_lines(docs, doc_id, text, likely)
    filed = found.select("own", "letters", F.inline(_variants(F.col("words"), F.col("from"), F.col("to"))))
    # a closed-up line meets whole ones only; lines with the same gap all meet each other
    earliest = filed.groupBy("key").agg(
        F.min(F.when(F.col("kind") != "closed", F.col("own"))).alias("whole"), F.min(F.when(F.col("kind") != "whole", F.col("own"))).alias("edited"), F.count("*").alias("n")
    )
    met = filed.join(earliest.where("n > 1 and whole is not null and edited is not null"), "key")
    partner = F.when(F.col("kind") == "whole", F.col("edited")).otherwise(F.col("whole"))
    pairs = met.select("own", "letters", partner.alias("other")).where("other < own").distinct()
    least = F.when(F.col("letters"), MIN_LETTERS).otherwise(WORDS_PER_EDIT)
    return _verified(pairs, found.select("own", "letters", "words").distinct(), lambda a, b: (F.greatest(F.size(a), F.size(b)) >= least) & _one_edit(a, b))


def _long_repeats(docs: DataFrame, doc_id: str, text: str, firsts: DataFrame) -> DataFrame:
    """``own``, the places of long lines among ``firsts`` that an earlier line comes within the bound of."""
    place = F.struct("at", F.lit(False).alias("letters"), F.lit(0).alias("from"), F.lit(0).alias("to"))
    long = firsts.where(F.col("size") >= 2 * (WORDS_PER_EDIT - 1)).groupBy("id").agg(F.collect_list(place).alias("places"))
    found = _hashed_lines(docs, doc_id, text, long)
    filed = found.select("own", F.size("words").alias("size"), F.explode(_run_keys(F.col("words"))).alias("key"))
    met = filed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").drop("n")
    others = met.select("key", F.col("own").alias("other"), F.col("size").alias("others"))
    close = F.abs(F.col("size") - F.col("others")) <= F.greatest("size", "others") / WORDS_PER_EDIT
    pairs = met.join(others, "key").where((F.col("other") < F.col("own")) & close).select("own", F.lit(False).alias("letters"), "other").distinct()
    # only lines that met another are sent along with their words
    paired = pairs.select(F.explode(F.array("own", "other")).alias("own")).select("own.*").groupBy("id").agg(F.collect_set(place).alias("places"))
    words = _hashed_lines(docs, doc_id, text, paired).select("own", "letters", "words")
    return _verified(pairs, words, _within_bound)


def _near_repeats(docs: DataFrame, doc_id: str, text: str, firsts: DataFrame, growing: bool) -> DataFrame:
    """``id`` and ``near``, the places among ``firsts`` that an earlier line comes near.

    Words are compared by their hashes.
    """
    near = _one_edit_repeats(docs, doc_id, text, firsts)
    if growing:
        near = near.union(_long_repeats(docs, doc_id, text, firsts))
    return near.groupBy("own.id").agg(F.collect_set("own.at").alias("near"))


def deduplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", growing: bool = False) -> DataFrame:
    """``row``, the document's own columns, its ``text`` without repeated lines, ``n_lines`` and ``n_removed``."""
    named = docs.where(F.col(doc_id).isNotNull())
    firsts = _first_lines(named, doc_id, text, growing)
    near = _near_repeats(named, doc_id, text, firsts, growing)
    own = firsts.groupBy("id").agg(F.collect_list("at").alias("firsts")).join(near, "id", "left")
    none = F.expr("cast(array() as array<int>)")
    kept = own.select("id", F.array_except("firsts", F.coalesce("near", none)).alias("kept"))
    row = F.struct(*(named[c] for c in docs.columns)).alias("row")
    judged = named.join(kept, named[doc_id] == kept["id"], "left").select(row, F.coalesce(kept["kept"], none).alias("kept"))
    whole = docs.where(F.col(doc_id).isNull()).select(F.struct("*").alias("row"), F.lit(None).cast("array<int>").alias("kept"))

    def keep(all_lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(all_lines) - 1)
        layout = F.filter(places, lambda i: ~all_lines[i].rlike(r"\S"))
        left = F.when(F.col("kept").isNull(), places).otherwise(F.array_sort(F.array_union(layout, F.col("kept"))))
        return F.struct(F.transform(left, lambda i: all_lines[i]).alias("lines"), F.size(all_lines).alias("n"))

    found = judged.union(whole).select("row", bound(_lines(F.col("row")[text]), keep).alias("found"))
    lines = F.col("found.lines")
    return found.select(
        "row",
        F.when(F.col("row")[text].isNotNull(), F.array_join(lines, "\n")).alias("text"),
        F.coalesce("found.n", F.lit(0)).alias("n_lines"),
        F.coalesce(F.col("found.n") - F.size(lines), F.lit(0)).alias("n_removed"),
    )


def run_deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones hold already."""
    found = deduplicate_lines(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text"))
    return found.select("row.doc_id", "text", "n_lines", "n_removed")
