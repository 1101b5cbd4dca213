"""Removal of long byte strings that repeat anywhere in a corpus.

A string's name is built from the names of its halves, at offsets of 1, 2, 4, 8 bytes and so on, as in prefix
doubling. Spark doesn't sort a row for every byte, though: windows meet under an anchor inside them, in three steps.

1. In every window of ``LENGTH`` bytes, the 24-byte string with the smallest name is the anchor.
   Equal windows have equal anchors, so windows whose anchor occurs once are unique.
2. Neighbouring windows with one anchor form a region. Regions with equal names repeat as a whole:
   all but the first are removed.
3. Regions that share an anchor but differ elsewhere are compared window by window inside a task. If they are many,
   they come in pieces under longer strings around the anchor, which few of them share. Only where one of these
   is common too, the names of the windows are grouped, so that no task holds all surroundings of a common string.

So the shuffles carry a row for each anchor, about one for 40 bytes, rather than one for each byte.

Null texts count as empty. Rows that repeat an id and its text are one document and are judged alike.
Rows without an id are left as they are, and nothing is measured against them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 24
BUFFER = 2_000_000  # bytes of text that are named at once
COMBINED = 1_000_000  # regions of a task among which copies are found before the shuffle
CROWD = 1_000  # differing regions of one anchor that a task compares
STEP = 20  # windows in a piece of a region whose anchor has more of them
ALONE, MIXED, CROWDED = range(3)  # what else is under the anchor of a first region
KINDS = 4


def _pair(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Names of strings made of two named parts."""
    out = (left ^ np.uint64(size * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out += right
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(32))


def _names(data: np.ndarray) -> dict[int, np.ndarray]:
    """Names of the strings of 1, 2, 4 ... 64 bytes from every place on."""
    names, size = {1: data.astype(np.uint64)}, 1
    while size < 64:
        names[2 * size] = _pair(names[size][:-size], names[size][size:], size)
        size *= 2
    return names


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def window_names(data: np.ndarray) -> np.ndarray:
    """The name of the window from every place on."""
    names = _names(data)[64]
    return _pair(names[: len(data) - LENGTH + 1], names[LENGTH - 64 :], LENGTH)


def regions(texts: list[bytes]) -> pd.DataFrame:
    """The regions of all texts: ``text`` (its place in the list), first window ``start``, ``size`` in windows, ``anchor`` and ``name``."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return pd.DataFrame({"text": [], "start": [], "size": [], "anchor": [], "name": []}, dtype="int64")
    names = _names(data)
    grams = _pair(names[16][: len(data) - GRAM + 1], names[8][16:], GRAM)
    least = _least(grams, LENGTH - GRAM + 1)
    inside = np.zeros(len(least) + 1, np.int64)
    long = lengths >= LENGTH
    first, stop = (ends - lengths)[long], (ends - LENGTH + 1)[long]
    inside[first] += 1
    inside[stop] -= 1  # no text begins where the last window of another ends
    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    begins[first] = True
    starts = np.flatnonzero(begins & (np.cumsum(inside[:-1]) > 0))
    owner = np.searchsorted(ends, starts, side="right")
    size = np.minimum(np.append(starts[1:], len(data)), (ends - LENGTH + 1)[owner]) - starts
    last = starts + size + LENGTH - 1 - 64
    name = _pair(_pair(names[64][starts], names[64][(starts + last) // 2], 1), names[64][last], 2) + size.astype(np.uint64)
    return pd.DataFrame(
        {"text": owner, "start": starts - (ends - lengths)[owner], "size": size, "anchor": least[starts].view(np.int64), "name": name.view(np.int64)}
    )


def _slices(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in parts of about ``BUFFER`` bytes of text."""
    for _, part in frame.groupby(frame["text"].str.len().cumsum() // BUFFER):
        yield part


def _encoded(part: pd.DataFrame) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in part["text"]]


def _name_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The regions of all texts; of copies among ``COMBINED`` regions only the first, so common passages are thinned out."""
    held: list[pd.DataFrame] = []

    def firsts() -> pd.DataFrame:
        rows = pd.concat(held)
        copied = rows["name"].duplicated(keep=False)  # equal names have equal anchors
        return pd.concat([rows[~copied], rows[copied].sort_values(["id", "start"]).drop_duplicates("name")])

    for batch in batches:
        for part in _slices(batch):
            found = regions(_encoded(part))
            found["id"] = part["id"].to_numpy()[found["text"]]
            held.append(found[["anchor", "name", "id", "start"]])
            if sum(map(len, held)) >= COMBINED:
                yield firsts()
                held.clear()
    if held:
        yield firsts()


def _pieces(found: pd.DataFrame) -> pd.DataFrame:
    """Regions of crowded anchors in pieces: up to ``STEP`` windows that share a longer string, which is their ``anchor`` now.

    In all windows of a region the anchor lies in one place of the text. Equal windows have it equally far from their
    start, so they come under equal strings.
    """
    if found.empty:
        return found
    sizes = found["size"].to_numpy(np.int64)
    lengths = found["content"].str.len().to_numpy(np.int64)
    offsets = np.cumsum(lengths) - lengths
    names = _names(np.frombuffer(b"".join(found["content"]), np.uint8))
    grams = _pair(names[16][: len(names[8]) - 16], names[8][16:], GRAM)
    place = grams[offsets[:, None] + np.arange(LENGTH - GRAM + 1)].argmin(axis=1)
    last = place // STEP
    counts = last - (place - sizes + 1) // STEP + 1
    row = np.repeat(np.arange(len(found)), counts)
    nearest = (last[row] - np.arange(len(row)) + np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    shared = place[row] - nearest  # where the string begins that all windows of the piece have
    begin, stop = np.maximum(shared - STEP + 1, 0), np.minimum(shared + 1, sizes[row])
    at = offsets[row] + shared
    anchor = _pair(names[64][at], names[64][at + LENGTH - STEP + 1 - 64], LENGTH - STEP + 1)
    whole = found["content"].to_numpy()
    content = [whole[r][a : b + LENGTH - 1] for r, a, b in zip(row, begin, stop, strict=True)]
    return pd.DataFrame({"anchor": anchor.view(np.int64), "id": found["id"].to_numpy()[row], "start": found["start"].to_numpy()[row] + begin, "content": content})


def _shared_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of first regions whose anchor also has other surroundings, in pieces if it has many."""
    for batch in batches:
        for part in _slices(batch):
            texts = _encoded(part)
            found = regions(texts)
            kinds = [dict(zip((f // KINDS).tolist(), (f % KINDS).tolist(), strict=True)) for f in part["firsts"]]
            among = np.array([kinds[t].get(s, ALONE) for t, s in zip(found["text"], found["start"], strict=True)], np.int64)
            found, among = found[among != ALONE], among[among != ALONE]
            rows = zip(found["text"], found["start"], found["size"], strict=True)
            found["content"] = [texts[t][s : s + n + LENGTH - 1] for t, s, n in rows]
            found["id"] = part["id"].to_numpy()[found["text"]]
            yield pd.concat([found[among == MIXED], _pieces(found[among == CROWDED])])[["anchor", "id", "start", "content"]]


def _crowded_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The names of all windows in pieces, each with its first place; rows come by anchor, so copies are found before the shuffle."""
    for batch in batches:
        sizes = batch["content"].str.len().to_numpy(np.int64)
        counts = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(batch)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        names = window_names(np.frombuffer(b"".join(batch["content"]), np.uint8)) if len(batch) else np.array([], np.uint64)
        own = names[np.repeat(np.cumsum(sizes) - sizes, counts) + at]
        rows = pd.DataFrame({"window": own.view(np.int64), "id": batch["id"].to_numpy()[row], "start": batch["start"].to_numpy()[row] + at})
        yield rows.sort_values(["id", "start"]).drop_duplicates("window")


def _compare_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of windows that occur earlier among the regions of their anchor; rows come by anchor, id and start."""
    anchor, seen = None, np.array([], np.uint64)
    for batch in batches:
        sizes = batch["content"].str.len().to_numpy()
        names = window_names(np.frombuffer(b"".join(batch["content"]), np.uint8)) if len(batch) else np.array([], np.uint64)
        offsets = np.cumsum(sizes) - sizes
        counts = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(batch)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        own = names[np.repeat(offsets, counts) + at]
        known, first = np.unique(own, return_index=True)
        again = np.ones(len(own), bool)
        again[first] = False
        anchors = batch["anchor"].to_numpy()
        if len(batch) and anchor == anchors[0]:
            again |= np.isin(own, seen)
        if len(batch):
            last = own[anchors[row] == anchors[-1]]
            seen = np.union1d(seen, last) if anchor == anchors[-1] else np.unique(last)
            anchor = anchors[-1]
        edge = again & np.concatenate(([True], ~again[:-1] | (row[1:] != row[:-1])))[: len(again)]
        tail = again & np.concatenate((~again[1:] | (row[1:] != row[:-1]), [True]))[: len(again)]
        begin, end = np.flatnonzero(edge), np.flatnonzero(tail)
        start = batch["start"].to_numpy()[row[begin]]
        yield pd.DataFrame({"id": batch["id"].to_numpy()[row[begin]], "begin": start + at[begin], "end": start + at[end] + LENGTH})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in _slices(batch):
            texts, rows = _encoded(part), []
            found = regions(texts)
            owner, start = found["text"].to_numpy(np.int64), found["start"].to_numpy(np.int64)
            stop = start + found["size"].to_numpy(np.int64) + LENGTH - 1
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            columns = (part[c] for c in ("id", "firsts", "again", "crowded", "fresh"))
            for at, (text, row_id, firsts, again, crowded, fresh) in enumerate(zip(texts, *columns, strict=True)):
                edges = np.zeros(len(text) + 1, np.int64)
                if not pd.isna(row_id) and bounds[at] < bounds[at + 1]:
                    own = slice(bounds[at], bounds[at + 1])
                    first = np.array([], np.int64) if firsts is None else firsts
                    later = ~np.isin(start[own], first // KINDS)
                    np.add.at(edges, start[own][later], 1)
                    np.add.at(edges, stop[own][later], -1)
                    if crowded is not None and len(crowded):
                        named = np.concatenate([np.arange(run["begin"], run["end"] - LENGTH + 1) for run in crowded])
                        windows = np.setdiff1d(named, [] if fresh is None else fresh)
                        edges[windows] += 1
                        np.add.at(edges, windows + LENGTH, -1)
                    for run in again if again is not None else []:
                        edges[run["begin"]] += 1
                        edges[run["end"]] -= 1
                removed = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
                spans = np.flatnonzero(removed[1:] != removed[:-1]).reshape(-1, 2).tolist()
                kept_bytes = np.frombuffer(text, np.uint8)[~removed[1:-1]].tobytes()
                rows.append((row_id, len(text), [{"start": a, "end": b} for a, b in spans], kept_bytes))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, the removed ``spans`` (in bytes, end exclusive) and the bytes ``kept`` of every document."""
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    named = texts.where("id is not null").mapInPandas(_name_regions, f"anchor long, name long, id {kind}, start long")
    first = named.repartition("anchor").groupBy("anchor", "name").agg(F.min(F.struct("id", "start")).alias("first"))
    others = F.expr("count(*) over (partition by anchor)") - 1
    among = F.when(others == 0, ALONE).when(others < CROWD, MIXED).otherwise(CROWDED)
    firsts = first.select("first.id", (F.col("first.start") * KINDS + among).alias("at")).groupBy("id").agg(F.collect_list("at").alias("firsts"))
    ranked = texts.join(firsts, "id", "left")

    # a condition on both sides of the join leaves it as it is, so that its shuffles serve all uses
    having = ranked.where(F.when(F.length("text") > 0, F.exists("firsts", lambda at: at % KINDS != ALONE)))
    shared = having.mapInPandas(_shared_regions, f"anchor long, id {kind}, start long, content binary")
    under = "partition by anchor order by id, start rows between unbounded preceding and unbounded following"
    counted = shared.repartition("anchor").withColumn("n", F.expr(f"count(*) over ({under})"))
    few, many = counted.where(F.col("n") <= CROWD).drop("n"), counted.where(F.col("n") > CROWD).drop("n")
    compared = few.sortWithinPartitions("anchor", "id", "start").mapInPandas(_compare_windows, f"id {kind}, begin long, end long")
    windows = many.mapInPandas(_crowded_windows, f"window long, id {kind}, start long")
    fresh = windows.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first")).select("first.id", F.col("first.start").alias("fresh"))
    crowded = many.select("id", F.struct(F.col("start").alias("begin"), (F.col("start") + F.length("content")).alias("end")).alias("crowded"))
    judged = compared.select("id", F.struct("begin", "end").alias("again"))
    for more in (crowded, fresh):
        judged = judged.unionByName(more, allowMissingColumns=True)
    again = judged.groupBy("id").agg(*(F.collect_list(c).alias(c) for c in ("again", "crowded", "fresh")))
    schema = f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return ranked.join(again, "id", "left").select("id", "text", "firsts", "again", "crowded", "fresh").mapInPandas(_cut, schema)


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every 100-byte string that occurs earlier in the corpus out of the documents."""
    found = remove_repeats(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    sizes = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", sizes.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
