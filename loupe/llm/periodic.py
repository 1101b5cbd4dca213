"""Runs of words that repeat with a period, as left behind by loops in generated or scraped text.

A run is a stretch of consecutive words in which words ``period`` places apart are equal, for the smallest such
period. It holds its period twice at least and has ``MIN_LENGTH`` words, and no neighbouring word extends it.

Every word of a run occurs in it twice or more. So a word that occurs only once in a segment of the text can't be
in a run there, and splits the segment; the parts are split again until no such word is left. Ordinary prose falls
apart into pieces that are too short for a run. What survives is scanned lag by lag. A stretch that repeats after
``lag`` words spans at least ``lag`` places, so one of every ``lag`` places is looked at, and hits are extended.

Words are parted by ASCII white space. Null, empty and blank texts have no runs. Each row is judged by itself, so
repeated rows get equal results, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
PROBES = 1_000_000  # places that are looked at together, over several lags


def surviving_segments(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Bounds of the longest segments in which every word occurs at least twice."""
    before, after, last = [-1] * len(words), [len(words)] * len(words), {}
    for at, word in enumerate(words):
        if (found := last.get(word)) is not None:
            before[at] = found
            after[found] = at
        last[word] = at
    open_segments = [(0, len(words))]
    while open_segments:
        start, stop = open_segments.pop()
        if stop - start < MIN_LENGTH:
            continue
        # looking from both ends costs no more than the smaller part, which keeps deep splits cheap
        low, high = start, stop - 1
        while low <= high:
            if before[low] < start and after[low] >= stop:
                single = low
            elif before[high] < start and after[high] >= stop:
                single = high
            else:
                low, high = low + 1, high - 1
                continue
            open_segments += (start, single), (single + 1, stop)
            break
        else:
            yield start, stop


def _probes(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags and places to compare with the place one lag later: every ``lag``-th place, for lags up to half the size."""
    lag = 1
    while lag <= size // 2:
        counts = (size - 1) // np.arange(lag, min(size // 2, lag + PROBES) + 1)
        taken = max(1, int(np.searchsorted(np.cumsum(counts), PROBES, "right")))
        counts = counts[:taken]
        lags = np.repeat(np.arange(lag, lag + taken), counts)
        nth = np.arange(len(lags)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield lags, nth * lags
        lag += taken


def _equal_ahead(codes: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on."""
    done, step = 0, 16
    while True:
        left, right = codes[a + done : a + done + step], codes[b + done : b + done + step]
        same = left[: len(right)] == right
        if not same.all():
            return done + int(same.argmin())
        done += len(right)
        if len(right) < step:
            return done
        step *= 2


def scan_lags(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs among the coded words of one segment."""
    size, backwards = len(codes), codes[::-1]
    # three neighbours that match on one side of a place rule out most chance hits
    padded = np.concatenate((codes, [-1, -2]))
    triples = np.unique(np.stack((padded[:-2], padded[1:-1], padded[2:])), axis=1, return_inverse=True)[1].reshape(-1)
    reach, period = np.zeros(size, np.int64), np.ones(size, np.int64)  # the known run that leads furthest from each place
    runs: dict[tuple[int, int], int] = {}
    for lags, places in _probes(size):
        earlier = np.maximum(places - 2, 0)
        hits = (triples[places] == triples[places + lags]) | (triples[earlier] == triples[earlier + lags])
        hits &= (reach[places] < places + lags) | (lags % period[places] != 0)
        for lag, at in zip(lags[hits].tolist(), places[hits].tolist(), strict=True):
            if (reach[at] >= at + lag and lag % period[at] == 0) or codes[at] != codes[at + lag]:
                continue  # a multiple of a known run's period, or a hit beside the place
            stop = at + lag + _equal_ahead(codes, at, at + lag)
            start = at - _equal_ahead(backwards, size - at - lag, size - at)
            if stop - start >= max(MIN_LENGTH, 2 * lag):
                runs.setdefault((start, stop), lag)
                further = reach[start:stop] < stop
                period[start:stop][further] = lag
                reach[start:stop][further] = stop
    return [(start, stop - start, lag) for (start, stop), lag in runs.items()]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by start and then period."""
    runs = []
    for start, stop in surviving_segments(words):
        codes: dict[bytes, int] = {}
        coded = np.array([codes.setdefault(word, len(codes)) for word in words[start:stop]])
        runs += [(start + at, length, lag) for at, length, lag in scan_lags(coded)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    dropped = np.zeros(len(words), bool)
    for start, length, lag in runs:
        dropped[start + lag : start + length] = True
    return [word for word, gone in zip(words, dropped.tolist(), strict=True) if not gone] if runs else words


def periodic_runs(text: Column) -> Column:
    """A struct with the ``runs`` of a text, and the text ``collapsed``: its kept words, parted by single spaces."""

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found, left = [], []
                for value in batch.iloc[at : at + 1000]:
                    words = (value or "").encode("utf-8", "replace").split()
                    runs = find_runs(words)
                    found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                    left.append(b" ".join(collapse(words, runs)).decode("utf-8"))
                yield pd.DataFrame({"runs": pd.Series(found, dtype=object), "collapsed": pd.Series(left, dtype=object)})

    return search(text)


def report_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, and of those the one with the smallest period. ``exponent_milli`` says how
    often it repeats, in thousandths.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(F.col(text)).alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct(-r["length"], r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
