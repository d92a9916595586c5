"""Periodic runs: stretches of a text that repeat the same words over and over.

Two occurrences of the same window of words, ``q`` words apart, are a seed on the diagonal of lag ``q``. A run
of period ``q`` matches itself at that lag over at least ``max(min_words - q, (min_repeats - 1) * q)`` words, so
windows of that many words miss none. Lags are taken in bands that double, each with the longest window that its
runs guarantee. As that window is at least as long as the lag, the next occurrence of a window inside a run lies
exactly one period on, and only pairs of neighbouring occurrences are seeds: their number is linear in the text.
A table with the furthest word covered at each lag keeps other seeds of the same stretch from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _pair_numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair; equal pairs have equal numbers."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def _widen(windows: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Numbers of all windows of ``wanted`` words from those of ``size`` words; none where no window repeats."""
    while size < wanted:
        step = min(size, wanted - size)
        if len(windows) <= step or windows.max() + 1 == len(windows):
            return windows[:0]
        windows, size = _pair_numbers(windows[:-step], windows[step:]), size + step
    return windows


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences share from their start on."""
    done, step, end = 0, 64, min(len(left), len(right))
    while done < end:
        stop = min(done + step, end)
        differ = np.flatnonzero(left[done:stop] != right[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, step * 2
    return end


def find_runs(words: Sequence, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Runs of ``words`` as (start, length, smallest period), by start and period.

    A run has at least ``min_words`` words and ``min_repeats`` (3 or more) periods, and no neighbouring
    word extends it.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    numbers: dict = {}
    text = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    longest = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, max(min_words, 1) + 1))
    windows, size, shortest_lag = text, 1, 1
    found: dict[tuple[int, int], int] = {}
    covered: dict[int, int] = {}
    while len(windows := _widen(windows, size, longest)) > 1:
        order = np.argsort(windows, kind="stable")
        at = order[:-1][windows[order[1:]] == windows[order[:-1]]]
        following = order[1:][windows[order[1:]] == windows[order[:-1]]]
        near = (following - at >= shortest_lag) & (following - at < longest)
        for i, j in sorted(zip(at[near].tolist(), following[near].tolist())):
            lag = j - i
            if i < covered.get(lag, 0):
                continue
            start = i - _matching(text[:i][::-1], text[:j][::-1])
            covered[lag] = i + _matching(text[i:], text[j:])
            end = covered[lag] + lag
            if end - start >= max(min_words, min_repeats * lag):
                found[start, end] = min(lag, found.get((start, end), lag))
        size, shortest_lag, longest = longest, longest, 2 * longest
    return sorted(((start, end - start, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """Words without those that any run repeats after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Periodic runs of every document, and its text with each run cut to one period.

    Returns doc_id, runs (start, length and period in words, by start and period) and collapsed (the kept words,
    joined by one space). Words are what ASCII white space separates; case counts. A null, empty or blank text has
    no runs and an empty collapsed text. Every row is judged by itself, so repeated rows, repeated and null ids
    are kept as they are; other columns are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                runs.append(find_runs(words, min_words, min_repeats))
                texts.append(b" ".join(collapse(words, runs[-1])))
            flat = np.array([run for found in runs for run in found], dtype=np.int64).reshape(-1, 3)
            structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(ends, structs), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """The most repetitive run of every document, with digests of all its runs and of its collapsed text.

    The run chosen has the highest ratio of length to period; of equal ones the first, then the shortest period.
    Its four columns are null where a document has no run. The digests let two versions of a corpus be compared
    without moving their texts.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))), "")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    return collapse_runs(docs, min_words, min_repeats).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
