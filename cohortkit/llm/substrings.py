"""Removal of long passages that occur more than once in a corpus.

A passage of ``min_words`` words is repeated if the same words start anywhere else, in the same document or in
another. Sending every passage to its equals would shuffle several times the corpus. Instead, shorter anchors are
hashed, and only at the positions of a difference cover: residues modulo a period, chosen so that any two positions
reach residues of the cover after one common shift. Two equal passages therefore share an aligned anchor, wherever
they start. Anchors seen once rule out the passages around them; where an anchor is repeated, the match is extended:
the whole passages that hold it are hashed and compared.

Anchors and passages are compared by 64-bit hashes. A hot passage is sent once for each slice of text that holds it,
not once for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortkit.llm.common import BROADCAST_IDS, read, stored

SLICE_BYTES = 8 << 20
SPANS = "array<struct<first: int, last: int>>"


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """The first smallest set of residues whose differences give every number modulo ``period``."""
    for size in count(1):
        for cover in combinations(range(period), size):
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; the order of the two counts."""
    x = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, from hashes of windows that double in length."""
    have = 1
    while have < size:
        step = min(have, size - have)
        words, have = _mixed(words[:-step], words[step:]), have + step
    return words


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one text after the other, and the number of words of each."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    real = pc.greater(pc.binary_length(pieces), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    coded = pieces.filter(real).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return hashes[coded.indices.to_numpy()], np.diff(before[offsets])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each; longer texts stand alone."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


Choice = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def _repeated(texts: DataFrame, size: int, min_words: int, chosen: Choice) -> DataFrame:
    """Positions (key, at) of windows of ``size`` words that occur more than once, among the ``chosen`` ones.

    The first of the equal windows of a slice goes by its hash to meet those of other slices. The others are
    known to be repeated, and are dealt out evenly.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _slices(batch)):
            words, lengths = word_hashes(part["text"])
            if len(words) < size:
                continue
            row = np.repeat(np.arange(len(lengths)), lengths)[:len(words) - size + 1]
            at = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
            fits = (at + size <= lengths[row]) & (lengths[row] >= min_words)
            picked = np.flatnonzero(fits & chosen(part, row, at))
            hashes = window_hashes(words, size)[picked]
            _, first, number, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            surplus = np.ones(len(picked), dtype=bool)
            surplus[first] = False
            keys = part["key"].to_numpy()[row[picked]]
            spread = _mixed(hashes ^ keys.view(np.uint64), picked.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(surplus, spread, hashes).view(np.int64)), pa.array(keys),
                 pa.array(at[picked].astype(np.int32)), pa.array(times[number] > 1)], ["mark", "key", "at", "known"])

    marks = texts.mapInArrow(send, "mark bigint, key bigint, at int, known boolean")
    return marks.withColumn("n", F.count("*").over(Window.partitionBy("mark"))).filter("known or n > 1").select("key", "at")


def _spans(positions: DataFrame, gap: int) -> DataFrame:
    """First and last position of each stretch of a text whose positions are at most ``gap`` apart."""
    ends = lambda side: F.filter("at", lambda x, i: F.coalesce(F.abs(x - F.get("at", i + side)) > gap, F.lit(True)))
    return stored(positions.groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("at")).select(
        "key", F.arrays_zip(ends(-1).alias("first"), ends(1).alias("last")).cast(SPANS).alias("spans")))


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with their stretches; a short table of these is sent to every executor, a long one joined by a shuffle."""
    size = spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0
    return texts.join(F.broadcast(spans) if size <= BROADCAST_IDS else spans, "key", how)


def _inside(spans: pa.Array, row: np.ndarray, at: np.ndarray, before: int) -> np.ndarray:
    """Which positions lie in a stretch of their row, or at most ``before`` words ahead of it."""
    flat, of_row = spans.flatten(), np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())
    start = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(spans)))])
    edges = np.zeros(len(row) + 1, dtype=np.int64)
    first = np.maximum(flat.field("first").to_numpy() - before, 0)
    np.add.at(edges, np.minimum(start[of_row] + first, len(row)), 1)
    np.add.at(edges, np.minimum(start[of_row] + flat.field("last").to_numpy() + 1, len(row)), -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_passages(texts: DataFrame, min_words: int, period: int) -> DataFrame:
    """Stretches (key, spans) of starts of repeated passages in ``texts`` (key, text)."""
    cover = np.isin(np.arange(period), difference_cover(period))
    anchors = _repeated(texts, min_words - period + 1, min_words, lambda part, row, at: cover[at % period])
    near = _with_spans(texts, _spans(anchors, period), "inner")
    passages = _repeated(near, min_words, min_words,
                         lambda part, row, at: _inside(part["spans"], row, at, period - 1))
    return _spans(passages, min_words)


def remove_repeated_passages(docs: DataFrame, min_words: int = 35, period: int = 21) -> DataFrame:
    """Every document without the words that lie in a repeated passage of ``min_words`` words.

    All occurrences go, the first as well; passages are judged on the input, not on what is left of it. Returns
    doc_id, n_words, n_removed and text (the kept words, joined by one space). Words are what ASCII white space
    separates; case counts. A null, empty or blank text has no words. Repeated rows are documents that repeat each
    other; null and repeated ids are kept as they are, and other columns are left out. ``period`` is below
    ``min_words``; a longer one hashes fewer and shorter anchors.
    """
    if not 0 < period <= min_words:
        raise ValueError("period must be between 1 and min_words")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words, end, left = text.as_py().split(), 0, []
                for span in spans.as_py() or []:
                    left += words[end:span["first"]]
                    end = span["last"] + min_words
                left += words[end:]
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    spans = repeated_passages(texts.select("key", "text"), min_words, period)
    return _with_spans(texts, spans, "left").select("doc_id", F.col("text").cast("binary"), "spans").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_removed bigint, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after passages of 35 or more words that occur elsewhere are removed.

    The kept text is reported as a digest, so that versions of a corpus can be compared without moving texts.
    """
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
