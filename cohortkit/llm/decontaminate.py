"""Benchmark items found inside long documents, by a size-partitioned MinHash containment search.

An item's sketch holds its shingles with the smallest hashes. How many depends on the item's size:
a document that holds the wanted share of the shingles misses so few that it must hold at least one
of the sketch, so no item is lost, however long the document is. Items shorter than a shingle are kept
apart by their number of words: the whole item is its one shingle. Every hit is verified by counting
exactly which of the item's shingles the document holds.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read

# Text of one block of benchmark items, which every task holds at once.
BLOCK_BYTES = 32_000_000
# Scripts that put no spaces between words, whose characters count as words: Thai, Lao, Khmer, Burmese, kana and Han.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")


def _words(text: str | None) -> list[str]:
    """Letters and digits in lower case, so that case and punctuation hide no copy."""
    return _WORD.findall(text.lower()) if text else []


class _Index:
    """Sketches and shingles of items (id and words). Words are numbered; unknown words are 0."""

    def __init__(self, items: list[tuple[int, list[str]]], size: int, share: float) -> None:
        self.size, self.share, self.numbers = size, share, {}
        self.items: list[tuple[int, set]] = []
        sketches = defaultdict(list)
        for item_id, tokens in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in tokens]
            named = dict(zip(zip(*(ids[i:] for i in range(size))), zip(*(tokens[i:] for i in range(size)))))
            spare = len(named) - math.ceil(share * len(named) - 1e-9)
            smallest = sorted(named, key=lambda s: (xxhash.xxh64_intdigest(" ".join(named[s])), s))[:spare + 1]
            for shingle in smallest:
                sketches[shingle].append(len(self.items))
            self.items.append((item_id, set(named)))
        self.sketches = dict(sketches)
        self.keys = np.unique(self._keys(np.array(list(sketches), dtype=np.uint64).reshape(-1, size).T))

    def _keys(self, columns) -> np.ndarray:
        """One number for each shingle; equal shingles have equal numbers."""
        key = np.zeros(len(columns[0]), dtype=np.uint64)
        for column in columns:
            key = key * np.uint64(0x9E3779B97F4A7C15) + column
            key ^= key >> np.uint64(29)
        return key

    def find(self, tokens: list[str]) -> Iterator[tuple[int, float]]:
        """Items of which the words of a text hold the wanted share, with that share."""
        if len(tokens) < self.size:
            return
        ids = np.fromiter((self.numbers.get(w, 0) for w in tokens), dtype=np.uint64, count=len(tokens))
        known = np.ones(len(ids) - self.size + 1, dtype=bool)
        for i in range(self.size):
            known &= ids[i:len(known) + i] > 0
        at = np.flatnonzero(known)
        if not len(at):
            return
        keys = self._keys([ids[at + i] for i in range(self.size)])
        hits = at[self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys]
        if not len(hits):
            return
        candidates = {i for p in hits for i in self.sketches.get(tuple(ids[p:p + self.size].tolist()), ())}
        held = set(zip(*(ids[at + i].tolist() for i in range(self.size))))
        for i in sorted(candidates):
            item_id, shingles = self.items[i]
            share = len(shingles & held) / len(shingles)
            if share >= self.share - 1e-9:
                yield item_id, share


def _indexes(benchmark: DataFrame, shingle_words: int, containment: float, shortest: int,
             block_bytes: int) -> Iterator[list[_Index]]:
    """Indexes of the benchmark, in blocks of bounded size; within a block, one for each length of shingle."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter(
        F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    total = items.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        by_size = defaultdict(list)
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            tokens = _words(text)
            if len(tokens) >= max(shortest, 1):
                by_size[min(len(tokens), shingle_words)].append((item_id, tokens))
        yield [_Index(own, size, containment) for size, own in sorted(by_size.items())]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8,
                    shortest: int = 1, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold at least ``containment`` of a benchmark item's distinct word shingles.

    Returns doc_id, item_id and containment, one row for each text of an item found in a document. An item with fewer
    than ``shingle_words`` words must occur whole. Items with fewer than ``shortest`` words, without words or without an id
    match nothing; texts that share an id are searched one by one, equal ones once. Repeated documents repeat.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = None
    for indexes in _indexes(benchmark, shingle_words, containment, shortest, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    tokens = _words(text)
                    rows += [(doc_id, *hit) for index in shared.value for hit in index.find(tokens)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array([r[0] for r in rows], pa.int64()),
                     "item_id": pa.array([r[1] for r in rows], pa.int64()),
                     "containment": pa.array([r[2] for r in rows], pa.float64())})

        part = texts.mapInArrow(search, "doc_id bigint, item_id bigint, containment double")
        found = part if found is None else found.unionAll(part)
    return found


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows that hold no benchmark item. Every row is judged by its own text, whatever its id.

    Items with fewer than ``shingle_words`` words are left out: a few common words are no sign of a leak.
    """
    for indexes in _indexes(benchmark, shingle_words, containment, shingle_words, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = map(_words, batch["text"].to_pylist())
                yield batch.filter(pa.array([not any(any(index.find(t)) for index in shared.value) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
