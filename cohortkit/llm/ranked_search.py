"""Ranked lexical search: the best documents for every query, without scoring each of them.

Documents are indexed in blocks. Within a block every query term has a posting list, ordered by document, and a
sparse table that names the posting of highest impact in any stretch of the list. The sum of these maxima bounds the
score of every document in an interval. Intervals are taken best first and split at the document of maximum impact,
whose score is then computed; those that can't beat the best documents found so far are never opened.

Each task keeps its best documents from block to block and returns only these, so no text or posting is shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from pyspark.sql.window import Window

from cohortkit.llm.common import read

BLOCK_POSTINGS = 1 << 20
QUERY_BLOCK_BYTES = 8 << 20
# How many intervals are split in one step; more of them cost less each, but may open some in vain.
SPLITS = 64
# Other ASCII characters than letters and digits separate terms; A-Z become lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Terms of UTF-8 text: runs of letters and digits; every character outside ASCII counts as a letter."""
    return text.translate(TERM_BYTES).split() if text else []


class Block:
    """Posting lists of some documents, which are numbered in the order of their ids."""

    def __init__(self, n_terms: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int):
        order = np.lexsort((doc, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.place = term[order] * n_docs + self.doc
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.lists).max(initial=1))
        self.level = np.frexp(np.arange(longest + 1))[1] - 1
        tables = [np.arange(len(doc))]
        while 2 ** len(tables) <= longest:
            half, last = 2 ** (len(tables) - 1), tables[-1]
            further = np.concatenate([last[half:], last[len(last) - half:]])
            tables.append(np.where(self.impact[further] > self.impact[last], further, last))
        self.tables = np.stack(tables).astype(np.int32)

    def highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of highest impact from start to end (exclusive); anything where that is empty."""
        size = np.maximum(end - start, 1)
        level = self.level[size]
        start = np.minimum(start, len(self.doc) - 1)
        left, right = self.tables[level, start], self.tables[level, np.minimum(start + size - (1 << level), len(self.doc) - 1)]
        return np.where(self.impact[right] > self.impact[left], right, left)

    def search(self, query: np.ndarray, weight: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
        """Score and number of the ``k`` best documents with a score of ``least`` or more; more where scores tie."""
        def interval(low, high, start, end):
            top = self.highest(start, end)
            gain = np.where(end > start, weight * self.impact[top], 0)
            split = self.doc[top[np.arange(len(top)), gain.argmax(axis=1)]]
            return low, high, start, end, split, gain.sum(axis=1)

        found: list[tuple[int, int]] = []
        best: list[int] = []
        waiting = interval(np.array([0]), np.array([self.n_docs]), self.lists[query][None], self.lists[query + 1][None])
        while len(waiting[0]):
            order = np.argsort(-waiting[5], kind="stable")
            low, high, start, end, split, _ = (column[order[:SPLITS]] for column in waiting)
            place = query * self.n_docs + split[:, None]
            at = np.searchsorted(self.place, place)
            held = self.place[np.minimum(at, len(self.place) - 1)] == place
            scores = np.where(held, weight * self.impact[np.minimum(at, len(self.place) - 1)], 0).sum(axis=1)
            for score, number in zip(scores.tolist(), split.tolist()):
                if score >= least:
                    found.append((score, number))
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, score)
            least = max(least, best[0]) if len(best) == k else least
            parts = interval(np.concatenate([low, split + 1]), np.concatenate([split, high]),
                             np.concatenate([start, at + held]), np.concatenate([at, end]))
            waiting = tuple(np.concatenate([old[order[SPLITS:]], new]) for old, new in zip(waiting, parts))
            open_still = (waiting[5] >= least) & (waiting[0] < waiting[1])
            waiting = tuple(column[open_still] for column in waiting)
        return [hit for hit in found if hit[0] >= least]


def _counted(batch: pa.RecordBatch, numbers: dict[bytes, int]) -> Iterator[tuple[int, dict[int, int]]]:
    """For each text, the number of its terms and how often it holds each numbered one."""
    for text in batch["text"]:
        held = terms(text.as_py())
        counts = Counter(map(numbers.get, held))
        counts.pop(None, None)
        yield len(held), counts


def _statistics(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each numbered term; under -1 those that hold any term, under -2 the terms of all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            for n, counts in _counted(batch, numbers):
                sums.update(counts.keys())
                sums[-1] += n > 0
                sums[-2] += n
        yield pa.RecordBatch.from_pydict({"term": pa.array(sums.keys(), pa.int32()), "n": pa.array(sums.values(), pa.int64())})

    return dict(docs.mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect())


def _search(docs: DataFrame, queries: list[tuple[object, Counter]], id_type: DataType, k: int) -> DataFrame:
    """The ``k`` best documents of each task for every query (an id and its terms with their counts)."""
    numbers = {term: i for i, term in enumerate(sorted({term for _, counts in queries for term in counts}))}
    sums = _statistics(docs, numbers)
    n_docs, n_terms = sums.get(-1, 0), sums.get(-2, 0)
    rarity = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sums.get(i, 0) + 1))) for term, i in numbers.items()}
    wanted = [(key, np.array([numbers[t] for t in counts]), np.array([n * rarity[t] for t, n in counts.items()]))
              for key, counts in queries]
    shared = docs.sparkSession.sparkContext.broadcast((numbers, wanted))
    doc_type = docs.schema["doc_id"].dataType
    types = [to_arrow_type(id_type), pa.int32(), to_arrow_type(doc_type), pa.int64()]

    def search_block(held: list[tuple[object, int, Counter]], best: list[list[tuple]]) -> None:
        held.sort(key=lambda document: (document[0] is None, document[0]))
        sizes = [len(counts) for _, _, counts in held]
        flat = np.array([pair for _, _, counts in held for pair in counts.items()], dtype=np.int64)
        length = np.repeat(np.array([n for _, n, _ in held], dtype=np.int64), sizes)
        # BM25 with k1 = 1.2 and b = 0.25, in whole numbers so that every run ranks alike.
        norm = 100 - 25 + 25 * length * n_docs // n_terms
        impact = 1_000_000_000 * flat[:, 1] // (1000 * flat[:, 1] + 12 * norm)
        block = Block(len(numbers), flat[:, 0], np.repeat(np.arange(len(held)), sizes), impact, len(held))
        for (_, query, weight), top in zip(shared.value[1], best):
            hits = block.search(query, weight, -top[-1][0] if len(top) == k else 1, k)
            top[:] = heapq.nsmallest(k, top + [(-score, held[n][0] is None, held[n][0]) for score, n in hits])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, wanted = shared.value
        best: list[list[tuple]] = [[] for _ in wanted]
        held, postings = [], 0
        for batch in batches:
            for key, (n, counts) in zip(batch["doc_id"].to_pylist(), _counted(batch, numbers)):
                if counts:
                    held.append((key, n, counts))
                    postings += len(counts)
                if postings >= BLOCK_POSTINGS:
                    search_block(held, best)
                    held, postings = [], 0
        if held:
            search_block(held, best)
        task = TaskContext.get().partitionId()
        rows = [(query[0], task, doc, -score) for query, top in zip(wanted, best) for score, _, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)],
                                         ["query", "task", "doc_id", "score"])

    return docs.mapInArrow(search, f"query {id_type.simpleString()}, task int, doc_id {doc_type.simpleString()}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, query_id: str, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query, equal scores by doc_id.

    Returns the query's id, rank (from 1), doc_id and score. A score adds, over the terms of the query, how rare a term
    is times how much of the document it makes up (BM25). Null and empty texts match nothing. Every row of ``docs`` is ranked by itself, also repeated rows and those without an id, which come
    last among equals. Repeated rows of ``queries`` count once; texts that share an id are one query. Other columns are
    left out. Queries are read to the driver and searched in blocks of about 8 MB.
    """
    texts = queries.select(F.col(query_id).alias("query"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL").distinct()
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BLOCK_BYTES
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        asked: dict[object, Counter] = defaultdict(Counter)
        for key, text in texts.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect():
            asked[key].update(terms(text))
        part = _search(docs, [(key, counts) for key, counts in asked.items() if counts], texts.schema["query"].dataType, k)
        found = part if found is None else found.unionAll(part)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    near = Window.partitionBy("query", F.expr("task div 1000")).orderBy(*order)
    merged = found.withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k)
    return merged.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(
        F.col("rank") <= k).select(F.col("query").alias(query_id), "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest in words to every benchmark item: where to look for paraphrased leaks."""
    return rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), "item_id")
