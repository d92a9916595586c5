"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints within ``max_distance`` bits of each other agree in at least three of
``max_distance + 3`` blocks of bits. Every choice of three blocks and their value names a shard;
each shard builds its own BK-tree, so a search meets only fingerprints that agree in 32 bits.
The trees together grow with the corpus, so they are not broadcast: the shuffle brings each
shard's fingerprints to one task. A shard with more fingerprints than one tree may hold is split
again by the same rule on its remaining bits, which leaves at most 13 free bits, so 8,192
fingerprints, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import BROADCAST_IDS, read, stored, words
from cohortkit.llm.components import connected_components

SEED = 42
LARGEST_TREE = 8192


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    tokens = words(text)
    if not tokens:
        return 0
    if len(tokens) <= shingle_words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), 1 << 16):
        part = shingles[start:start + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), dtype=">u8", count=len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (bigint) of every row."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t, shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(each, "doc_id bigint, fingerprint bigint")


class BKTree:
    """Codes in a tree whose children are keyed by their integer Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, code: int) -> None:
        if self.root is None:
            self.root = (code, {})
            return
        node = self.root
        while distance := (node[0] ^ code).bit_count():
            if distance not in node[1]:
                node[1][distance] = (code, {})
                return
            node = node[1][distance]

    def within(self, code: int, radius: int) -> Iterator[int]:
        """Codes at most ``radius`` bits away; only edges that can lead to one are followed."""
        todo = [self.root] if self.root else []
        while todo:
            held, children = todo.pop()
            distance = (held ^ code).bit_count()
            if distance <= radius:
                yield held
            todo += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]


def _links(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links within one shard, at most one per code: enough to keep every group of codes connected."""
    tree, leader = BKTree(), {}

    def top(code: int) -> int:
        while leader[code] != code:
            leader[code] = code = leader[leader[code]]
        return code

    for code in codes:
        leader[code] = code
        for near in tree.within(code, radius):
            if (a := top(near)) != (b := top(code)):
                leader[b] = a
                yield code, near
        tree.add(code)


def _link_shards(radius: int):
    """Partitions sorted by shard to links; a shard may span batches."""
    mask = (1 << 64) - 1

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("band", "bits", "fingerprint", "doc_id")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            starts = np.flatnonzero(np.r_[True, (np.diff(rows[:2]) != 0).any(axis=0)])
            rest = rows[:, starts[-1]:]
            yield links(rows, starts)
        if rest is not None:
            yield links(rest, np.array([0, rest.shape[1]]))

    def links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            part = rows[2:, starts[i]:starts[i + 1]]
            ids = dict(zip((int(c) & mask for c in part[0]), part[1].tolist()))
            found += [(ids[a], ids[b]) for a, b in _links(list(ids), radius)]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return each


def _masks(bits: list[int], blocks: int, agreeing: int) -> list[int]:
    """Masks over each choice of ``agreeing`` out of ``blocks`` equal parts of the given bit positions."""
    parts = [part.tolist() for part in np.array_split(np.array(bits), blocks)]
    return [sum(1 << b for part in choice for b in part) for choice in combinations(parts, agreeing)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shards(masks: list[int], first: int = 0) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(first + i).cast("bigint").alias("band"),
                                        F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("bigint")).alias("bits"))
                               for i, m in enumerate(masks)]))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    largest_tree: int = LARGEST_TREE) -> DataFrame:
    """Fingerprint every document and group those linked by ``max_distance`` or fewer differing bits.

    Returns doc_id, fingerprint (bigint) and component_id, the smallest doc_id reachable over links,
    for every row. Texts that are null, empty or blank share fingerprint zero and are linked like any
    others; rows without a doc_id have a null component_id and link nothing; repeated rows repeat.
    """
    prints = stored(fingerprints(docs, shingle_words))
    codes = stored(prints.filter(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    masks = _masks(list(range(64)), max_distance + 3, 3)
    cells = codes.select("*", _shards(masks).alias("cell")).select("cell.*", "fingerprint", "doc_id")
    crowded = stored(cells.groupBy("band", "bits").count().filter(F.col("count") > largest_tree).select("band", "bits"))
    if not crowded.isEmpty():
        dense = cells.join(crowded, ["band", "bits"])
        split = None
        for band, mask in enumerate(masks):
            free = [b for b in range(64) if not mask >> b & 1]
            inner = [m | mask for m in _masks(free, max_distance + 5, 5)]
            part = dense.filter(F.col("band") == band).select(
                "fingerprint", "doc_id", _shards(inner, len(masks) + band * len(inner)).alias("cell"))
            split = part if split is None else split.unionAll(part)
        cells = cells.join(crowded, ["band", "bits"], "left_anti").unionByName(
            split.select("cell.*", "fingerprint", "doc_id"))
    links = cells.repartition("band", "bits").sortWithinPartitions("band", "bits", "fingerprint").mapInArrow(
        _link_shards(max_distance), "a bigint, b bigint")
    groups = connected_components(links)
    codes = codes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(codes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and the group it belongs to."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest doc_id, rows without one last.

    Rows are told apart by id and text, so texts that share an id, or have none, are judged one by one;
    of rows that repeat both, one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_distance).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("group")).distinct()
    rows = stored(groups.join(keyed.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")), "_row"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
    kept = _without(keyed, stored(rows.join(first, "group").filter(F.col("_row") != F.col("first")).select("_row")))
    repeated = stored(rows.filter("times > 1").select("_row"))
    if not repeated.isEmpty():
        kept = _without(kept, repeated).unionAll(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(kept.columns))
    return kept.drop("_row")


def _without(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose key is not listed; a short list is sent to every executor, a long one joined by a shuffle."""
    listed = F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows
    return keyed.join(listed, "_row", "left_anti").select(keyed.columns)
