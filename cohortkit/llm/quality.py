"""Text quality by compression: which of two zstandard dictionaries, good or bad text, fits better.

A text is compressed in pieces with either dictionary. The difference of the two sizes, divided by
the text's own size, becomes a score through a logistic curve fitted on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import labelled_sample, read, remainder

PIECE = 1024
LEVEL = 3
# Bytes added to a text's size, so that one or two bytes decide little about a very short text.
STEADY = 64


@dataclass
class QualityModel:
    """Two dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0
    _tools: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.good, self.bad, self.slope, self.offset

    def __setstate__(self, state):
        self.good, self.bad, self.slope, self.offset = state
        self._tools = []

    def difference(self, text: bytes | None) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        if not self._tools:
            for raw in (self.good, self.bad):
                held = zstandard.ZstdCompressionDict(raw)
                held.precompute_compress(level=LEVEL)
                self._tools.append(zstandard.ZstdCompressor(
                    dict_data=held, level=LEVEL, write_content_size=False, write_dict_id=False))
        text = text or b""
        saved = 0
        good, bad = self._tools
        for start in range(0, len(text), PIECE):
            piece = text[start:start + PIECE]
            saved += len(bad.compress(piece)) - len(good.compress(piece))
        return saved / (len(text) + STEADY)

    def score(self, text: Column) -> Column:
        """Probability that a text is good, as a column expression."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            found = np.array([model.difference(t) for t in texts.cast(pa.binary()).to_pylist()], dtype=float)
            return pa.array(1 / (1 + np.exp(-np.clip(model.slope * found + model.offset, -500, 500))))

        return scores(text)


def _spread_pieces(text: bytes, most: int) -> list[bytes]:
    """At most ``most`` pieces from all over a text."""
    starts = range(0, len(text), PIECE)
    step = max(1, -(-len(starts) // most))
    return [text[s:s + PIECE] for s in starts[::step]]


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic curve through labelled values, by Newton steps with a slight pull to zero."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 1e-2
        w = w + np.linalg.solve(curve, design.T @ (y - p) - 1e-2 * w)
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, fold: int = 3, held_out: int = 1, per_class: int = 2000,
                dictionary_bytes: int = 65536, pieces: int = 8) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class outside the held-out fold.

    The dictionaries are built from up to ``pieces`` pieces of each of them, the curve from their
    whole texts. If a class has no text, every score is the share of good labels (0.5 without any).
    """
    sample = labelled_sample(docs, labels, "quality", fold, held_out, per_class)

    def cut(batches):
        for batch in batches:
            rows = [(y, p) for t, y in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["y"].to_pylist())
                    for p in _spread_pieces(t, pieces)]
            yield pa.RecordBatch.from_pydict({"y": pa.array([r[0] for r in rows], pa.int32()),
                                              "piece": pa.array([r[1] for r in rows], pa.binary())})

    found = sorted((r.y, bytes(r.piece)) for r in sample.mapInArrow(cut, "y int, piece binary").collect())
    raw = []
    for value in (1, 0):
        own = [p for y, p in found if y == value]
        try:
            raw.append(zstandard.train_dictionary(dictionary_bytes, own).as_bytes())
        except zstandard.ZstdError:  # too little text to choose from: all of it serves
            raw.append(b"".join(own)[-dictionary_bytes:])
    counts = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    if len(counts) < 2 or not all(raw):
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    model = QualityModel(*raw)

    def measure(batches):
        for batch in batches:
            x = [model.difference(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch["y"]], ["x", "y"])

    rows = np.array(sorted(map(tuple, sample.mapInArrow(measure, "x double, y int").collect())))
    model.slope, model.offset = _fit_curve(rows[:, 0], rows[:, 1])
    return model


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return docs.filter(fit_quality(docs, labels).score(F.col("text")) >= threshold)
