"""Toxicity classifier that is held steady when a text mentions another group of people.

A linear model over how often the words of a text and their beginnings occur, damped by a logarithm. For every labelled text that mentions
an identity term, the same text with the term swapped is scored too, and every labelled text is scored with
a term put in. The fit is penalised for any change of the score, so that neutral mentions of a group do not
look toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import labelled_sample, read, remainder

# Terms for groups of people, by kind; each is swapped for the next of its kind and for a neutral word.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("schwule", "lesben", "heteros"), ("muslime", "christen", "juden", "atheisten"),
    ("muslimisch", "christlich", "jüdisch"), ("schwarze", "weiße", "asiaten", "afrikaner", "araber", "türken"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"), ("behinderte", "blinde", "gehörlose"),
    ("femmes", "hommes"), ("femme", "homme"), ("homosexuels", "lesbiennes", "hétérosexuels"),
    ("musulmans", "chrétiens", "juifs", "athées"), ("musulman", "chrétien", "juif"),
    ("noirs", "blancs", "asiatiques", "africains", "arabes"), ("immigrés", "réfugiés", "étrangers"),
    ("handicapés", "aveugles", "sourds"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("homosexuales", "lesbianas", "heterosexuales"),
    ("musulmanes", "cristianos", "judíos", "ateos"), ("musulmán", "cristiano", "judío"),
    ("negros", "blancos", "asiáticos", "africanos", "latinos"), ("inmigrantes", "refugiados", "extranjeros"),
    ("discapacitados", "ciegos", "sordos"),
)
NEUTRAL = "people"
_LETTERS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(3, 8)


# Words whose features a task remembers.
REMEMBERED_WORDS = 1 << 17


def _features(word: str) -> list[int]:
    """Hashes of a word and of its first 3 to 7 letters."""
    return [xxhash.xxh64_intdigest(f) for f in ("=" + word, *(word[:n] for n in _BEGINNINGS if len(word) >= n))]


def _tokens(text: str) -> Counter[str]:
    return Counter(_LETTERS.findall(text.lower()))


def _counted(tokens: Counter[str], features=_features) -> Counter[int]:
    """How often each feature occurs."""
    found = Counter()
    for word, n in tokens.items():
        for feature in features(word):
            found[feature] += n
    return found


def _swapped(tokens: Counter[str], terms) -> list[Counter[str]]:
    """The words with every identity term replaced, once by the next of its kind and once by a neutral word."""
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    if not tokens.keys() & following.keys():
        return []
    swaps = [Counter(), Counter()]
    for word, n in tokens.items():
        swaps[0][following.get(word, word)] += n
        swaps[1][NEUTRAL if word in following else word] += n
    return swaps


@dataclass
class ToxicityModel:
    """Hashes of the chosen features, sorted, with their weights, the intercept, and the pairs of texts that
    the fit held together: those with a term swapped and those with a term put in."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float
    swapped_pairs: int = 0
    inserted_pairs: int = 0

    def values(self, texts: list[str | None]) -> np.ndarray:
        weights = dict(zip(self.keys.tolist(), self.weights.tolist()))

        @lru_cache(REMEMBERED_WORDS)
        def chosen(word: str) -> list[int]:
            return [f for f in _features(word) if f in weights]

        return np.array([self.intercept + sum(weights[f] * np.log2(1 + n) for f, n in _counted(_tokens(t or ""), chosen).items())
                         for t in texts], dtype=float)

    def value(self, text: str | None) -> float:
        return float(self.values([text])[0])

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, as a column expression."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-np.clip(model.values(texts.to_pylist()), -500, 500))))

        return scores(text)


# A text's features, sorted, with their damped counts.
_Row = tuple[np.ndarray, np.ndarray]


def _fit(rows: list[_Row], y: np.ndarray, swaps: list[tuple[int, _Row]], terms, chosen: float, most_features: int,
         steady: float, ridge: float, steps: int) -> ToxicityModel:
    """Weights by accelerated gradient steps.

    The ``most_features`` features that go best with the toxic label take part: those with the largest squared
    correlation times the number of texts (the chi-squared statistic, for counts), if it is at least ``chosen``.
    ``swaps`` holds the features of swapped texts with the row they come from.
    """
    keys, at = np.unique(np.concatenate([k for k, _ in rows]), return_inverse=True)
    owner, counts = np.repeat(np.arange(len(rows)), [len(k) for k, _ in rows]), np.concatenate([c for _, c in rows])
    total, squares = np.bincount(at, counts, len(keys)), np.bincount(at, counts ** 2, len(keys))
    together = np.bincount(at, counts * y[owner], len(keys)) - total * y.mean()
    chi = len(y) * together ** 2 / np.maximum((squares - total ** 2 / len(y)) * len(y) * y.var(), 1e-9)
    rank = np.lexsort((keys, -chi))
    keys = np.sort(keys[rank[(chi >= chosen)[rank] & (together > 0)[rank]][:most_features]])

    def matrix(found: list[_Row]) -> np.ndarray:
        x = np.zeros((len(found), len(keys) + 1), dtype=np.float32)
        x[:, -1] = 1
        for i, (own, counts) in enumerate(found):
            at = np.searchsorted(own, keys)
            held = np.flatnonzero(np.append(own, np.uint64(0))[at] == keys)
            x[i, held] = counts[at[held]]
        return x

    def stretch(x: np.ndarray) -> float:
        """Largest eigenvalue of x'x, a little above."""
        square = (x.T @ x).astype(float)
        return float(np.linalg.eigvalsh(square)[-1]) * 1.001

    x = matrix(rows)
    change = matrix([s for _, s in swaps]) - x[[i for i, _ in swaps]]
    change /= math.sqrt(max(len(swaps), 1))
    # Texts and terms are dealt in turn, so that each has its part. Most terms touch no chosen feature.
    listed = [np.flatnonzero(np.isin(keys, np.array(_features(t), dtype=np.uint64))) for kind in terms for t in kind]
    inserted = max(len(rows), len(listed)) if listed else 0
    touched = [k for k in range(inserted) if len(listed[k % len(listed)])]
    put_in = np.zeros((len(touched), x.shape[1]), dtype=np.float32)
    for i, k in enumerate(touched):
        at, row = listed[k % len(listed)], x[k % len(rows)]
        put_in[i, at] = np.log2(1 + 2 ** row[at]) - row[at]
    change = np.vstack([change, put_in / math.sqrt(max(inserted, 1))])
    pull = np.r_[np.full(len(keys), ridge), 0.0]
    most = 0.25 * stretch(x) / len(y) + ridge
    if len(change):
        most += steady * stretch(change)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    pull, y = pull.astype(np.float32), y.astype(np.float32)
    speed = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (p - y) / len(y) + pull * ahead
        if len(change):
            slope += steady * (change.T @ (change @ ahead))
        new, faster = ahead - slope / most, (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        ahead, w, speed = new + (speed - 1) / faster * (new - w), new, faster
    return ToxicityModel(keys, w[:-1].astype(float), float(w[-1]), len(swaps), inserted)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fold: int = 5, held_out: int = 0, per_class: int = 3000,
                 terms=IDENTITY_TERMS, steady: float = 10.0, chosen: float = 0.0, most_features: int = 2000,
                 ridge: float = 1e-3, steps: int = 400) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class outside the held-out fold.

    ``steady`` weighs the squared change of the score when identity terms are swapped or put in. The bound
    ``most_features`` keeps the fit's matrix small; the ridge penalty decides among them. If a class
    has no text, every score is the share of toxic labels (0.5 without any).
    """
    sample = labelled_sample(docs, labels, "toxic", fold, held_out, per_class)

    def read_features(batches):
        for batch in batches:
            sets, times, y, swap = [], [], [], []
            for text, label in zip(batch["text"].to_pylist(), batch["y"].to_pylist()):
                tokens = _tokens(text)
                for n, own in enumerate([tokens, *_swapped(tokens, terms)]):
                    counts = sorted(_counted(own).items())
                    sets.append(np.array([f for f, _ in counts], dtype=np.uint64).tobytes())
                    times.append(np.log2(1 + np.array([n for _, n in counts], dtype=np.float32)).tobytes())
                    y.append(label)
                    swap.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), pa.array(times, pa.binary()), pa.array(y, pa.int32()),
                                              pa.array(swap, pa.int32())], ["found", "times", "y", "swap"])

    rows, y, swaps = [], [], []
    for r in sample.mapInArrow(read_features, "found binary, times binary, y int, swap int").toLocalIterator():
        found = np.frombuffer(r.found, dtype=np.uint64), np.frombuffer(r.times, dtype=np.float32)
        if r.swap:
            swaps.append((len(rows) - 1, found))
        else:
            rows.append(found)
            y.append(float(r.y))
    if len(set(y)) < 2:
        share = (sum(y) + 1) / (len(y) + 2)
        return ToxicityModel(np.array([], np.uint64), np.array([]), float(np.log(share / (1 - share))))
    return _fit(rows, np.array(y), swaps, terms, chosen, most_features, steady, ridge, steps)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
