"""Language of a text from unigram pieces, summed over every way to segment its words.

The pieces come from a fixed public vocabulary; how likely each one is in each language is learned
from labelled texts by expectation maximisation. A forward pass over a word adds up the
probabilities of all its segmentations, so no single segmentation has to be chosen.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read, remainder, stored

UNKNOWN = "und"
PIECE_FILE = "piece_bpe_32k.model"
START = "▁"
# Longer runs of letters are segmented in slices of this many characters.
LONGEST_RUN = 32
# Words whose probabilities a task remembers at a time.
REMEMBERED = 400_000
_WORD_SIGNS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x100000001B3)


def load_pieces(path: str | None = None) -> list[str]:
    """Distinct lower-case pieces of a sentencepiece vocabulary file.

    Without a path, the file is looked up in the folder named by the environment variable TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({model.id_to_piece(i).lower() for i in plain})


def letter_runs(text: str | None) -> list[str]:
    """Runs of letters in lower case, each with the mark of a word's start, long ones in slices."""
    runs = _WORD_SIGNS.findall(text.lower()) if text else []
    if runs and not "".join(runs).isalpha():  # number signs, such as fractions and Roman numerals, are no letters
        runs = [part for r in runs for part in "".join(c if c.isalpha() else " " for c in r).split()]
    if runs and max(map(len, runs)) > LONGEST_RUN:
        return [s for r in runs for s in [START + r[:LONGEST_RUN]] + [
            r[i:i + LONGEST_RUN] for i in range(LONGEST_RUN, len(r), LONGEST_RUN)]]
    return [START + r for r in runs]


class Pieces:
    """Finds the numbers of pieces for many substrings at once. Two more numbers follow those of the
    pieces: one for a single unknown character, and one for a longer unknown substring."""

    def __init__(self, pieces: list[str]) -> None:
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], order
        self.longest, self.size = max(map(len, pieces)), len(pieces)

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for char in piece:
            key = (key * int(_BASE) + ord(char) + 1) % (1 << 64)
        return key

    def spans(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, end and piece numbers of every substring of words that have the same length."""
        length = len(words[0])
        chars = np.array(words, dtype=f"U{length}").view(np.uint32).reshape(-1, length).T.astype(np.uint64) + np.uint64(1)
        for start in range(length):
            key = np.zeros(len(words), dtype=np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                key = key * _BASE + chars[end - 1]
                at = np.minimum(np.searchsorted(self.keys, key), self.size - 1)
                yield start, end, np.where(self.keys[at] == key, self.numbers[at], self.size + (end > start + 1))


def _by_length(words) -> Iterator[list[str]]:
    for _, same in groupby(sorted(words, key=len), key=len):
        same = list(same)
        for i in range(0, len(same), 20_000):
            yield same[i:i + 20_000]


def word_probabilities(pieces: Pieces, table: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language: the forward sum over its segmentations.

    ``table`` has a row for each piece number and a column for each language.
    """
    found = {}
    for same in _by_length(set(words)):
        reach = np.zeros((len(same[0]) + 1, len(same), table.shape[1]))
        reach[0] = 1
        for start, end, numbers in pieces.spans(same):
            reach[end] += reach[start] * table[numbers]
        found.update(zip(same, np.log(np.maximum(reach[-1], 1e-300))))
    return np.array([found[w] for w in words]).reshape(len(words), table.shape[1])


def expected_pieces(pieces: Pieces, chances: np.ndarray, words: dict[str, int]) -> np.ndarray:
    """How often each piece is expected in one language's counted words, over all segmentations."""
    total = np.zeros(pieces.size + 2)
    for same in _by_length(words):
        counts = np.array([words[w] for w in same], dtype=float)
        spans = list(pieces.spans(same))
        ahead, behind = np.zeros((2, len(same[0]) + 1, len(same)))
        ahead[0] = behind[-1] = 1
        for start, end, numbers in spans:
            ahead[end] += ahead[start] * chances[numbers]
        for start, end, numbers in reversed(spans):
            behind[start] += behind[end] * chances[numbers]
        scale = counts / np.maximum(ahead[-1], 1e-300)
        for start, end, numbers in spans:
            total += np.bincount(numbers, ahead[start] * chances[numbers] * behind[end] * scale, len(total))
    return total


class LanguageModel:
    """Learned languages and their piece probabilities."""

    def __init__(self, languages: list[str], pieces: Pieces, table: np.ndarray) -> None:
        self.languages, self.pieces, self.table = languages, pieces, table
        self._words: dict[str, int] = {}
        self._values = np.zeros((0, len(languages)))

    def __getstate__(self):
        return self.languages, self.pieces, self.table

    def __setstate__(self, state):
        self.__init__(*state)

    def _totals(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Log probability of each text in each language; None without a letter."""
        runs = [letter_runs(t) for t in texts]
        if len(self._words) > REMEMBERED:
            self._words, self._values = {}, self._values[:0]
        new = list({w for r in runs for w in r if w not in self._words})
        if new:
            self._values = np.concatenate([self._values, word_probabilities(self.pieces, self.table, new)])
            self._words.update(zip(new, range(len(self._words), len(self._words) + len(new))))
        number = self._words.__getitem__
        return [self._values[np.fromiter(map(number, r), dtype=np.int64, count=len(r))].sum(axis=0) if r else None
                for r in runs]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text with its share of the probability; ``und`` without a letter."""
        found = []
        for i in range(0, len(texts), 500):
            for total in self._totals(texts[i:i + 500]):
                if total is None or not self.languages:
                    found.append((UNKNOWN, 0.0))
                else:
                    best = int(np.argmax(total))
                    found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found

    def language(self, text: Column) -> Column:
        """Struct of lang and score, as a column expression."""
        held = self

        @F.arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            langs, scores = zip(*held.predict(texts.to_pylist())) if len(texts) else ((), ())
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return predicted(text)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.update((lang, w) for w in letter_runs(text))
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([k[0] for k in counts], pa.string()), "word": pa.array([k[1] for k in counts], pa.string()),
            "n": pa.array(list(counts.values()), pa.int64())})


def fit_languages(docs: DataFrame, pieces: list[str], fold: int = 4, held_out: int = 2,
                  per_language: int = 1500, rounds: int = 3, floor: float = 0.05) -> LanguageModel:
    """Learn piece probabilities for every language label outside the held-out fold.

    About ``per_language`` documents of each language, chosen by a hash of their id, are used: their
    words are counted once, and each round distributes the expected piece counts over tasks. Every
    piece counts ``floor`` times more than seen. Null labels, texts and ids are not used.
    """
    usable = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & (remainder("doc_id", fold) != held_out))
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages, index = sorted(sizes), Pieces(pieces)
    if not languages:
        return LanguageModel([], index, np.zeros((index.size + 2, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    counted = stored(chosen.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n bigint")
                     .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    table = np.full((index.size + 2, len(languages)), 1.0 / index.size)
    for _ in range(rounds):
        table[-1] = 0  # longer substrings that are no piece
        current = docs.sparkSession.sparkContext.broadcast(table)

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = np.zeros(current.value.shape)
            for batch in batches:
                words: dict[str, dict[str, int]] = {}
                for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
                    words.setdefault(lang, {})[word] = n
                for lang, own in words.items():
                    column = languages.index(lang)
                    total[:, column] += expected_pieces(index, current.value[:, column], own)
            piece, column = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(total[piece, column])],
                                             ["piece", "column", "n"])

        rows = counted.mapInArrow(expect, "piece bigint, column bigint, n double").groupBy("piece", "column").agg(
            F.sum("n").alias("n")).toPandas()
        table = np.full(table.shape, floor)
        table[rows["piece"], rows["column"]] += rows["n"]
        table[-1] = 0
        table /= table.sum(axis=0)
    return LanguageModel(languages, index, table)


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from the labels outside the held-out quarter."""
    docs = read(spark, data_dir, "documents")
    model = fit_languages(docs, load_pieces(vocabulary))
    return docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), model.language(F.col("text")).alias("found")
                       ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_recognised(docs: DataFrame, vocabulary: str | None = None, least: float = 0.5) -> DataFrame:
    """Documents with letters whose likeliest language holds at least ``least`` of the probability."""
    model = fit_languages(docs, load_pieces(vocabulary))
    return docs.filter(model.language(F.col("text"))["score"] >= least)
