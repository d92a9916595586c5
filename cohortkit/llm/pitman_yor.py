"""Language-model scores from a hierarchical Pitman-Yor model.

Restaurants for contexts share parents. A text's context is its most frequent letter beyond ASCII, which
tells languages and scripts apart. Within it every word has a restaurant for the words that follow it; a text
starts after the end of another. The tables there are the customers of the context's restaurant, whose tables
are the customers of one restaurant for all words, whose base distribution mixes an equal chance for every
known word and one unknown word with the word's spelling. Spelling has a restaurant for every context of up
to three preceding bytes, each below the one that drops its oldest byte. A sweep seats the customers of the
previous words, then Gibbs sweeps reseat all others, whose predictive probabilities are averaged over the kept
sweeps.

A word's chance after another is own + leave * chance in the context. Its logarithm is the sum of those of
leave, which only depends on the previous word, of the chance in the context, and, for pairs that were
learned, of a gain. So texts meet words and pairs in separate joins.

Contexts of bytes tell them apart by their lowest five bits, which keeps all letters apart, so the spelling
table has a fixed greatest size (32^3 * 256 cells). Everything that grows with the corpus - words, counts,
tables and scores - stays distributed.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read, remainder, stored, words

DEPTH = 3
SYMBOLS = 256
STRENGTH = 1.0
# Words that every task holds at once when it scores texts: the most frequent ones.
FREQUENT_WORDS = 1 << 17
CONTEXTS = 64
_ASCII = bytes(range(128))


def seat(customers: np.ndarray, appeal: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables of each dish after its customers have been seated one by one.

    ``appeal`` is the weight of opening a new table. Random numbers follow from the dish's key, so that a
    repeated task draws the same. After 64 customers, an eighth more are seated at a time, which open their
    expected number of tables, rounded at random.
    """
    tables = np.minimum(customers, 1).astype(float)
    done, rows = 1, np.flatnonzero(customers > 1)
    while len(rows):
        step = np.minimum(max(1, done // 8) if done >= 64 else 1, customers[rows] - done)
        mixed = keys[rows] + np.uint64((done * 0x9E3779B97F4A7C15 + sweep * 0xD1B54A32D192ED03) % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        chance = (mixed >> np.uint64(11)) / float(1 << 53)
        fresh = appeal[rows] / (appeal[rows] + done - discount * tables[rows])
        tables[rows] += np.floor(step * fresh + chance)
        done += max(1, done // 8) if done >= 64 else 1
        rows = rows[customers[rows] > done]
    return tables


def discount_of(once: float, twice: float) -> float:
    """Discount from the number of dishes with one and with two customers."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


def spelled(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells (context, byte) that spell the words, each closed by a space, and the word each belongs to."""
    gap = b" " * DEPTH
    text = np.frombuffer(gap + b"".join(t + gap for t in tokens), dtype=np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1
    owner = np.repeat(np.arange(len(tokens)), sizes)
    at = np.arange(len(owner)) + DEPTH + owner * (DEPTH - 1)
    context = np.zeros(len(at), dtype=np.int64)
    for back in range(DEPTH, 0, -1):
        context = context * 32 + (text[at - back] & 31)
    return context * SYMBOLS + text[at], owner


@dataclass
class Spelling:
    """Seated spelling restaurants: for each depth of context, from the longest to none, what the seen cells
    add to their parent's chance, and the share that each context leaves to its parent."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def chances(self) -> np.ndarray:
        """Predictive probability of every byte after every context."""
        found = np.full((1, SYMBOLS), 1 / SYMBOLS, dtype=np.float32)
        for cells, own, escape in reversed(self.levels):
            found = np.tile(found, (len(escape) // len(found), 1)) * escape[:, None]
            found.reshape(-1)[cells] += own
        return found.reshape(-1)


def seat_spelling(cells: np.ndarray, customers: np.ndarray, before: np.ndarray, sweep: int) -> Spelling:
    """One sweep over the spelling restaurants; ``before`` holds the chances of the last one."""
    levels = []
    for depth in range(DEPTH, -1, -1):  # tables become the customers of the parent
        discount = discount_of((customers == 1).sum(), (customers == 2).sum())
        rooms = cells // SYMBOLS
        held, dishes = np.bincount(rooms, customers, 32 ** depth), np.bincount(rooms, minlength=32 ** depth)
        before = before.reshape(-1, 32 ** depth, SYMBOLS).mean(axis=0, dtype=np.float32)
        appeal = (STRENGTH + discount * dishes[rooms]) * before.reshape(-1)[cells]
        tables = seat(customers, appeal, discount, cells.astype(np.uint64), sweep)
        escape = (STRENGTH + discount * np.bincount(rooms, tables, 32 ** depth)) / (STRENGTH + held)
        levels.append((cells.astype(np.int32), ((customers - discount * tables) / (STRENGTH + held[rooms])).astype(np.float32),
                       escape.astype(np.float32)))
        if depth:
            cells, at = np.unique(cells % (32 ** (depth - 1) * SYMBOLS), return_inverse=True)
            customers = np.bincount(at, tables).astype(np.int64)
    return Spelling(levels)


def _average(kept: list[Spelling]) -> np.ndarray:
    """Mean chances of several sweeps; equal chances before the first."""
    if not kept:
        return np.full(32 ** DEPTH * SYMBOLS, 1 / SYMBOLS, dtype=np.float32)
    return sum(s.chances() for s in kept) / np.float32(len(kept))


def context_of(text: bytes | None) -> int:
    """Context of a text: a number from 1 for its most frequent letter beyond ASCII, 0 without one."""
    rest = text.translate(None, _ASCII) if text else b""
    if not rest:
        return 0
    counts = Counter(rest.decode("utf-8", "replace").lower())
    letter = min(counts, key=lambda c: (-counts[c], c))
    return 1 + crc32(letter.encode("utf-8", "replace")) % (CONTEXTS - 1)


def count_words(docs: DataFrame) -> DataFrame:
    """word (binary; empty for the end of a text), n, and held, its counts by context, in the rows with ``learn``.

    Words that occur in other rows only have n = 0.
    """
    def each(batches):
        for batch in batches:
            texts: dict[tuple[int, bool], list[bytes]] = {}
            for text, learn in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["learn"].to_pylist()):
                texts.setdefault((context_of(text) if learn else 0, learn), []).append(text or b"")
            for (context, learn), own in texts.items():
                counts = Counter(words(b" ".join(own)))
                counts[b""] = len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), context)), pa.array(list(counts), pa.binary()),
                     pa.array(np.fromiter(counts.values(), dtype=np.int64, count=len(counts)) * learn)], ["context", "word", "n"])

    found = docs.select("text", "learn").mapInArrow(each, "context bigint, word binary, n bigint")
    return found.repartition("word").groupBy("context", "word").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.sum("n").alias("n"), F.collect_list(F.when(F.col("n") > 0, F.struct("context", "n"))).alias("held"))


def neighbours(context: int, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Previous word, word and number of the text for all words and ends of texts of one context.

    Words are numbered like ``xxhash64(context, word)`` of Spark.
    """
    seed = xxhash.xxh64_intdigest(context.to_bytes(8, "little"), 42)
    tokens, sizes, known = [b""], [], {}
    for text in texts:
        own = words(text)
        tokens += own
        tokens.append(b"")
        sizes.append(len(own) + 1)
    place = np.fromiter((known.setdefault(t, len(known)) for t in tokens), dtype=np.int64, count=len(tokens))
    ids = np.array([xxhash.xxh64_intdigest(w, seed) for w in known], dtype=np.uint64).view(np.int64)[place]
    return ids[:-1], ids[1:], np.repeat(np.arange(len(texts)), sizes)


def pair_key(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a word after another."""
    word = word.view(np.uint64)
    return previous ^ ((word << np.uint64(1)) | (word >> np.uint64(63))).view(np.int64)


def count_pairs(docs: DataFrame) -> DataFrame:
    """previous, word and n of all neighbours in the rows with ``learn``, counted in each batch before the shuffle."""
    def each(batches):
        for batch in batches:
            texts: dict[int, list[bytes | None]] = {}
            for text in batch["text"].cast(pa.binary()).to_pylist():
                texts.setdefault(context_of(text), []).append(text)
            for context, own in texts.items():
                previous, word, _ = neighbours(context, own)
                _, at, n = np.unique(pair_key(previous, word), return_index=True, return_counts=True)
                order = np.argsort(previous[at])  # rows that share a word compress well
                yield pa.RecordBatch.from_arrays([pa.array(c[order]) for c in (previous[at], word[at], n)], ["previous", "word", "n"])

    found = docs.filter("learn").select("text").mapInArrow(each, "previous bigint, word bigint, n bigint")
    return found.repartition("previous", "word").groupBy("previous", "word").agg(F.sum("n").alias("n"))


def seat_pairs(pairs: DataFrame, places: DataFrame) -> tuple[DataFrame, float]:
    """Tables of every pair, and the discount; ``places`` has context and id of every word in its contexts.

    The sweep starts with one table for each pair, which gives the chances in the context. A pair that was seen once
    keeps that table, so only the others are stored again.
    """
    seen = pairs.agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    discount = discount_of(seen.once, seen.twice)
    before = places.join(pairs.groupBy(F.col("word").alias("id")).agg(F.count("*").alias("tables")), "id")
    whole = before.groupBy("context").agg(F.sum("tables").alias("whole"))
    chance = before.join(F.broadcast(whole), "context").select(F.col("id").alias("word"), (F.col("tables") / F.col("whole")).alias("chance"))
    rooms = pairs.groupBy("previous").agg(F.count("*").alias("dishes"))

    def each(batches):
        for batch in batches:
            keys = pair_key(batch["previous"].to_numpy(), batch["word"].to_numpy()).view(np.uint64)
            tables = seat(batch["n"].to_numpy(), batch["appeal"].to_numpy(), discount, keys, 0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("previous", "word", "n")), pa.array(tables)],
                                             ["previous", "word", "n", "tables"])

    several = pairs.filter("n > 1").join(chance, "word").join(rooms, "previous").select(
        "previous", "word", "n", ((STRENGTH + discount * F.col("dishes")) * F.col("chance")).alias("appeal"))
    alone = pairs.filter("n = 1").select("previous", "word", "n", F.lit(1.0).alias("tables"))
    return stored(several.mapInArrow(each, "previous bigint, word bigint, n bigint, tables double")).unionAll(alone), discount


def _with_tables(counts: DataFrame, seated: DataFrame, discount: float) -> DataFrame:
    """Counted words whose customers in each context are the tables of the previous words' restaurants.

    ``held`` gets the customers as n, the count as seen, the tables of the words that follow as room, and what
    that restaurant leaves to the context as leave.
    """
    places = counts.select("word", F.explode("held").alias("h")).select(
        "word", "h.context", F.col("h.n").alias("seen"), F.xxhash64("h.context", "word").alias("id"))
    served = seated.groupBy(F.col("word").alias("id")).agg(F.sum("tables").cast("bigint").alias("n"))
    room = seated.groupBy(F.col("previous").alias("id")).agg(F.sum("tables").alias("room"))
    held = places.join(served, "id").join(room, "id").withColumn(
        "leave", (STRENGTH + discount * F.col("room")) / (STRENGTH + F.col("seen"))).groupBy("word").agg(
        F.collect_list(F.struct("context", "n", "seen", "room", "leave")).alias("held"))
    nothing = F.array().cast(held.schema["held"].dataType)
    return counts.select("word", "n").join(held, "word", "left").select("word", "n", F.coalesce("held", nothing).alias("held"))


@dataclass
class _State:
    """What all tasks know of the last sweep: spelling, tables of each context and of the word restaurant."""

    spelling: list[Spelling]
    context_customers: np.ndarray
    context_tables: np.ndarray
    tables: float
    distinct: int
    discount: float

    def reseat(self, batch: pa.RecordBatch, chances: np.ndarray, sweep: int):
        """Reseat the words of a batch: tables of each word in its contexts, then in the word restaurant."""
        tokens, keys = batch["word"].to_pylist(), batch["key"].to_numpy().astype(np.uint64)
        cells, owner = spelled(tokens)
        base = (np.exp(np.bincount(owner, np.log(chances[cells]), len(tokens))) + 1 / (self.distinct + 1)) / 2
        held = batch["held"]
        word = np.repeat(np.arange(len(tokens)), np.diff(held.offsets.to_numpy()))
        context, count = (held.flatten().field(i).to_numpy() for i in (0, 1))
        customers = self.context_tables.sum()

        def chance(own: np.ndarray, opened: np.ndarray) -> np.ndarray:
            return (own - self.discount * opened + (STRENGTH + self.discount * self.tables) * base) / (STRENGTH + customers)

        own = np.bincount(word, minlength=len(tokens))
        appeal = (STRENGTH + self.discount * self.context_tables[context]) * chance(own, np.minimum(own, 1))[word]
        seated = seat(count, appeal, self.discount, keys[word] ^ context.astype(np.uint64), sweep)
        own = np.bincount(word, seated, len(tokens)).astype(np.int64)
        opened = seat(own, (STRENGTH + self.discount * self.tables) * base, self.discount, keys, sweep)
        return cells, owner, word, context, count, seated, opened, chance(own, opened)


@dataclass
class WordModel:
    """Scored words with the corpus totals.

    ``table`` has word, n, parent (probability in the word restaurant) and own (what each context adds);
    a word's probability in a context is own + escape * parent. With it stand the tables of the words that follow
    (room) and the share that they leave to the context (leave).
    """

    table: DataFrame
    tokens: int
    distinct: int
    escape: np.ndarray
    prior: np.ndarray


def fit_words(counts: DataFrame, sweeps: int = 3, burn_in: int = 1, draws: int = 3) -> WordModel:
    """Sample the model over counted words and average every word's probabilities."""
    spread = counts.sparkSession.sparkContext.broadcast
    customers = F.aggregate("held", F.lit(0).cast("bigint"), lambda sum, h: sum + h["n"])
    total = counts.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v"), F.count_if(customers == 1).alias("once"),
                       F.count_if(customers == 2).alias("twice")).first()
    contexts = counts.select(F.explode("held").alias("h"), "word").groupBy("h.context").agg(
        F.sum("h.n").alias("n"), F.count("*").alias("words"), F.sum(F.when(F.length("word") == 0, F.col("h.seen"))).alias("texts")).toPandas()

    def by_context(column: str) -> np.ndarray:
        return np.bincount(contexts["context"].astype(int), contexts[column].fillna(0).astype(float), CONTEXTS)

    keyed = counts.select("word", "n", "held", F.xxhash64("word").alias("key"))
    state = _State([], by_context("n"), by_context("words"), float(total.v), total.v,
                   discount_of(total.once, total.twice))
    kept = []
    for sweep in range(sweeps):
        current = spread(state)

        def spell_tables(batches, current=current, sweep=sweep):
            chances = _average(current.value.spelling)
            for batch in batches:
                cells, owner, _, context, _, seated, opened, _ = current.value.reseat(batch, chances, sweep)
                cells, at = np.unique(cells, return_inverse=True)
                # Tables of the contexts travel along as cells below zero.
                cells = np.concatenate([cells, np.arange(-CONTEXTS, 0)])
                sums = np.concatenate([np.bincount(at, opened[owner], len(cells) - CONTEXTS), np.bincount(context, seated, CONTEXTS)])
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.astype(np.int64))], ["cell", "n"])

        found = keyed.filter("n > 0").mapInArrow(spell_tables, "cell bigint, n bigint").groupBy("cell").agg(
            F.sum("n").alias("n")).filter("n > 0").toPandas().sort_values("cell")
        cells, customers = found["cell"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.int64)
        state.context_tables = np.bincount(cells[cells < 0] + CONTEXTS, customers[cells < 0], CONTEXTS)
        cells, customers = cells[cells >= 0], customers[cells >= 0]
        state.tables = float(customers[cells % SYMBOLS == 32].sum())
        state.spelling = [seat_spelling(cells, customers, _average(state.spelling), sweep)]
        kept += state.spelling if sweep >= burn_in else []
        current.destroy()
    state.spelling = kept
    final = spread(state)

    def average(batches):
        model = final.value
        chances = _average(model.spelling)
        for batch in batches:
            parent = own = 0
            for draw in range(draws):
                _, _, _, context, count, seated, _, chance = model.reseat(batch, chances, sweeps + draw)
                parent = parent + chance / draws
                own = own + (count - model.discount * seated) / (STRENGTH + model.context_customers[context]) / draws
            held = batch["held"].flatten()
            pairs = pa.StructArray.from_arrays([pa.array(context), pa.array(own, pa.float64()), held.field(3), held.field(4)],
                                               ["key", "value", "room", "leave"])
            offsets = batch["held"].offsets
            offsets = pa.array(offsets.to_numpy() - offsets[0].as_py(), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(parent), pa.ListArray.from_arrays(offsets, pairs)],
                                             ["word", "n", "parent", "own"])

    table = stored(keyed.mapInArrow(average, "word binary, n bigint, parent double, own array<struct<key bigint, value double, room double, leave double>>"))
    texts = by_context("texts")
    return WordModel(table, total.n or 0, total.v,
                     (STRENGTH + state.discount * state.context_tables) / (STRENGTH + state.context_customers),
                     np.log10((texts + 1) / (texts.sum() + CONTEXTS)))


def _frequent(band: Column, table: DataFrame, most: int) -> int:
    """Least band of counts that still belongs to the ``most`` most frequent rows."""
    held, least = 0, 1 << 20
    for row in table.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        held += row["count"]
        if held > most:
            break
        least = row.band
    return least


def pair_gains(seated: DataFrame, model: WordModel, discount: float, band: Column, frequent: int) -> tuple[DataFrame, DataFrame]:
    """pair and gain: log10 of what having been learned adds to the chance of a word after another.

    Returns the ``frequent`` most frequent pairs and all others. Words that many pairs share are looked up in every
    task, so that only pairs with a rare word are shuffled to meet it.
    """
    escape = F.array(*[F.lit(float(e)) for e in model.escape])
    places = stored(model.table.select("word", "parent", F.explode("own").alias("o")).select(
        F.xxhash64("o.key", "word").alias("id"), "o.room", (F.col("o.value") + F.get(escape, F.col("o.key").cast("int")) * F.col("parent")).alias("chance")))
    followed = F.floor(8 * F.log2(F.col("room") + 1))
    shared = followed >= _frequent(followed, places, frequent)

    def meet(pairs: DataFrame, key: str, column: str) -> DataFrame:
        common, rare = (places.filter(part).select(F.col("id").alias(key), column) for part in (shared, ~shared))
        found = pairs.join(F.broadcast(common), key, "left")
        return found.filter(F.col(column).isNotNull()).unionByName(
            found.filter(F.col(column).isNull()).drop(column).join(rare, key))

    def gains(pairs: DataFrame) -> DataFrame:
        word = F.col("word")
        pair = F.col("previous").bitwiseXOR(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(word, 63)))  # as pair_key
        return pairs.select(pair.alias("pair"), F.log10(
            1 + (F.col("n") - discount * F.col("tables")) / ((STRENGTH + discount * F.col("room")) * F.col("chance"))).alias("gain"))

    least = _frequent(band, seated, frequent)
    top = F.broadcast(seated.filter(band >= least)).join(places.select(F.col("id").alias("previous"), "room"), "previous")
    top = F.broadcast(top).join(places.select(F.col("id").alias("word"), "chance"), "word")
    return gains(top), gains(meet(meet(seated.filter(band < least), "previous", "room"), "word", "chance"))


def add_gains(numbered: DataFrame, frequent: DataFrame, others: DataFrame) -> DataFrame:
    """row and gain: the sum over all neighbours in a text. The most frequent pairs are looked up in every task.

    Equal texts share a row; what they sum up is divided by their number.
    """
    common = frequent.orderBy("pair").toPandas()
    shared = numbered.sparkSession.sparkContext.broadcast(
        (np.append(common["pair"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max), np.append(common["gain"].to_numpy(dtype=float), 0.0)))

    def each(batches):
        keys, values = shared.value
        for batch in batches:
            texts: dict[int, list[tuple[int, bytes | None]]] = {}
            for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                texts.setdefault(context_of(text), []).append((row, text))
            for context, own in texts.items():
                rows = np.array([row for row, _ in own])
                previous, word, owner = neighbours(context, [text for _, text in own])
                pair = pair_key(previous, word)
                at = np.searchsorted(keys, pair)
                known = keys[at] == pair
                sums = np.bincount(owner, values[at] * known, len(own))
                # The sums travel under small numbers, which are no pairs and spread them over all tasks.
                missing = int((~known).sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([rows, rows[owner[~known]]])), pa.array(np.concatenate([np.arange(len(own)), pair[~known]])),
                     pa.array(np.concatenate([sums, np.zeros(missing)])), pa.array(np.arange(len(own) + missing) < len(own))],
                    ["row", "pair", "sum", "whole"])

    parts = numbered.select("row", "text").mapInArrow(each, "row bigint, pair bigint, sum double, whole boolean")
    return parts.join(others, "pair", "left").groupBy("row").agg(
        (F.sum(F.col("sum") + F.coalesce("gain", F.lit(0.0))) / F.count_if("whole")).alias("gain"))


def score_texts(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text by the model learned from the rows with ``learn``.

    ``docs`` has doc_id, text and learn. Returns for every row doc_id, learn, n_tokens (words and one end),
    n_known (tokens seen in learning), train_tokens, base_score (add-one unigram) and score (this model, with
    the chance of the text's context), both log10 probabilities of the text. A null text is an empty one; repeated
    rows, and null or repeated ids, are scored one by one. The
    ``frequent`` most frequent words and pairs are looked up in every task; only the others are shuffled and joined, so
    no join key is hot.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(True)).alias("learn"))
    counts = stored(count_words(docs))
    places = counts.select("word", F.explode("held").alias("h")).select("h.context", F.xxhash64("h.context", "word").alias("id"))
    seated, discount = seat_pairs(stored(count_pairs(docs)), places)
    counts = stored(_with_tables(counts, seated, discount))
    model = fit_words(counts)
    table = model.table.withColumn("base", F.log10((F.col("n") + 1) / F.lit(float(model.tokens + model.distinct + 1))))
    # Bands of counts, eight for each doubling: the frequent words are whole bands that together fit.
    band = F.floor(8 * F.log2(F.col("n") + 1))
    least = _frequent(band, table, frequent)
    common = table.filter(band >= least).toArrow().combine_chunks()
    known = {w: i for i, w in enumerate(common["word"].to_pylist())}
    counts = np.column_stack([common["n"].to_numpy() > 0, common["base"].to_numpy()]).reshape(-1, 2)
    # A column for each context that was seen, and a last one for all others, which leave everything to the parent.
    used = np.flatnonzero(model.escape < 1)
    column = np.full(CONTEXTS, len(used))
    column[used] = np.arange(len(used))
    chances = np.outer(common["parent"].to_numpy(), np.append(model.escape[used], 1.0))
    for own in common["own"].chunks:
        pairs = own.flatten()
        at = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())), column[pairs.field(0).to_numpy()]
        chances[at] = (chances[at] + pairs.field(1).to_numpy()) * pairs.field(3).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(
        (known, np.vstack([counts, np.zeros(2)]), np.vstack([np.log10(chances), np.zeros(len(used) + 1)]).astype(np.float32)))

    def look_up(batches):
        known, counts, chances = shared.value
        for batch in batches:
            rows, keys, times, contexts, sums = [], [], [], [], []
            for place, (row, text) in enumerate(zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())):
                tokens, context = words(text) + [b""], context_of(text)
                at = np.fromiter(map(known.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
                rare = Counter(tokens[i] for i in np.flatnonzero(at < 0))
                # The sums travel under a key that is no word, since it holds a space, and that few rows have.
                rows += [row] * (len(rare) + 1)
                keys += [b" %d" % place, *rare]
                times += [0, *rare.values()]
                contexts += [context] * (len(rare) + 1)
                score = chances[at, column[context]].sum(dtype=np.float64) + model_prior[context]
                sums += [(len(tokens), *counts[at].sum(axis=0), score)] + [(0, 0.0, 0.0, 0.0)] * len(rare)
            sums = np.array(sums, dtype=float).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(keys, pa.binary()), pa.array(times, pa.int64()), pa.array(contexts, pa.int64())]
                + [pa.array(c) for c in sums.T], ["row", "word", "times", "context", "tokens", "seen", "base_sum", "score_sum"])

    model_prior = model.prior
    # A text's score depends on nothing else, so equal texts share a row and divide what they sum up.
    numbered = docs.withColumn("row", F.xxhash64("text"))
    parts = numbered.select("row", "text").mapInArrow(
        look_up, "row bigint, word binary, times bigint, context bigint, tokens double, seen double, base_sum double, score_sum double")
    escape = F.array(*[F.lit(float(e)) for e in model.escape])
    own, left = (F.aggregate("own", F.lit(none), lambda found, x: F.when(x["key"] == F.col("context"), x[field]).otherwise(found))
                 for field, none in (("value", 0.0), ("leave", 1.0)))
    each = lambda column: F.coalesce(F.col("times") * column, F.lit(0.0))
    equal = F.count_if(F.col("tokens") > 0)
    scored = parts.join(table.filter(band < least), "word", "left").groupBy("row").agg(
        (F.sum("tokens") / equal).cast("bigint").alias("n_tokens"),
        (F.sum(F.col("seen") + each((F.col("n") > 0).cast("double"))) / equal).cast("bigint").alias("n_known"),
        (F.sum(F.col("base_sum") + each(F.col("base"))) / equal).alias("base_score"),
        (F.sum(F.col("score_sum") + each(F.log10((own + F.get(escape, F.col("context").cast("int")) * F.col("parent")) * left))) / equal).alias("score"))
    gains = add_gains(numbered, *pair_gains(seated, model, discount, band, frequent))
    return numbered.select("row", "doc_id", "learn").join(scored, "row").join(gains, "row").select(
        "doc_id", "learn", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score",
        (F.col("score") + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from all documents outside the held-out seventh."""
    docs = read(spark, data_dir, "documents").withColumn("learn", remainder("doc_id", 7) != 2)
    found = score_texts(docs)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
