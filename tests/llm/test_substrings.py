"""Removal of repeated passages against a search over every passage."""

import random
from collections import Counter

import pytest
from cohortkit.llm.substrings import difference_cover, remove_repeated_passages


def kept_by_definition(texts, min_words):
    words = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i:i + min_words]) for w in words for i in range(len(w) - min_words + 1))
    result = []
    for w in words:
        removed = {j for i in range(len(w) - min_words + 1) if times[tuple(w[i:i + min_words])] > 1
                   for j in range(i, i + min_words)}
        result.append((len(w), len(removed), b" ".join(x for i, x in enumerate(w) if i not in removed).decode()))
    return result


@pytest.mark.parametrize("period", [1, 7, 13, 21])
def test_cover_reaches_every_difference(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("min_words, period", [(35, 21), (10, 7), (5, 5), (1, 1)])
def test_kept_words_equal_the_definition(spark, make_docs, min_words, period):
    random.seed(min_words)
    word = lambda: random.choice(["a", "b", "É", "ñ\x85o", "x y"]) + str(random.randrange(40))
    passages = [[word() for _ in range(min_words + random.choice((-1, 0, 1, 3, 30)))] for _ in range(8) if min_words > 1]
    texts = [None, "", " \t\n", "one", *["copy " * min_words] * 3]
    for _ in range(60):
        pieces = [[word() for _ in range(random.randrange(25))], *random.choices(passages or [["a1"]], k=random.randrange(3))]
        random.shuffle(pieces)
        texts.append(random.choice([" ", "\n", "\x0b \x0c"]).join(w for piece in pieces for w in piece))
    texts += texts[-5:]
    found = sorted(remove_repeated_passages(make_docs(texts).repartition(5), min_words, period).collect())
    assert [tuple(r[1:]) for r in found] == kept_by_definition(texts, min_words)


def test_rows_with_null_and_repeated_ids(spark, make_docs):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = make_docs([f"start {passage} end", "short"])
    twice = docs.unionAll(docs).selectExpr("nullif(doc_id, 1) AS doc_id", "text", "lang AS spans", "lang AS key")
    assert sorted(r.n_removed for r in remove_repeated_passages(twice).collect()) == [0, 0, 42, 42]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_very_long_text(spark, make_docs):
    block = [str(i) for i in range(60_000)]
    row = remove_repeated_passages(make_docs([" ".join([*block, "middle", *block])])).first()
    assert (row.n_words, row.n_removed, row.text) == (120_001, 120_000, "middle")
