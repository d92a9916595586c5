"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest
from cohortkit.llm import ranked_search
from cohortkit.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_definition(docs, queries, k):
    held = {key: Counter(split(text)) for key, text in docs}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(sum(c.values()) for c in held.values())
    result = []
    for item, text in queries:
        scores = []
        for key, counts in held.items():
            norm = 75 + 25 * sum(counts.values()) * n_docs // n_terms
            score = 0
            for term in split(text):
                df = sum(term in c for c in held.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 12 * norm))
            if score > 0:
                scores.append((-score, key))
        result += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return result


@pytest.mark.parametrize("postings", [1 << 20, 300, 1])
def test_ranks_equal_those_of_scoring_everything(spark, make_docs, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    random.seed(postings)
    words = [f"{a}{b}" for a in ("x", "Y", "é", "7", "\x85n", "É") for b in range(12)]
    word = lambda: words[min(int(random.expovariate(0.08)), len(words) - 1)]
    text = lambda n: "".join(word() + random.choice([" ", "-", "_", "\n", "? "]) for _ in range(n))
    texts = [None, "", " ?!", *["Y3 same text"] * 30, *(text(random.randrange(1, 60)) for _ in range(250))]
    queries = [(i, text(random.randrange(1, 15))) for i in range(12)] + [(20, "x1 x1 x1 Y3"), (21, "unknown"), (22, ""), (23, None)]
    found = rank_documents(make_docs(texts).repartition(3), spark.createDataFrame(queries, "item_id bigint, text string"), "item_id", 7)
    assert sorted(map(tuple, found.collect())) == ranked_by_definition(list(enumerate(texts, 1)), queries, 7)


def test_repeated_rows_shared_ids_and_empty_tables(spark, make_docs):
    docs = make_docs(["apple pie", "pear", "plum", "fig"]).selectExpr("nullif(doc_id, 2) AS doc_id", "text", "lang AS rank", "lang AS task")
    queries = spark.createDataFrame([(1, "pear"), (1, "pear"), (1, "apple"), (None, "apple")], "item_id bigint, text string")
    found = rank_documents(docs.unionAll(docs), queries, "item_id")
    assert sorted((r.item_id or 0, r["rank"], r.doc_id or 0) for r in found.collect()) == [
        (0, 1, 1), (0, 2, 1), (1, 1, 0), (1, 2, 0), (1, 3, 1), (1, 4, 1)]
    assert rank_documents(docs.limit(0), queries, "item_id").count() == 0
    assert rank_documents(docs, queries.limit(0), "item_id").count() == 0
