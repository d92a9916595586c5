"""Periodic runs against a search over every start, end and period."""

import hashlib
import random

import pytest
from cohortkit.llm.runs import collapse, collapse_runs, find_runs, run_report


def runs_by_definition(words, min_words, min_repeats):
    n, found = len(words), {}
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (5, 3), (1, 3), (30, 4), (9, 5)])
def test_runs_equal_the_definition(min_words, min_repeats):
    random.seed(min_words)
    for case in range(400):
        words = [random.choice("ab" if case % 2 else "abcd") for _ in range(random.randrange(40))]
        for _ in range(random.randrange(4)):
            block = [random.choice("abc") for _ in range(random.choice((1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 40)))]
            words += (block * 6)[:random.randrange(1, 6 * len(block))]
            if random.random() < 0.5 and words:
                words[random.randrange(len(words))] = "x"
        assert find_runs(words, min_words, min_repeats) == runs_by_definition(words, min_words, min_repeats)


def test_a_very_long_run_is_found_whole():
    block = [str(i) for i in range(5000)]
    assert find_runs(["x", *block * 40, "y"]) == [(1, 200_000, 5000)]
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]


def test_overlapping_runs_drop_a_word_once():
    words = list("abcdefgh" * 3 + "h" * 30)
    runs = find_runs(words)
    assert runs == [(0, 24, 8), (23, 31, 1)]
    assert "".join(collapse(words, runs)) == "abcdefgh"


def test_rows_stay_as_they_are(spark, make_docs):
    texts = [None, "", " \n", "Ab\tab " * 12, "ab " * 23, "word " * 100 + "end", "word " * 100 + "end", "é x " * 24]
    docs = make_docs(texts)
    found = sorted(collapse_runs(docs.unionAll(docs.limit(4))).collect())
    assert len(found) == 12
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].collapsed for i in range(1, 9)] == ["", "", "", "Ab ab", " ".join(["ab"] * 23), "word end", "word end", "é x"]
    assert by_id[4].runs == [(0, 24, 2)] and by_id[6].runs == [(0, 100, 1)] and by_id[5].runs == []
    assert collapse_runs(docs.limit(0)).count() == 0


def test_report_names_the_most_repetitive_run(spark, make_docs):
    text = " ".join(["a b c d"] * 6 + ["x"] + ["e f"] * 20 + ["y"] + ["g h"] * 20)
    row = run_report(make_docs([text, "no run"])).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 25, 40, 2, 20_000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,24,4\n25,40,2\n66,40,2\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b c d x e f y g h").hexdigest()
    assert row[1][:6] == (2, 0, None, None, None, None)
    assert row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
