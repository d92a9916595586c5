"""Learned operators on texts made up for the tests, and their held-out accuracy on the test tables."""

import os
from pathlib import Path

import numpy as np
import pytest

from cohortkit.llm import language, pitman_yor, quality, toxicity
from cohortkit.llm.common import read
from cohortkit.session import checkpoint_root


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def held_out(spark, found, data, label):
    rows = found.filter("held_out").join(read(spark, data, "labels").filter(f"{label} is not null"), "doc_id").toPandas()
    return rows["predicted"].to_numpy(), rows[label].to_numpy()


def test_quality_and_toxicity_on_held_out_documents(spark, data):
    predicted, label = held_out(spark, quality.document_quality(spark, data), data, "quality")
    assert (predicted == label).mean() > 0.93
    predicted, label = held_out(spark, toxicity.document_toxicity(spark, data), data, "toxic")
    assert (predicted == label).mean() > 0.9 and predicted[label == 0].mean() < 0.03


def test_language_on_held_out_documents(spark, data):
    rows = language.document_languages(spark, data).filter("held_out").join(
        read(spark, data, "documents").select("doc_id", "lang"), "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.97


def test_forward_sum_covers_every_segmentation():
    pieces = language.Pieces(["a", "ab", "b", "▁a", "▁"])
    table = np.array([[0.1], [0.2], [0.3], [0.15], [0.25], [0.01], [0.0]])
    wanted = 0.25 * 0.1 * 0.3 + 0.25 * 0.2 + 0.15 * 0.3
    assert np.isclose(np.exp(language.word_probabilities(pieces, table, ["▁ab"])[0, 0]), wanted)
    counts = language.expected_pieces(pieces, table[:, 0], {"▁ab": 2})
    assert np.isclose(counts[1], 2 * 0.25 * 0.2 / wanted)


def test_number_signs_are_no_letters():
    assert language.letter_runs("½ ² Ⅷ 12_3 ٣") == []
    assert language.letter_runs("x²y Été 一") == ["▁x", "▁y", "▁été", "▁一"]


def test_odd_texts_have_a_defined_language(spark, make_docs):
    docs = make_docs(["the cat sat", None, "", "123 !?", "x" * 100_000, "the the"])
    model = language.fit_languages(docs, ["▁the", "t", "h", "e", "▁"])
    found = sorted(docs.select("doc_id", model.language(docs.text).alias("l")).collect())
    assert [r.l.lang for r in found] == ["en", "und", "und", "und", "en", "en"]
    unlearned = language.fit_languages(docs.limit(0), ["t"])
    assert {r[0].lang for r in docs.select(unlearned.language(docs.text)).collect()} == {"und"}


def test_scores_without_labels_or_texts(spark, make_docs):
    docs = make_docs(["some text", None, ""])
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    for model in (quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)):
        assert [r[0] for r in docs.select(model.score(docs.text)).collect()] == [0.5] * 3


def test_neutral_mentions_of_a_group_do_not_look_toxic(spark, make_docs):
    # Sentences made up for the test: one group is mentioned in most insults and in few neutral texts.
    texts, toxic = [], []
    for i in range(240):
        bad = i % 2
        group = "muslims " if i % 10 < 8 and bad or i % 20 == 0 else ""
        texts.append(f"{group}story{i} about town {'idiot' if bad and i % 3 else 'market'}")
        toxic.append(bad)
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic, 1)], "doc_id bigint, toxic int")
    plain = toxicity.fit_toxicity(docs, labels, steady=0.0, chosen=4.0)
    steady = toxicity.fit_toxicity(docs, labels, steady=50.0, chosen=4.0)
    change = lambda m: m.value("muslims at the market") - m.value("people at the market")
    assert change(plain) > 1 and abs(change(steady)) < change(plain) / 5
    assert steady.value("what an idiot") > steady.value("muslims at the market")


def test_few_labels_and_repeated_words_tell_toxic_texts(spark, make_docs):
    # Sentences made up for the test; a single "silly" is harmless, a repeated one is not.
    texts = [f"story{i} about town {('silly market', 'silly silly silly market')[i % 2]}" for i in range(24)]
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(24)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(make_docs(texts), labels)
    assert model.value("silly silly silly town") > 0 > model.value("a silly town")


def test_terms_put_into_texts_hold_words_steady_that_look_like_them(spark, make_docs):
    # Sentences made up for the test: no text mentions a group, but the toxic ones hold a word that begins like one.
    texts = [f"story{i} vom {('markt', 'ausländisch idiot')[i % 2]}" for i in range(60)]
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    plain, steady = (toxicity.fit_toxicity(make_docs(texts), labels, steady=s) for s in (0.0, 50.0))
    change = lambda m: m.value("ausländer am markt") - m.value("am markt")
    assert steady.swapped_pairs == 0 and steady.inserted_pairs >= 48
    assert change(plain) > 1 and abs(change(steady)) < change(plain) / 3
    assert steady.value("idiot") > steady.value("ausländer")


def test_text_scores_are_exact_where_stated_and_beat_the_baseline(spark, data):
    found = pitman_yor.document_scores(spark, data).toPandas()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in read(spark, data, "documents").collect()}
    counts = {}
    for doc_id, held in zip(found["doc_id"], found["held_out"]):
        if not held:
            for word in texts[doc_id]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for r in found.itertuples():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert np.isclose(r.base_score, sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words))
    unseen = found[found["held_out"]]
    assert unseen["score"].sum() > unseen["base_score"].sum()


def test_text_scores_do_not_depend_on_which_words_are_shuffled(spark, make_docs):
    docs = make_docs(["a b a", None, "", "été a b", "z " * 300]).selectExpr("doc_id", "text", "doc_id < 5 as learn")
    all_held, none_held = (sorted(pitman_yor.score_texts(docs, frequent=n).collect()) for n in (1000, 0))
    assert np.allclose([r.score for r in all_held], [r.score for r in none_held], rtol=1e-4)
    assert [r.n_tokens for r in none_held] == [4, 1, 1, 4, 301]
    assert pitman_yor.score_texts(docs.limit(0)).count() == 0


def test_repeated_and_repartitioned_rows_keep_their_scores(spark, make_docs):
    docs = make_docs([f"a{i % 3} b c{i}" * (1 + i % 4) for i in range(40)] + ["a1 b", "a1 b", None]).selectExpr(
        "nullif(doc_id, 2) as doc_id", "text", "doc_id % 5 > 0 as learn")
    once = pitman_yor.score_texts(docs, frequent=10).collect()
    dealt = pitman_yor.score_texts(docs.repartition(7), frequent=10).collect()
    key = lambda r: (r.doc_id or 0, r.n_tokens)
    assert np.allclose([r.score for r in sorted(once, key=key)], [r.score for r in sorted(dealt, key=key)])
    sizes = {r.doc_id: len((r.text or "").split()) + 1 for r in docs.collect()}
    assert len(dealt) == 43 and all(r.n_tokens == sizes[r.doc_id] for r in dealt)


def test_pairs_of_words_are_stored_once(spark, make_docs):
    # Words drawn at random for the test: nearly every pair of neighbours is new.
    drawn = np.random.default_rng(1).integers(0, 2000, (1000, 100))
    docs = make_docs([" ".join(f"w{i}" for i in text) for text in drawn]).selectExpr("doc_id", "text", "true as learn")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    pitman_yor.score_texts(docs, frequent=100)
    stored = sum(p.stat().st_size for p in set(folder.rglob("part-*")) - before)
    assert stored < 40 * drawn.size


def test_word_order_counts_and_texts_share_a_chance_of_one(spark, make_docs):
    # Sentences made up for the test.
    learned = ["the old dog sees a small cat", "a small cat sees the old dog"] * 20
    docs = make_docs([*learned, "the old dog sees a small cat", "cat the small sees old a dog"]).selectExpr(
        "doc_id", "text", "doc_id <= 40 as learn")
    scores = {r.doc_id: r.score for r in pitman_yor.score_texts(docs).collect()}
    assert scores[41] > scores[42] + 3
    # Different texts share a chance of one.
    docs = make_docs([*["b a", "a b", "a a", "b b b"] * 5, "", "a", "b", "a a", "a b"]).selectExpr("doc_id", "text", "doc_id <= 20 as learn")
    chance = {r.doc_id - 20: 10 ** r.score for r in pitman_yor.score_texts(docs).collect() if r.doc_id > 20}
    assert 0 < sum(chance.values()) < 1
