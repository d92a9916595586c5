"""Near duplicates and benchmark items against brute force on made-up rows."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cohortkit.llm import decontaminate, embeddings, simhash
from cohortkit.llm.components import connected_components


def smallest_reachable(ids, linked):
    found = np.array(ids)
    while True:
        new = np.where(linked, found[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == found).all():
            return found.tolist()
        found = new


def test_fingerprint_counts_repeated_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b a", "b a b", "a b a")]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(b"A b\ta  B a") % (1 << 64) == wanted
    assert simhash.fingerprint(b"One") % (1 << 64) == xxhash.xxh64_intdigest("one", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_groups_equal_brute_force_with_and_without_split_shards(spark, make_docs):
    random.seed(3)
    texts = [None, "", "  "]
    for _ in range(12):
        base = [random.choice("abcdefghijkl") * 3 + str(random.randrange(40)) for _ in range(150)]
        for edits in range(4):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    docs = make_docs(texts)
    prints = np.array([simhash.fingerprint((t or "").encode()) for t in texts], dtype=np.int64).view(np.uint64)
    wanted = smallest_reachable(range(1, len(texts) + 1), np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert len(set(wanted)) < len(texts) - 10
    for largest_tree in (8192, 2):
        found = simhash.near_duplicates(docs, largest_tree=largest_tree).collect()
        assert [r.component_id for r in sorted(found)] == wanted
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint"))))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(set(wanted))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_finds_every_code_within_the_radius():
    random.seed(5)
    codes = {random.getrandbits(12) for _ in range(300)}
    tree = simhash.BKTree()
    for code in codes:
        tree.add(code)
    for code in list(codes)[:30]:
        assert sorted(tree.within(code, 2)) == sorted(c for c in codes if (c ^ code).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}


def test_similar_vectors_equal_brute_force(spark):
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(6, 8))
    x = np.concatenate([c + random_state.normal(size=(15, 8)) * s for c, s in zip(centres, (0.05, 0.2, 0.3, 0.4, 1, 1))])
    x = np.concatenate([x, x[:5]])
    labels = [i % 2 for i in range(len(x))]
    odd = [(901, None, 1), (902, [0.0] * 8, 1), (903, [float("nan")] * 8, 1), (904, [1.0, None], 1), (905, x[0].tolist(), None), (906, [], 0)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels), 1)] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & np.equal.outer(labels, labels)
    wanted = smallest_reachable(range(1, len(x) + 1), linked)
    found = sorted(embeddings.similar_vectors(table, block_rows=7).collect())
    assert [r.component_id for r in found] == wanted + [r[0] for r in odd]
    assert [r.n_links for r in found] == (linked.sum(axis=1) - 1).tolist() + [0] * len(odd)
    assert embeddings.similar_vectors(table.limit(0)).count() == 0


def test_benchmark_items_are_found_in_long_documents(spark, make_docs):
    item = " ".join(f"item{i}" for i in range(30))
    noise = " ".join(f"noise{i}" for i in range(5000))
    texts = [f"{noise} {item.upper()}! {noise}", noise, item.replace("item15", "other"), item[:60], None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, noise), (4, "unseen " * 9)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.benchmark_leaks(make_docs(texts), benchmark).collect()}
    assert found == {(1, 1): 1.0, (3, 1): 21 / 26}
    blocks = decontaminate.benchmark_leaks(make_docs(texts), benchmark, block_bytes=100)
    assert {(r.doc_id, r.item_id) for r in blocks.collect()} == set(found)
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(make_docs(texts), benchmark).collect()) == [2, 4, 5, 6]
    assert decontaminate.benchmark_leaks(make_docs(texts), benchmark.limit(0)).count() == 0


def test_items_of_any_length_equal_a_search_over_all_pairs(spark, make_docs):
    random.seed(3)
    text = lambda n: " ".join(random.choice(["ab", "cd", "ef", "Gh", "ij", "漢字"]) for _ in range(n))
    texts = [text(random.randrange(60)) for _ in range(150)]
    items = [(i, text(random.choice((0, 1, 2, 3, 4, 5, 6, 9, 12)))) for i in range(60)]
    split = lambda t: t.lower().replace("漢字", "漢 字").split()
    wanted = set()
    for item_id, item in items:
        words = split(item)
        size = min(len(words), 5)
        shingles = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
        for doc_id, doc in enumerate(texts, 1):
            own = split(doc)
            held = shingles & {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
            if shingles and len(held) >= 0.8 * len(shingles) - 1e-9:
                wanted.add((doc_id, item_id))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.benchmark_leaks(make_docs(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and any(len(split(items[i][1])) == 1 for _, i in wanted)


def test_stages_judge_every_row_whatever_its_id(spark, make_docs):
    item = " ".join(f"item{i}" for i in range(12))
    docs = make_docs([f"see {item}", "clean text", item, "other words entirely", None]).selectExpr(
        "CASE WHEN doc_id > 2 THEN NULL ELSE 1 END AS doc_id", "text", "lang", "source", "n_chars")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert sorted(r.text or "" for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == ["", "clean text", "other words entirely"]
    kept = simhash.drop_near_duplicates(docs.unionAll(docs).unionAll(docs.selectExpr("7 AS doc_id", "text", "lang", "source", "n_chars")))
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", "clean text", item, f"see {item}", "other words entirely"])
