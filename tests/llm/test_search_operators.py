"""Ranked search, hard negatives and shared-shingle groups, against brute force on made-up rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierhouse.llm import hard_negatives, jobs, minhash, ranked_search


def _rank_all(docs, items, k):
    """The definition, document by document."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(key, terms(text)) for key, text in docs]
    count, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    rows = []
    for item, text in items:
        found = []
        for key, own in held:
            score = 0
            for term in terms(text):
                df, tf = sum(term in t for _, t in held), own.count(term)
                m = 75 + 25 * len(own) * count // max(length, 1)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                found.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("tree_entries", [ranked_search.TREE_ENTRIES, 1])
def test_search_equals_scoring_every_document(spark, monkeypatch, tree_entries):
    monkeypatch.setattr(ranked_search, "TREE_ENTRIES", tree_entries)
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 5)
    rng = random.Random(3)
    words = ["Ärger", "one", "Two", "x1", "日本", "É", "rest"] + [f"w{i}" for i in range(60)]
    some = lambda most: rng.choice(" ,_\n").join(rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, some(90)) for i in range(0, 1400, 2)] + [(i, "one two, w1 rest") for i in range(1, 60, 2)] + [(2001, None), (2003, "...")]
    items = [(i, some(25)) for i in range(8)] + [(8, None), (9, "unseen"), (10, "one one two")]
    found = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("clash")).repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), k=20,
    )
    assert sorted(map(tuple, found.collect())) == _rank_all(docs, items, 20)


def test_search_with_missing_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one"), (4, "one"), (4, "one"), (7, "two")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "one"), ("a", "two")], "item_id string, text string")
    found = ranked_search.best_documents(docs, items)
    assert found.select("item_id", "rank", "doc_id").orderBy("item_id", "rank", "doc_id").collect() == [("a", 1, 4), ("a", 1, 7), ("a", 2, 4), ("a", 3, None)]
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def _mine_all(rows, positives=5, negatives=10):
    """The definition, pair by pair, over whole-number vectors."""
    out = []
    for anchor, label, v in rows:
        if anchor % 100:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [(i, -n) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(6, 8))
    vectors = [(centers[i % 6] + rng.normal(size=8) * 0.4).tolist() for i in range(900)]
    vectors += [vectors[0]] * 150  # a vector that very many rows share
    rows = [(i, v, i % 4 if i % 5 else 9) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5100, [1.0, None, *[0.0] * 6], 1), (5200, [float("nan")] * 8, 1), (5300, [float("inf")] * 8, 2), (5400, [0.0] * 8, 3), (5500, [1.0] * 8, None), (5600, [], 1), (5601, [1.0], 1)]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    used = [(i, (n + 1) % 10 if i % 7 == 0 else n, [math.floor(256 * x) for x in v]) for i, v, n in [*rows, odd[4]]]
    found = jobs.hard_negative_rows(spark, str(tmp_path)).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert sorted(map(tuple, found.collect())) == _mine_all(used)
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives.mine(empty, F.col("vec_id") % 100 == 0, F.col("label")).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def test_shared_shingle_groups_equal_brute_force(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", " \n ", "Word", "word", "a b", "A  B", "a b c"]
    for size in (12, 40, 150):
        for _ in range(4):
            base = [f"w{rng.randint(0, 400)}" for _ in range(size)]
            for _ in range(30):  # near copies of one text, some of them linked only over others
                copy = list(base)
                for _ in range(rng.randint(0, size // 9)):
                    copy[rng.randrange(size)] = f"n{rng.randint(0, 10**6)}"
                texts.append(" ".join(copy))
    texts += texts[-40:]
    order = rng.sample(range(len(texts)), len(texts))
    docs = [(key, text) for key, text in zip(order, texts, strict=True)]
    sets = {key: _shingles(text) for key, text in docs}
    group = {key: key for key in sets}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    for a in sorted(sets):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("kept", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.shared_shingle_groups(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(s), root(k), root(k) == k) for k, s in sets.items()}
    assert len(found) == len(docs)


def test_groups_with_missing_and_repeated_keys(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, long), (None, long + " end"), (2, long + " end now"), (2, "other text"), (None, "alone here"), (None, None)], "doc_id bigint, text string")
    found = minhash.near_duplicates(docs)
    assert sorted(map(str, found.select("doc_id", "component_id", "kept").collect())) == sorted(
        f"Row(doc_id={a}, component_id={b}, kept={c})" for a, b, c in [(3, 2, False), (None, 2, False), (2, 2, True), (2, 2, True), (None, None, False), (None, None, False)]
    )
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
