"""Duplicates, passages, packing, shards and neighbours, against brute force on made-up rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tierhouse.llm import graph, hash_tree, jobs, packing, posting_lists, repeated_passages, simhash
from tierhouse.llm.suffix_array import suffix_array

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, *texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)], DOCS)


def _groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    rng.shuffle(pairs)
    links = spark.createDataFrame([*pairs, (None, 3)], "a bigint, b bigint")
    expected = _groups(pairs, {n for p in pairs for n in p})
    assert {r.node: r.component for r in graph.connected_components(links, "a", "b").collect()} == expected
    assert graph.connected_components(links.limit(0), "a", "b").count() == 0


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_all_near_fingerprints_are_linked(spark, max_bits):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        prints |= {value} | {value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))) for _ in range(4)}
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    found = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp bigint"), "fp", max_bits).collect()
    every = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert {frozenset(r) for r in found} == every


def test_near_duplicate_groups_with_odd_rows(spark):
    words = [f"word{i}" for i in range(300)]
    near = " ".join(words[:150] + ["new"] + words[151:])
    docs = _docs(spark, " ".join(words), near, None, "", " \n", "One two", "one  TWO", " ".join(words))
    groups = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: f for i, (f, _) in groups.items()}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: c for i, (_, c) in groups.items()} == _groups(pairs, prints)
    assert prints[2] == prints[3] == prints[4] == 0 and prints[5] == prints[6]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _plan(df, capsys):
    """The plan that ``df`` ran with."""
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_grouping_gathers_no_table_on_the_driver(spark, capsys):
    plan = _plan(simhash.near_duplicates(_docs(spark, "one two three four", "one two three four", "five", None)), capsys)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_dropping_near_duplicates_gathers_no_table_on_the_driver(spark, capsys):
    plan = _plan(corpus_pipeline.drop_near_duplicates(spark, _docs(spark, "one two three four", "one two three four", "five"), ""), capsys)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_fingerprint_bits_are_the_majority_of_shingle_hashes():
    text = "One two THREE\tfour one two three É x"
    words = text.replace("\t", " ").replace("O", "o").replace("THREE", "three").split(" ")
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two  words") == xxhash.xxh64(b"two words", seed=42).intdigest()


def test_documents_without_or_with_shared_ids_keep_their_own_links(spark, monkeypatch):
    near = {"base": 0, "middle": 0b111, "far": 0b111111, "other": 1 << 40 | 1 << 50 | 1 << 60 | 1 << 30}
    prints = F.element_at(F.create_map(*[F.lit(x) for pair in near.items() for x in pair]), F.col("text")).cast("bigint")
    monkeypatch.setattr(simhash, "simhash", lambda text, words: prints)
    rows = [(2, "base"), (None, "middle"), (1, "far"), (1, "other"), (5, "other")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.fingerprint, r.doc_id or 0, r.component_id) for r in found) == [
        (0, 2, 1), (0b111, 0, 1), (0b111111, 1, 1), (near["other"], 1, 1), (near["other"], 5, 1)
    ]
    alone = simhash.near_duplicates(spark.createDataFrame([(None, "base"), (3, "other")], "doc_id bigint, text string")).collect()
    assert {r.fingerprint: r.component_id for r in alone} == {0: None, near["other"]: 3}


def test_suffixes_are_in_order():
    rng = random.Random(6)
    texts = [bytes(rng.choice(letters) for _ in range(size)) for letters in (b"a", b"ab", bytes(range(256))) for size in (1, 2, 9, 400)]
    for text in [*texts, b"ab" * 300, b"abcabd" * 99, b"a" * 99 + b"b" + b"a" * 99]:
        order = [text[i : i + 50] for i in suffix_array(np.frombuffer(text, np.uint8), 50).tolist()]
        assert order == sorted(order) and len(order) == len(text)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(7)
    passages = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(30, 150))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choice("xyz uvw") for _ in range(60)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += [None, "", texts[3], texts[3], "short", "short", "a" * 5000, "a" * 60]
    docs = _docs(spark, *texts).withColumn("kept", F.lit(1))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(docs, bucket_bytes=3_000, array_bytes=1_500).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        starts = [p for p in range(len(data) - 49) if data[p : p + 50] in seen]
        gone = {q for p in starts for q in range(p, p + 50)}
        assert bytes(rows[i].kept) == bytes(b for q, b in enumerate(data) if q not in gone)
        assert sum(rows[i].ends) - sum(rows[i].starts) == len(gone)
        seen.update(data[p : p + 50] for p in range(len(data) - 49))
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_only_the_copy_goes_among_rows_that_share_a_key(spark):
    first, *others = ("".join(random.Random(i).choices("abcdefgh ", k=90)) for i in range(5))
    rows = [(1, first), (None, first), (None, others[0]), (None, others[1]), (7, first), (7, others[2]), (7, others[3])]
    cut = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(bytes(r.kept).decode() for r in cut) == sorted(["", "", first, *others])


def test_a_common_phrase_does_not_fill_one_array(spark, monkeypatch):
    rng = random.Random(12)
    phrase = "a phrase that very many documents hold"
    texts = ["".join(rng.choices("abcdefghijklmnop", k=60)) + phrase + "".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(400)]
    texts.append("new" + texts[5][40:120])
    compare = repeated_passages._compare

    def bounded(table):
        assert sum(map(len, table["text"].to_pylist())) < 16_000
        return compare(table)

    monkeypatch.setattr(repeated_passages, "_compare", bounded)
    cut = repeated_passages.remove_repeats(_docs(spark, *texts), bucket_bytes=20_000, array_bytes=8_000).collect()
    kept = {r.doc_id: bytes(r.kept).decode() for r in cut}
    assert kept == dict(enumerate(texts[:-1])) | {400: "new"}


def test_packing_fills_bins_without_conflicts(spark):
    rng = random.Random(8)
    rows = [(i, "x" * rng.choice([0, 5, 40, 90, 100, 250]), None, rng.choice(["a", "a", "b", None]), 0) for i in range(400)] + [(400, None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    placed = packing.pack(docs, F.length("text"), 100, cluster=F.when(F.col("doc_id") % 7 == 0, 1)).collect()
    bins: dict[int, list] = {}
    lengths: dict[int, int] = {}
    for r in placed:
        bins.setdefault(r.bin_id, []).append(r)
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    assert lengths == {r[0]: len(r[1] or "") for r in rows}
    source = {r[0]: r[3] for r in rows}
    for held in bins.values():
        ends = sorted((r.bin_offset, r.bin_offset + r.length) for r in held)
        assert ends[-1][1] <= 100 and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
        sources = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert len(sources) == len(set(sources)) and sum(r.doc_id % 7 == 0 for r in held) <= 1


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"word{i}" for i in range(300)]
    near = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in (150, 299)]
    rows = [(i, t, "en", f"s{i}", 0) for i, t in enumerate([" ".join(words), *near, "another text"])]
    docs = spark.createDataFrame([*rows, (None, near[0], "en", None, 0)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = {r.component_id for r in simhash.near_duplicates(docs.where("doc_id < 3")).collect()}
    bins = {r.doc_id: r.bin_id for r in jobs.packed_sequences(spark, str(tmp_path)).collect()}
    assert groups == {0} and len(bins) == 5
    assert len({bins[i] for i in (0, 1, 2, None)}) == 4


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([60, 50, 40, 40], [1, 2, 1, 4], 100) == [(0, 0), (1, 0), (1, 50), (0, 60)]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = hash_tree.ShardTree((((1.0, 2.0), (1.0,)), ((4.0,),)))
    keys = np.random.default_rng(9).integers(0, 1 << 63, 40_000, np.uint64)
    before, after = tree.assign(keys), tree.grown(2.0).assign(keys)
    assert set(after[before != after]) == {4}
    assert np.allclose(np.bincount(before) / len(keys), np.array([1, 2, 1, 4]) / 8, atol=0.01)
    heavier = hash_tree.ShardTree((((1.0, 2.0), (1.0,)), ((6.0,),))).assign(keys)
    assert set(heavier[before != heavier]) == {3}


def test_slots_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(hash_tree, "ROWS_PER_BLOCK", 7)
    rows = spark.range(200).selectExpr("id AS doc_id").union(spark.createDataFrame([(None,), (5,), (5,)], "doc_id bigint"))
    shards = rows.withColumn("shard", hash_tree.shard_of(F.col("doc_id"), hash_tree.ShardTree.uniform(2, 2, 2)))
    slots: dict[int, list] = {}
    for r in hash_tree.number_slots(shards, "shard", "doc_id").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 203


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(10)
    centers = rng.normal(size=(12, 16))
    vectors = centers[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.6
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in posting_lists.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 20):
        score = np.zeros(3000)
        for c in range(16):  # in the order of the components, as equal vectors need equal scores
            score += vectors[q, c] * vectors[:, c]
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        assert [s for _, s in found[q]] == sorted((score[v] for v, _ in found[q]), reverse=True)
        hits += len(set(best.tolist()) & {v for v, _ in found[q]})
    assert len(found) == 150 and hits / 1500 >= 0.9
    few = posting_lists.nearest_neighbours(df.where("vec_id < 5 OR vec_id > 9000"), F.lit(True), 10)
    assert few.count() == 20
    assert posting_lists.nearest_neighbours(df.limit(0), F.lit(True), 10).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    words = [f"word{i}" for i in range(300)]
    text, near = " ".join(words), " ".join([*words[:150], "new", *words[151:]])
    other, third = (" ".join(f"{w}{i}" for i in range(200)) for w in ("other", "third"))
    rows = [(4, near), (3, text), (3, text), (3, near), (None, text), (None, other), (None, other), (None, third), (3, third)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert len(kept) == 3
    assert {(r.doc_id, r.text) for r in kept} - {(3, text), (3, near)} == {(None, other), (3, third)}


def test_every_stage_takes_odd_and_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(200)
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", None, 0), (None, "the and of that", None, "s", 1)], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs.union(odd), small_dir)
        assert kept.count() > 100
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        if name != "packing":
            assert kept.columns == docs.columns


def test_pipeline_places_clean_text_once(spark, tiny_dir):
    placed = corpus_pipeline.run(spark, tiny_dir)
    assert placed.groupBy("doc_id", "piece").count().where("count > 1").count() == 0
    assert placed.count() > 100
