"""Near duplicates, shared passages and vector search against plain pairwise versions, on made-up rows."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reviewlens.llm import components, simhash, substring_dedup, topk_search


def _words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(1)
    masks = simhash.covering_masks(4)
    for _ in range(3000):
        differing = sum(1 << p for p in rng.sample(range(64), 4))
        assert any(not differing & m for m in masks)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (3, 2)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicate_groups_equal_pairwise_comparison(spark, monkeypatch):
    rng, texts = random.Random(2), []
    for _ in range(12):
        words = _words(rng, 300)
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One two", "one  TWO", "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("print", F.lit("clash"))
    prints = np.array([simhash.fingerprint((t or "").encode()) for t in texts]).view(np.uint64)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    expected = [(i, f"{int(p):016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))]
    assert sorted(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)  # every bucket counts as too large and is split
    assert sorted(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    assert simhash.keep_one_per_group(docs).count() == len(set(group))


def test_near_duplicates_of_no_documents(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shared_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    passage, near = _words(rng, 60), _words(rng, 120)
    edited = list(near)
    edited[60] = "edited"
    phrase = _words(rng, 12)
    texts = {
        1: _words(rng, 90) + passage + _words(rng, 40),
        2: passage + _words(rng, 30),
        3: _words(rng, 20) + near,
        4: edited + _words(rng, 25),
        5: _words(rng, 80) + phrase + _words(rng, 80),
        6: _words(rng, 70) + phrase + _words(rng, 70),
    }
    rows = [(k, " ".join(v)) for k, v in texts.items()] + [(7, None), (8, ""), (9, "short"), (None, " ".join(passage)), (5, "z")]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {(r["doc_id"], r["first_key"]): r for r in found}
    assert set(spans) == {(2, 1), (4, 3)}
    assert (spans[2, 1]["start"], spans[2, 1]["end"], spans[2, 1]["first_start"], spans[2, 1]["first_end"]) == (0, 60, 90, 150)
    assert spans[4, 3]["end"] - spans[4, 3]["start"] == 120 and 0.8 <= spans[4, 3]["similarity"] < 1


def test_passages_with_a_changed_word_anywhere_are_found(spark):
    def shingled(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng, rows, expected = random.Random(7), [], set()
    for n in range(50, 101, 5):  # made-up passages; one word differs, at places all over the passage
        for at in range(n % 7, n, 7):
            passage, key = _words(rng, n), len(rows)
            changed = [*passage[:at], f"changed{key}", *passage[at + 1 :]]
            a, b = shingled(passage), shingled(changed)
            rows += [(key, " ".join(_words(rng, 30) + passage + _words(rng, 40))), (key + 1, " ".join(_words(rng, 60) + changed))]
            if len(a & b) >= 0.8 * len(a | b):
                expected.add((key + 1, key))
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    pairs = {(r["doc_id"], r["first_key"]) for r in found}
    assert len(expected) > 100 and len(pairs & expected) >= 0.97 * len(expected)
    assert all(first == key - 1 for key, first in pairs)


def test_repeated_words_and_empty_tables(spark):
    rows = [(1, "same " * 3000), (2, "same " * 2000), (3, "other words " * 500), (4, "so it goes " + "same " * 70 + "and ends")]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_key"]) for r in found} == {(2, 1), (4, 1)}
    assert substring_dedup.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(topk_search, "_LEAF", 8)
    rng = np.random.default_rng(4)
    centers = rng.integers(-60, 60, (6, 5))
    points = [[float(x) for x in centers[i % 6] + rng.integers(-2, 3, 5)] for i in range(500)]
    points[100:140] = [points[100]] * 40  # ties
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, [1.0])]
    rows = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<double>")
    found = topk_search.top_k(rows, F.col("vec_id") % 20 == 0, k=7).collect()
    scores, ids, expected = np.array(points) @ np.array(points).T, np.arange(500), []
    for q in range(0, 500, 20):
        best = [i for i in np.lexsort((ids, -scores[q])) if i != q][:7]
        expected += [(q, rank + 1, i, scores[q, i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_passages_are_found_when_the_first_document_holds_only_part_of_them(spark):
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(120)]
    rows = []
    for key in range(150):  # made-up words around differing parts of one shared text
        at = rng.randrange(90)
        part = shared[at : at + rng.randrange(20, 80)]
        rows.append((key, " ".join([f"a{key}x{i}" for i in range(30)] + part + [f"b{key}x{i}" for i in range(30)])))
    seen, expected = set(), set()
    for key, text in rows:
        words = text.split()
        stretches = {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        if stretches & seen:
            expected.add(key)
        seen |= stretches
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert expected <= set(found["doc_id"])


def test_wordings_that_differ_from_the_first_document_are_linked_to_each_other(spark):
    def shingled(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng, rows, links = random.Random(5), [], set()
    for group in range(40):  # made-up passages; all copies but the third have a changed word, each at a place of its own
        passage, copies = [f"p{group}w{i}" for i in range(rng.randrange(52, 100))], []
        for copy in range(6):
            key, words = len(rows), list(passage)
            if copy != 2:
                words[rng.randrange(len(words))] = f"changed{key}"
            rows.append((key, " ".join([f"a{key}x{i}" for i in range(30)] + words + [f"b{key}x{i}" for i in range(30)])))
            own = shingled(words)
            links |= {(key, earlier) for earlier, other in copies if len(own & other) >= 0.8 * len(own | other)}
            copies.append((key, own))
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    group_of = list(range(len(rows)))
    for r in found:
        old, new = group_of[r["doc_id"]], group_of[r["first_key"]]
        group_of = [new if g == old else g for g in group_of]
    assert len(links) > 200 and all(group_of[a] == group_of[b] for a, b in links)
    assert {a for a, _ in links} <= {r["doc_id"] for r in found}


def test_only_texts_that_a_pair_needs_are_moved(spark, monkeypatch):
    moved, needed = [], substring_dedup._needed
    monkeypatch.setattr(substring_dedup, "_needed", lambda rows, keys: moved.append(needed(rows, keys)) or moved[-1])
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.lit(b"text").alias("text"))
    pairs = spark.range(100, 20_000, 100).select(
        F.col("id").alias("key"), (F.col("id") % 1000).alias("first"), F.array(F.lit(1)).alias("centers")
    )
    beside = substring_dedup._side_by_side(pairs, rows).select("key", "first").collect()
    assert sorted(map(tuple, beside)) == [(k, k % 1000) for k in range(100, 20_000, 100)]
    assert sorted(df.count() // 10 for df in moved) == [1, 19]  # 10 first documents and 199 others


def test_passage_steps_hand_over_small_frames_only(monkeypatch):
    class Batches:
        def mapInPandas(self, run, schema):
            return run

    own, other = (" ".join(f"{word}{i}" for i in range(50_000)).encode() for word in "ab")
    texts = pd.DataFrame({"key": range(5), "text": [own] * 5})
    windows = list(substring_dedup._windows(Batches(), 46, None)(iter([texts])))
    monkeypatch.setattr(substring_dedup, "_side_by_side", lambda pairs, rows: Batches())
    pair = pd.DataFrame([(2, 1, own, other, list(range(0, 49_000, 40)))], columns=["key", "first", "own", "other", "centers"])
    lacking = list(substring_dedup._verified(None, None, 46, 0.8, rounds=2)(iter([pair])))
    for frames in (windows, lacking):
        assert sum(map(len, frames)) > 32_768 >= max(map(len, frames))
