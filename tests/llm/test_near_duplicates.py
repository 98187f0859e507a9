import random

import numpy as np

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import near_duplicate_classes, overlaps, prefix_length


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = {i: frozenset(shingles(text)) for i, text in rows}
    links = {i: {j for j in sets if j != i and (sets[i] == sets[j] or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))} for i in sets}
    found = {}
    for i in sorted(sets):
        waiting = [i]
        while waiting:
            j = waiting.pop()
            if j not in found:
                found[j] = i
                waiting += links[j]
    return {(i, found[i], len(links[i])) for i in sets}


def varied(words, changes, draw):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.near_duplicates.BLOCK_SHINGLES", 3000)
    draw = random.Random(11)
    texts = [None, "", " \n", "too short", "too short", "short too"]
    for group in range(25):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(60, 300))]
        texts += [varied(base, draw.randint(0, 6), draw) for _ in range(draw.choice([1, 2, 3, 5]))]
    hot = [f"h{draw.randrange(3000)}" for _ in range(150)]
    texts += [" ".join(hot)] * 40 + [varied(hot, draw.randint(1, 4), draw) for _ in range(80)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, node string")
    assert {tuple(row) for row in near_duplicate_classes(docs).collect()} == by_hand(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (None, "other words"), (2, " ".join(f"v{i}" for i in range(150_000)))], "doc_id long, text string")
    assert sorted(map(str, near_duplicate_classes(docs).collect())) == sorted(
        ["Row(doc_id=1, class_id=1, n_links=2)"] * 2
        + ["Row(doc_id=None, class_id=1, n_links=2)", "Row(doc_id=None, class_id=None, n_links=0)", "Row(doc_id=2, class_id=2, n_links=0)"]
    )
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_overlaps_and_prefix():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 40, n)).astype(np.uint64) for n in (0, 3, 20, 30)]
    assert overlaps(sets, sets[1:]).tolist() == [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets]
    assert 1 - (1 - 0.8 ** prefix_length()) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (prefix_length() + 1)) ** 24


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 300)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)} | {(200, 200), (300, 200)}
