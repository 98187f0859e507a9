import random

from tidemark.llm.contamination import ItemIndex, best_distance, find_items, normalized

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards box and nine ravens watch from afar"


def edit_distance_to_part(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        above, row[0] = row[0], 0
        for i, own in enumerate(item, 1):
            above, row[i] = row[i], min(above + (own != char), row[i] + 1, row[i - 1] + 1)
        best = min(best, row[-1])
    return best


def edited(text, edits, seed):
    draw, chars = random.Random(seed), list(text)
    for _ in range(edits):
        at = draw.randrange(len(chars))
        chars[at : at + draw.randint(0, 1)] = draw.choice("xyz")
    return "".join(chars)


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(5)
    for _ in range(200):
        item = "".join(draw.choices("abc", k=draw.randint(1, 12)))
        text = "".join(draw.choices("abcd", k=draw.randint(0, 30)))
        assert best_distance(item, text) == edit_distance_to_part(item, text), (item, text)


def test_every_match_within_the_budget_is_found():
    index = ItemIndex([(7, ITEM)], 0.06)
    budget = int(len(ITEM) * 0.06)
    filler = "some other words about nothing in particular " * 3
    for seed in range(120):
        text = normalized(filler + edited(ITEM, seed % 9, seed) + " " + filler)
        truth = edit_distance_to_part(ITEM, text)
        assert index.matches(text) == ({7: truth} if truth <= budget else {}), seed


def test_a_phrase_repeated_in_the_item_hides_no_match():
    phrase = ITEM[:14]
    item = (ITEM[:30] + phrase + ITEM[44:] + " again")[:100]
    index = ItemIndex([(7, item)], 0.06)
    changed = "".join("#" if i in (5, 20, 29) else char for i, char in enumerate(item))
    assert index.matches(f"some words {changed} and more") == {7: 3}
    assert index.matches(f"{phrase} {item[:60]} {changed}") == {7: 3}


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "  "), (4, "exact only")], "item_id long, text string")
    rows = [(1, None), (2, ""), (3, "A " + ITEM.upper().replace(" ", "\n ")), (3, "A " + ITEM), (4, "exact  ONLY"), (5, "exact onl"), (6, "pad " * 100_000 + ITEM)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    assert sorted(map(tuple, find_items(docs, items).collect())) == [(3, 1, 0), (3, 1, 0), (4, 4, 0), (6, 1, 0)]
    assert find_items(docs.limit(0), items).count() == find_items(docs, items.limit(0)).count() == 0
