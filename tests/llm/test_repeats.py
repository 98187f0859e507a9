import random
from collections import Counter
from hashlib import sha256

from tidemark.llm.repeats import PASSAGE, removal_counts, remove_repeated_passages


def by_hand(texts):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i : i + PASSAGE] for text in texts for i in range(len(text) - PASSAGE + 1))
    results = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - PASSAGE + 1):
            if counts[text[i : i + PASSAGE]] > 1:
                gone[i : i + PASSAGE] = b"\1" * PASSAGE
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        results.append((len(text), sum(gone), spans, sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()))
    return results


def prose(draw, size):
    return "".join(draw.choice("abcdefghij é ") for _ in range(size))


def test_result_equals_counting_every_string(spark):
    draw = random.Random(2)
    shared = [prose(draw, n) for n in (390, 398, 400, 401, 450, 700, 1500)]
    texts = [None, "", "short", "short", "x" * 399, "y" * 400, "z" * 401, "ab" * 500, shared[4], shared[4], "é" * 200, "é" * 199 + "e"]
    for _ in range(60):
        parts = [prose(draw, draw.randint(0, 500))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared)
            cut = draw.choice([0, 0, 3, 60])
            parts += [passage[cut:], prose(draw, draw.choice([0, 1, 300]))]
        texts.append("".join(parts))
    base = prose(draw, 3000)
    for _ in range(15):
        at = draw.randrange(3000)
        texts.append(base[:at] + draw.choice("XY") + base[at + 1 :])
    texts += [texts[20]] * 12
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(3)
    found = remove_repeated_passages(docs).persist()
    got = {row.doc_id: tuple(row)[1:] for row in removal_counts(found).collect()}
    want = by_hand(texts)
    assert len(got) == len(texts)
    for i, result in enumerate(want):
        assert got[i] == result, i
    for row in found.collect():
        data, end = (texts[row.doc_id] or "").encode(), 0
        kept = b""
        for span in row.removed:
            kept, end = kept + data[end : span.start], span.end
        assert row.kept == kept + data[end:], row.doc_id


def test_repeated_ids_and_no_rows(spark):
    text = prose(random.Random(4), 900)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[200:]), (None, "x")], "doc_id long, text string")
    got = sorted(row.n_removed for row in removal_counts(remove_repeated_passages(docs)).collect())
    assert got == sorted([len(text.encode()), len(text.encode()), len(text[200:].encode()), 0])
    assert remove_repeated_passages(docs.limit(0)).count() == 0
