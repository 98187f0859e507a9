"""Toxicity scores on invented texts; the insults are made-up words."""

import random

from pyspark.sql import functions as F

from tidemark.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

COMMON = {"en": "the of and to in is".split(), "de": "der die und das ist ein".split()}
INSULTS = {"en": ["snarkle", "grobfang"], "de": ["mufflon"]}


def text(lang, seed, toxic, words=120):
    draw = random.Random(f"{lang}{seed}")
    found = [draw.choice(COMMON[lang]) if draw.random() < 0.3 else "".join(draw.choices("aeioulnrst", k=draw.randint(3, 9))) for _ in range(words)]
    if toxic:
        for place in draw.sample(range(words), 2):
            found[place] = draw.choice(INSULTS[lang]) + draw.choice(["", "s", "en", "isch"])
    return " ".join(found)


def rows(first, count):
    return [(f"{lang}{i}{toxic}", text(lang, i, toxic), toxic) for lang in COMMON for i in range(first, first + count) for toxic in (0, 0, 1)]


def test_held_out_texts(spark):
    odd = [("x", None, 1), ("y", "", 0), ("z", "no label", None), ("z", "odd label", 5)]
    train = spark.createDataFrame(rows(0, 150) + odd, "doc_id string, text string, toxic int")
    texts, labels = labelled_sample(train.union(train).drop("toxic"), train.drop("text"))
    assert len(texts) == len(set(texts)) and set(labels) == {0, 1}
    model = fit_toxicity(texts, labels)
    long = text("en", 5000, 0, 60_000)
    held = rows(1000, 60) + [("null", None, 0), ("empty", "", 0), ("signs", "?! 12", 0), ("long", long, 0), ("long toxic", long + " snarkles", 1)]
    docs = spark.createDataFrame(held, "id string, text string, toxic int").withColumn("score", F.lit("clash"))
    got = score_toxicity(docs, model, [F.col("id"), F.col("toxic")]).collect()
    assert len(got) == len(held) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    toxic = [r.predicted for r in got if r.toxic]
    clean = [r.predicted for r in got if not r.toxic]
    assert sum(toxic) >= 0.95 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    again = fit_toxicity(texts, labels)
    assert (again.embeddings == model.embeddings).all()


def test_nothing_to_learn_from(spark):
    assert fit_toxicity([], []) is None and fit_toxicity(["a", "b"], [1, 1]) is None
    docs = spark.createDataFrame([(1, "some text")], "id long, text string")
    assert [(r.score, r.predicted) for r in score_toxicity(docs, None, [F.col("id")]).collect()] == [(0.0, 0)]
    empty = docs.limit(0).select(F.col("id").alias("doc_id"), "text", F.lit(1).alias("toxic"))
    assert labelled_sample(empty, empty) == ([], [])
    assert score_toxicity(docs.limit(0), None, [F.col("id")]).isEmpty()
