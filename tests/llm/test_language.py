import random

from tidemark.llm.language import fit_models, identify_languages, training_sample
from pyspark.sql import functions as F

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["ção", "ler", "que", "nho"]}


def sentence(lang, seed, words=30):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    train = [(lang, sentence(lang, i)) for lang in SYLLABLES for i in range(60)] + [(None, "ka to"), ("aa", None), ("bb", "")]
    models = fit_models(training_sample(spark.createDataFrame(train, "lang string, text string")))
    rows = [(f"{lang}{i}", sentence(lang, 1000 + i)) for lang in SYLLABLES for i in range(40)]
    odd = [("null", None), ("empty", ""), ("digits", "12 %% 3"), ("null", None), ("long", sentence("bb", 7, 60_000)), ("other", "xyz wvw zyx " * 20)]
    docs = spark.createDataFrame(rows + odd, "id string, text string").withColumn("lang_pred", F.lit("clash"))
    got = identify_languages(docs, models, [F.col("id")]).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.id: r for r in got}
    assert sum(by_id[key].lang_pred == key[:2] for key, _ in rows) >= 0.98 * len(rows)
    assert all(by_id[key].lang_pred == "und" and by_id[key].score == 0 and not by_id[key].accepted for key in ("null", "empty", "digits"))
    assert by_id["long"].lang_pred == "bb" and by_id["long"].accepted
    assert by_id["other"].lang_pred in SYLLABLES and not by_id["other"].accepted
    assert all(0 <= r.score <= 1 for r in got)


def test_probabilities_sum_to_one():
    import numpy as np

    models = fit_models({lang: [sentence(lang, i) for i in range(20)] for lang in SYLLABLES})
    symbols = models.grams[0]
    context = models.contexts[-1][5]
    total = np.exp(models.token_log_probs((context << np.uint64(16)) | symbols)).sum(axis=0) + np.exp(models.token_log_probs((context << np.uint64(16)) | np.uint64([65000])))[0]
    assert np.allclose(total, 1, atol=1e-3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert training_sample(docs.withColumn("lang", F.lit(None).cast("string"))) == {}
    assert [r.lang_pred for r in identify_languages(docs, None, [F.col("doc_id")]).collect()] == ["und"]
    assert identify_languages(docs.limit(0), None, [F.col("doc_id")]).count() == 0
