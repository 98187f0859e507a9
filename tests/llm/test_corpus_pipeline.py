import random

import corpus_pipeline


def prose(seed, words=150):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklm", k=draw.randint(2, 8))) for _ in range(words))


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    item = prose("item", 30)
    rows = [(i, prose(i), "en", f"s{i % 2}", 1) for i in range(60)]
    rows += [(100, prose(3) + " end", "en", "s0", 1), (101, prose(4), "en", "s1", 1), (102, f"{prose(102)} {item} {prose(103)}", "en", "s0", 1)]
    rows += [(103, "$ % " * 60, "en", "s0", 1), (104, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, function in corpus_pipeline.STAGES[:-1]:
        result = function(spark, docs, str(tmp_path))
        assert result.columns == docs.columns, name
        result.write.parquet(f"{tmp_path}/{len(kept)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(kept)}")
        kept.append(sorted(row.doc_id for row in docs.collect()))
    clean = list(range(60))
    assert kept[:3] == [[*clean, 100, 101, 102], [*clean, 102], clean]
    assert 0 < len(set(kept[3])) <= 60 and max(kept[3].count(i) for i in clean) <= 3
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in tokens) == kept[3]


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    item = prose("item", 30)
    rows = [(i, prose(i), "s") for i in range(20)] + [(3, prose(3), "s")] * 2
    rows += [(None, prose("a"), "s"), (None, prose("b"), "s"), (None, prose("b"), "s"), (None, f"{prose('c')} {item} {prose('d')}", "s"), (None, None, None), (None, "", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    single = corpus_pipeline.keep_first_of_near_duplicates(spark, docs, str(tmp_path))
    texts = [row.text or "" for row in single.collect()]
    assert sorted(texts) == sorted({row[1] or "" for row in rows})
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean.count() == len(rows) - 1 and clean.filter("doc_id is null").count() == 5


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
