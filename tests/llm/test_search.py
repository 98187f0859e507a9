import os

import duckdb
import pytest

from tidemark.llm import search as lexical


def ranked(con):
    return sorted(con.execute(lexical.BENCHMARK_SEARCH_SQL).fetchall(), key=str)


def test_equals_scoring_every_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = sorted(map(tuple, lexical.benchmark_search(spark, folder).collect()), key=str)
    assert got and got == ranked(con)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    docs = [(1, "red Red blue"), (2, "red, red; BLUE"), (3, None), (4, ""), (5, "Grün ß red"), (5, "Grün ß red"), (None, "red blue"), (7, long), (8, "?!")]
    items = [(10, "Blue red red"), (11, None), (12, "none of these"), (13, "grün w5 w976"), (None, "ß")]
    given = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", lexical.F.lit("clash"))
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", lexical.F.lit("clash"))
    got = [tuple(r) for r in lexical.search(given, queries).collect()]
    ranks = {item: [r[2] for r in sorted(got, key=lambda r: r[1]) if r[0] == item] for item in (10, 11, 12, 13, None)}
    assert ranks == {10: [1, 2, None, 5, 5], 11: [], 12: [], 13: [7, 5, 5], None: [5, 5]}
    assert lexical.search(given.limit(0), queries).isEmpty() and lexical.search(given, queries.limit(0)).isEmpty()


@pytest.mark.parametrize("count", [1, 7, 50])
def test_best_first_search_misses_nothing(count):
    np = lexical.np
    rng = np.random.default_rng(count)
    cells = np.unique(rng.integers(0, 300 * 1000, 9000))
    terms, docs = cells // 1000, cells % 1000
    weights = rng.integers(1, 40, len(cells))
    index = lexical.BlockIndex(terms, docs, weights, 1000)
    for _ in range(30):
        wanted = np.unique(rng.integers(0, 300, 12))
        scores = np.zeros(1000, np.int64)
        np.add.at(scores, docs[np.isin(terms, wanted)], weights[np.isin(terms, wanted)])
        order = np.lexsort((np.arange(1000), -scores))[:count]
        found = index.best(wanted, count)
        assert found[0].tolist() == [d for d in order if scores[d]] and found[1].tolist() == [scores[d] for d in order if scores[d]]
