"""Ranked lexical search: the documents that match each of many long queries best.

Documents are indexed in blocks. A block's index is a tree of squares over the
grid of terms and document groups: each square with an entry stores the greatest
weight that any of its terms has in any of its documents, and is parted into four
smaller ones. A query follows the rows of all its terms down the tree together.
The sum of their squares' weights bounds what a range of documents can score, so
the most promising range is opened first, and ranges that can't reach the best
documents found so far never are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.textbytes import prefix_sums, span_hashes, text_chunks, word_spans

BEST = 50
#: Documents scored together once the search has come down to them.
GROUP = 64
#: Documents indexed at a time, which bounds a task's memory.
BLOCK = 1 << 14
#: Queries searched in one pass over the documents; their terms reach every task.
QUERY_BATCH = 5_000

#: ASCII letters in lower case, digits and bytes of other scripts; anything else parts terms.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
_TERM_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
_TERM_BYTES[0x61:0x7B] = _TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)


def text_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, term hashes, first term of each row and the end) for runs of texts."""
    for first, end, data, offsets in text_chunks(column):
        data = _TERM_BYTES[data]
        begins, ends, before = word_spans(data, offsets)
        yield first, end, span_hashes(prefix_sums(data), begins, ends), before


def query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The different terms of each query, as hashes."""
    found = []
    for first, end, hashes, before in text_terms(pa.array(texts, pa.string())):
        found += [np.unique(hashes[before[i] : before[i + 1]]) for i in range(end - first)]
    return found


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its doc_id, its number of terms, and how often it holds which of the sorted vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        size = len(vocabulary)
        for batch in batches:
            for first, end, hashes, before in text_terms(batch.column(1)):
                rows = np.repeat(np.arange(end - first), np.diff(before))
                at = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                known = vocabulary[at] == hashes
                cells, times = np.unique(rows[known] * size + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(end - first + 1) * size), pa.int32())
                terms = pa.ListArray.from_arrays(offsets, pa.array(cells % size, pa.int32()))
                uses = pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(before), pa.int64()), terms, uses],
                    ["doc_id", "length", "terms", "times"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, length long, terms array<int>, times array<long>")


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """How much a term tells, from the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)


def impacts(weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term adds to a document's score, in whole numbers."""
    norm = 50 + 50 * lengths * documents // max(1, total)
    return weights * (1_000_000_000 * times // (1000 * times + 20 * norm))


class BlockIndex:
    """Greatest weights over the grid of terms and documents of one block."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, weights: np.ndarray, n_docs: int):
        order = np.lexsort((docs, terms))
        self.n_docs = n_docs
        self.cells = terms[order].astype(np.int64) * n_docs + docs[order]
        self.weights = weights[order]
        self.levels = []
        rows, columns, values = terms[order].astype(np.int64), docs[order] // GROUP, self.weights
        while True:
            keys = rows << 32 | columns
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            values = np.maximum.reduceat(values[order], first) if len(keys) else values
            self.levels.append((keys, values))
            if len(self.levels) > (max(0, (n_docs - 1) // GROUP)).bit_length():
                break
            rows, columns = keys >> 33, (keys & 0xFFFFFFFF) >> 1

    def bound(self, level: int, column: int, terms: np.ndarray) -> int:
        """No document of this range scores more."""
        keys, values = self.levels[level]
        wanted = (terms >> level) << 32 | column
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return int(values[at][keys[at] == wanted].sum())

    def scores(self, column: int, terms: np.ndarray) -> np.ndarray:
        """Exact scores of the documents of one group."""
        first = column * GROUP
        size = min(GROUP, self.n_docs - first)
        begins = np.searchsorted(self.cells, terms * self.n_docs + first)
        counts = np.searchsorted(self.cells, terms * self.n_docs + first + size) - begins
        places = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        found = np.zeros(size, np.int64)
        np.add.at(found, self.cells[places] % self.n_docs - first, self.weights[places])
        return found

    def best(self, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the highest scores above 0 and these scores; of equal ones, the first documents."""
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.cells):
            return docs, scores
        top = len(self.levels) - 1
        ranges = [(-self.bound(top, 0, terms), top, 0)]
        while ranges:
            bound, level, column = heapq.heappop(ranges)
            if bound == 0 or (len(scores) == count and -bound < scores[-1]):
                break
            if level:
                for half in (2 * column, 2 * column + 1):
                    heapq.heappush(ranges, (-self.bound(level - 1, half, terms), level - 1, half))
                continue
            found = self.scores(column, terms)
            new = np.flatnonzero(found)
            docs, scores = np.append(docs, new + column * GROUP), np.append(scores, found[new])
            order = np.lexsort((docs, -scores))[:count]
            docs, scores = docs[order], scores[order]
        return docs, scores


def search(docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` best documents (doc_id, text) for each query (item_id, text).

    A document's score adds up, over the query's different terms, how rare a term
    is times how much of the document it makes up. Returns item_id, rank (from 1),
    doc_id and score; equal scores rank by doc_id, nulls last. Documents without a
    common term are left out, so a query may have fewer rows, or none. Queries with
    the same item_id are one query with the terms of all.
    """
    parts = stage(queries.select("item_id", "text").withColumn("batch", F.pmod(F.xxhash64("item_id"), F.lit(_batches(queries)))), "queries")
    results = None
    for (batch,) in sorted(parts.select("batch").distinct().collect()):
        found = _search_batch(docs, parts.filter(F.col("batch") == batch), count)
        results = found if results is None else results.unionByName(found)
    if results is None:
        kinds = (queries.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString())
        return docs.sparkSession.createDataFrame([], "item_id {}, rank int, doc_id {}, score long".format(*kinds))
    return results


def _batches(queries: DataFrame) -> int:
    return 1 + queries.count() // QUERY_BATCH


def _search_batch(docs: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    rows = queries.select("item_id", "text").collect()
    wanted: dict = {}
    for row, terms in zip(rows, query_terms([row.text for row in rows])):
        wanted[row.item_id] = np.union1d(wanted.get(row.item_id, terms), terms)
    vocabulary = np.unique(np.concatenate([*wanted.values(), np.zeros(1, np.uint64)]))
    counted = stage(count_terms(docs, vocabulary), "term-counts")
    documents, total = counted.agg(F.count(F.when(F.col("length") > 0, 1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    # Terms of like weight lie side by side, which keeps the bounds of larger squares close.
    place = np.empty(len(vocabulary), np.int64)
    place[np.argsort(holding, kind="stable")] = np.arange(len(vocabulary))
    items = [(item, np.sort(place[np.searchsorted(vocabulary, terms)])) for item, terms in wanted.items() if len(terms)]
    shared = docs.sparkSession.sparkContext.broadcast((term_weights(documents, holding), place, [terms for _, terms in items]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, place, items = shared.value
        for block in _blocks(batches):
            lengths = block.column("length").to_numpy()
            terms, times = (block.column(name).combine_chunks() for name in ("terms", "times"))
            rows = np.repeat(np.arange(len(block)), terms.value_lengths().to_numpy())
            terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
            index = BlockIndex(place[terms], rows, impacts(weights[terms], times, lengths[rows], documents, total), len(block))
            found = [index.best(item, count) for item in items]
            doc_ids = block.column("doc_id").combine_chunks().take(pa.array(np.concatenate([d for d, _ in found] or [[]]).astype(np.int64)))
            numbers = np.repeat(np.arange(len(items)), [len(d) for d, _ in found])
            scores = np.concatenate([s for _, s in found] or [[]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), doc_ids, pa.array(scores)], ["item", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = counted.filter(F.size("terms") > 0).sortWithinPartitions(F.asc_nulls_last("doc_id")).mapInArrow(rank, f"item int, doc_id {kind}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gather batches into tables of about BLOCK documents."""
    kept, rows = [], 0
    for batch in batches:
        kept.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.Table.from_batches(kept)
            kept, rows = [], 0
    if rows:
        yield pa.Table.from_batches(kept)


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)


BENCHMARK_SEARCH_SQL = r"""
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d GROUP BY ALL),
n AS (SELECT doc_id, count(*) AS n FROM d GROUP BY ALL),
t AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM n),
w AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, t GROUP BY term),
s AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // total)))) AS BIGINT) AS score
      FROM q JOIN tf USING (term) JOIN w USING (term) JOIN n USING (doc_id), t GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 50
"""
