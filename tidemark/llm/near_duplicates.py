"""Documents whose sets of word n-grams overlap, found with a forest of MinHash tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.staging import stage
from tidemark.llm.textbytes import mixed, prefix_sums, span_hashes, text_chunks, word_spans

NGRAM = 5
SIMILARITY = 0.8
TREES = 24
LONGEST_PREFIX = 12
#: Share of the pairs just at the similarity that the forest must bring together.
RECALL = 0.999
#: Shingles that one task compares at once; larger groups are compared in blocks.
BLOCK_SHINGLES = 400_000


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL, longest: int = LONGEST_PREFIX) -> int:
    """Shorten the prefix that two documents must share in a tree until the recall is met."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of NGRAM words, and each text's offsets in them.

    A shorter text is one shingle; a text without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(prefix_sums(data), starts, ends)
    padded = np.concatenate([words, np.zeros(NGRAM, np.uint64)])
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for i in range(NGRAM):
        word = np.where(at + i < last, padded[i : i + len(words)], np.uint64(0))
        shingles = mixed(shingles + word + np.uint64(i + 1))
    per_text = np.diff(first)
    keep = (at + NGRAM <= last) | (at == np.repeat(first[:-1], per_text)) & (np.repeat(per_text, per_text) < NGRAM)
    return shingles[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def _sorted_sets(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and their offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _per_text(values: np.ndarray, offsets: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    out = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = reduce.reduceat(values, offsets[:-1][filled])
    return out


def set_identities(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit value per set of shingles, equal for equal sets."""
    return mixed(_per_text(mixed(shingles + np.uint64(7)), offsets, np.add)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    length = prefix_length()
    factors = mixed(np.arange(1, TREES * length + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            shingles, sets = _sorted_sets(*shingle_sets(data, offsets))
            keys = np.zeros((end - first, TREES), np.uint64)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(factors):
                lowest = _per_text(short * factor, sets, np.minimum)
                keys[:, i // length] = mixed(keys[:, i // length] + lowest + np.uint64(i // length + 1))
            filled = np.diff(sets) > 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(filled * TREES)]), pa.int32()), pa.array(keys[filled].view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.array(set_identities(shingles, sets)), pa.array(np.diff(sets)), lists],
                ["doc_id", "node", "size", "keys"],
            )


def _candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            shingles, sets = _sorted_sets(*shingle_sets(data, offsets))
            own = set_identities(shingles, sets) == batch.column("node").slice(first, end - first).to_numpy()
            raw = shingles.tobytes()
            rows = pa.array(np.flatnonzero(own))
            part = batch.slice(first, end - first).take(rows).drop_columns(["text"])
            content = [raw[8 * sets[i] : 8 * sets[i + 1]] for i in rows.to_numpy()]
            yield part.append_column("shingles", pa.array(content, pa.binary()))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into tables that each hold one group of equal keys."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = [table.column(key).to_numpy() for key in keys]
        change = np.any([v[1:] != v[:-1] for v in values], axis=0) if len(table) else np.zeros(0, bool)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            group = tuple(v[start] for v in values)
            if waiting and group != last:
                yield pa.concat_tables(waiting)
                waiting = []
            waiting.append(table.slice(start, end - start))
            last = group
    if waiting:
        yield pa.concat_tables(waiting)


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set with each of the others."""
    ids, inverse = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    sizes = [len(s) for s in (*sets, *others)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    split = len(sets)
    left, right = (np.bincount(inverse[part], minlength=len(ids)) for part in (owner < split, owner >= split))
    shared = np.flatnonzero((left > 0) & (right > 0))
    place = np.full(len(ids), -1)
    place[shared] = np.arange(len(shared))
    column = place[inverse]
    total = np.zeros((split, len(others)), np.float32)
    width = max(1, 8_000_000 // len(sizes))
    for start in range(0, len(shared), width):
        here = (column >= start) & (column < start + width)
        table = np.zeros((len(sizes), min(width, len(shared) - start)), np.float32)
        table[owner[here], column[here] - start] = 1
        total += table[:split] @ table[split:].T
    return total


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the pairs of each group; a pair counts in the first group that has both."""
    for group in whole_groups(batches, ["group", "low", "high"]):
        nodes, at = np.unique(group.column("node").to_numpy(), return_index=True)
        if len(nodes) < 2:
            continue
        own, low, high = (group.column(name)[0].as_py() for name in ("group", "low", "high"))
        rows = group.take(pa.array(at))
        block, copies = rows.column("block").to_numpy(), rows.column("copies").to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows.column("shingles")]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            continue
        common = overlaps([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets], np.float64)
        linked = common >= SIMILARITY * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-6
        linked &= (left[:, None] < right[None, :]) if low == high else True
        a, b = np.nonzero(linked)
        a, b = left[a], right[b]
        if not len(a):
            continue
        groups = rows.column("groups").combine_chunks()
        member = np.full((len(nodes), TREES), np.iinfo(np.int64).max)
        counts = np.diff(groups.offsets.to_numpy())
        member[np.repeat(np.arange(len(nodes)), counts), np.concatenate([np.arange(n) for n in counts])] = groups.flatten().to_numpy()
        first = np.array([_first_common(member[i], member[j]) for i, j in zip(a, b)]) if len(a) < 64 else _first_commons(member, a, b)
        a, b = a[first == own], b[first == own]
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        root = np.arange(len(nodes))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            np.minimum.at(lower, b, root[a])
            if (lower == root).all():
                break
            root = lower
        hit = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[hit]), pa.array(nodes[root[hit]]), pa.array(links[hit].astype(np.int64))], ["node", "root", "links"]
        )


def _first_common(left: np.ndarray, right: np.ndarray) -> int:
    return min(set(left.tolist()) & set(right.tolist()))


def _first_commons(member: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lowest group that both nodes of each pair belong to; unused places hold the highest value."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for i in range(member.shape[1]):
        own = member[a, i]
        for j in range(member.shape[1]):
            np.minimum(first, np.where(own == member[b, j], own, first), out=first)
    return first


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns doc_id, class_id (the lowest doc_id that is linked to it, directly or
    through others) and n_links (other documents at that similarity, copies
    included), one row per input row. Texts with the same shingles are compared
    once and counted as often as they occur. Texts without words are copies of
    each other; a text of fewer than five words equals only its copies.

    Each text has one label per tree, made from its MinHash values; texts that
    share a label's prefix are compared exactly, in blocks of bounded size.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.select("doc_id", "text").mapInArrow(_signatures, f"doc_id {id_type}, node long, size long, keys array<long>")
    signed = stage(signed, "near-signatures")
    nodes = signed.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys")
    )
    nodes = stage(nodes, "near-texts")
    members = nodes.select("node", "size", F.explode("keys").alias("key"))
    groups = members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("mark"), F.sum("size").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    groups = stage(groups.filter("n > 1").select("key", F.xxhash64("n", "mark").alias("group"), blocks.alias("blocks")), "near-groups")
    joined = members.join(groups, "key").select("node", F.struct("group", "blocks").alias("place"))
    candidates = joined.groupBy("node").agg(F.sort_array(F.collect_set("place")).alias("places"))
    candidates = stage(candidates.join(nodes.drop("keys", "size"), "node"), "near-candidates")

    # The candidates grow with the input, so they are merged at any size and never broadcast.
    texts = docs.select(F.col("doc_id").alias("_id"), "text").join(candidates.hint("merge"), F.col("_id").eqNullSafe(F.col("doc_id")))
    texts = texts.select("node", "copies", "places", "text")
    place = "array<struct<group: bigint, blocks: int>>"
    sets = texts.mapInArrow(_candidate_sets, f"node long, copies long, places {place}, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int")
    sets = sets.withColumns({"groups": F.col("places.group"), "place": F.explode("places")}).withColumn("block", block)
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
    sets = sets.select(
        F.col("place.group").alias("group"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "groups", "shingles",
    )
    keys = ["group", "low", "high"]
    linked = sets.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare, "node long, root long, links long")
    linked = stage(linked, "near-links")

    components = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "doc_id", "copies").join(links, "node", "left").join(components, "node", "left")
    known = stage(known.withColumn("component", F.coalesce("component", "node")), "near-components")
    classes = stage(known.groupBy("component").agg(F.min("doc_id").alias("class_id")), "near-classes")
    labels = known.join(classes, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "node").join(stage(labels, "near-labels"), "node").select("doc_id", "class_id", "n_links")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
