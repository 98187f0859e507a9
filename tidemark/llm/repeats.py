"""Removal of byte passages that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.textbytes import prefix_sums, span_hashes, text_chunks

#: Bytes of the shortest passage that counts as repeated.
PASSAGE = 400
#: Window starts that are judged together, in each round; the last round judges single windows.
WIDTHS = (251, 16, 1)

CELL = "struct<at: int, first: int, last: int, core: bigint, whole: bigint>"


def anchors(sums: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each window of PASSAGE bytes to the lowest-hashed string inside it.

    Returns the anchor place and the first and last window start of each run of
    windows with one anchor. Equal windows have equal anchors, wherever they are.
    """
    size, width = len(sums) - 1, WIDTHS[0]
    gram = PASSAGE - width + 1
    starts = np.concatenate([np.arange(a, b - PASSAGE + 1) for a, b in zip(offsets, offsets[1:]) if b - a >= PASSAGE] or [np.zeros(0, np.int64)])
    if not len(starts):
        return starts, starts, starts
    bits = np.uint64(size.bit_length())
    places = np.arange(size - gram + 1)
    ranked = span_hashes(sums, places, places + gram) >> bits << bits | places.astype(np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[starts], ahead[starts + width - 1])
    owner = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(starts) != 1)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(starts)]]) - 1
    return owner[first], starts[first], starts[last]


def cells(sums: np.ndarray, offsets: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Deal the windows of each anchor into cells of the given width and hash what they share.

    Cells lie on a grid relative to the anchor, so that equal windows fall in
    equal cells. core is the hash of the bytes that all windows of the cell have
    in common, whole that of all their bytes together (0 if the text ends before).
    """
    low, high = (at - last) // width, (at - first) // width
    counts = high - low + 1
    row = np.repeat(np.arange(len(at)), counts)
    cell = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = at[row]
    near, far = cell * width, np.minimum(cell * width + width, WIDTHS[0]) - 1
    text = np.searchsorted(offsets, at, "right") - 1
    inside = (at - far >= offsets[text]) & (at - near + PASSAGE <= offsets[text + 1])
    whole = np.zeros(len(at), np.uint64)
    whole[inside] = span_hashes(sums, (at - far)[inside], (at - near + PASSAGE)[inside])
    return {
        "at": at - offsets[text],
        "first": np.maximum(first[row], at - far) - offsets[text],
        "last": np.minimum(last[row], at - near) - offsets[text],
        "core": span_hashes(sums, at - near, at - far + PASSAGE),
        "whole": whole,
        "text": text,
    }


def _cell_lists(found: dict[str, np.ndarray], texts: int) -> pa.Array:
    fields = [pa.array(found[name].astype(np.int32)) for name in ("at", "first", "last")]
    fields += [pa.array(found[name].view(np.int64)) for name in ("core", "whole")]
    bounds = np.searchsorted(found["text"], np.arange(texts + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["at", "first", "last", "core", "whole"]))


def _first_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            sums = prefix_sums(data)
            found = cells(sums, offsets, *anchors(sums, offsets), WIDTHS[0])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, end - first),
                    batch.column("content").slice(first, end - first),
                    pa.array(np.diff(offsets)),
                    _cell_lists(found, end - first),
                ],
                ["doc_id", "content", "n_bytes", "cells"],
            )


def _refined(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_chunks(batch.column("text")):
                lists = batch.column("open").slice(begin, end - begin)
                text = np.repeat(np.arange(end - begin), lists.value_lengths().to_numpy())
                at, first, last = (lists.flatten().field(i).to_numpy() + offsets[text] for i in range(3))
                order = np.lexsort((first, at))
                found = cells(prefix_sums(data), offsets, at[order], first[order], last[order], width)
                yield pa.RecordBatch.from_arrays([batch.column("content").slice(begin, end - begin), _cell_lists(found, end - begin)], ["content", "cells"])

    return refine


def _repeated(found: DataFrame, key: str) -> DataFrame:
    """Keys that stand at two different places, counting copies of a whole text once."""
    place = F.xxhash64("content", "at", "first")
    ends = found.groupBy(key).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    return stage(ends.filter("low <> high").select(F.col(key).alias("key")), "repeat-keys")


def _judged(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells into runs of repeated windows, and those to be judged more finely.

    If the bytes that a cell's windows share are unique, so is each window; if
    all bytes of the cell are repeated, so is each window. The windows of any
    other cell can also match those of repeated cells, so one of each kind of
    these goes on with them.
    """
    found = stage(found.join(_repeated(found, "core"), F.col("core") == F.col("key"), "left_semi"), "repeat-cells")
    whole = _repeated(found.filter("whole <> 0"), "whole")
    marked = stage(found.join(whole, F.col("whole") == F.col("key"), "left"), "repeat-judged")
    runs, open_ = marked.filter("key is not null"), marked.filter("key is null")
    beside = runs.join(open_.select("core").distinct(), "core", "left_semi").groupBy("whole")
    place = F.struct("content", "at", "first", "last")
    further = open_.select(place.alias("place")).union(beside.agg(F.min(place).alias("place")).select("place"))
    return runs.select("content", "first", "last"), stage(further.select("place.*"), "repeat-open")


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data, spans = (text.as_py() or "").encode(), []
            for first, end in sorted((r["first"], r["last"] + PASSAGE) for r in runs.as_py() or []):
                if spans and first <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": first, "end": end})
            removed.append(spans)
            kept.append(b"".join(data[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(data)])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, span), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a PASSAGE-byte string found at another place too.

    Texts are UTF-8 bytes, a null is empty, and matches never cross texts.
    Returns doc_id, removed (start and end of each removed run, in bytes) and kept
    (the remaining bytes, in which a cut can split a character), one row per
    input row.

    Strings are compared by 64-bit hashes. Each possible string is tied to an
    anchor inside it, and whole neighbourhoods of anchors are judged before
    single strings, so that few hashes are shuffled. Counting is by minimum and
    maximum place, which Spark combines before it shuffles: a passage that a
    third of all texts share is no large group anywhere.
    """
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, content long, n_bytes long, cells array<{CELL}>"
    texts = stage(docs.mapInArrow(_first_cells, schema), "repeat-texts")
    copies = texts.groupBy("content").agg(F.count("*").alias("copies"), F.min("doc_id").alias("one_id"), F.min("n_bytes").alias("n_bytes"))
    copies = stage(copies, "repeat-copies")
    runs, open_ = _judged(texts.select("content", F.inline("cells")))
    candidates = runs.select("content").union(open_.select("content")).distinct().join(copies, "content").alias("c")
    chosen = (F.col("d.content") == F.col("c.content")) & F.col("doc_id").eqNullSafe(F.col("one_id"))
    bodies = stage(docs.alias("d").join(candidates, chosen).select("d.content", "text"), "repeat-bodies")
    for width in WIDTHS[1:]:
        places = open_.groupBy("content").agg(F.collect_list(F.struct("at", "first", "last")).alias("open"))
        finer = bodies.join(places, "content").mapInArrow(_refined(width), f"content long, cells array<{CELL}>")
        found, open_ = _judged(finer.select("content", F.inline("cells")))
        runs = runs.union(found)
    copied = copies.filter((F.col("copies") > 1) & (F.col("n_bytes") >= PASSAGE))
    runs = runs.union(copied.select("content", F.lit(0).alias("first"), (F.col("n_bytes") - PASSAGE).cast("int").alias("last")))
    lists = stage(runs.groupBy("content").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "repeat-runs")
    # The runs grow with the documents, so they are merged at any size.
    joined = docs.join(lists.hint("merge"), "content", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(_without_runs, f"doc_id {id_type}, removed array<struct<start: bigint, end: bigint>>, kept binary")


def removal_counts(found: DataFrame) -> DataFrame:
    """Bytes, removed bytes and removed runs of each text, and a digest of what remains."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of passages repeated in the corpus takes from every document."""
    return removal_counts(remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")))
