"""Mix sources to target shares by fitting each source's word budget exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.quality import word_array
from tidemark.llm.staging import stage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 20_231
#: Parts into which the documents of one source and length are dealt, so that
#: no task ranks a common length alone.
PARTS = 256
#: Words of a source's budget that are left to the exact fill, tried in turn.
ROOMS = (1 << 12, 1 << 15, 1 << 18)


def source_targets(sizes: list[int], weights: Iterable[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what exceeds a source's limit goes to the others."""
    weights = list(weights)
    limits = [max_repeats * size for size in sizes]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * share > limits[i]}
        for i in full or open_:
            targets[i] = float(limits[i]) if full else weights[i] * share
        left -= sum(limits[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def fill_budget(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their sizes come nearest below a small budget.

    Bounded knapsack over reachable sums: bit s of an integer is set once s can
    be reached, and each sum remembers the step that reached it first.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached, mask, first = 1, (1 << budget + 1) - 1, np.full(budget + 1, -1, np.int64)
    steps: list[tuple[int, int]] = []
    for i in np.argsort(-lengths):
        length = int(lengths[i])
        spare = min(int(available[i]), budget // length) if length else 0
        count = 1
        while spare and not reached >> budget & 1:
            count = min(count, spare)
            new = (reached << count * length) & mask & ~reached
            bits = np.unpackbits(np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8), bitorder="little")
            first[np.flatnonzero(bits)] = len(steps)
            steps.append((int(i), count))
            reached |= new
            spare -= count
            count *= 2
    total = reached.bit_length() - 1
    while total:
        i, count = steps[first[total]]
        taken[i] += count
        total -= count * int(lengths[i])
    return taken


def length_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length: about the same share of all, and then an exact fill.

    The share stops short of the budget by some room, which is a subset-sum
    problem over the documents still free. If no exact fit is found there, more
    room is left, up to the whole budget or the last of ROOMS.
    """
    total = int((lengths * counts).sum())
    best = np.zeros(len(lengths), np.int64)
    if not total or budget <= 0:
        return best
    for room in ROOMS:
        shared = max(0, budget - room)
        taken = np.array([int(n) * shared // total for n in counts], np.int64)
        left = budget - int((taken * lengths).sum())
        for i in np.argsort(-((counts * (shared / total)) % 1), kind="stable"):
            if 0 < lengths[i] <= left - room and taken[i] < counts[i]:
                taken[i] += 1
                left -= int(lengths[i])
        taken += fill_budget(lengths, counts - taken, left)
        best = max(best, taken, key=lambda chosen: int((chosen * lengths).sum()))
        if int((best * lengths).sum()) == budget or not shared:
            break
    return best


def _planner(targets: dict[str | None, float]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        source = lengths["source"].iloc[0]
        target = targets[None if pd.isna(source) else source]
        sizes, counts = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
        total = int((sizes * counts).sum())
        copies = int(target // total) if total else 0
        extra = length_counts(sizes, counts, round(target) - copies * total)
        return lengths[["source", "size"]].assign(source_size=total, target=target, copies=copies, extra=extra)

    return plan


def mix_sources(docs: DataFrame, weights: Iterable[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Decide how often each document is taken so that sources meet their target sizes.

    Takes doc_id, source and size; weights repeat over the sources in code point
    order, null last. A target over the source's own size takes every document
    that many whole times, and the remainder once more from documents chosen by
    a seeded hash among those of each planned length. Returns doc_id, source,
    size, source_size, target and copies, one row per input row. Only one row per
    source reaches the driver.
    """
    docs = stage(docs.select("doc_id", "source", F.col("size").cast("long").alias("size")), "mix-sizes")
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS))
    docs = docs.withColumns({"part": part, "draw": F.xxhash64(F.lit(seed + 1), "doc_id")})
    parts = stage(docs.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "mix-lengths")
    totals = parts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    given = [weight for weight, _ in zip(cycle(weights), totals)]
    targets = dict(zip([r.source for r in totals], source_targets([r["size"] for r in totals], given, max_repeats), strict=True))
    lengths = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    schema = "source string, size long, source_size long, target double, copies long, extra long"
    plan = stage(lengths.groupBy("source").applyInPandas(_planner(targets), schema), "mix-plan")

    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    rooms = parts.alias("a").join(plan.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size")))
    rooms = rooms.select("a.source", "a.size", "a.part", "source_size", "target", "copies", (F.col("extra") - F.col("before")).alias("room"))
    in_part = Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id")
    ranked = docs.withColumn("rank", F.row_number().over(in_part))
    together = F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.size") == F.col("r.size")) & (F.col("d.part") == F.col("r.part"))
    copies = F.col("copies") + (F.col("rank") <= F.col("room")).cast("long")
    return ranked.alias("d").join(rooms.alias("r"), together).select(
        "d.doc_id", "d.source", "d.size", "source_size", "target", copies.alias("copies")
    )


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", F.size(word_array(F.col("text"))).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
