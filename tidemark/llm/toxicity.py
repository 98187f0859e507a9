"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the sum of those of its hashed parts: the whole word and
its beginnings, so that inflected forms of a known word are recognised too.
Filters over one, two and three words slide over the whole text, and the
strongest response of each goes into a logistic output. The share of toxic texts
and the strength of their signs differ by language, so the decision threshold is
calibrated for each. The language is guessed from frequent words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.textbytes import mixed, prefix_sums, span_hashes, text_chunks, word_spans

#: Characters of labelled texts that the fit reads, half of them toxic. The
#: sample reaches the driver whole, so this bounds it.
TRAINING_CHARS = 6_000_000
#: Score from which a text counts as toxic, in every language.
TOXIC_SCORE = 0.7
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Bytes of a word's beginning that have embeddings of their own.
BEGINNINGS = (4, 5, 6)
EPOCHS = 6
BATCH_TEXTS = 64

#: Frequent words by which a text's language is guessed.
FREQUENT_WORDS = {
    "en": "the of and to in is that for was with",
    "de": "der die und das ist nicht ein von mit den",
    "fr": "le les et des est une dans que pour qui",
    "es": "el los y las es una por con del su",
    "it": "il di che è un per non sono della gli",
    "pt": "o os e uma não com do da em para",
    "nl": "de het een van en niet dat op zijn voor",
}

#: ASCII letters in lower case and bytes of other scripts; anything else parts words.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


def _word_hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return span_hashes(prefix_sums(data), starts, ends)


@dataclass
class Words:
    """Embedding buckets of the words of several texts, with empty words after each text."""

    parts: np.ndarray  # word x (1 + BEGINNINGS); BUCKETS stands for no part
    starts: np.ndarray  # first word of each text
    language: np.ndarray  # index into FREQUENT_WORDS, or its length if none is found


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash the words of the texts that lie between the offsets."""
    data = _LETTERS[data]
    begins, ends, before = word_spans(data, offsets)
    sums = prefix_sums(data)
    texts = len(offsets) - 1
    counts = np.diff(before)
    gap = max(WIDTHS)
    starts = before[:-1] + gap * np.arange(texts)
    at = np.arange(len(begins)) + gap * np.repeat(np.arange(texts), counts)
    parts = np.full((len(begins) + gap * texts, 1 + len(BEGINNINGS)), BUCKETS, np.int32)
    whole = span_hashes(sums, begins, ends)
    mask = np.uint64(BUCKETS - 1)
    parts[at, 0] = whole & mask
    for i, size in enumerate(BEGINNINGS, 1):
        long = np.flatnonzero(ends - begins >= size)
        first = begins[long]
        parts[at[long], i] = mixed(span_hashes(sums, first, first + size) + np.uint64(size)) & mask
    text_of = np.repeat(np.arange(texts), counts)
    hits = np.stack([np.bincount(text_of[np.isin(whole, _word_hashes(w))], minlength=texts) for w in FREQUENT_WORDS.values()])
    language = np.where(hits.max(axis=0) > 0, hits.argmax(axis=0), len(FREQUENT_WORDS))
    return Words(parts, starts, language)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # (BUCKETS + 1) x DIMENSIONS, the last row stays 0
    filters: list[np.ndarray]  # per width: width x DIMENSIONS x FILTERS
    biases: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray  # logit from which a text is toxic, by language

    def responses(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Each filter's response at each word, by width, and the strongest ones per text."""
        vectors = self.embeddings[words.parts[:, 0]]
        for i in range(1, words.parts.shape[1]):
            vectors += self.embeddings[words.parts[:, i]]
        found, pooled = [], []
        for weights in self.filters:
            response = vectors @ weights[0]
            for back in range(1, len(weights)):
                response[:-back] += vectors[back:] @ weights[back]
            found.append(response)
            pooled.append(np.maximum.reduceat(response, words.starts, axis=0))
        return found, np.concatenate(pooled, axis=1) + self.biases

    def logits(self, words: Words) -> np.ndarray:
        return np.maximum(self.responses(words)[1], 0) @ self.output + self.offset

    def scores(self, words: Words) -> np.ndarray:
        """0 to 1; a language's threshold lies at TOXIC_SCORE."""
        base = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return 1 / (1 + np.exp(np.clip(self.thresholds[words.language] - self.logits(words) - base, -30, 30)))


def _first_embeddings(words: Words, toxic: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first value is how much likelier a part makes a toxic text."""
    texts = np.repeat(np.arange(len(toxic)), np.diff([*words.starts, len(words.parts)]))
    counts = np.zeros((2, BUCKETS + 1))
    for part in words.parts.T:
        seen = np.unique(texts.astype(np.int64) * (BUCKETS + 1) + part)
        np.add.at(counts, (toxic[seen // (BUCKETS + 1)], seen % (BUCKETS + 1)), 1)
    rates = (counts + 1) / (np.bincount(toxic, minlength=2)[:, None] + 2)
    embeddings = rng.normal(0, 0.02, (BUCKETS + 1, DIMENSIONS))
    embeddings[:, 0] = np.log(rates[1] / rates[0]) / (1 + len(BEGINNINGS))
    embeddings[BUCKETS] = 0
    return embeddings.astype(np.float32)


def _read_texts(texts: list[str]) -> Words:
    column = pa.array(texts, pa.large_string())
    _, _, data, offsets = next(text_chunks(column, 1 << 62))
    return read_words(data, offsets)


def fit_toxicity(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel | None:
    """Train on four fifths of the texts and set the thresholds by the rest.

    None if the labels are all alike, as then there is nothing to learn."""
    if len(set(toxic)) < 2:
        return None
    rng = np.random.default_rng(seed)
    held = np.arange(len(texts)) % 5 == 4
    if len(set(np.array(toxic)[~held])) < 2:
        held[:] = False
    own = [t for t, h in zip(texts, held) if not h]
    labels = np.array(toxic)[~held]
    everything = _read_texts(own)
    model = ToxicityModel(
        _first_embeddings(everything, labels, rng),
        [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, -0.5, np.float32), np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -1.0,
        np.zeros(len(FREQUENT_WORDS) + 1),
    )
    for weights in model.filters:
        weights[:, 0] += 1 / len(weights)
    bounds = np.append(everything.starts, len(everything.parts))
    squares: dict[str, np.ndarray] = {}

    def step(name: str, values: np.ndarray, at, gradient: np.ndarray, rate: float) -> None:
        total = squares.setdefault(name, np.full(values.shape, 1e-3, np.float32))
        total[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(total[at])

    for _ in range(EPOCHS):
        order = rng.permutation(len(own))
        for first in range(0, len(order), BATCH_TEXTS):
            chosen = order[first : first + BATCH_TEXTS]
            sizes = bounds[chosen + 1] - bounds[chosen]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            rows = np.arange(sizes.sum()) + np.repeat(bounds[chosen] - starts, sizes)
            batch = Words(everything.parts[rows], starts, everything.language[chosen])
            _train(model, batch, labels[chosen], step)
    model.thresholds[:] = _thresholds(model, [t for t, h in zip(texts, held) if h] or own, np.array(toxic)[held] if held.any() else labels)
    return model


def _train(model: ToxicityModel, batch: Words, labels: np.ndarray, step) -> None:
    """One gradient step; only the strongest response of a filter passes it on."""
    found, pooled = model.responses(batch)
    active = np.maximum(pooled, 0)
    error = (1 / (1 + np.exp(-(active @ model.output + model.offset))) - labels) / len(labels)
    back = np.where(pooled > 0, error[:, None] * model.output, 0)
    ends = np.append(batch.starts[1:], len(batch.parts))
    words, gradients = [], []
    for w, (weights, response) in enumerate(zip(model.filters, found)):
        change = np.zeros_like(weights)
        for f in range(FILTERS):
            best = np.array([s + response[s:e, f].argmax() for s, e in zip(batch.starts, ends)])
            share = back[:, w * FILTERS + f]
            for i in range(len(weights)):
                place = np.minimum(best + i, len(batch.parts) - 1)
                change[i, :, f] = share @ model.embeddings[batch.parts[place]].sum(axis=1)
                words.append(place)
                gradients.append(share[:, None] * weights[i, :, f])
        step(f"filters{w}", weights, slice(None), change, 0.02)
    step("output", model.output, slice(None), error @ active, 0.02)
    step("biases", model.biases, slice(None), back.sum(axis=0), 0.02)
    model.offset -= 0.5 * float(error.sum())
    words, gradients = np.concatenate(words), np.concatenate(gradients)
    parts = batch.parts[words].ravel()
    changed, owner = np.unique(parts, return_inverse=True)
    sums = np.zeros((len(changed), DIMENSIONS), np.float32)
    np.add.at(sums, owner, np.repeat(gradients, batch.parts.shape[1], axis=0))
    step("embeddings", model.embeddings, changed, sums, 0.02)
    model.embeddings[BUCKETS] = 0


def _thresholds(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """The logit that parts toxic from other texts best, over all texts and by language.

    A language with few toxic texts stays near the common threshold."""
    words = _read_texts(texts)
    logits = model.logits(words)

    def best(chosen: np.ndarray) -> float:
        order = np.argsort(-logits[chosen])
        hits, sorted_logits = np.cumsum(toxic[chosen][order]), logits[chosen][order]
        quality = 2 * hits / (np.arange(1, len(order) + 1) + max(1, hits[-1]))
        top = np.flatnonzero(quality >= quality.max() - 1e-12)
        after = np.append(sorted_logits[1:], sorted_logits[-1] - 1)
        return float((sorted_logits[top[0]] + after[top[0]]) / 2)

    common = best(np.ones(len(texts), bool))
    thresholds = np.full(len(FREQUENT_WORDS) + 1, common)
    for i in range(len(thresholds)):
        mine = words.language == i
        weight = toxic[mine].sum()
        if 0 < weight < mine.sum():
            thresholds[i] = (weight * best(mine) + 10 * common) / (weight + 10)
    return thresholds


def labelled_sample(docs: DataFrame, labels: DataFrame, chars: int = TRAINING_CHARS) -> tuple[list[str], list[int]]:
    """Whole different texts of docs (doc_id, text) with their labels (doc_id, toxic).

    They are drawn by the texts' hashes, and each label gets half of chars. Only
    hashes and lengths are joined with the labels; the texts are read once it is
    known which few are wanted.
    """
    digest = F.xxhash64("text").alias("hash")
    sized = docs.select("doc_id", digest, F.length("text").alias("size")).filter("size > 0")
    rows = sized.join(labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    rows = stage(rows.groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id"), F.min("size").alias("size")), "labelled-texts")
    limits = {r.toxic: min(1.0, chars / 2 / r.chars) for r in rows.groupBy("toxic").agg(F.sum("size").alias("chars")).collect()}
    if not limits:
        return [], []
    limit = F.create_map(*(F.lit(x) for item in limits.items() for x in item))[F.col("toxic")]
    drawn = rows.filter(F.pmod("hash", F.lit(1_000_000)) / 1_000_000 < limit).drop("size")
    found = docs.select("doc_id", "text", digest).join(F.broadcast(drawn), ["doc_id", "hash"])
    found = found.dropDuplicates(["hash", "toxic"]).orderBy("hash", "toxic").collect()
    return [r.text for r in found], [int(r.toxic) for r in found]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keys: list) -> DataFrame:
    """Score every whole text: the key columns, score (0 to 1) and predicted (0 or 1).

    A null is scored as an empty text. Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keys, F.col("text").alias("_text"))
    names = source.columns[:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if model:
                for first, end, data, offsets in text_chunks(batch.column(len(names))):
                    scores[first:end] = model.scores(read_words(data, offsets))
            added = [pa.array(scores), pa.array((scores >= TOXIC_SCORE).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *added], [*names, "score", "predicted"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(score, ", ".join([*fields, "score double", "predicted int"]))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    held_out marks the documents whose labels the fit never reads.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_toxicity(*labelled_sample(docs, labels.filter(fold != 1)))
    return score_toxicity(docs, model, [F.col("doc_id"), F.coalesce(fold == 1, F.lit(False)).alias("held_out")])
