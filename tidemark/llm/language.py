"""Language identification by character language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of training text that the fit reads, shared by all languages. The
#: sample and the model reach the driver and each Python worker whole, so this
#: bounds both.
TRAINING_CHARS = 6_000_000
ORDER = 4
DISCOUNT = 0.75
CHUNK_CHARS = 1 << 19
UNDETERMINED = "und"
BITS = np.uint64(16)


@lru_cache(maxsize=1)
def _alphabet() -> np.ndarray:
    """Code point -> symbol from 2 to 65535: the lower-case letter, or 1 for anything else."""
    symbols = np.ones(0x110000, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            symbols[code] = 2 + ord(char.lower()[0]) % 65521
    return symbols


def encoded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, each run of non-letters as one 1, and the texts' offsets.

    Every text starts with 1s, so that its first letters have a context of their
    own and not the end of the text before.
    """
    start = " " * (ORDER - 1)
    joined = "".join(start + text for text in texts)
    symbols = _alphabet()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.cumsum([0, *(len(text) + len(start) for text in texts)])
    keep = symbols != 1
    keep[1:] |= keep[:-1]
    for i in range(len(start)):
        keep[starts[:-1] + i] = True
    return symbols[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def gram_keys(symbols: np.ndarray, order: int) -> np.ndarray:
    """The last symbols up to each place packed into 64 bits, the newest lowest."""
    keys = symbols.copy()
    for back in range(1, order):
        keys[back:] |= symbols[:-back] << (BITS * np.uint64(back))
    return keys


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted table, and whether each is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models of all languages over common sorted key arrays.

    For each order, grams holds the known keys and log_probs their interpolated
    log probability in every language; contexts and log_weights give the weight
    that an unseen continuation passes on to the next lower order.
    """

    languages: list[str]
    grams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_weights: list[np.ndarray]
    unseen: np.ndarray
    sharpness: float = 1.0
    ceilings: np.ndarray | None = None

    def token_log_probs(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each key's newest symbol after the others, by language."""
        if order == 0:
            return np.broadcast_to(self.unseen, (len(keys), len(self.languages)))
        keys = keys & np.uint64((1 << 16 * order) - 1)
        at, known = find(self.grams[order - 1], keys)
        found = self.log_probs[order - 1][at]
        missing = np.flatnonzero(~known)
        if len(missing):
            rest = keys[missing]
            at, known = find(self.contexts[order - 1], rest >> BITS)
            weights = np.where(known[:, None], self.log_weights[order - 1][at], 0)
            found[missing] = weights + self.token_log_probs(rest, order - 1)
        return found

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol of each text in each language, and each text's letters."""
        symbols, offsets = encoded(texts)
        sums = np.add.reduceat(self.token_log_probs(gram_keys(symbols, ORDER)), offsets[:-1], axis=0, dtype=np.float64)
        letters = np.add.reduceat((symbols != 1).astype(np.int64), offsets[:-1])
        return -sums / np.diff(offsets)[:, None], letters

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best language's index (-1: no letters), score, cross-entropy, and acceptance."""
        losses, letters = self.cross_entropies(texts)
        best = losses.argmin(axis=1)
        loss = losses.min(axis=1)
        score = 1 / np.exp(self.sharpness * (loss[:, None] - losses)).sum(axis=1)
        accepted = (letters > 0) & (loss <= self.ceilings[best])
        return np.where(letters > 0, best, -1), np.where(letters > 0, score, 0.0), loss, accepted


def _counted(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.bincount(np.searchsorted(table, keys), minlength=len(table)).astype(np.float64)


def fit_models(samples: dict[str, list[str]]) -> LanguageModels:
    """Fit one model per language from its texts.

    The top order uses counts, the lower ones the number of different symbols
    seen before a gram. Every fifth text is left out of the counts and sets the
    score's sharpness and the cross-entropy beyond which a text is rejected.
    """
    languages = sorted(samples)
    fitted = {lang: [t for i, t in enumerate(samples[lang]) if i % 5 or len(samples[lang]) < 10] for lang in languages}
    keys = [gram_keys(encoded(fitted[lang])[0], ORDER) for lang in languages]
    models = LanguageModels(languages, [], [], [], [], np.zeros(len(languages), np.float32))
    masks = [np.uint64((1 << 16 * order) - 1) for order in range(ORDER + 1)]
    symbols = len(np.unique(np.concatenate(keys) & masks[1])) + 1
    models.unseen = np.full(len(languages), -np.log(symbols), np.float32)
    for order in range(1, ORDER + 1):
        seen = keys if order == ORDER else [np.unique(k & masks[order + 1]) & masks[order] for k in keys]
        grams = np.unique(np.concatenate(seen))
        contexts, owner = np.unique(grams >> BITS, return_inverse=True)
        log_probs = np.zeros((len(grams), len(languages)), np.float32)
        log_weights = np.zeros((len(contexts), len(languages)), np.float32)
        lower = np.exp(models.token_log_probs(grams, order - 1).astype(np.float64))
        for i, own in enumerate(seen):
            counts = _counted(own, grams)
            totals = np.bincount(owner, counts, len(contexts))
            kinds = np.bincount(owner, counts > 0, len(contexts))
            weights = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[owner] + weights[owner] * lower[:, i]
            log_probs[:, i], log_weights[:, i] = np.log(probs), np.log(weights)
        models.grams.append(grams)
        models.log_probs.append(log_probs)
        models.contexts.append(contexts)
        models.log_weights.append(log_weights)
    _calibrate(models, samples)
    return models


def _calibrate(models: LanguageModels, samples: dict[str, list[str]]) -> None:
    losses, truth = [], []
    for i, lang in enumerate(models.languages):
        if held := [t for t in (samples[lang][::5] if len(samples[lang]) >= 10 else samples[lang]) if t]:
            losses.append(models.cross_entropies(held)[0])
            truth += [i] * len(held)
    models.ceilings = np.full(len(models.languages), np.inf)
    if not truth:
        return
    losses, truth = np.concatenate(losses), np.array(truth)
    own = losses[np.arange(len(truth)), truth]
    misfit = {s: np.log(np.exp(s * (own[:, None] - losses)).sum(axis=1)).mean() for s in (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)}
    models.sharpness = min(misfit, key=misfit.get)
    for i in range(len(models.languages)):
        if len(mine := own[truth == i]):
            models.ceilings[i] = np.quantile(mine, 0.99) + 3 * mine.std() + 0.1


def training_sample(training: DataFrame, chars: int = TRAINING_CHARS) -> dict[str, list[str]]:
    """Whole texts by language, chosen by their hash, of about the given total length."""
    training = training.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    totals = {r.lang: r.chars for r in training.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()}
    if not totals:
        return {}
    share = chars / len(totals)
    limits = F.create_map(*(F.lit(x) for lang, total in totals.items() for x in (lang, min(1.0, share / total))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rows = training.filter(draw < limits[F.col("lang")]).orderBy("lang", F.xxhash64("text"), "text").collect()
    samples: dict[str, list[str]] = {lang: [] for lang in totals}
    for row in rows:
        samples[row.lang].append(row.text)
    return {lang: texts for lang, texts in samples.items() if texts}


def identify_languages(docs: DataFrame, models: LanguageModels | None, keys: list[Column]) -> DataFrame:
    """Predict the language of every whole text.

    Returns the key columns, lang_pred, score (0 to 1), cross_entropy (nats per
    letter) and accepted, which is false where the text fits no language as
    well as that language's own texts do. A text that is null or has no letter
    is 'und' with score 0, and so is every text if there was nothing to learn
    from.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(models)
    source = docs.select(*keys, F.col("text").alias("_text"))
    names = source.columns[:-1]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names_of = np.array([*models.languages, UNDETERMINED], object) if models else None
        for batch in batches:
            texts = batch.column(len(names)).to_pylist()
            parts, first, size = [], 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= CHUNK_CHARS or i + 1 == len(texts):
                    part = [t or "" for t in texts[first : i + 1]]
                    if models:
                        best, score, loss, accepted = models.predict(part)
                        parts.append((names_of[best], score, loss, accepted))
                    else:
                        parts.append((np.full(len(part), UNDETERMINED, object), *np.zeros((2, len(part))), np.zeros(len(part), bool)))
                    first, size = i + 1, 0
            if parts:
                lang, score, loss, accepted = map(np.concatenate, zip(*parts, strict=True))
                added = [pa.array(lang, pa.string()), pa.array(score), pa.array(loss), pa.array(accepted)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(names)], *added], [*names, "lang_pred", "score", "cross_entropy", "accepted"]
                )

    schema = ", ".join([*fields, "lang_pred string", "score double", "cross_entropy double", "accepted boolean"])
    return source.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    held_out marks the documents whose labels the fit never reads.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    models = fit_models(sample) if (sample := training_sample(docs.filter(fold != 2))) else None
    return identify_languages(docs, models, [F.col("doc_id"), F.coalesce(fold == 2, F.lit(False)).alias("held_out")])
