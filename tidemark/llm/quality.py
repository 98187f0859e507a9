"""Quality rules whose limits follow each language and source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import stage

WORD_BREAK = r"[\x20\x09-\x0D]+"

#: Measured share -> how far a document may always exceed its group's quartile,
#: so that groups of uniform texts don't reject every small deviation.
SLACK = {"word_length": 2.0, "symbol_share": 0.02, "dup_line_share": 0.3, "repeat_share": 0.3}


def word_array(text: Column) -> Column:
    """Words between ASCII white space; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of the whole text.

    n_repeat_words counts the words that lie in a three-word window found twice
    or more. Windows are compared by 64-bit hashes. A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns(
        {
            "_words": word_array(body),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        }
    )
    words = F.col("_words")
    docs = docs.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.slice(
                F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))),
                1,
                F.greatest(F.size(words) - 2, F.lit(0)),
            ),
        }
    )
    windows = F.col("_windows")
    docs = docs.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
        ),
    )
    ordered = F.col("_sorted")

    def repeated_at(entry: Column, i: Column) -> Column:
        beside = [F.get(ordered, i + step)["window"] == entry["window"] for step in (-1, 1)]
        return F.when(F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False)), entry["at"])

    docs = docs.withColumn("_repeated", F.sort_array(F.array_compact(F.transform(ordered, repeated_at))))
    places = F.col("_repeated")
    covered = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    repeats = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.coalesce(repeats, F.lit(0).cast("long"))).drop(
        "_words", "_lines", "_windows", "_sorted", "_repeated"
    )


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def group_limits(measured: DataFrame, min_group: int = 200, spread: float = 4.0) -> DataFrame:
    """Limits per language and source, from quantile sketches of the shares.

    Each group has one KLL sketch per share. A group of fewer than min_group
    documents takes the limits of its language, whose sketches are merged from
    those of the groups, not counted again.
    """
    shares = list(_shares())
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in shares)
    )
    groups = stage(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"{name}_all") for name in shares))
    joined = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    limits = []
    for name in shares:
        sketch = F.when(F.col("n") >= min_group, F.col(name)).otherwise(F.col(f"{name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        room = spread * (high - low) + F.lit(SLACK[name])
        limits += [(high + room).alias(f"{name}_max")] + ([(low - room).alias("word_length_min")] if name == "word_length" else [])
    return joined.select(F.col("g.lang").alias("_lang"), F.col("g.source").alias("_source"), *limits)


def _measured(docs: DataFrame) -> DataFrame:
    """Add the measures, what they share of the text, and whether the base rule fails."""
    measured = text_measures(docs)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", base_failed).withColumns(_shares())


def _judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    within = [F.col(name) <= F.col(f"{name}_max") for name in _shares()] + [F.col("word_length") >= F.col("word_length_min")]
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    verdict = ~F.col("base_failed") & F.coalesce(reduce(Column.__and__, within), F.lit(True))
    return measured.join(limits, same_group, "left").withColumn("kept", verdict)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Takes doc_id, text, lang and source; other columns are ignored. A document
    fails the base rule with fewer than 50 words or with over half of its words
    repeated. The others are held against the limits of their language and
    source; null is a language or source like any other. Returns one row per
    input row, repeated rows included.
    """
    measured = stage(_measured(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality-measures")
    limits = stage(group_limits(measured.filter(~F.col("base_failed"))), "quality-limits")
    return _judged(measured, limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows that :func:`apply_quality_rules` keeps, with all their columns.

    The measured rows are written once as they are. So no text is shuffled to meet
    its verdict, and each row has its own, whatever its doc_id.
    """
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "lang", "source", "text")
    measured = stage(_measured(rows).drop("text"), "quality-measures")
    limits = stage(group_limits(measured.filter(~F.col("base_failed"))), "quality-limits")
    return _judged(measured, limits).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return apply_quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
