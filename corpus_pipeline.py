"""From collected documents to token files: filter, deduplicate, decontaminate, mix and encode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import find_items
from tidemark.llm.mixture import mix_sources
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.quality import good_documents, word_array
from tidemark.llm.staging import stage
from tidemark.llm.token_files import tokenized


def _by_content() -> Column:
    """Tells rows apart by id and text, so that rows without an id don't share a verdict."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _by_row() -> Column:
    """Tells all rows of a stored table apart, exact repeats included."""
    return F.struct("doc_id", F.monotonically_increasing_id().alias("row"))


def _keyed(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("doc_id"), *[name for name in docs.columns if name != "doc_id"])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, the one with the lowest doc_id.

    Of repeated rows, and of similar texts without an id, one stays as well. Takes
    a stored table, whose rows keep their numbers however often they are read.
    """
    classes = near_duplicate_classes(_keyed(docs.select("doc_id", "text"), _by_row()))
    # The choice grows with the documents, so it is merged at any size.
    chosen = stage(classes.filter("doc_id = class_id").select(F.col("doc_id").alias("_key")), "chosen-documents")
    return docs.withColumn("_own", _by_row()).join(chosen.hint("merge"), F.col("_own") == F.col("_key"), "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = stage(find_items(_keyed(docs.select("doc_id", "text"), _by_content()), benchmark), "contaminated")
    found = found.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_own", _by_content()).join(found, F.col("_own") == F.col("_key"), "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target."""
    sized = docs.select(_by_content().alias("doc_id"), "source", F.size(word_array(F.col("text"))).alias("size"))
    copies = mix_sources(sized).groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").cast("int").alias("_copies"))
    copies = stage(copies.filter("_copies > 0"), "mix-copies")
    taken = docs.withColumn("_own", _by_content()).join(copies.hint("merge"), F.col("_own") == F.col("_key"))
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what is read back for every document."""
    return tokenized(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
