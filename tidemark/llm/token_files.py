"""Token id files: documents as ids in compressed, checksummed blocks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.idcoder import Coded, decode_blocks, encode_blocks
from tidemark.llm.staging import new_path

END_ID = 1
#: Ids after which a segment (one row of the files) ends, with the document that reaches it.
SEGMENT_IDS = 2_000_000
#: Bytes of text that are split into words at once, with the text that reaches them.
RUN_BYTES = 1 << 20
#: Words whose ids a task remembers; it starts anew beyond that.
REMEMBERED_WORDS = 300_000

SEGMENT = (
    "part int, start long, n_ids long, doc_ids array<{id_type}>, lengths array<int>, "
    "table_ids array<int>, table_counts array<int>, blocks array<binary>, sums array<long>"
)
SEGMENT_LISTS = ("doc_ids", "lengths", "table_ids", "table_counts", "blocks", "sums")


class WordEncoder:
    """Encodes texts word by word, each word once.

    Right for tokenizers that drop white space and never look past it: the ids
    of a text are then those of its words in a row.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self._forget()

    def _forget(self) -> None:
        """Remember nothing but the end of a text, which stands at place 0."""
        self.places: dict[str, int] = {}
        self.ids = np.array([END_ID])
        self.bounds = np.array([0, 1])

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        new = [word for word in words if word not in self.places]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.places.update(zip(new, range(len(self.places) + 1, len(self.places) + len(new) + 1)))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in found])])
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int64)])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text's followed by END_ID, and each text's number of ids."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ends = np.cumsum(words.value_lengths().to_numpy())
        places = np.insert(self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()], ends, 0)
        starts = self.bounds[places]
        sizes = self.bounds[places + 1] - starts
        after = np.cumsum(sizes)
        ids = self.ids[np.arange(after[-1] if len(after) else 0) + np.repeat(starts - after + sizes, sizes)]
        return ids, np.diff(after[ends + np.arange(len(ends))], prepend=0)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text and write the ids in ascending order of doc_id.

    The files are Parquet, so that any store takes them and a lost task is
    repeated without traces; a row is a segment of about SEGMENT_IDS ids with its
    documents' ids and lengths, and the ids themselves in coded blocks. A null or
    empty text has only the end id.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    id_field = docs.schema["doc_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer.value)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, ids, lengths, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = np.concatenate(ids)
            coded = encode_blocks(row)
            columns = [pa.array([part], pa.int32()), pa.array([start]), pa.array([len(row)])]
            lists = [pa.concat_arrays(doc_ids), pa.array(np.concatenate(lengths), pa.int32())]
            lists += [pa.array(coded.ids, pa.int32()), pa.array(coded.counts, pa.int32())]
            lists += [pa.array(coded.blocks, pa.binary()), pa.array(coded.sums, pa.int64())]
            columns += [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
            return pa.RecordBatch.from_arrays(columns, ["part", "start", "n_ids", *SEGMENT_LISTS])

        for batch in batches:
            texts = batch.column("text")
            runs = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // RUN_BYTES
            firsts = np.flatnonzero(np.diff(runs, prepend=-1))
            for first, last in zip(firsts.tolist(), [*firsts[1:].tolist(), len(texts)]):
                found, sizes = encoder.encode(texts.slice(first, last - first))
                doc_ids.append(batch.column("doc_id").slice(first, last - first))
                ids.append(found.astype(np.int32))
                lengths.append(sizes)
                size += len(found)
                if size >= SEGMENT_IDS:
                    yield segment()
                    start += size
                    doc_ids, ids, lengths, size = [], [], [], 0
        if size:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT.format(id_type=id_field.dataType.simpleString())).write.parquet(path)


def _read(spark: SparkSession, path: str, finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    """Decode token files and finish each batch of documents in the same task.

    Only the number of ids in each written partition reaches the driver.
    """
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r.n for r in sizes)]).tolist()
    offsets = spark.sparkContext.broadcast({r.part: n for r, n in zip(sizes, before)})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("part", "start", "n_ids", *SEGMENT_LISTS)}
                table = [row[name].values.to_numpy().astype(np.int64) for name in ("table_ids", "table_counts")]
                ids = decode_blocks(Coded(*table, row["blocks"].as_py(), row["sums"].as_py()), row["n_ids"].as_py())
                ends = np.cumsum(row["lengths"].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                begin = offsets.value[row["part"].as_py()] + row["start"].as_py()
                keys = row["doc_ids"].values
                for first in range(0, len(keys), 500):
                    last = min(first + 500, len(keys))
                    bounds = np.append(starts[first:last], ends[last - 1]) - starts[first]
                    part = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[starts[first] : ends[last - 1]], pa.int32()))
                    yield pa.RecordBatch.from_arrays([keys.slice(first, last - first), pa.array(begin + starts[first:last]), part], ["doc_id", "start", "ids"])

    return segments.mapInArrow(lambda batches: finish(decode(batches)), f"doc_id {id_type}, start long, {columns}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it) and ids, one row per document."""
    return _read(spark, path, lambda batches: batches, "ids array<int>")


def read_id_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files, and return each document's doc_id, start, n_tokens and ids_crc32.

    The last is the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, bounds = ids.flatten().to_numpy().astype("<u4"), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            sums = [crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return _read(spark, path, digest, "n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame) -> DataFrame:
    """Write token files of the documents to the shared folder and digest what is read back."""
    path = new_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_id_digests(docs.sparkSession, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, from the written files."""
    return tokenized(spark.read.parquet(f"{sf_dir}/documents.parquet"))
