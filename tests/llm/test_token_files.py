import os
import zlib
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tidemark.llm.idcoder import BLOCK_IDS, decode_blocks, encode_blocks
from tidemark.llm.token_files import END_ID, WordEncoder, read_token_files, tokenized, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "  \n ", "Hello, world! it's  ÉCOLE\tcafé x y\x1cz　end 12 345", "<|endoftext|> as text", "word " * 30_000, "Σίσυφος ΟΔΟΣ", "same", "same", "a\r\nb c"]


IDS = [np.arange(65536), np.zeros(5000, int), np.tile([5, 49000, 7], 3000), np.zeros(0, int), np.array([65535]), np.array([200_000, 3, 200_000])]


@pytest.mark.parametrize("ids", IDS)
def test_blocks_round_trip(ids):
    coded = encode_blocks(ids)
    assert len(coded.blocks) == -(-len(ids) // BLOCK_IDS)
    assert (decode_blocks(coded, len(ids)) == ids).all()


def test_random_ids_round_trip():
    draw = np.random.default_rng(8)
    for spread in (1, 2, 30, 5000):
        ids = np.minimum(draw.geometric(1 / spread, 20_000), 60_000)
        ids[::7] = ids[3]
        assert (decode_blocks(encode_blocks(ids), len(ids)) == ids).all()


def test_damage_is_noticed():
    coded = encode_blocks(np.arange(5000) % 700)
    coded.blocks[1] = coded.blocks[1][:100] + b"\0\1\2\3" + coded.blocks[1][104:]
    with pytest.raises(ValueError, match="block 1"):
        decode_blocks(coded, 5000)


@pytest.mark.parametrize("wrong", [-1, 1 << 24])
def test_ids_that_do_not_fit_are_refused(wrong):
    with pytest.raises(ValueError, match="ids must be"):
        encode_blocks(np.array([1, wrong]))


def test_text_takes_less_room_than_with_a_general_compressor():
    texts = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"), columns=["text"])["text"]
    ids, _ = WordEncoder(Path(FILE).read_bytes()).encode(texts.combine_chunks())
    coded = encode_blocks(ids)
    table = zlib.compress(np.stack([coded.ids, coded.counts]).astype("<u4").tobytes())
    assert sum(map(len, coded.blocks)) + len(table) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_word_by_word_ids_equal_those_of_whole_texts():
    encoder, whole = WordEncoder(Path(FILE).read_bytes()), Tokenizer.from_file(FILE)
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(TEXTS))
        want = [whole.encode(text or "", add_special_tokens=False).ids + [END_ID] for text in TEXTS]
        assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    rows = [(i * 7 % 1000, TEXTS[i % len(TEXTS)] if i % 5 else f"text number {i}", "x") for i in range(300)] + [(7, TEXTS[1], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    got = tokenized(docs).orderBy("start").collect()
    assert [row.doc_id for row in got] == sorted((row[0] for row in rows), key=lambda i: (i is not None, i))
    whole, start = Tokenizer.from_file(FILE), 0
    texts = {row[0]: row[1] for row in rows if row[0] != 7}
    for row in got:
        if row.doc_id != 7:
            ids = np.array(whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [END_ID], "<u4")
            assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += row.n_tokens
    assert tokenized(docs.limit(0)).count() == 0


def test_ids_are_read_back(spark, tmp_path):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    write_token_files(docs, f"{tmp_path}/ids", FILE)
    whole = Tokenizer.from_file(FILE)
    got = {row.doc_id: row.ids for row in read_token_files(spark, f"{tmp_path}/ids").collect()}
    assert got == {i: whole.encode(text or "", add_special_tokens=False).ids + [END_ID] for i, text in enumerate(TEXTS)}
