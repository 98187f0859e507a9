"""Passages of benchmark items in documents, within an edit budget."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.06
#: Characters of item text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normalized(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """Cut an item into one piece more than the edits, each with its place.

    That many edits cannot touch every piece, so a match holds one unchanged.
    """
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def best_distance(item: str, text: str) -> int:
    """Fewest edits between the item and any part of the text.

    Myers' bit-parallel form: bit i of rise and fall tells whether the distance
    grows or shrinks from the item's character i to the next, and one pass over
    the text updates all of them at once.
    """
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    mask, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rise, fall, distance = mask, 0, len(item)
    best = distance
    for char in text:
        same = places.get(char, 0)
        across = (((same & rise) + rise) ^ rise) | same
        grows = fall | (mask & ~(across | rise))
        shrinks = rise & across
        if grows & last:
            distance += 1
        elif shrinks & last:
            distance -= 1
            best = min(best, distance)
        same |= fall
        grows, shrinks = grows << 1 & mask, shrinks << 1 & mask
        rise, fall = shrinks | (mask & ~(same | grows)), grows & same
    return best


class ItemIndex:
    """Finds the items of one block in any text."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(key, text, int(len(text) * edit_share)) for key, text in items]
        self.hits = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, edits) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                owners.setdefault(piece, []).append((i, start + len(piece) - 1))
        for piece, own in owners.items():
            self.hits.add_word(piece, own)
        self.hits.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """Item key -> fewest edits, for the items found within their budget."""
        found: dict[int, int] = {}
        # Checked starts by item and stretch of text; a stretch is too short for two.
        checked: dict[tuple[int, int], int] = {}
        for end, owners in self.hits.iter(text):
            for i, offset in owners:
                key, item, edits = self.items[i]
                start = end - offset
                stretch = start // (edits + 1)
                near = (checked.get((i, stretch + step)) for step in (-1, 0, 1))
                if found.get(key) == 0 or any(other is not None and abs(start - other) <= edits for other in near):
                    continue
                if text.startswith(item, max(start, 0)):
                    found[key] = 0
                    continue
                # The margin covers every match through another hit that is skipped above.
                distance = best_distance(item, text[max(0, start - 2 * edits) : start + len(item) + 2 * edits])
                checked[i, stretch] = start
                if distance <= edits:
                    found[key] = min(distance, found.get(key, distance))
        return found


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Normalised items in blocks of bounded text; items without words are left out."""
    block, size = [], 0
    for row in items.select("item_id", "text").dropDuplicates().toLocalIterator():
        if text := normalized(row.text):
            block.append((row.item_id, text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Find every benchmark item that a document contains, up to a share of edits.

    Case and white space don't count. Returns doc_id, item_id and edits, one row
    per document and item found. The items are looked for in blocks of bounded
    size, each in one pass over the documents, without a shuffle. Null or empty
    texts match nothing; an item too short for an edit must occur as it is.
    """
    id_types = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {id_types[0]}, item_id {id_types[1]}, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, edit_share)
            for batch in batches:
                rows = [
                    (i, item, edits)
                    for i, text in enumerate(batch.column("text"))
                    for item, edits in sorted(index.matches(normalized(text.as_py())).items())
                ]
                places, keys, edits = zip(*rows, strict=True) if rows else ([], [], [])
                doc_ids = batch.column("doc_id").take(pa.array(places, pa.int64()))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(keys, pa.int64()), pa.array(edits, pa.int64())], ["doc_id", "item_id", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and their edits."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
