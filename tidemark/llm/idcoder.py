"""Entropy coding of token ids in blocks, many blocks side by side.

A segment of ids carries one table of how often each id occurs in it, and every
block starts anew from that table. For each id the model mixes three
predictions: the id that last followed the same two ids in the block, the one
that last followed the same single id, and the table. How far each of the first
two is trusted adapts within the block. The mixed probability narrows the
interval of a range coder. All blocks take each step together, as one array
operation over blocks.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np

BLOCK_IDS = 1024
#: Places per block and context length for the ids that followed last.
SLOTS = 1024
#: Probabilities are shares of 2**SHARE_BITS for the mix, of 2**TABLE_BITS in the table.
SHARE_BITS, TABLE_BITS = 12, 20
TOTAL_BITS = SHARE_BITS + TABLE_BITS
#: A prediction's first share, by how often in a row it was right before (0: none made yet).
FIRST_SHARES = (4, 600, 2000, 3000)
#: The shares move by 1 / 2**RATE towards each outcome.
RATE = 4
#: Ids are below this, so that counting them takes bounded memory.
ID_LIMIT = 1 << 24
WORD, SETTLED, LEAST = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 40)
U = np.uint64


class Coded(NamedTuple):
    """A coded segment: its distinct ids with their counts, and each block's bytes and checksum."""

    ids: np.ndarray
    counts: np.ndarray
    blocks: list[bytes]
    sums: list[int]


class _Table:
    """Shares of the interval by rank in a segment's distinct ids, and the rank at each point of it."""

    def __init__(self, counts: np.ndarray):
        spare = (1 << TABLE_BITS) - len(counts)
        self.size = 1 + counts * spare // max(1, int(counts.sum()))
        self.size[np.argmax(counts)] += (1 << TABLE_BITS) - int(self.size.sum())
        self.start = np.cumsum(self.size) - self.size

    def ranks(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.size), dtype=np.int32), self.size)


class _Model:
    """Adaptive predictions of one rank per block; the same for coding and decoding."""

    def __init__(self, blocks: int, table: _Table):
        self.table = table
        self.bases = np.arange(blocks) * SLOTS
        self.states = np.arange(blocks) * 4
        #: By context: the rank that followed last times 4, plus how often in a row it did, from 1 to 3.
        self.followers = [np.zeros(blocks * SLOTS, np.int32) for _ in range(2)]
        self.shares = [np.tile(np.array(FIRST_SHARES, np.int64), blocks) for _ in range(2)]
        self.newest, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """Find both guesses of each block, and where their shares of the interval end."""
        single = self.newest & SLOTS - 1
        pair = (self.newest * 40503 + self.before * 30011 >> 3) & SLOTS - 1
        self.places = (self.bases + pair, self.bases + single)
        self.found = [followers[at] for followers, at in zip(self.followers, self.places)]
        self.guesses = [found >> 2 for found in self.found]
        self.at = [self.states + (found & 3) for found in self.found]
        self.pair, share = (shares[at] for shares, at in zip(self.shares, self.at))
        self.known = self.pair + (((1 << SHARE_BITS) - self.pair) * share >> SHARE_BITS)
        self.rest = (1 << SHARE_BITS) - self.known

    def interval(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each rank's share of 2**TOTAL_BITS."""
        size = self.table.size[ranks] * self.rest
        start = (self.known << TABLE_BITS) + self.table.start[ranks] * self.rest
        self.hits = [ranks == guess for guess in self.guesses]
        at = np.flatnonzero(self.hits[1] & (self.known > self.pair))
        start[at] = self.pair[at] << TABLE_BITS
        size[at] = self.known[at] - self.pair[at] << TABLE_BITS
        at = np.flatnonzero(self.hits[0])
        start[at] = 0
        size[at] = self.pair[at] << TABLE_BITS
        return start.view(U), size.view(U)

    def rank_at(self, value: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The rank whose interval holds each value; ranks are those at each point of the table."""
        share = value >> TABLE_BITS
        found = np.where(share < self.pair, *self.guesses).astype(np.int64)
        at = np.flatnonzero(share >= self.known)
        found[at] = ranks[(value[at] - (self.known[at] << TABLE_BITS)) // self.rest[at]]
        return found

    def learn(self, ranks: np.ndarray) -> None:
        """Take in the ranks that interval() was last asked for."""
        for i, hit in enumerate(self.hits):
            share = self.shares[i][self.at[i]]
            self.shares[i][self.at[i]] = share + ((hit * ((1 << SHARE_BITS) - 32) - share) >> RATE) + 1
            trusted = np.minimum((self.found[i] & 3) * hit + 1, 3)
            self.followers[i][self.places[i]] = (ranks << 2) + trusted
        self.newest, self.before = ranks, self.newest


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = width >> U(TOTAL_BITS)
    return low + start * unit, size * unit


def _settled(low: np.ndarray, width: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
    """Blocks whose next 16 bits are fixed; an interval too narrow to go on is cut until they are."""
    own, size = (low, width) if among is None else (low[among], width[among])
    fixed = (own ^ (own + size)) < SETTLED
    narrow = ~fixed & (size < LEAST)
    at = np.flatnonzero(fixed | narrow)
    at = at if among is None else among[at]
    if narrow.any():
        cut = np.flatnonzero(narrow) if among is None else among[narrow]
        width[cut] = (U(0) - low[cut]) & (LEAST - U(1))
    return at


def _checksums(ids: np.ndarray) -> list[int]:
    plain = ids.astype("<u4")
    return [crc32(plain[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]


def encode_blocks(ids: np.ndarray) -> Coded:
    """Code ids in blocks of BLOCK_IDS; ids of ID_LIMIT or more raise ValueError."""
    if not len(ids):
        return Coded(np.zeros(0, np.int64), np.zeros(0, np.int64), [], [])
    if ids.min() < 0 or ids.max() >= ID_LIMIT:
        raise ValueError(f"ids must be from 0 to {ID_LIMIT - 1}")
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    if len(distinct) > 1 << TABLE_BITS - 1:
        raise ValueError(f"a segment may hold {1 << TABLE_BITS - 1} distinct ids, not {len(distinct)}")
    ranks = np.zeros(len(counts), np.int64)
    ranks[distinct] = np.arange(len(distinct))
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.int32)
    padded[: len(ids)] = ranks[ids]
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    model = _Model(blocks, _Table(counts[distinct]))
    low, width = np.zeros(blocks, U), np.full(blocks, np.iinfo(U).max)
    words, used = np.zeros((blocks, 3 * BLOCK_IDS + 8), np.uint16), np.zeros(blocks, np.int64)
    for step in steps:
        column = step.astype(np.int64)
        model.predict()
        low, width = _narrow(low, width, *model.interval(column))
        at = None
        while len(at := _settled(low, width, at)):
            words[at, used[at]] = low[at] >> U(48)
            used[at] += 1
            low[at] <<= WORD
            width[at] <<= WORD
        model.learn(column)
    for _ in range(4):
        words[np.arange(blocks), used] = low >> U(48)
        used += 1
        low <<= WORD
    return Coded(distinct, counts[distinct], [row[:n].astype("<u2").tobytes() for row, n in zip(words, used)], _checksums(ids))


def decode_blocks(coded: Coded, count: int) -> np.ndarray:
    """The ids of a coded segment; a block whose checksum differs raises ValueError."""
    blocks = len(coded.blocks)
    if not blocks:
        return np.zeros(0, np.int64)
    words = np.zeros((blocks, max(map(len, coded.blocks)) // 2 + 8), np.uint16)
    for row, block in zip(words, coded.blocks):
        row[: len(block) // 2] = np.frombuffer(block, "<u2")
    table = _Table(coded.counts)
    model, ranks = _Model(blocks, table), table.ranks()
    low, width, code = np.zeros(blocks, U), np.full(blocks, np.iinfo(U).max), np.zeros(blocks, U)
    for i in range(4):
        code = code << WORD | words[:, i]
    used = np.full(blocks, 4)
    steps = np.zeros((BLOCK_IDS, blocks), np.int32)
    for step in steps:
        model.predict()
        value = np.minimum((code - low) // (width >> U(TOTAL_BITS)), U((1 << TOTAL_BITS) - 1)).view(np.int64)
        column = model.rank_at(value, ranks)
        step[:] = column
        low, width = _narrow(low, width, *model.interval(column))
        at = None
        while len(at := _settled(low, width, at)):
            code[at] = code[at] << WORD | words[at, used[at]]
            used[at] = np.minimum(used[at] + 1, words.shape[1] - 1)
            low[at] <<= WORD
            width[at] <<= WORD
        model.learn(column)
    ids = coded.ids[steps.T.ravel()[:count]]
    for i, (found, expected) in enumerate(zip(_checksums(ids), coded.sums, strict=True)):
        if found != expected:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return ids
