"""Repair of chat conversations so that user and assistant take turns.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns in pairs. Rows may be kept, given another role, deleted, and
empty turns inserted, at the costs below; the cheapest repair is found.

The search is a shortest path over four states (what has been said last), done
backwards. Long conversations are cut into chunks that are searched at the same
time. A chunk first guesses the costs behind it. Then chunks whose guess was
wrong are corrected from the chunk behind, as far back as the corrected costs
differ from the guessed ones by more than a constant. That is seldom far, and
the passes end when no chunk hands on anything new.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.staging import stage

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns, and characters of their texts, after which a new chunk begins.
CHUNK_TURNS = 4096
CHUNK_CHARS = 1 << 20

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Cost of completing a conversation that ends in each state.
AT_END = (0, 2 * INSERT, INSERT, 0)


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


def _after_turn(state: int) -> int:
    """State after the only user or assistant turn that may follow."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, turn: str) -> int | None:
    """State after keeping a turn, None where its role may not follow."""
    role = turn.lower()
    if role == "s" and state == START:
        return SYSTEM
    return _after_turn(state) if role == _next_role(state) else None


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state: letter, cost, next state; in the letters' order.

    A turn is the first letter of its role (x: any other role), in capitals if its
    text is cut off, or d if it must be deleted.
    """
    yield "D", DELETE, state
    if turn != "d":
        extra = TRUNCATED if turn.isupper() else 0
        if (after := _kept(state, turn)) is not None:
            yield "K", extra, after
        yield "R", RELABEL + extra, _after_turn(state)


def costs_before(turn: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from before a turn to the end, by state, given those from after it."""
    costs = [min(cost + behind[after] for _, cost, after in _edits(turn, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(costs[state], INSERT + costs[_after_turn(state)]) for state in range(4)]
    return tuple(costs)


_KNOWN_COSTS: dict[tuple, tuple[int, ...]] = {}


def _before(turn: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    key = (turn, behind)
    if key not in _KNOWN_COSTS:
        _KNOWN_COSTS[key] = costs_before(turn, behind)
    return _KNOWN_COSTS[key]


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


def search_back(turns: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before each turn and at the end, each less its own minimum."""
    costs = [_relative(end)]
    for turn in reversed(turns):
        costs.append(_relative(_before(turn, costs[-1])))
    return costs[::-1]


def corrected_start(turns: str, start: tuple[int, ...], guessed: tuple[int, ...], end: tuple[int, ...]) -> tuple[int, ...]:
    """Costs at a chunk's start for its true end, given those for a guessed end.

    Goes back only until both differ by a constant; the start then holds as well."""
    guessed, end = _relative(guessed), _relative(end)
    for turn in reversed(turns):
        if guessed == end:
            return start
        guessed, end = _relative(_before(turn, guessed)), _relative(_before(turn, end))
    return end


def trace(turns: str, costs: list[tuple[int, ...]], state: int, last: bool) -> tuple[str, int, int]:
    """The least string of edits among the cheapest repairs from a state on, its cost and last state.

    ``costs`` come from :func:`search_back`. After the ``last`` chunk's turns the
    conversation is completed by inserted ones.
    """
    letters, total = [], 0
    for turn, behind in zip(turns, costs[1:]):
        letter = "I"
        while letter == "I":
            here = _before(turn, behind)
            options = [(edit, cost, after, behind[after]) for edit, cost, after in _edits(turn, state)]
            options.append(("I", INSERT, _after_turn(state), here[_after_turn(state)]))
            letter, cost, state = min((edit, cost, after) for edit, cost, after, rest in options if cost + rest == here[state])
            letters.append(letter)
            total += cost
    while last and AT_END[state]:
        letters.append("I")
        total += INSERT
        state = _after_turn(state)
    return "".join(letters), total, state


def repaired(turns: str, edits: str, roles: list[str], texts: list[str], state: int) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits; roles and texts given are those of turns that may stay."""
    new_roles, new_texts = [], []
    source, rows = iter(zip(roles, texts)), iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(rows)
        role, text = next(source) if turn not in (None, "d") else (None, "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == USER else "user"
        state = _kept(state, turn) if edit == "K" else _after_turn(state)
        new_roles.append(role)
        new_texts.append(text)
    return new_roles, new_texts


# ---- the same over distributed conversations -------------------------------------------
CHUNKS = """part long, turns string, roles array<string>, texts array<string>, blank long, duplicate long, truncated long,
    illegal long, first_role string, last_role string, first_turn long, last_turn long, distinct_turns long"""
SPACES = " \t\n\x0b\x0c\r"


def _faults(turns: DataFrame) -> DataFrame:
    """Equal turns of one conversation as one row with their number, and each row's first fault."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = stage(rows.withColumn("digest", F.sha2(F.concat_ws("\0", "role", "text"), 256)), "turns")
    position = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min(position).alias("_first"), F.count("*").alias("n"))
    repeated = stage(repeated.filter("n > 1").drop("n"), "repeated-turns")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (
        F.when(end == "", "blank")
        .when(F.col("_first").isNotNull() & (F.col("_first") != position), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    return rows.join(repeated, same, "left").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


class _Chunk:
    """Turns of one conversation in order, until the chunk is written."""

    def __init__(self, conv_id, part: int):
        self.row = dict(conv_id=conv_id, part=part, roles=[], texts=[], blank=0, duplicate=0, truncated=0, illegal=0,
                        first_role=None, last_role=None, first_turn=None, last_turn=None, distinct_turns=0)
        self.turns, self.chars = [], 0

    def full(self, most_turns: int) -> bool:
        return len(self.turns) >= most_turns or self.chars >= CHUNK_CHARS

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        row = self.row
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if fault:
            row[fault] += 1
        if fault in ("blank", "duplicate"):
            self.turns.append("d")
        else:
            self.turns.append(letter.upper() if fault else letter)
            row["roles"].append(role)
            row["texts"].append(text)
            self.chars += len(text)
        if row["last_role"] is None:
            row["first_role"] = letter
        else:
            row["illegal"] += row["last_role"] + letter not in ("su", "ua", "au")
        row["last_role"] = letter
        if turn is not None and turn != row["last_turn"]:
            row["distinct_turns"] += 1
            row["first_turn"] = turn if row["first_turn"] is None else row["first_turn"]
            row["last_turn"] = turn

    def done(self) -> dict:
        return {**self.row, "turns": "".join(self.turns)}


def _mapped(df: DataFrame, work, schema: str) -> DataFrame:
    """Apply a generator over row dictionaries to each partition, in bounded batches."""
    fields = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = work(row for batch in batches for start in range(0, batch.num_rows, 256) for row in batch.slice(start, 256).to_pylist())
        while some := list(itertools.islice(rows, 64)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return df.mapInArrow(run, fields)


def conversation_chunks(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Conversations as chunks of consecutive turns, by turn number (nulls first), role and text.

    Rows are dealt to tasks by range, so a very long conversation is spread over several."""
    rows = _faults(turns)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        chunk, part = None, TaskContext.get().partitionId() << 32
        for row in rows:
            for copy in range(row["copies"]):
                if chunk is None or chunk.full(chunk_turns) or chunk.row["conv_id"] != row["conv_id"]:
                    if chunk:
                        yield chunk.done()
                    chunk, part = _Chunk(row["conv_id"], part), part + 1
                fault = row["fault"] if copy == 0 or row["fault"] == "blank" else "duplicate"
                chunk.add(row["turn"], row["role"], row["text"], fault)
        if chunk:
            yield chunk.done()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return stage(_mapped(rows.repartitionByRange(*order).sortWithinPartitions(*order), cut, f"conv_id {kind}, {CHUNKS}"), "chunks")


def _paths(chunks: DataFrame) -> DataFrame:
    """For chunks of conversations that have several: the costs behind them and the state they begin in."""
    kind = chunks.schema["conv_id"].dataType.simpleString()
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("part")
    several = chunks.select("conv_id", "part", "turns", F.count("*").over(whole).alias("n"), F.lead("part").over(order).isNull().alias("is_last"))
    several = several.filter("n > 1").drop("n")

    def guess(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {**row, "behind": AT_END, "start": search_back(row["turns"], AT_END)[0]}

    def correct(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            actual = row.pop("actual")
            start = corrected_start(row["turns"], tuple(row["start"]), tuple(row["behind"]), tuple(actual))
            yield {**row, "behind": actual, "start": start}

    schema = f"conv_id {kind}, part long, turns string, is_last boolean, behind array<long>, start array<long>"
    found = stage(_mapped(several, guess, schema), "chunk-costs")
    while True:
        actual = F.when(F.col("is_last"), F.col("behind")).otherwise(F.lead("start").over(order))
        checked = stage(found.withColumn("actual", actual), "chunk-ends")
        if checked.filter("actual <> behind").isEmpty():
            break
        found = stage(_mapped(checked, correct, schema), "chunk-costs")

    def ends(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            costs = search_back(row["turns"], tuple(row["behind"]))
            yield {**row, "exits": [trace(row["turns"], costs, state, False)[2] for state in range(4)]}

    exits = _mapped(found, ends, f"{schema}, exits array<int>").select("conv_id", "part", "behind", "is_last", "exits")

    def follow(rows: Iterator[dict]) -> Iterator[dict]:
        state = START
        for row in rows:
            yield {"_conv": row["conv_id"], "_part": row["part"], "behind": row["behind"], "is_last": row["is_last"], "state": state}
            state = START if row["is_last"] else row["exits"][state]

    ordered = exits.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return stage(_mapped(ordered, follow, f"_conv {kind}, _part long, behind array<long>, is_last boolean, state int"), "chunk-paths")


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Repair conversations (conv_id, turn, role, text) as cheaply as possible.

    Returns one row per chunk of at most chunk_turns turns, in the order of
    ``part``: the repaired ``roles`` and ``texts``, the ``edits`` (one letter for each
    turn kept (K), relabelled (R), deleted (D) or inserted (I)), their ``cost``, and
    what was wrong. Of equally cheap repairs it takes the one with the least
    letters in code point order. Null roles and texts count as one space; a null
    conv_id is a conversation like any other; other columns are ignored.
    """
    chunks = conversation_chunks(turns, chunk_turns)
    paths = _paths(chunks)
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    rows = chunks.join(paths, same, "left").drop("_conv", "_part")

    def repair(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            behind, last, state = (row.pop(name) for name in ("behind", "is_last", "state"))
            if behind is None:
                behind, last, state = AT_END, True, START
            costs = search_back(row["turns"], tuple(behind))
            row["edits"], row["cost"], _ = trace(row["turns"], costs, state, last)
            row["roles"], row["texts"] = repaired(row["turns"], row["edits"], row["roles"], row["texts"], state)
            yield row

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return _mapped(rows, repair, f"conv_id {kind}, {CHUNKS}, edits string, cost long")


def repair_report(repairs: DataFrame) -> DataFrame:
    """One row per conversation from its repaired chunks.

    gaps counts turn numbers missing between the first and the last; illegal,
    neighbouring turns whose roles may not follow each other. repaired_sha256 is
    the digest of all ``role:text`` lines. It has to be formed in order, so the
    chunks of one conversation pass through one task, one at a time.
    """
    kind = repairs.schema["conv_id"].dataType.simpleString()
    sums = ("blank", "duplicate", "truncated", "illegal", "cost")

    def report(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, chunks in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            total, edits, digest, empty = dict.fromkeys(sums, 0), [], hashlib.sha256(), True
            first = last = role = None
            distinct = 0
            for chunk in chunks:
                for name in sums:
                    total[name] += chunk[name]
                if role is not None:
                    total["illegal"] += role + chunk["first_role"] not in ("su", "ua", "au")
                role = chunk["last_role"]
                if chunk["first_turn"] is not None:
                    distinct += chunk["distinct_turns"] - (last == chunk["first_turn"])
                    first = chunk["first_turn"] if first is None else first
                    last = chunk["last_turn"]
                edits.append(chunk["edits"])
                for line in map(":".join, zip(chunk["roles"], chunk["texts"])):
                    digest.update((line if empty else "\n" + line).encode())
                    empty = False
            gaps = 0 if first is None else last - first + 1 - distinct
            yield {"conv_id": conv_id, "gaps": gaps, **total, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}

    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return _mapped(ordered, report, f"conv_id {kind}, {columns}")
