"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by user and assistant
turns in pairs.  Turns are kept, given another role, deleted or inserted, each
at a price; blank turns and repeats have to go.

What the rest of a conversation costs from each state (nothing yet, after
system, user, assistant) is a vector of four numbers.  Less its minimum it
takes only a few values, so for every such vector and every block of four
turns, the vector before the block is computed once and looked up from then
on.  Blocks are processed from the last to the first.  The cheapest edits are
then read off forwards: each block is expanded again from the vector behind
it, and of equally cheap edits the first in the alphabet is taken at every
step, which gives the least of all cheapest sequences.

A conversation of any length is handled: its turns are ordered by a range
sort, travel as one letter each to where edits are chosen, and texts are never
gathered.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored

#: Prices of another role, a deletion, an insertion and a truncated turn kept.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns of a block, and turns whose letters are gathered in one value first.
BLOCK, SEGMENT = 4, 4096
#: States: nothing yet, after system, after user, after assistant.  For each,
#: the state after a system, user and assistant turn, -1 if none may follow.
NEXT = ((1, 2, -1), (-1, 2, -1), (-1, -1, 3), (-1, 2, -1))
#: A turn's letter stands for its role (s, u, a or another) and whether it is
#: sound, truncated or has to go; copies of the turn before are lower-case.
ROLES, SOUND, CUT, GONE = "sua", 0, 1, 2
LETTERS = 12
#: Edits of one turn: keep, user, assistant, and inserted user or assistant.
KEPT, RENAMED, INSERTED = "k", "-ua", "-UA"


def next_role(state: int) -> int:
    """The role, of user and assistant, that may follow a state."""
    return 2 if state == 2 else 1


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may also be inserted first."""
    costs = list(costs)
    for _ in range(3):
        for s in range(4):
            costs[s] = min(costs[s], INSERT + costs[NEXT[s][next_role(s)]])
    return tuple(costs)


def choices(after: tuple[int, ...], letter: int, state: int) -> list[tuple[str, int, int, str]]:
    """What can be done with a turn: edit, cost to the end, new state, and what
    is left of the turn."""
    role, kind = letter % 4, letter // 4
    out = [("D", DELETE + after[state], state, "")]
    if kind != GONE:
        price = TRUNCATED if kind == CUT else 0
        if role < 3 and NEXT[state][role] >= 0:
            out.append(("K", price + after[NEXT[state][role]], NEXT[state][role], KEPT))
        other = next_role(state)
        out.append(("R", REROLE + price + after[NEXT[state][other]], NEXT[state][other], RENAMED[other]))
    return out


class BlockTables:
    """Transitions of normalised cost vectors over letters and blocks."""

    def __init__(self) -> None:
        self.end = with_insertions([0, 99, 99, 0])
        self.vectors, number = [self.end], {self.end: 0}
        before, added = [], []
        for vector in self.vectors:  # grows until no new vector appears
            for letter in range(LETTERS):
                costs = with_insertions([min(c[1] for c in choices(vector, letter, s)) for s in range(4)])
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                before.append(number[normal])
                added.append(least)
        self.before = np.array(before).reshape(-1, LETTERS)
        self.added = np.array(added).reshape(-1, LETTERS)
        # A block's letters are the digits of its number, the first the highest.
        vector, cost = np.arange(len(self.vectors))[:, None], np.zeros((len(self.vectors), 1), np.int64)
        for _ in range(BLOCK):
            cost = np.concatenate([cost + self.added[vector, x] for x in range(LETTERS)], 1)
            vector = np.concatenate([self.before[vector, x] for x in range(LETTERS)], 1)
        self.block_before, self.block_added = vector.tolist(), cost.tolist()
        self.before, self.added = self.before.tolist(), self.added.tolist()
        self.steps = [[[self.step(v, x, s) for s in range(4)] for x in range(LETTERS)]
                      for v in range(len(self.vectors))]

    def step(self, vector: int, letter: int, state: int) -> tuple[str, str, int]:
        """Edits, remains and new state of one turn, insertions before it
        included: of the cheapest edits the first in the alphabet."""
        after, edits, remains = self.vectors[vector], "", ""
        costs = with_insertions([min(c[1] for c in choices(after, letter, s)) for s in range(4)])
        while True:
            best = [c for c in choices(after, letter, state) if c[1] == costs[state]]
            role = next_role(state)
            if (not best or best[0][0] != "D") and INSERT + costs[NEXT[state][role]] == costs[state]:
                edits, remains, state = edits + "I", remains + INSERTED[role], NEXT[state][role]
            else:
                edit, _, state, left = best[0]
                return edits + edit, remains + left, state

    def repair(self, letters: np.ndarray) -> tuple[int, list[str], list[str]]:
        """Least cost, and the edits and remains of every turn; insertions at
        the end belong to the last one."""
        head = len(letters) % BLOCK
        blocks = letters[head:].reshape(-1, BLOCK)
        behind, vector, cost = [], 0, 0
        for block in (blocks @ LETTERS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
            behind.append(vector)
            cost += self.block_added[vector][block]
            vector = self.block_before[vector][block]
        behind.append(vector)
        first = letters[:head].tolist()
        for letter in reversed(first):
            cost += self.added[vector][letter]
            vector = self.before[vector][letter]
        cost += self.vectors[vector][0]
        edits, remains, state = [], [], 0
        for block, vector in zip([first, *blocks.tolist()], reversed(behind)):
            after = [vector]
            for letter in block[:0:-1]:
                after.append(self.before[after[-1]][letter])
            for vector, letter in zip(reversed(after), block):
                edit, left, state = self.steps[vector][letter][state]
                edits.append(edit)
                remains.append(left)
        while state in (1, 2):
            role = next_role(state)
            edits[-1], remains[-1], state = edits[-1] + "I", remains[-1] + INSERTED[role], NEXT[state][role]
        return cost, edits, remains


@functools.lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def illegal_neighbours(letters: np.ndarray) -> int:
    """Neighbouring turns other than system and user, user and assistant, or
    assistant and user."""
    pairs = letters[:-1] % 4 * 4 + letters[1:] % 4
    return int((~np.isin(pairs, [1, 6, 9])).sum())


def placed_turns(turns: DataFrame, name: str, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns (conversation, turn, role, text) with how many copies
    each has and its place in the order of all turns, stored.  Those of a
    conversation that one task wrote have consecutive places."""
    given = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    order = ["conversation", "turn", "role"]
    return stored(given.groupBy(*order, "text").agg(F.count("*").alias("copies"))
                  .repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
                  .withColumn("place", F.monotonically_increasing_id()), name)


def find_faults(placed: DataFrame, name: str) -> DataFrame:
    """Of every distinct turn its first fault (blank, duplicate, truncated or
    NULL) and its letter, followed by those of its copies; stored."""
    ends = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    same = F.unhex(F.sha2(F.concat_ws("\0", F.coalesce(F.col("conversation").cast("string"), F.lit("")),
                                      "role", "text"), 256))
    initial = F.coalesce(*[F.when(F.col("role").startswith(r), F.lit(i)) for i, r in enumerate(ROLES)], F.lit(3))
    slim = placed.select("conversation", "turn", "place", "copies", same.alias("same"), initial.alias("initial"),
                         F.when(ends == "", "blank").when(~F.right(ends, F.lit(1)).isin(*".!?"), "truncated").alias("fault"))
    first = (slim.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("places"))
             .where("places > 1").select("same", "first"))
    repeated = (F.col("first") < F.col("place")) & ~F.col("fault").eqNullSafe("blank")
    marked = slim.join(first, "same", "left").withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
    kind = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), GONE).otherwise(SOUND)
    copy = F.repeat(F.char(F.lit(97 + 4 * GONE) + F.col("initial")), (F.col("copies") - 1).cast("int"))
    return stored(marked.select("conversation", "turn", "place", "copies", "fault",
                                F.concat(F.char(F.lit(65) + F.col("initial") + 4 * kind), copy).alias("letters")), name)


def choose_edits(faults: DataFrame, name: str) -> DataFrame:
    """The cheapest edits, one row for each segment of a conversation: start
    (the place of its first turn), edits, remains of every distinct turn, and
    in the conversation's first row its cost and illegal neighbours."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segments = batch["segments"][row].as_py()
                text = np.frombuffer("".join(s["letters"] for s in segments).encode(), np.uint8).astype(np.int64)
                copies = text >= 97
                letters = np.where(copies, text - 97, text - 65)
                cost, edits, remains = tables().repair(letters)
                own = np.flatnonzero(~copies).tolist()
                if copies.any():
                    remains = ["".join(remains[a:b]) for a, b in zip(own, [*own[1:], len(remains)])]
                at, done, starts, parts, lefts = 0, 0, [], [], []
                for s in segments:
                    size, kept = len(s["letters"]), sum(map(str.isupper, s["letters"]))
                    starts.append(s["start"])
                    parts.append("".join(edits[at:at + size]))
                    lefts.append(remains[done:done + kept])
                    at, done = at + size, done + kept
                rest = [None] * (len(segments) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([batch["conversation"].slice(row, 1)] * len(segments)), pa.array(starts, pa.int64()),
                     pa.array(parts, pa.string()), pa.array(lefts, pa.list_(pa.string())),
                     pa.array([cost, *rest], pa.int64()), pa.array([illegal_neighbours(letters), *rest], pa.int64())],
                    names=["conversation", "start", "edits", "remains", "cost", "illegal"])

    def in_order(column: str, order: str) -> Column:
        return F.array_sort(F.collect_list(F.struct(order, column)))

    segments = (faults.groupBy("conversation", F.shiftright("place", SEGMENT.bit_length() - 1).alias("segment"))
                .agg(F.min("place").alias("start"), in_order("letters", "place").alias("letters"))
                .select("conversation", "start", F.array_join("letters.letters", "").alias("letters")))
    whole = segments.groupBy("conversation").agg(in_order("letters", "start").alias("segments"))
    kind = faults.schema["conversation"].dataType.simpleString()
    return stored(whole.mapInArrow(solve, f"conversation {kind}, start long, edits string, remains array<string>, "
                                          "cost long, illegal long"), name)


def repair_turns(turns: DataFrame, name: str, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation.  Returns

    * the repaired turns: conversation, place and part (which order them),
      role and text;
    * a report with one row per conversation: gaps (turn numbers missing
      between the least and the greatest), blank, duplicate and truncated
      (turns by their first fault), illegal (neighbouring roles that may not
      follow each other), cost, and audit: the edits in order, K keep,
      R other role, D delete, I insert.

    Turns are ordered by number, NULL first, then by role and text, so the
    order of the input does not matter.  A NULL role or text counts as one
    space; rows without a conversation form one.  Other columns are left out.
    Intermediate tables are stored under ``name``.
    """
    placed = placed_turns(turns, name, conversation, turn, role, text)
    faults = find_faults(placed, name)
    edits = choose_edits(faults, name)
    left = (edits.select("start", F.posexplode("remains").alias("nth", "left")).where("left != ''")
            .select((F.col("start") + F.col("nth")).alias("place"), "left"))
    kept = F.col("piece") == KEPT
    own = F.col("piece") == F.lower("piece")
    repaired = (placed.join(left, "place")
                .select("conversation", "place", "role", "text",
                        F.posexplode(F.regexp_extract_all("left", F.lit("(.)"), F.lit(1))).alias("part", "piece"))
                .select(F.col("conversation").alias(conversation), "place", "part",
                        F.when(kept, F.col("role")).when(F.lower("piece") == "u", "user").otherwise("assistant").alias(role),
                        F.when(own, F.col("text")).otherwise("").alias(text)))

    def of_fault(fault: str) -> Column:
        return F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))

    # Copies of a sound or truncated turn are duplicates.
    truncated, copies = F.count_if(F.col("fault") == "truncated"), F.sum(
        F.when(F.col("fault").isNull() | (F.col("fault") == "truncated"), F.col("copies") - 1).otherwise(0))
    counts = faults.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        of_fault("blank").alias("blank"), (of_fault("duplicate") + copies).alias("duplicate"),
        truncated.alias("truncated"))
    audits = edits.groupBy(F.col("conversation").alias("__same")).agg(
        F.max("illegal").alias("illegal"), F.max("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("start", "edits"))).alias("audit"))
    report = (counts.join(audits, F.col("conversation").eqNullSafe(F.col("__same")))
              .select(F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal",
                      "cost", F.array_join("audit.edits", "").alias("audit")))
    return repaired, report


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id", role: str = "role",
                         text: str = "text") -> DataFrame:
    """SHA-256 (lower-case hex) of every repaired conversation, written as
    lines of ``role:text``.  Turns stream through the hash in order, so a
    conversation of any length takes no more memory than a few turns."""
    kind = repaired.schema[conversation].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([current, pa.array([state.hexdigest()])], names=["c", "d"])

        for batch in batches:
            lines = zip(batch["r"].to_pylist(), batch["t"].to_pylist())
            for row, (own_role, own_text) in enumerate(lines):
                key = batch["c"].slice(row, 1)
                if state is None or not key.equals(current):
                    if state is not None:
                        yield finished()
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{own_role}:{own_text}".encode())
        if state is not None:
            yield finished()

    ordered = (repaired.select(F.col(conversation).alias("c"), "place", "part", F.col(role).alias("r"), F.col(text).alias("t"))
               .repartition("c").sortWithinPartitions("c", "place", "part").select("c", "r", "t"))
    return ordered.mapInArrow(digest, f"c {kind}, d string").toDF(conversation, "repaired_sha256")
