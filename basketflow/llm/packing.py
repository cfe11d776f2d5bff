"""Packing documents into training sequences of a fixed number of tokens.

The plan is made from the number of pieces of each length, a table that cannot
outgrow the sequence length:

1. Pieces longer than a third of a sequence are large.  They are sorted by
   length, dealt into groups of equal cardinality, and rounded up to the
   longest of their group, which leaves few sizes.
2. A linear programme over the ways to fill one sequence with those sizes
   (columns are generated by a knapsack) says how often to use each way.
3. The actual lengths take the places of the rounded ones.
4. The small pieces, and the few large ones that rounding down the programme's
   answer left over, go where they fit best, the longest first.

Every step places runs of equally long pieces at once.  Spark then numbers the
pieces of each length and looks up the run that holds each number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.staging import staged
from basketflow.llm.tokens import token_ids

SEQUENCE_TOKENS = 2048
# Size groups of the large pieces; more groups waste less and take longer.
GROUPS = 200
# A piece is small up to this part of a sequence.
SMALL_PART = 3
END_OF_DOCUMENT = b"\0\0\0\0"
# Pieces of one length that are numbered in one task.
ROWS_PER_RANKING = 50_000


def fill_patterns(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], int]]:
    """Ways to fill a sequence with the given sizes, and how often to use each.

    Solves the linear programme that covers ``demand`` with the fewest
    sequences by the simplex method with generated columns, and rounds the
    answer down.
    """
    size, wanted = np.array(sizes), np.array(demand, dtype=float)
    columns = np.diag([capacity // s for s in sizes]).astype(float)
    for _ in range(40 * len(sizes)):
        values = np.linalg.solve(columns.T, np.ones(len(sizes)))
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(size.min()), capacity + 1):
            fits = size <= room
            worth = np.where(fits, best[room - size * fits] + values, -1.0)
            top = int(worth.argmax())
            best[room], choice[room] = max((best[room - 1], -1), (worth[top], top))
        if best[capacity] <= 1 + 1e-7:
            break
        entering, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                entering[choice[room]] += 1
                room -= size[choice[room]]
        used = np.linalg.solve(columns, wanted)
        step = np.linalg.solve(columns, entering)
        ratio = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        columns[:, int(ratio.argmin())] = entering
    used = np.linalg.solve(columns, wanted)
    times = np.floor(np.maximum(used, 0) + 1e-6).astype(int)
    left, plan = np.array(demand), []
    for pattern, n in zip(columns.T.astype(int), times):
        held = pattern > 0
        n = min(int(n), int((left[held] // pattern[held]).min()))
        if n:
            left -= n * pattern
            plan.append((pattern.tolist(), n))
    return plan


@dataclass
class _Sequences:
    """Runs of placed pieces, and the room left in the open sequences."""

    capacity: int
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    opened: int = 0
    rooms: list[int] = field(default_factory=list)
    by_room: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))

    def place(self, length: int, n: int, first: int, offset: int) -> None:
        """The next ``n`` pieces of a length go into ``n`` sequences in a row."""
        rank = self.placed[length]
        self.runs.append((length, rank, rank + n, first, offset))
        self.placed[length] += n

    def keep_open(self, room: int, first: int, n: int) -> None:
        if room and n:
            if not self.by_room[room]:
                insort(self.rooms, room)
            self.by_room[room].append((first, n))

    def fill(self, lengths: list[int], n: int) -> None:
        """``n`` new sequences that all hold these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, n, self.opened, offset)
            offset += length
        self.keep_open(self.capacity - offset, self.opened, n)
        self.opened += n

    def best_fit(self, length: int, n: int) -> None:
        """Places ``n`` pieces of one length where the least room remains."""
        while n:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = self.capacity // length
                if n >= each:
                    self.fill([length] * each, n // each)
                if n % each:
                    self.fill([length] * (n % each), 1)
                return
            room = self.rooms[at]
            first, count = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms.pop(at)
            took = min(n, count)
            self.place(length, took, first, self.capacity - room)
            self.keep_open(room - length, first, took)
            self.keep_open(room, first + took, count - took)
            n -= took


def _take(group: list[list[int]], n: int) -> int:
    """Takes ``n`` pieces off the head of a group; returns their length."""
    length = group[0][0]
    group[0][1] -= n
    if not group[0][1]:
        group.pop(0)
    return length


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS):
    """Runs ``(length, first rank, end rank, first sequence, offset)``.

    ``counts`` has the number of pieces of each length.  The piece of a length
    with rank ``r`` within a run goes to sequence ``first sequence + r - first
    rank``, ``offset`` tokens from its start.
    """
    out = _Sequences(capacity)
    large = [(length, n) for length, n in sorted(counts.items(), reverse=True) if length > capacity // SMALL_PART and n]
    # Runs of equal length, cut where one group of equal cardinality ends.
    total, done = sum(n for _, n in large), 0
    each = max(1, -(-total // groups))
    members: list[list[list[int]]] = []
    for length, n in large:
        while n:
            if done % each == 0:
                members.append([])
            took = min(n, each - done % each)
            members[-1].append([length, took])
            done, n = done + took, n - took
    if members:
        sizes = [group[0][0] for group in members]
        demand = [sum(n for _, n in group) for group in members]
        for pattern, times in fill_patterns(sizes, demand, capacity):
            slots = [g for g, n in enumerate(pattern) for _ in range(n)]
            while times:
                # As many sequences as can take the same actual lengths.
                heads = {g: members[g][0] for g in slots}
                same = min(times, *(heads[g][1] // slots.count(g) for g in heads))
                if same:
                    lengths = [heads[g][0] for g in slots]
                    for g in slots:
                        _take(members[g], same)
                else:
                    same, lengths = 1, [_take(members[g], 1) for g in slots]
                out.fill(lengths, same)
                times -= same
    rest = defaultdict(int, {length: n for length, n in counts.items() if length <= capacity // SMALL_PART})
    for group in members:
        for length, n in group:
            rest[length] += n
    for length in sorted(rest, reverse=True):
        out.best_fit(length, rest[length])
    return out.runs


def cut_points(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: whole sequences, and
    what is left over as the first piece."""
    first = tokens % capacity or capacity
    starts = [0, *range(first, tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], tokens])]


def document_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of the pieces of each
    document: its token ids followed by id 0."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = ids.of(text.as_py()) + END_OF_DOCUMENT
                for piece, (start, length) in enumerate(cut_points(len(packed) // 4, capacity)):
                    crc = zlib.crc32(packed[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc))
            columns = list(zip(*rows)) or [[]] * 5
            types = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )
        # The worker goes on to other tasks, which need its memory.
        ids.clear()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece of every document in a packed sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A NULL or empty text is one piece that holds id 0 alone.  Repeated rows are
    packed as often as they occur; other columns of ``docs`` are ignored.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = staged(document_pieces(docs, tokenizer_dir, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    # A length may hold a large share of all pieces, so each is numbered in parts.
    parts = max(16, -(-sum(counts.values()) // ROWS_PER_RANKING))
    keyed = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("length", "_part")
        .count()
        .select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (
        keyed.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_part"])
        .withColumn("_rank", F.col("_before") + F.col("_row"))
    )
    # The runs are bounded by the sequence length, whatever the number of pieces.
    placed = ranked.join(F.broadcast(runs), "length").where(
        (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    )
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )
