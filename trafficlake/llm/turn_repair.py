"""Repair of the turn structure of conversations, with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept (K), given the role user or assistant (R, cost 1) or
deleted (D, cost 2), and empty user or assistant turns are inserted anywhere (I, cost 5).
Blank turns and turns seen before in the conversation must go.  A truncated turn, one that
doesn't end in '.', '!' or '?', costs 5 more unless it is deleted.  Of equally cheap repairs the one
whose edit letters come first in ASCII order is made.

The cheapest edits are found by a Viterbi search over the four places in the pattern that a
conversation can have reached, from the last turn to the first.  Long conversations are
cut into chunks that are searched side by side: each starts from a guessed vector of costs,
as if the conversation ended after it.  Passes then rerun the chunks whose successor came out with
another vector than guessed, until the new vector differs from the earlier one by a constant only,
since nothing changes from there on.  Those vectors steer one walk from the first turn
to the last that picks the edits.  The walk and the digest of a conversation run through its turns in
order, so one task streams a conversation, however long, and holds one edit letter for each turn.

Turns are ordered by turn number, NULL first, then by role and text.  Defined results: a NULL role or text
counts as one space; rows with a NULL conv_id are one conversation; roles that begin with 's', 'u' or 'a'
count as system, user and assistant.  Only conv_id, turn, role and text are read; other columns
don't matter and aren't returned.  An empty table gives an empty result.
"""

import hashlib
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored
from trafficlake.operators.numbering import number_within_groups

#: Turns of a conversation that are searched as one chunk.
CHUNK = 1 << 16
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Places in the pattern: 0 at the start, 1 after the system turn, 2 after a user and 3 after an assistant turn.
NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The place that an inserted turn, or one with a new role, leads to.
FILL = (2, 2, 3, 2)
ROLE = {2: "user", 3: "assistant"}
#: Costs from each place if the conversation ends there.
END = (0, 10, 5, 0)
BLANK, DUPLICATE = "-", "="
SPACES = " \t\n\x0b\f\r"
EDITS = "conv_id long, turn long, old_role string, role string, text string, fault string, edit string, cost long"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def choices(code: str, place: int):
    """(letter, cost, next place) of the edits that use up a turn, letters in ASCII order."""
    yield "D", DELETE, place
    if code not in (BLANK, DUPLICATE):
        extra = TRUNCATED if code.isupper() else 0
        kept = NEXT.get(code.lower(), (None,) * 4)[place]
        if kept is not None:
            yield "K", extra, kept
        yield "R", extra + REROLE, FILL[place]


@cache
def costs_before(after: tuple, code: str) -> tuple:
    """Costs from each place before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in choices(code, place)) for place in range(4)]
    for _ in range(2):  # two insertions lead back to the same place
        costs = [min(costs[place], INSERT + costs[FILL[place]]) for place in range(4)]
    return tuple(costs)


@cache
def vector_before(after: tuple, code: str) -> tuple:
    """:func:`costs_before` less their minimum: vectors that differ by a constant are equal."""
    costs = costs_before(after, code)
    return tuple(c - min(costs) for c in costs)


@cache
def best_edits(after: tuple, code: str, place: int) -> tuple:
    """The edits from a place up to and with a turn: ((letter, cost, next place), ...)."""
    costs, edits = costs_before(after, code), []
    while True:
        fitting = [e for e in choices(code, place) if e[1] + after[e[2]] == costs[place]]
        if INSERT + costs[FILL[place]] == costs[place]:
            fitting.append(("I", INSERT, FILL[place]))
        edits.append(min(fitting))
        if edits[-1][0] != "I":
            return tuple(edits)
        place = edits[-1][2]


def search(codes: str, tail: tuple) -> tuple:
    """The vector before a chunk, given the one after it."""
    for code in reversed(codes):
        tail = vector_before(tail, code)
    return tail


def search_again(codes: str, guessed: tuple, tail: tuple, head: tuple) -> tuple:
    """:func:`search` with a new tail; ``head`` stands as soon as the vectors are equal."""
    for code in reversed(codes):
        guessed, tail = vector_before(guessed, code), vector_before(tail, code)
        if guessed == tail:
            return head
    return tail


def coded_chunks(turns: DataFrame) -> DataFrame:
    """(conv_id, chunk, codes): one letter per turn that says all the search needs to know."""
    body = F.rtrim("text", F.lit(SPACES))
    lean = turns.select(
        "conv_id",
        "turn",
        "role",
        *text_order(),
        (body == "").alias("blank"),
        (~F.right(body, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    numbered = number_within_groups(lean, ["conv_id"], ["turn", "role", "text_start", "text_key"])
    same = ["conv_id", "role", "text_key"]
    repeated = numbered.groupBy(*same).agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = stored(repeated.where("copies > 1").select(*[F.col(c).alias(f"r_{c}") for c in same], "first"), "repeats")
    joined = numbered.join(repeated, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in same], "left")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (
        F.when(F.col("blank"), BLANK)
        .when(F.col("n") > F.col("first"), DUPLICATE)
        .otherwise(F.when(F.col("truncated"), F.upper(letter)).otherwise(letter))
    )
    coded = joined.select("conv_id", F.expr(f"(n - 1) div {CHUNK}").alias("chunk"), "n", code.alias("code"))
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "code"))), lambda x: x["code"]), "")
    return coded.groupBy("conv_id", "chunk").agg(codes.alias("codes"))


def text_order() -> list:
    """Small columns that put texts in order and tell them apart."""
    return [F.left("text", F.lit(64)).alias("text_start"), F.md5("text").alias("text_key")]


def searched(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the cost vector ``tail`` after each; vectors are right up to a constant."""
    columns = "conv_id long, chunk long, codes string, tail array<long>, head array<long>"

    def first(batches):
        for batch in batches:
            heads = [search(codes, END) for codes in batch.column("codes").to_pylist()]
            tails = [END] * len(heads)
            yield batch.append_column("tail", pa.array(tails, _VECTOR)).append_column("head", pa.array(heads, _VECTOR))

    def again(batches):
        for batch in batches:
            rows = batch.select(["codes", "tail", "head", "new_tail"]).to_pylist()
            heads = [
                search_again(r["codes"], *map(tuple, (r["tail"], r["new_tail"], r["head"])))
                if r["new_tail"] != r["tail"]
                else r["head"]
                for r in rows
            ]
            yield pa.record_batch(
                [*batch.select(["conv_id", "chunk", "codes", "new_tail"]).columns, pa.array(heads, _VECTOR)],
                names=["conv_id", "chunk", "codes", "tail", "head"],
            )

    state = stored(chunks.mapInArrow(first, columns), "repair-search")
    while True:
        later = state.where("chunk > 0").select(
            F.col("conv_id").alias("l_conv_id"), (F.col("chunk") - 1).alias("l_chunk"), F.col("head").alias("found")
        )
        follows = F.col("conv_id").eqNullSafe(F.col("l_conv_id")) & (F.col("chunk") == F.col("l_chunk"))
        if state.join(later, follows).where("found != tail").isEmpty():
            return state.drop("head")
        renewed = state.join(later, follows, "left").withColumn("new_tail", F.coalesce("found", "tail"))
        state = stored(renewed.drop("found", "l_conv_id", "l_chunk").mapInArrow(again, columns), "repair-search")


_VECTOR = pa.list_(pa.int64())


def chosen_edits(chunks: list):
    """(code, edits) of each turn in order, then (None, insertions at the end)."""
    place = 0
    for codes, tail in chunks:
        vectors = [tuple(tail)]
        for code in reversed(codes[1:]):
            vectors.append(vector_before(vectors[-1], code))
        for code in codes:
            edits = best_edits(vectors.pop(), code, place)
            yield code, edits
            place = edits[-1][2]
    ending = []
    while END[place]:
        place = FILL[place]
        ending.append(("I", INSERT, place))
    yield None, ending


def fault(code: str):
    """The fault that a turn's letter stands for."""
    return {BLANK: "blank", DUPLICATE: "duplicate"}.get(code, "truncated" if code.isupper() else None)


def edited(conv_id, rows):
    """The edits of one conversation, given the rows of its chunks and then its turns."""
    chunks, plan = [], None
    for _, is_turn, turn, role, text, tail in rows:
        if not is_turn:
            chunks.append((text, tail))
            continue
        plan = plan or chosen_edits(chunks)
        code, edits = next(plan)
        for letter, cost, place in edits:
            if letter == "I":
                yield conv_id, None, None, ROLE[place], "", None, letter, cost
            else:
                new_role = ROLE[place] if letter == "R" else role
                yield conv_id, turn, role, new_role, text, fault(code), letter, cost
    for letter, cost, place in next(plan)[1]:
        yield conv_id, None, None, ROLE[place], "", None, letter, cost


def rows_of(batches):
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def in_batches(rows, schema: pa.Schema, rows_each: int = 4096, text_each: int = 1 << 24):
    """Record batches of ``rows``, bounded in rows and in characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == rows_each or size > text_each:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], names=schema.names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], names=schema.names)


def arrow_schema(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def repair_turns(conversations: DataFrame) -> DataFrame:
    """One row per edit: the turn as it was (``old_role``) and as it is after the edit, its fault and the cost.

    Deleted turns are rows with edit 'D'; inserted ones have no turn number.  All rows of a conversation lie in
    one partition, in order.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    chunks = searched(coded_chunks(turns)).select(
        "conv_id", F.lit(False).alias("is_turn"), F.col("chunk").alias("turn"), F.lit("").alias("role"),
        F.col("codes").alias("text"), "tail",
    )
    rows = turns.select(
        "conv_id", F.lit(True).alias("is_turn"), "turn", "role", "text", F.lit(None).cast("array<long>").alias("tail")
    )
    ordered = chunks.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", "turn", "role", *text_order()
    )

    def run(batches):
        conversations = groupby(rows_of(batches), key=lambda row: row[0])
        edits = (edit for conv_id, rows in conversations for edit in edited(conv_id, rows))
        yield from in_batches(edits, arrow_schema(EDITS))

    return ordered.mapInArrow(run, EDITS)


def summary(conv_id, edits) -> tuple:
    """The row of :func:`repair_report` for one conversation."""
    found = {"blank": 0, "duplicate": 0, "truncated": 0}
    digest, audit, total, illegal, earlier, kept = hashlib.sha256(), [], 0, 0, None, 0
    first = last = None
    distinct = 0
    for _, turn, old_role, role, text, wrong, edit, cost in edits:
        audit.append(edit)
        total += cost
        if edit != "I":
            if wrong:
                found[wrong] += 1
            if earlier is not None and earlier + old_role[:1] not in ("su", "ua", "au"):
                illegal += 1
            earlier = old_role[:1]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != "D":
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
            kept += 1
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, *found.values(), illegal, total, "".join(audit), digest.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (gaps), turns by fault, neighbours whose roles
    don't follow each other (illegal), the cost and the letters of the edits (audit), and the SHA-256 of the repaired
    turns as lines of role:text."""

    def run(batches):
        rows = groupby(rows_of(batches), key=lambda row: row[0])
        yield from in_batches((summary(conv_id, edits) for conv_id, edits in rows), arrow_schema(REPORT))

    return repair_turns(conversations).mapInArrow(run, REPORT)
