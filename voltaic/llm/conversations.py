"""Repair of conversations whose turns are lost, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns in pairs. The
repair is the cheapest sequence of edits that makes it so: K keeps a turn, R gives it the role
that fits, D deletes it, I inserts an empty turn.

The choice depends only on each turn's role and fault, one letter a turn. Conversations that end in
the same letters also end in the same repair. So these signatures form one word graph that shares
its ends: a node stands for one ending, and holds for each state of the grammar the cost from there
on and the first edit of the best repair. Dealt and sorted from their last letter on, signatures
pass by so that a node is made once, however many conversations share it, and only the nodes of one
signature are held at a time.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.llm.tables import shuffle_partitions, stored

SPACE = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_OFF = 1  # added for each turn that stays though its text is cut off
# Letters of a signature: x for a turn that must go, else the role's initial (o: another role), in
# upper case if the text is cut off.
MUST_GO = "x"

# States of the grammar: nothing yet; after system; after user; after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ENDS = (START, ASSISTANT)
# The user or assistant turn that may follow in each state, and the state after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}

STEPS = T.ArrayType(T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("edit", T.StringType()),
    T.StructField("place", T.IntegerType()), T.StructField("role", T.StringType())]))

Node = list[tuple[float, str]]


def _with_insertions(node: Node) -> Node:
    for _ in STATES:
        node = [min(node[q], (COST["I"] + node[NEXT[q][1]][0], "I")) for q in STATES]
    return node


def _end() -> Node:
    return _with_insertions([(0, "") if q in ENDS else (float("inf"), "") for q in STATES])


def _kept(letter: str, state: int) -> int | None:
    """The state after keeping a turn as it is, or None if it may not stand there."""
    role, follows = letter.lower(), NEXT[state]
    return SYSTEM if role == "s" and state == START else follows[1] if role == follows[0] else None


def _before(letter: str, rest: Node) -> Node:
    """The node of the ending that starts with `letter` and goes on with `rest`.

    Each edit leads to one state, so equally cheap repairs first differ in their next edit.
    """
    node = []
    for q in STATES:
        ways = [(COST["D"] + rest[q][0], "D")]
        if letter != MUST_GO:
            stays = CUT_OFF if letter.isupper() else 0
            ways.append((COST["R"] + stays + rest[NEXT[q][1]][0], "R"))
            if (after := _kept(letter, q)) is not None:
                ways.append((COST["K"] + stays + rest[after][0], "K"))
        node.append(min(ways))
    return _with_insertions(node)


def _edits(signature: str, nodes: list[Node]) -> tuple[int, str, str]:
    """Cost, edits and new roles' initials (`.` if kept or deleted) of the cheapest repair."""
    state, left, edits, roles = START, len(signature), [], []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        roles.append(NEXT[state][0] if edit in "RI" else ".")
        if edit == "K":
            state = _kept(signature[-left], state)
        elif edit != "D":
            state = NEXT[state][1]
        left -= edit != "I"
    return nodes[-1][START][0], "".join(edits), "".join(roles)


def _repairs(batches):
    """Add cost, audit and roles to rows sorted by their reversed `signature`."""
    nodes, last, found = [_end()], "", (0, "", "")
    for batch in batches:
        added = []
        for backwards in batch.column("backwards").to_pylist():
            if backwards != last:
                shared = len(os.path.commonprefix([backwards, last]))
                del nodes[shared + 1:]
                for letter in backwards[shared:]:
                    nodes.append(_before(letter, nodes[-1]))
                last, found = backwards, _edits(backwards[::-1], nodes)
            added.append(found)
        costs, audits, roles = zip(*added) if added else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(roles, pa.string())],
            [*batch.schema.names, "cost", "audit", "roles"])


def examined(conversations: DataFrame) -> DataFrame:
    """Each turn with its `place` in the conversation (from 1), `fault`, and signature `letter`; stored.

    Turns go by `turn`, nulls first, then by role and text. A null role or text counts as one
    space, and an empty role fits nowhere. A turn's first fault counts: `blank`, `duplicate` of an earlier turn, `truncated` before
    the end of a sentence. Other columns are left out.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    shown = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    fault = (
        F.when(shown == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return stored(turns.withColumn("fault", fault).select(
        "*", letter.alias("letter"), F.row_number().over(in_order).alias("place"),
        F.concat(F.lag(initial).over(in_order), initial).alias("_pair"),
        F.coalesce(F.lag("turn").over(in_order) != F.col("turn"), F.col("turn").isNotNull()).alias("_new_turn")), "conversation-turns")


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation of `examined` turns: its faults and its cheapest repair; stored.

    `gaps` counts the numbers missing between the first and last turn, `illegal` the neighbours whose
    roles may not follow each other. `audit` holds the edits in order, the least in ASCII order
    among equally cheap ones. A row holds one letter per turn, never texts.
    """
    signature = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "")
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("_new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("_pair").isin("su", "ua", "au")).alias("illegal"),
        F.reverse(signature).alias("backwards"))
    # Dealing rows into ranges reads them twice, so they are stored first. The id splits a signature that many conversations share.
    dealt = stored(faults, "conversation-signatures").repartitionByRange(shuffle_partitions(turns), "backwards", "conv_id")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in faults.schema)
    found = dealt.sortWithinPartitions("backwards").mapInArrow(_repairs, f"{schema}, cost long, audit string, roles string")
    return stored(found.drop("backwards"), "conversation-audits")


@F.arrow_udf(STEPS)
def _steps(audits: pa.Array, roles: pa.Array) -> pa.Array:
    rows = []
    for audit, initials in zip(audits.to_pylist(), roles.to_pylist()):
        place, steps = 0, []
        for step, (edit, initial) in enumerate(zip(audit, initials)):
            place += edit != "I"
            steps.append({"step": step, "edit": edit, "place": None if edit == "I" else place, "role": ROLES.get(initial)})
        rows.append(steps)
    kind = pa.struct([("step", pa.int32()), ("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])
    return pa.array(rows, pa.list_(kind))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, `step` (their order), `edit`, turn (null if inserted), role, text."""
    steps = found.select("conv_id", F.inline(_steps("audit", "roles"))).where(F.col("edit") != "D")
    same = steps["conv_id"].eqNullSafe(turns["conv_id"]) & (steps["place"] == turns["place"])
    return steps.join(turns, same, "left").select(
        steps["conv_id"], "step", "edit", "turn", F.coalesce(steps["role"], turns["role"]).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines in order of `step`, read as a stream.

    A digest needs its conversation in order, so one task reads it, but never holds more than a batch.
    """

    def run(batches):
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((batch.schema.field("conv_id").type, pa.string()))], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    in_order = turns.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return in_order.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: faults, cost and edits of its repair, and a digest of the repaired turns.

    A conversation of which nothing stays has the digest of an empty text. An empty table gives
    no rows; a null `conv_id` is a conversation of its own.
    """
    turns = examined(conversations)
    found = audits(turns)
    marks = digests(repaired(turns, found)).withColumnRenamed("conv_id", "_id")
    return found.join(marks, found["conv_id"].eqNullSafe(marks["_id"]), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
