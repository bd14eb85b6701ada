"""Repair the turn order of conversations with the fewest edits.

A repaired conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, the last one by the assistant. Equal
consecutive rows form a run. A min-plus matrix holds the cheapest edits of one
row from each state of the alternation to each other; its binary powers, kept by
every worker, carry a whole run at once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from flightlens.llm.text import arrow_schema
from flightlens.sources import storage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn costs as long as it is not deleted.
TRUNCATED = 1
#: States: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn made by an edit, which is a user's or an assistant's.
MADE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns to insert at the end of a conversation in each state.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Longest run that one power covers; longer runs take several.
LONGEST = 12

SPACE = "[^\\x20\\x09-\\x0D]"
PLAN = T.StructType([
    *[T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    T.StructField("audit", T.StringType()),
    T.StructField("repaired", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])))])

Matrix = dict[tuple[int, int], tuple[int, str]]


def one_row(symbol: str) -> Matrix:
    """Cheapest (cost, edits) from state to state over one row. ``symbol`` is the
    row's role initial, upper case where the turn is truncated, or ``-`` where it
    must go. Of equal costs the edits that sort first count."""
    best: Matrix = {}

    def offer(start, end, cost, edits):
        if (cost, edits) < best.get((start, end), (cost + 1, "")):
            best[start, end] = cost, edits

    for start in range(4):
        state = start
        for inserted in range(3):
            cost, edits = inserted * COST[INSERT], INSERT * inserted
            offer(start, state, cost + COST[DELETE], edits + DELETE)
            if symbol != "-":
                cost += TRUNCATED * symbol.isupper()
                if (state, symbol.lower()) in FOLLOWS:
                    offer(start, FOLLOWS[state, symbol.lower()], cost + COST[KEEP], edits + KEEP)
                offer(start, MADE[state], cost + COST[REROLE], edits + REROLE)
            state = MADE[state]
    return best


def joined(first: Matrix, second: Matrix) -> Matrix:
    """The min-plus product: ``first`` and then ``second``."""
    best: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for (again, end), (more, rest) in second.items():
            if again == middle:
                found = cost + more, edits + rest
                if (start, end) not in best or found < best[start, end]:
                    best[start, end] = found
    return best


_POWERS: dict[str, list[Matrix]] = {}


def powers(symbol: str, length: int) -> list[Matrix]:
    """Matrices that together cover a run of ``length`` rows, each a cached power."""
    cached = _POWERS.setdefault(symbol, [one_row(symbol)])
    while len(cached) <= LONGEST and 1 << len(cached) <= length:
        cached.append(joined(cached[-1], cached[-1]))
    whole, rest = divmod(length, 1 << LONGEST)
    return [cached[-1]] * whole + [cached[k] for k in range(LONGEST) if rest >> k & 1]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """(cost, edits) that repair a conversation of these row symbols."""
    pieces, at = [], 0
    while at < len(symbols):
        end = at
        while end < len(symbols) and symbols[end] == symbols[at]:
            end += 1
        pieces += powers(symbols[at], end - at)
        at = end
    costs = [{state: n * COST[INSERT] for state, n in CLOSING.items()}]
    for piece in reversed(pieces):
        left: dict[int, int] = {}
        for (start, end), (cost, _) in piece.items():
            left[start] = min(left.get(start, 1 << 60), cost + costs[-1][end])
        costs.append(left)
    state, edits, total = START, [], costs[-1][START]
    for piece, left in zip(pieces, costs[-2::-1]):
        _, text, state = min((cost + left[end], text, end) for (start, end), (cost, text) in piece.items() if start == state)
        edits.append(text)
    return total, "".join(edits) + INSERT * CLOSING[state]


def repaired_turns(edits: str, rows: list[tuple[str, str]]) -> list[tuple[str, str | None]]:
    """(role, content) after ``edits``; inserted turns have no content."""
    out, state, row = [], START, iter(rows)
    for edit in edits:
        role, content = (None, None) if edit == INSERT else next(row)
        if edit != DELETE:
            state = FOLLOWS[state, role[:1]] if edit == KEEP else MADE[state]
            out.append((role if edit == KEEP else "user" if state == USER else "assistant", content))
    return out


class Conversation:
    """Its rows so far, without their texts."""

    def __init__(self, conv_id):
        self.conv_id, self.rows, self.symbols = conv_id, [], []
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn, role, content, fault):
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.rows and self.rows[-1][0][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        known = role[0] if role[:1] in ("s", "u", "a") and role else "x"
        self.symbols.append(known if fault is None else known.upper() if fault == "truncated" else "-")
        self.rows.append((role, content))

    def plan(self) -> dict:
        cost, audit = cheapest_edits("".join(self.symbols))
        return {"conv_id": self.conv_id, "gaps": self.last - self.first + 1 - self.distinct if self.distinct else 0, "blank": self.blank,
                "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal, "cost": cost, "audit": audit,
                "repaired": [{"role": r, "content": c} for r, c in repaired_turns(audit, self.rows)]}


def _content(role, text):
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns(conv_id, turn, role, text)``: the
    missing turn numbers, its blank, duplicate and truncated turns, neighbours in
    no legal order, the ``cost`` and the edits (``audit``) of the cheapest repair,
    and the ``repaired`` turns with digests in place of texts.

    A turn has one fault: it is blank, or repeats an earlier one, or ends without
    a full stop, question or exclamation mark. Blank and repeated turns are
    deleted. Turns are ordered by ``turn``, nulls first, then by role and
    content. Null roles and texts are empty. Rows without ``conv_id`` are left
    out. Other columns are ignored, and an empty table gives an empty one. Texts
    are not gathered, so a task holds some 100 bytes for each turn of a
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), _content(role, text).alias("content"),
        F.when(~text.rlike(SPACE), "blank").when(~F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")).rlike("[.!?]\\z"), "truncated").alias("fault"))
    rows = rows.repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = rows.withColumn("fault", F.when(earlier & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "content", F.col("fault").asc_nulls_first())
    kind = T.StructType([turns.schema["conv_id"], *PLAN])
    arrow = arrow_schema(kind)

    def run(batches):
        held = None
        for batch in batches:
            plans = []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held.conv_id != conv_id:
                    if held:
                        plans.append(held.plan())
                    held = Conversation(conv_id)
                held.add(*row)
            yield pa.RecordBatch.from_pylist(plans, arrow)
        if held:
            yield pa.RecordBatch.from_pylist([held.plan()], arrow)

    return rows.select("conv_id", "turn", "role", "content", "fault").mapInArrow(run, kind)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plans, repaired): what :func:`plan_repairs` finds, without the repaired
    turns, and those as a table ``(conv_id, turn, role, text)``, numbered from 0.
    The plans are written once and read by both."""
    spark = turns.sparkSession
    folder = storage.new_output_dir(spark, "conversation_repairs")
    plan_repairs(turns).write.parquet(folder)
    plans = spark.read.parquet(folder)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = turns.select("conv_id", _content(role, text).alias("content"), text.alias("text")).groupBy("conv_id", "content").agg(
        F.any_value("text").alias("text"))
    repaired = plans.select("conv_id", F.posexplode("repaired").alias("turn", "r")).select("conv_id", F.col("turn").cast("long"), "r.role", "r.content")
    repaired = repaired.join(texts, ["conv_id", "content"], "left").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("repaired"), repaired
