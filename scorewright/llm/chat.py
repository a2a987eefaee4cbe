"""Formatting conversations as training texts, from trees of replies.

Every message names the message it replies to, so a conversation can branch. A branch is
the way from a root to a leaf. Self-joins find it without walking message by message:
each pass joins a message with the one twice as far up, so that a thread of a million
replies takes twenty passes. Passes carry ids and sums only; the texts join at the end,
those of the chosen branches alone.

Template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break for
each message. So that a text cannot pose as a mark, ``<|`` inside it gets a backslash in
the middle (and one more for each that stands there already); reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.tables import written

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"


def escaped(text: Column) -> Column:
    """The text without anything that reads like a mark of the template."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def linked_turns(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: each row replies to the one before it.

    conversations: columns conv_id, turn, role, text. Rows go by turn (nulls first), those of
    one turn by role and text. Repeated rows are turns of their own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", F.row_number().over(order).cast("bigint").alias("id"), "role", "text")
    return rows.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0))


def climbs(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Way up from each message, in passes that double it.

    First, for k = 0, 1, 2...: the messages with 2**k or more replies above them, each with
    the one 2**k above (``up``). Second, all messages that reach a root, with the number
    (``depth``) and summed ``score`` of the messages on the way, their own included."""
    above = messages.select(F.col("conv_id").alias("c"), F.col("id").alias("parent"), F.lit(True).alias("known"))
    linked = messages.join(above, F.col("conv_id").eqNullSafe(F.col("c")) & (messages["parent"] == above["parent"]), "left")
    state = written(linked.select("conv_id", "id", F.when(F.col("known"), messages["parent"]).alias("up"), F.lit(1).cast("bigint").alias("depth"), "score"))
    below, reached = state.where("up is not null"), state.where("up is null")
    levels, left = [], below.count()
    while left:
        levels.append(below)
        # Messages that have reached their root take no further part, except to be met by those below them.
        high = below.unionByName(reached).select(F.col("conv_id").alias("c"), F.col("id").alias("at"), F.col("up").alias("next"), F.col("depth").alias("d"), F.col("score").alias("s"))
        met = below.join(high, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("up") == F.col("at")))
        state = written(met.select("conv_id", "id", F.col("next").alias("up"), (F.col("depth") + F.col("d")).alias("depth"), (F.col("score") + F.col("s")).alias("score")))
        below, reached = state.where("up is not null"), reached.unionByName(state.where("up is null"))
        before, left = left, below.count()
        if left == before:  # only circles: of messages below a root, some reach it in every pass
            break
    return levels, reached


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The messages of the ``best`` branches of each tree, as (conv_id, leaf, place, id, back):
    ``back`` counts from the leaf (0) up to the root.

    Branches rank by mean score, longer ones first among equals, then by the leaf's id."""
    levels, reached = climbs(messages)
    replied = messages.select(F.col("conv_id").alias("c"), "parent").distinct()
    leaves = reached.join(replied, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("id") == F.col("parent")), "left_anti")
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "id")
    chosen = leaves.withColumn("place", F.row_number().over(rank)).where(F.col("place") <= best)
    path = chosen.select("conv_id", F.col("id").alias("leaf"), "place", "id", F.lit(0).cast("bigint").alias("back"))
    for k in reversed(range(len(levels))):
        up = levels[k].select(F.col("conv_id").alias("c"), F.col("id").alias("at"), "up")
        higher = path.join(up, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("id") == F.col("at")))
        path = written(path.unionByName(higher.select("conv_id", "leaf", "place", F.col("up").alias("id"), (F.col("back") + 2**k).alias("back"))))
    return path


def formatted_conversations(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best branches of each reply tree, each as one training text.

    messages: columns conv_id, id (unique within its conversation, not null), parent (the id
    it replies to), role, text and score. A message whose parent is null or missing is a
    root; a conversation may have several, and its ``best`` branches come from all of them.
    Messages that reply to each other in a circle lead to no root and belong to no branch.
    Null roles and texts are empty, null scores 0; no messages give no texts.

    Returns one row per branch: ``conv_id``, ``leaf`` (its last message), ``place`` (1 is the
    best), ``formatted`` and ``loss``, the stretches of it to learn from (``start`` from 0,
    ``end``): the texts of ``learned_role``, without marks."""
    known = messages.select("conv_id", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    path = branches(known, best).withColumnsRenamed({"conv_id": "c", "id": "at"})
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turn = F.struct(-F.col("back"), head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"))
    told = path.join(messages, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("id") == F.col("at")))
    turns = told.groupBy("conv_id", "leaf", "place").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    none = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"))

    def further(so_far: Column, t: Column) -> Column:
        start = so_far["at"] + F.length(t["head"])
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(t["learned"], F.concat(F.coalesce(so_far["spans"], F.array().cast("array<struct<start:int,end:int>>")), span)).otherwise(so_far["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    loss = F.aggregate("turns", none, further, lambda x: F.coalesce(x["spans"], F.array().cast("array<struct<start:int,end:int>>")))
    return turns.select("conv_id", "leaf", "place", whole.alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as a list of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        start = F.length(role) + 2
        text = turn.substr(start, F.length(turn) - len(END) - start + 1)
        return F.struct(unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, read)


def loss_text(formatted: Column, loss: Column) -> Column:
    """Everything under the loss mask, as the texts were before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(formatted.substr(s["start"] + 1, s["end"] - s["start"]))), "")
