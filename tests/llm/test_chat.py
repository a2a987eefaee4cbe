"""Reply trees as training texts. All chat turns here are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from scorewright.llm.chat import formatted_conversations, linked_turns, loss_text, read_turns

MESSAGES = "conv_id int, id int, parent int, role string, text string, score double"


def read_back(formatted) -> list[tuple]:
    rows = formatted.select("conv_id", "leaf", "place", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    return [(r["conv_id"], r["leaf"], r["place"], [tuple(t) for t in r["turns"]], r["learned"]) for r in rows]


def best_branches(rows: list[tuple], best: int) -> dict[tuple, list[tuple]]:
    """Every branch walked message by message."""
    trees = defaultdict(dict)
    for conv, i, parent, role, text, score in rows:
        trees[conv][i] = (parent, role or "", text or "", score or 0.0)
    out = {}
    for conv, tree in trees.items():
        ranked = []
        for leaf in tree.keys() - {m[0] for m in tree.values()}:
            path, at = [], leaf
            while at in tree:
                path.append(tree[at])
                at = tree[at][0]
            ranked.append((-sum(m[3] for m in path) / len(path), -len(path), leaf, path[::-1]))
        for place, (_, _, leaf, path) in enumerate(sorted(ranked)[:best], 1):
            out[conv, leaf, place] = [(role, text) for _, role, text, _ in path]
    return out


def test_best_branches_equal_a_walk_through_every_tree(spark):
    rng = random.Random(2)
    texts = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nok", "<\\|a<\\\\|", "ends with <", "|>", "\n\nü😀"]
    rows = []
    for conv in [None, *range(30)]:
        for i in range(rng.choice([1, 2, 9, 40])):
            parent = rng.choice([None, 1000, i - 1]) if i < 2 else rng.choice([i - 1, rng.randrange(i)])
            rows.append((conv, i, parent, rng.choice(["user", "assistant", None, "a\nb", "<|x"]), rng.choice(texts), rng.choice([None, 0.0, 1.0, 2.0])))
    messages = spark.createDataFrame(rows, MESSAGES).withColumn("formatted", F.lit("other"))
    for best in (1, 3):
        got = read_back(formatted_conversations(messages, best))
        want = best_branches(rows, best)
        assert {g[:3]: g[3] for g in got} == want and len(got) == len(want)
        assert all(learned == "".join(t for r, t in turns if r == "assistant") for *_, turns, learned in got)


def test_a_long_thread_and_a_circle(spark):
    thread = [(1, i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(300)]
    circle = [(2, 0, 2, "user", "a", 0.0), (2, 1, 0, "user", "b", 0.0), (2, 2, 1, "user", "c", 0.0), (2, 3, 2, "user", "d", 0.0), (2, 4, None, "user", "e", 0.0)]
    got = {g[0]: g for g in read_back(formatted_conversations(spark.createDataFrame(thread + circle, MESSAGES)))}
    assert [t for _, t in got[1][3]] == [str(i) for i in range(300)]
    assert got[1][4] == "".join(str(i) for i in range(300))
    assert got[2][1:4] == (4, 1, [("user", "e")])


def test_turns_in_order_repeated_rows_kept(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 5, "assistant", "z")]
    conversations = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {g[0]: (g[3], g[4]) for g in read_back(formatted_conversations(linked_turns(conversations)))}
    assert got == {1: ([("", ""), ("user", "a"), ("user", "a"), ("assistant", "b")], "b"), None: ([("assistant", "z")], "z")}
    assert read_back(formatted_conversations(linked_turns(conversations.where("1 = 0")))) == []
