from __future__ import annotations

import random

from scorewright.llm.periodic import periodic_runs


def all_lags(words: list[str]) -> list[tuple[int, int, int]]:
    """Every lag tried at every place."""
    runs: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(24, 3 * q):
                runs.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def check(spark, texts: list[str | None]) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    rows = {r["row"]["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_lags(words)
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["words"] == len(words)
        assert rows[i]["kept"] == " ".join(w for j, w in enumerate(words) if j not in dropped)


def test_runs_equal_a_scan_of_all_lags(spark):
    rng = random.Random(3)
    texts = [None, "", "   ", "a " * 23, "a " * 24, "a b " * 12]
    for _ in range(250):
        words: list[str] = []
        while rng.random() < 0.8:
            phrase = [str(rng.randint(0, rng.choice([1, 2, 50]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 20, 33]))]
            n = rng.randint(1, 5 * len(phrase) + 20)
            words += (phrase * n)[:n]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(words))
    check(spark, texts + texts[:20])


def test_a_very_long_text(spark):
    rng = random.Random(4)
    phrase = [str(rng.randint(0, 9000)) for _ in range(70_000)]
    text = " ".join(["one", *phrase, *phrase, *phrase, "end"] + ["x"] * 30_000)
    row = periodic_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 210_000, 70_000), (210_002, 30_000, 1)]
    assert len(row["kept"].split()) == 70_003


def test_other_columns_pass_through_and_an_empty_table_gives_none(spark):
    docs = spark.createDataFrame([("r", "k", 1, "a " * 30)], "runs string, kept string, words int, text string")
    row = periodic_runs(docs).first()
    assert (row["row"]["runs"], row["row"]["kept"], row["row"]["words"], row["kept"]) == ("r", "k", 1, "a")
    assert periodic_runs(docs.where("1 = 0")).count() == 0
