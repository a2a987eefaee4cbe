from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from scorewright.llm.spelling import latin_words, near_pairs, spelling_variants


def edits_apart_by_one(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words: list[str], ratio: int = 10) -> dict[str, tuple]:
    """Every pair of words compared."""
    n = {w: k for w, k in Counter(w for w in words if w is not None and len(w) >= 7).items() if k >= 2}
    near = {w: [v for v in n if edits_apart_by_one(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (n[w], len(near[w]), form[w], n.get(form[w]), root)
    return out


def found(spark, words: list[str]) -> dict[str, tuple]:
    rows = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = []
    for _ in range(60):
        base = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 12)))
        words += [base] * rng.choice([1, 2, 3, 40, 500])
        for _ in range(rng.randint(0, 6)):  # made-up misspellings, some of them again misspelt
            i, c = rng.randrange(len(base)), rng.choice("abcé")
            base = rng.choice([base[:i] + base[i + 1 :], base[:i] + c + base[i:], base[:i] + c + base[i + 1 :]])
            words += [base] * rng.choice([1, 2, 4, 20])
    words += [None, "", "short", "short"]
    assert found(spark, words) == expected(words)


def test_chains_of_forms_lead_to_the_last(spark):
    chain = {"abcdefgh": 20_000, "abcdefgx": 2_000, "abcdefyx": 200, "abcdezyx": 20, "abcdwzyx": 2}
    words = [w for w, k in chain.items() for _ in range(k)]
    assert {r[4] for r in found(spark, words).values()} == {"abcdefgh"}
    assert found(spark, words) == expected(words)


def test_words_that_share_a_chunk_with_very_many_are_cut_again(spark):
    rng = random.Random(8)
    words = sorted({"unter" + "".join(rng.choice("abcd") for _ in range(rng.randint(4, 6))) for _ in range(900)})
    got = near_pairs(spark.createDataFrame([(w,) for w in words], "word string"), crowd=50).collect()
    pairs = {frozenset(r) for r in got}
    assert pairs == {frozenset((a, b)) for a in words for b in words if a < b and edits_apart_by_one(a, b)}


def test_no_words_and_texts_without_any(spark):
    assert found(spark, []) == {}
    texts = spark.createDataFrame([(None,), ("",), ("12 -- §",), ("Éa×b ABC-d",)], "text string")
    assert [r[0] for r in texts.select(latin_words(F.col("text"))).collect()] == [[], [], [], ["Éa×b", "abc", "d"]]
