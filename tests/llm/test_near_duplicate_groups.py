"""Large groups of near copies: which links are found, and how many pairs are compared."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scorewright.llm import order_minhash
from scorewright.llm.order_minhash import aligned, keep_one_of_each_class, near_duplicate_classes, shingles

WORDS = [f"w{i}" for i in range(5000)]


def changed_copies(rng: random.Random, n: int, most: int) -> list[str]:
    """Made-up copies of one text of 400 words, each with up to ``most`` words changed."""
    base = rng.choices(WORDS, k=400)
    texts = [base]
    for _ in range(n - 1):
        copy = list(base)
        for i in rng.sample(range(len(base)), rng.randint(0, most)):
            copy[i] = rng.choice(WORDS)
        texts.append(copy)
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("most", [12, 20])
def test_copies_with_a_true_link_are_found(spark, monkeypatch, most):
    texts = changed_copies(random.Random(most), 400, most)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found, begins, _ = shingles(data, np.cumsum([0] + [len(t) for t in texts]))
    parts = [found[a:b] for a, b in zip(begins[:-1], begins[1:])]
    linked = [any(i != j and aligned(p, q, 0.8) >= 0.8 for j, q in enumerate(parts)) for i, p in enumerate(parts)]
    pairs, align = spark.sparkContext.accumulator(0), order_minhash.align

    def counting(least: float):
        def run(batches):
            for batch in align(least)(batches):
                pairs.add(batch.num_rows)
                yield batch

        return run

    monkeypatch.setattr(order_minhash, "align", counting)
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)).collect()
    sizes: dict[int, int] = {}
    for r in got:
        sizes[r["class_id"]] = sizes.get(r["class_id"], 0) + 1
    joined = {r["doc"]: sizes[r["class_id"]] > 1 for r in got}
    assert not any(joined[i] and not linked[i] for i in joined)
    assert sum(joined[i] for i in joined if linked[i]) >= 0.95 * sum(linked)
    assert pairs.value < 10 * len(texts)


def test_links_between_texts_that_are_far_from_every_lead(spark):
    """Made-up copies of one text, each with 30 words in a row changed: only those changed at nearly the same place are alike."""
    rng = random.Random(9)
    base, texts = rng.choices(WORDS, k=400), []
    for i in range(120):
        start = i % 4 * 95 + rng.randrange(60)
        texts.append(" ".join(base[:start] + rng.choices(WORDS, k=30) + base[start + 30 :]))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found, begins, _ = shingles(data, np.cumsum([0] + [len(t) for t in texts]))
    parts = [found[a:b] for a, b in zip(begins[:-1], begins[1:])]
    wanted = list(range(len(texts)))
    for i in wanted[:]:
        for j in range(i):
            if wanted[i] != wanted[j] and aligned(parts[i], parts[j], 0.8) >= 0.8:
                low, high = sorted((wanted[i], wanted[j]))
                wanted = [low if x == high else x for x in wanted]
    assert 1 < len(set(wanted)) < 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    assert {r["doc"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == dict(enumerate(wanted))
    assert sorted(r["doc_id"] for r in keep_one_of_each_class(docs).collect()) == sorted(set(wanted))
