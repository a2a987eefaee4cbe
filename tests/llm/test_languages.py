"""Language models against a plain computation of interpolated Kneser-Ney over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.llm.language import fit_languages, identify


def grams(text):
    """Each character of a text with the three before it. All but letters are gaps, several
    gaps are one, and every text starts with one."""
    text = re.sub(" +", " ", " " + "".join(c if c.isalpha() else " " for c in text.lower()))
    return [("   " + text)[i : i + 4] for i in range(len(text))]


def plain_model(texts):
    """For each length: the counts, the discount, and the counts by context."""
    counts, levels = Counter(g for t in texts for g in grams(t)), {}
    for k in (4, 3, 2, 1):
        once, twice = (sum(n == x for n in counts.values()) for x in (1, 2))
        after = defaultdict(list)
        for g, n in counts.items():
            after[g[:-1]].append(n)
        levels[k] = counts, once / (once + 2 * twice) if once and twice else 0.5, after
        counts = Counter(g[1:] for g in counts)
    return levels


def probability(levels, gram, unknown):
    p = unknown
    for k in (1, 2, 3, 4):
        counts, discount, after = levels[k]
        following = after.get(gram[-k:-1])
        if following:
            p = (max(counts[gram[-k:]] - discount, 0) + discount * len(following) * p) / sum(following)
    return p


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    letters = {"aa": "aeiklmnot", "bb": "aeorstuzß", "cc": "日本語学校生水"}
    make = lambda lang: " ".join("".join(r.choice(letters[lang]) for _ in range(r.randint(1, 6))) for _ in range(r.randint(1, 12)))
    return [(make(lang), lang) for lang in letters for _ in range(12)]


def test_entropies_match_a_plain_model(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs, F.col("lang"), F.col("text"))
    wanted = [*(t for t, _ in rows[::5]), "never, seen: XYZ!", "ein Wort", "q"]
    by_lang = defaultdict(list)
    for text, lang in rows:
        by_lang[lang].append(text)
    levels = {lang: plain_model(texts) for lang, texts in by_lang.items()}
    unknown = 1 / (len({g for x in levels.values() for g in x[1][0]}) + 1)
    got = {r["row"]["i"]: r for r in identify(spark.createDataFrame(list(enumerate(wanted)), "i int, text string"), model).collect()}
    for i, text in enumerate(wanted):
        bits = {lang: -np.mean([np.log2(probability(x, g, unknown)) for g in grams(text)]) for lang, x in levels.items()}
        assert got[i]["entropy"] == pytest.approx(min(bits.values()))
        assert bits[got[i]["language"]] == pytest.approx(min(bits.values()))


def test_rare_sequences_count(spark):
    """A word seen once among many others still belongs to its language."""
    r = random.Random(5)
    common = [("".join(r.choice("abcdefgh") for _ in range(8)), lang) for lang in ("xx", "yy") for _ in range(300)]
    docs = spark.createDataFrame([*common, ("zyxwv", "yy")], "text string, lang string")
    found = identify(spark.createDataFrame([("zyxwv",)], "text string"), fit_languages(docs, F.col("lang"), F.col("text"))).first()
    assert found["language"] == "yy" and found["accepted"]


def test_all_training_texts_set_the_bound_for_acceptance(spark):
    r = random.Random(8)
    texts = [("".join(r.choice("abcdefghijklmnop ") for _ in range(r.randint(1, 30))), r.choice(["xx", "yy"])) for _ in range(5000)]
    docs = spark.createDataFrame([*texts, *texts[:500]], "text string, lang string")
    model = fit_languages(docs, F.col("lang"), F.col("text"))
    needed = [x["entropy"] for x in identify(docs.select("text"), model).where("language != 'und'").collect()]
    assert model.accepted == pytest.approx(np.percentile(needed, 99) + 1, abs=1e-3)
