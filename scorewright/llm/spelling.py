"""Grouping words that differ by one character (spelling variants).

Comparing every word with every other is out of the question, so words meet by asymmetric
chunks. The longer word of a pair (either, if they are as long) is cut into two disjoint
chunks; the other contributes the pieces of itself, with their places, that such a chunk
can equal. One inserted, deleted or replaced character leaves one of the two chunks whole,
at the same place or shifted by one, so every near pair shares a chunk. Pairs that do are
verified by edit distance.

Where very many words share a chunk, what is left of them is cut in two once more: the
edit lies in the rest, so half of the rest is whole again. With each cut the words under
one key have more in common, until all but one character is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import written
from scorewright.llm.words import LOWER, UPPER

#: Pairs that one shared chunk may bring together before its words are cut again.
CROWD = 10_000


def latin_words(text: Column) -> Column:
    """Runs of Latin letters (ASCII and U+00C0 to U+00FF), A-Z in lower case. A null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit("([a-zÀ-ÿ]+)"), F.lit(1))


def chunked(rows: DataFrame) -> DataFrame:
    """Each word under both halves of its rest, with the other half as the new rest.

    ``span`` is the length of the rest of a cut word; that of the word it is compared with
    may be one less, which shifts its second half."""
    half = F.expr("span div 2")
    second = F.length("rest") - F.col("span") + half  # characters before the second half
    piece = lambda side, chunk, rest, span: F.struct(F.concat("key", F.lit(side), F.col("span").cast("string"), chunk).alias("key"), rest.alias("rest"), span.alias("span"))
    head = F.col("rest").substr(F.lit(1), half)
    both = F.array(
        piece("/", head, F.col("rest").substr(half + 1, F.length("rest")), F.col("span") - half),
        piece("+", F.col("rest").substr(second + 1, F.length("rest")), F.col("rest").substr(F.lit(1), second), half))
    return rows.select("word", "cut", F.explode(both).alias("p")).select("word", "cut", "p.*")


def near_pairs(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All pairs (word, other) of distinct words exactly one edit apart, in one direction, some repeatedly.

    words: column word, no value twice, none null or empty."""
    size = F.length("word")
    cut = words.select("word", F.lit(True).alias("cut"), F.lit("").alias("key"), F.col("word").alias("rest"), size.alias("span"))
    whole = words.select("word", F.lit(False).alias("cut"), F.lit("").alias("key"), F.col("word").alias("rest"), F.explode(F.array(size, size + 1)).alias("span"))
    rows, pairs = cut.unionByName(whole), None
    while True:
        rows = written(chunked(rows))
        sides = rows.groupBy("key").agg(F.count_if("cut").alias("a"), F.count_if(~F.col("cut")).alias("b"), F.max("span").alias("span"))
        crowded = written(sides.where((F.col("a") * F.col("b") > crowd) & (F.col("span") > 1)).select("key"))
        last = crowded.isEmpty()
        met = rows if last else rows.join(crowded, "key", "left_anti")
        a, b = met.where("cut").select("key", "word"), met.where("not cut").select("key", F.col("word").alias("other"))
        ordered = (F.length("word") > F.length("other")) | (F.col("word") < F.col("other"))
        found = a.join(b, "key").where(ordered & (F.levenshtein("word", "other", 1) == 1)).select("word", "other")
        pairs = found if pairs is None else pairs.unionByName(found)
        if last:
            return pairs
        rows = rows.join(crowded, "key", "left_semi")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow word -> form to its end: (word, root) for every word that has a form.
    The way followed doubles with each pass."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        up = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(up, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Variants of each word one edit away, and the common spelling it probably stands for.

    words: column ``word``, one row per occurrence; other columns are ignored. Words of at
    least ``min_length`` characters that occur ``min_count`` times or more take part; null
    words do not. Two words are near if one inserted, deleted or replaced character turns
    one into the other. Returns one row per word: ``word``, ``n`` (occurrences), ``n_near``
    (near words), ``form`` (the commonest near word, ties by code points, if it occurs
    ``ratio`` times as often; else null), ``form_n`` (its occurrences) and ``root`` (the
    word at the end of the chain of forms; the word itself if it has no form). No words
    give no rows."""
    if ratio < 2:
        raise ValueError("a form must be commoner than its variants")
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    known = written(counts)
    pairs = near_pairs(known.select("word"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))
    numbered = both.join(known.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    # Pairs found under both chunks count once; partitioned by word, that and the sums below share one shuffle.
    best = F.min(F.struct(-F.col("other_n"), "other")).alias("best")
    near = numbered.repartition("word").groupBy("word", "other").agg(F.first("other_n").alias("other_n")).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form = F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best.other"))
    found = written(known.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), -F.col("best.col1")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
