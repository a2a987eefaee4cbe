"""Quality rules whose limits follow the data, with DataFrame functions alone.

Each text gets a few counts. Fixed minimum rules reject what no collection wants; all
other limits come from quantile sketches of the counts per language and source, which
merge across tasks, so an unusual but consistent source is judged by its own measure.
Short texts vary more than long ones, so each has sketches per length as well. Where a
group is too small or too uniform to set a limit, its sketch is merged with those of its
language, and then with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import let
from scorewright.workspace import kept

BLANK = r"[ \x09-\x0D]+"
WINDOW = 5
#: Shares too large for their group reject a text, as does an unusual word length in either direction. All are
#: judged by their logarithm, so a share's usual size is that among the texts that have any.
SHARES = ("symbol_rate", "repeat_rate", "duplicate_line_rate")
RATES = (*SHARES, "word_length")
#: Spreads beyond which a value is unusual. The spread is the median's distance from the nearer quartile:
#: junk in up to nearly half of a group moves only the quartile on its own side.
SPREADS = 4.0
#: Values from which a group's own quantiles are trusted.
LEAST_VALUES = 50


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words under windows of ``size`` words that stand in the text twice or more."""
    starts = F.when(F.size(words) > size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))

    def positions(h: Column) -> Column:
        """Starts of repeated windows: neighbours in hash order with the same hash."""
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def marked(o: Column) -> Column:
            same = F.transform(o, lambda x, i: F.when((x["hash"] == F.get(o, i - 1)["hash"]) | (x["hash"] == F.get(o, i + 1)["hash"]), x["at"]))
            return F.sort_array(F.filter(same, lambda x: x.isNotNull()))

        return let(ordered, marked)

    def under(at: Column) -> Column:
        """Words that windows at these places cover: up to the next window's start each."""
        following = F.concat(F.slice(at, 2, F.greatest(F.size(at) - 1, F.lit(0))), F.array(F.lit(2**31 - 1)))
        return F.aggregate(F.zip_with(at, following, lambda a, b: F.least(b - a, F.lit(size))), F.lit(0).cast("bigint"), lambda total, x: total + x)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(let(positions(h), under)))


def text_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return let(F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")), lambda t: F.struct(
        F.size(t["words"]).cast("bigint").alias("n_words"),
        F.aggregate(t["words"], F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(t["text"], F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size(t["lines"]).cast("bigint").alias("n_lines"),
        (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("bigint").alias("n_dup_lines"),
        repeated_words(t["words"]).alias("n_repeat_words")))


def limits_by_group(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Median and spread of each rate for every combination of ``keys``.

    Groups are the combination itself, then all rows that share its keys but the last, and
    so on; those with fewer than ``LEAST_VALUES`` values or without a spread do not count.
    The median is that of the smallest group and the spread the widest of any, so that many
    copies of one text do not make all others unusual; all rows together are only asked
    last. Null where not even they have a spread."""
    sketches = kept(counts.groupBy(*keys).agg(*(F.kll_sketch_agg_double(r).alias(r) for r in RATES)))
    out = sketches.select(*(F.col(k).alias(f"of_{k}") for k in keys))
    for level in range(len(keys), -1, -1):
        merged = sketches.groupBy(*keys[:level]).agg(*(F.kll_merge_agg_double(r).alias(r) for r in RATES))

        def usual(rate: str, least: int) -> Column:
            quartiles = let(F.kll_sketch_get_quantile_double(rate, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))), lambda q: F.struct(
                q[1].alias("median"), F.least(q[2] - q[1], q[1] - q[0]).alias("spread")))
            found = F.when(F.kll_sketch_get_n_double(rate) >= least, quartiles)
            return F.when(found["spread"] > 0, found)

        found = merged.select(*(F.col(k).alias(f"in_{k}") for k in keys[:level]), *(usual(r, LEAST_VALUES if level else 1).alias(f"{r}_{level}") for r in RATES))
        same = F.lit(True)
        for k in keys[:level]:
            same = same & F.col(f"of_{k}").eqNullSafe(F.col(f"in_{k}"))
        out = out.join(found, same, "left").drop(*(f"in_{k}" for k in keys[:level]))
    levels = range(len(keys), -1, -1)
    return out.select(*(f"of_{k}" for k in keys), *(F.struct(
        F.coalesce(*(F.col(f"{r}_{level}")["median"] for level in levels)).alias("median"),
        F.coalesce(F.greatest(*(F.col(f"{r}_{level}")["spread"] for level in levels[:-1])), F.col(f"{r}_0")["spread"]).alias("spread")).alias(f"of_{r}") for r in RATES))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Judge every text by fixed minimum rules and by limits from its own group.

    Returns one row per input row: ``id``, the counts of ``text_counts``, ``base_failed``
    (fewer than 10 words, or over a fifth of the words repeated) and ``kept``. A text that
    passes the base rules is kept unless one of its rates lies far outside the middle half
    of its group among texts of like length. ``groups`` go from wide to narrow; null group values form groups of their
    own, and null texts have no words. A rate that hardly varies anywhere rejects nothing."""
    named = [F.col(f"`{g}`").alias(f"group_{i}") for i, g in enumerate(groups)]
    counts = docs.select(F.col(f"`{id_col}`").alias("id"), *named, text_counts(F.col(f"`{text_col}`")).alias("x")).select("id", *(f"group_{i}" for i in range(len(groups))), "x.*")
    n, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    rates = {"symbol_rate": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "repeat_rate": F.col("n_repeat_words") / n, "duplicate_line_rate": F.col("n_dup_lines") / lines, "word_length": F.col("word_chars") / n}
    logs = {r: F.ln(F.nullif(value, F.lit(0.0))) for r, value in rates.items()}
    counts = kept(counts.withColumns({**logs, "doublings": F.floor(F.log2(n))}))  # counted once, read for the sketches and for the verdicts
    keys = ["doublings", *(f"group_{i}" for i in range(len(groups)))]
    own = F.lit(True)
    for k in keys:
        own = own & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    unusual = F.lit(False)
    for r in RATES:
        distance = F.col(r) - F.col(f"of_{r}")["median"]
        distance = distance if r in SHARES else F.abs(distance)
        unusual = unusual | F.coalesce(distance > SPREADS * F.col(f"of_{r}")["spread"], F.lit(False))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.join(limits_by_group(counts, keys), own).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~unusual).alias("kept"))
