"""Finding benchmark passages in training documents, with DataFrame functions alone.

Benchmark items become a hash set of their word windows. Documents are scanned window by
window: each window's hash is looked up in the set, the few hits are verified word by
word, and the words under them are counted. The set is broadcast only while it is small;
a larger one is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import let, plain_words

#: Distinct windows that may be broadcast, at about 150 bytes each.
BROADCAST_WINDOWS = 200_000
#: Distinct first word pairs that the scan looks for before it hashes whole windows; with more, it hashes them all.
MAX_OPENINGS = 20_000


def opening(words: Column, start: Column, size: int) -> Column:
    """Hash of the first two words of the window at ``start`` (from 1), or of its only word."""
    return F.xxhash64(*(F.get(words, start - 1 + k) for k in range(min(size, 2))))


def windows(words: Column, size: int, openings: list[int] | None) -> Column:
    """(start, hash, found) of every window of ``size`` words that starts like one of the
    benchmark's; none if there are fewer words. openings: hashes to look for, or None for any."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    if openings is not None:
        starts = F.filter(starts, lambda i: opening(words, i, size).isin(openings))
    return F.transform(starts, lambda i: let(F.slice(words, i, size), lambda w: F.struct(i.alias("start"), F.xxhash64(w).alias("hash"), w.alias("found"))))


def _hits(texts: DataFrame, items: DataFrame, size: int) -> DataFrame | None:
    """(id, variant, spans, items) of the texts that hold a window of an item.
    texts: id, variant, words. items: item, words."""
    found = items.where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(size)))
    lengths = sorted(r.length for r in found.select("length").distinct().collect())  # at most ``size`` numbers
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    grams = found.select("item", "length", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("length")))).alias("gram"))
    grams = grams.groupBy("length", "gram").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("gram"))
    openings: dict[int, list[int] | None] = dict.fromkeys(lengths)
    if grams.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        for n in lengths:
            known = grams.where(F.col("length") == n).select(opening(F.col("gram"), F.lit(1), n).alias("hash")).distinct()
            pairs = [r.hash for r in known.limit(MAX_OPENINGS + 1).collect()]
            openings[n] = pairs if len(pairs) <= MAX_OPENINGS else None
        grams = F.broadcast(grams)
    hits = None
    for length in lengths:
        scanned = texts.select("id", "variant", F.explode(windows(F.col("words"), length, openings[length])).alias("at")).select("id", "variant", "at.*")
        met = scanned.join(grams.where(F.col("length") == length), "hash").where("found = gram")
        met = met.select("id", "variant", F.struct((F.col("start") - 1).alias("start"), (F.col("start") - 1 + length).alias("end")).alias("span"), "items")
        hits = met if hits is None else hits.union(met)
    if hits is None:
        return None
    return hits.groupBy("id", "variant").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple:
    return F.col(f"`{id_col}`").alias("id"), F.crc32(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("variant"), plain_words(F.col(f"`{text_col}`")).alias("words")


def without_benchmarks(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no window of a benchmark item, unchanged (see benchmark_hits)."""
    hits = _hits(docs.select(*_texts(docs, id_col, text_col)), items.select(F.col(f"`{item_col}`").cast("string").alias("item"), plain_words(F.col(f"`{item_text_col}`")).alias("words")), size)
    if hits is None:
        return docs
    hits = hits.select(F.col("id").alias("_hit_id"), F.col("variant").alias("_hit_variant"))
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("_hit_id")) & (F.crc32(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))) == F.col("_hit_variant"))
    return docs.join(hits, same, "left_anti")


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark windows in each document.

    A window is ``size`` consecutive words of an item, or the whole item if it has fewer
    words but not none. Returns one row per input row: ``id``, ``words`` (count), ``spans``
    (merged [start, end) word ranges under hits, from 0) and ``items`` (ids of the items
    hit, as sorted strings). Null texts have no words. Rows that share an id and a text get
    the same result."""
    texts = docs.select(*_texts(docs, id_col, text_col))
    hits = _hits(texts, items.select(F.col(f"`{item_col}`").cast("string").alias("item"), plain_words(F.col(f"`{item_text_col}`")).alias("words")), size)
    counted = texts.select("id", "variant", F.size("words").cast("bigint").alias("words"))
    none = "array<struct<start:int,end:int>>"
    if hits is None:
        return counted.select("id", "words", F.array().cast(none).alias("spans"), F.array().cast("array<string>").alias("items"))

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    hits = hits.withColumn("spans", F.aggregate("spans", F.array().cast(none), merge))
    return counted.alias("d").join(hits.alias("h"), F.col("d.id").eqNullSafe(F.col("h.id")) & (F.col("d.variant") == F.col("h.variant")), "left").select(
        "d.id", "d.words", F.coalesce("spans", F.array().cast(none)).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
