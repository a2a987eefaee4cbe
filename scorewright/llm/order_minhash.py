"""Near-duplicate documents by Order MinHash and banded alignment.

A text is its sequence of five-word shingles, each labelled with its occurrence number.
For each of several hash functions a sketch takes the few labelled shingles with the
smallest values and keeps them in text order, so it is shared by texts that agree in
content and in order. Texts that share a sketch are candidates; an alignment within a
band decides.

Comparing all texts of a large group of copies with each other would take the square of
its size. Its texts are compared with its *lead* instead, the one with the fewest shingles
of its own: that is the text closest to what the group has in common, and copies that share
no edit with each other can only be as similar as wanted if both are that close to it.
Copies that do share edits also share shingles which few texts hold. So where one sketch
leaves texts of several classes, they meet again by their rarest shingles, of which two
texts as similar as wanted always share one: all with all where few texts hold a shingle,
and by way of a lead where many do. That joins most of them, and texts that are in different
classes even then are compared with each other after all, so no link is left out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import BYTE_VALUES, PLAIN_WORDS, Stretches, mix, ragged, signed, text_blocks, word_hashes
from scorewright.llm.components import components
from scorewright.llm.repeats import keyed
from scorewright.llm.tables import written

SKETCHES = 16
PICKED = 3
SHINGLE = 5
NODE = "struct<doc:bigint,variant:int>"
#: A shingle that no more texts hold brings all of them together in pairs, one that more hold first brings each to their lead.
FEW = 16
#: Texts of larger groups meet in squares of about this width, so that a group is spread over many tasks.
SQUARE = 1024
#: Shingles are counted by the first bits of their hash; the counts only order them, so shared places do no harm.
COUNTED_BITS, CHUNK = 20, 1 << 14


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles of a block in text order, each document's first one, and the
    hash of each document's word sequence. A text of fewer words is one shingle."""
    words, first = word_hashes(data, offsets, PLAIN_WORDS)
    counts = np.diff(first)
    stretch = Stretches(words)
    size = np.minimum(counts, SHINGLE)
    number = np.where(counts > 0, counts - size + 1, 0)
    begins = np.concatenate([[0], np.cumsum(number)])
    doc = np.repeat(np.arange(len(counts)), number)
    at = np.arange(begins[-1]) - begins[doc] + first[doc]
    found = stretch(at, at + size[doc])
    order = np.lexsort((found, doc))
    new = np.r_[True, (found[order][1:] != found[order][:-1]) | (doc[order][1:] != doc[order][:-1])] if len(order) else np.zeros(0, bool)
    nth = np.zeros(len(order), np.uint64)
    if len(order):
        nth[order] = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return mix(found + nth * BYTE_VALUES[7]), begins, stretch(first[:-1], first[1:])


def sketched(found: np.ndarray, begins: np.ndarray, number: int = SKETCHES, picked: int = PICKED) -> np.ndarray:
    """One row of sketches per document (documents without shingles: meaningless)."""
    counts = np.diff(begins)
    doc = np.repeat(np.arange(len(counts)), counts)
    # Only values below this bound need sorting: about seven times as many as are picked.
    bound = np.where(counts > 7 * picked, (2.0**64 * 7 * picked / np.maximum(counts, 7 * picked + 1)), 2.0**64 - 2048).astype(np.uint64)[doc]
    out = np.zeros((len(counts), number), np.uint64)
    for j in range(number):
        values = found * mix(np.array([j + 1], np.uint64) * BYTE_VALUES[3]) | np.uint64(1)
        low = values <= bound
        few = np.bincount(doc[low], minlength=len(counts)) < np.minimum(counts, picked)
        at = np.flatnonzero(low | few[doc] if few.any() else low)
        order = at[np.lexsort((values[at], doc[at]))]
        own = doc[order]
        starts = np.searchsorted(own, np.arange(len(counts)))
        least = np.sort(order[np.arange(len(order)) - starts[own] < picked])
        edges = np.searchsorted(doc[least], np.arange(len(counts) + 1))
        out[:, j] = Stretches(found[least])(edges[:-1], edges[1:]) + np.uint64(j)
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            found, begins, whole = shingles(data, offsets)
            counts = np.diff(begins)
            table = sketched(found, begins)[counts > 0]
            lists = ragged(signed(table.reshape(-1)), np.where(counts > 0, SKETCHES, 0))
            check = Stretches(mix(found))(begins[:-1], begins[1:])
            yield pa.record_batch([rows.column("doc"), rows.column("variant"), pa.array(counts), pa.array(signed(whole)), pa.array(signed(check)), lists], names=["doc", "variant", "shingles", "copy", "check", "sketches"])


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared labelled shingles in the same order, over all shingles of both texts.

    Two texts this similar differ by few insertions, so only pairs within a band of that
    width around the diagonal are aligned. Labels make shingles unique: the alignment is
    the longest increasing run of positions."""
    band = (len(a) + len(b)) * (1 - least) / (1 + least)
    order = np.argsort(b)
    at = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    near = (b[at] == a) & (np.abs(at - np.arange(len(a))) <= band)
    tails: list[int] = []
    for x in at[near].tolist():
        if not tails or x > tails[-1]:
            tails.append(x)
        else:
            tails[bisect_left(tails, x)] = x
    return len(tails) / (len(a) + len(b) - len(tails))


def align(least: float):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                one, at, _ = shingles(data, offsets)
                for _, other, offsets_ in text_blocks(rows, "other", 1 << 62):
                    two, to, _ = shingles(other, offsets_)
                    score = [aligned(one[at[i] : at[i + 1]], two[to[i] : to[i + 1]], least) for i in range(rows.num_rows)]
                    yield pa.record_batch([rows.column("a"), rows.column("b"), pa.array(score, pa.float64())], names=["a", "b", "similarity"])

    return pairs


def counted(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a partition fall to each place, in chunks."""
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    for batch in batches:
        for _, data, offsets in text_blocks(batch):
            counts += np.bincount(counted(shingles(data, offsets)[0]), minlength=len(counts))
    chunks = np.flatnonzero(counts.reshape(-1, CHUNK).any(axis=1))
    yield pa.record_batch([pa.array(chunks.astype(np.int32)), ragged(counts.reshape(-1, CHUNK)[chunks].reshape(-1), np.full(len(chunks), CHUNK))], names=["chunk", "counts"])


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
            sums[chunk] = sums.get(chunk, 0) + counts.values.to_numpy()
    for chunk, counts in sums.items():
        yield pa.record_batch([pa.array([chunk], pa.int32()), ragged(counts, np.array([CHUNK]))], names=["chunk", "counts"])


def frequencies(texts: DataFrame) -> np.ndarray:
    """Binary digits of the number of shingles at each place, over all texts."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "chunk int, counts array<bigint>"
    digits = np.zeros(1 << COUNTED_BITS, np.uint8).reshape(-1, CHUNK)
    for row in texts.select("text").mapInArrow(tally, kind).repartition(parts, "chunk").mapInArrow(add_up, kind).toLocalIterator():
        digits[row.chunk] = np.frexp(np.array(row.counts, float))[1]
    return digits.reshape(-1)


def own_shingles(digits: np.ndarray):
    """How many shingles a text has for itself: one that n texts hold counts as one nth."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                found, begins, _ = shingles(data, offsets)
                sums = np.concatenate([[0], np.cumsum(0.5 ** np.maximum(digits[counted(found)].astype(float) - 1, 0))])
                yield pa.record_batch([rows.column("node"), pa.array(np.round(sums[begins[1:]] - sums[begins[:-1]], 3))], names=["node", "own"])

    return weigh


def rarest(digits: np.ndarray, least: float):
    """The rarest shingles of each text: so many that a text as similar as ``least`` has one of them.

    ``short``: enough to be found by texts that are no shorter. Shingles that occur once are left out."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                found, begins, _ = shingles(data, offsets)
                counts = np.diff(begins)
                doc = np.repeat(np.arange(len(counts)), counts)
                often = digits[counted(found)]
                order = np.lexsort((found, often, doc))
                found, often, place, size = found[order], often[order], np.arange(len(doc)) - begins[doc], counts[doc]
                needed = lambda share: size - np.ceil(share * size - 1e-6) + 1
                at = np.flatnonzero((place < needed(least)) & (often > 1))
                short = place < needed(2 * least / (1 + least))
                yield pa.record_batch([*(rows.column(k).take(pa.array(doc[at])) for k in ("own", "node", "root")), pa.array(size[at]), pa.array(signed(found[at])), pa.array(place[at]), pa.array(short[at])], names=["own", "node", "root", "shingles", "shingle", "place", "short"])

    return marks


def possible_pairs(marks: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts of different classes that may be as similar as ``least``, going by a
    rare shingle that both hold and by their shingle counts. Where many texts hold a shingle,
    these are only the pairs with a lead: ``other_pairs`` gives the rest.

    marks: the rarest shingles of each text."""
    held = marks.groupBy("shingle").agg(F.count("*").alias("n"), F.min(F.struct("own", "node", "root", "shingles", "place")).alias("lead")).where("n > 1")
    text = F.struct("shingles", "node", "root", "place")
    few = marks.join(held.where(F.col("n") <= FEW).select("shingle"), "shingle")
    together = few.where("short").select("shingle", text.alias("x")).join(few.select("shingle", text.alias("y")), "shingle").where(F.struct("x.shingles", "x.node") < F.struct("y.shingles", "y.node"))
    led = marks.join(held.where(F.col("n") > FEW), "shingle").select("shingle", text.alias("x"), F.struct("lead.shingles", "lead.node", "lead.root", "lead.place").alias("y"))
    low, high = F.least("x.shingles", "y.shingles"), F.greatest("x.shingles", "y.shingles")
    # Shared shingles before this one and after it are no more than either text has there.
    shared = F.least("x.place", "y.place") + F.least(F.col("x.shingles") - F.col("x.place"), F.col("y.shingles") - F.col("y.place"))
    met = together.unionByName(led).where((F.col("x.root") != F.col("y.root")) & (low >= F.lit(least) * high) & (shared >= F.lit(least / (1 + least)) * (low + high) - 1e-6))
    return met.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def other_pairs(marks: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) that may be as similar as ``least`` among the texts that share a rare
    shingle with many others and are still of different classes.

    links: the class b of each text a that has one by now. Of each such pair, one text at least
    is outside the largest class under the shingle, so only those are paired with all."""
    placed = marks.join(links.toDF("node", "now"), "node", "left").withColumn("root", F.coalesce("now", "node"))
    sizes = placed.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    held = sizes.groupBy("shingle").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest")).where((F.col("n") > FEW) & (F.col("n") > F.col("largest.n")))
    many = placed.join(held, "shingle").withColumn("outside", F.col("root") != F.col("largest.root"))
    rows, columns = F.ceil((F.col("n") - F.col("largest.n")) / SQUARE), F.ceil(F.col("n") / SQUARE)
    text = F.struct("shingles", "node", "root", "place", "outside")
    one_of = lambda number: F.pmod(F.xxhash64("node"), number)
    each_of = lambda number: F.explode(F.sequence(F.lit(0).cast("bigint"), number - 1))
    some = many.where("outside").select("shingle", text.alias("x"), one_of(rows).alias("row"), each_of(columns).alias("column"))
    every = many.select("shingle", text.alias("y"), one_of(columns).alias("column"), each_of(rows).alias("row"))
    # At the first shingle that two texts share, all others that they share come later in both.
    shared = F.least(F.col("x.shingles") - F.col("x.place"), F.col("y.shingles") - F.col("y.place"))
    enough = shared >= F.lit(least / (1 + least)) * (F.col("x.shingles") + F.col("y.shingles")) - 1e-6
    once = ~F.col("y.outside") | (F.col("x.node") > F.col("y.node"))
    met = some.join(every, ["shingle", "row", "column"]).where((F.col("x.root") != F.col("y.root")) & once & enough)
    return met.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near-duplicates of every document.

    Texts are linked if at least ``least`` of their labelled five-word shingles align;
    classes are the connected components. Words are compared without case and ASCII
    punctuation; texts with equal word sequences are copies. Returns one row per
    (doc, variant): ``doc`` (the id; null ids as the largest number), ``variant`` (tells
    different texts under one id apart), ``class_id`` (smallest id of the class) and
    ``first`` (whether this is the document that stands for the class). A text without
    words is a class of its own.

    Texts that share a sketch are compared with their lead, then with one of the first and of
    the last class. Where that leaves several classes under one sketch, its texts are compared
    by way of their rarest shingles (see above). An empty table gives no rows."""
    node = F.struct("doc", "variant").alias("node")
    texts = keyed(docs, id_col, text_col).select("doc", "variant", "text")
    sketches = written(texts.mapInArrow(sketch, "doc bigint, variant int, shingles bigint, copy bigint, check bigint, sketches array<bigint>"))
    same = ["shingles", "copy", "check"]
    distinct = sketches.where("shingles > 0").groupBy(*same).agg(F.min(F.struct("doc", "variant", "sketches")).alias("one"))
    member = distinct.select(F.struct("one.doc", "one.variant").alias("node"), "shingles", F.explode("one.sketches").alias("sketch"))
    several = member.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    member = written(member.join(several, "sketch").select("sketch", "node", "shingles"))
    texts = written(texts.select(node, "text").join(member.select("node").distinct(), "node").dropDuplicates(["node"]))
    digits = frequencies(texts)
    own = written(texts.mapInArrow(own_shingles(digits), f"node {NODE}, own double"))
    ranked = member.join(own, "node").groupBy("sketch").agg(F.min(F.struct("own", "node", "shingles")).alias("lead"))
    member = written(member.join(ranked, "sketch"))

    def alike(x: str, y: Column | str) -> Column:
        return F.least(x, y) >= F.lit(least) * F.greatest(x, y)

    def compared(pairs: DataFrame) -> DataFrame:
        ends = texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
        return written(pairs.join(texts.withColumnRenamed("node", "a"), "a").join(ends, "b").select("a", "b", "text", "other").mapInArrow(
            align(least), f"a {NODE}, b {NODE}, similarity double").where(F.col("similarity") >= least).select("a", "b"))

    # Most texts settle with the best of their leads; the others follow only where that left several classes.
    tried = written(member.where((F.col("node") != F.col("lead.node")) & alike("shingles", "lead.shingles")).groupBy("node").agg(F.min("lead").alias("lead")).select(
        F.greatest("node", "lead.node").alias("a"), F.least("node", "lead.node").alias("b")).distinct())
    links = components(compared(tried))

    def unsettled() -> DataFrame:
        """Texts under sketches of several classes, with a text of the first and of the last class."""
        own = F.struct(F.coalesce("root", "node").alias("root"), "node", "shingles").alias("own")
        placed = member.join(links.toDF("node", "root"), "node", "left").select("sketch", own)
        return placed.join(placed.groupBy("sketch").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low.root != high.root"), "sketch")

    # Joins most of a large group of near copies, so that few pairs are left between its classes.
    leads = F.filter(F.array("low", "high"), lambda x: (x["root"] != F.col("own.root")) & alike("own.shingles", x["shingles"]))
    pairs = unsettled().select("own", F.explode(leads).alias("lead")).select(F.greatest("own.node", "lead.node").alias("a"), F.least("own.node", "lead.node").alias("b"))
    pairs = written(pairs.distinct().join(tried, ["a", "b"], "left_anti"))
    links, tried = components(links.union(compared(pairs))), tried.union(pairs)

    left = texts.join(own, "node").join(unsettled().select("own.node", "own.root").distinct(), "node")
    marks = written(left.mapInArrow(rarest(digits, least), f"own double, node {NODE}, root {NODE}, shingles bigint, shingle bigint, place bigint, short boolean"))
    pairs = written(possible_pairs(marks, least).join(tried, ["a", "b"], "left_anti"))
    links, tried = components(links.union(compared(pairs))), tried.union(pairs)
    found = compared(written(other_pairs(marks, links, least).join(tried, ["a", "b"], "left_anti")))
    roots = components(links.union(found)).toDF("node", "root")
    ranked = distinct.select(*same, F.struct("one.doc", "one.variant").alias("node")).join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("root"))
    return sketches.select("doc", "variant", *same).join(ranked, same, "left").select(
        "doc", "variant", F.coalesce("root.doc", "doc").alias("class_id"), F.coalesce(F.col("root") == F.struct("doc", "variant"), F.lit(True)).alias("first"))


def keep_one_of_each_class(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stand for their class of near-duplicates, with all their columns."""
    first = near_duplicate_classes(docs, least, id_col, text_col).where("first").select("doc", "variant").distinct()
    kept = keyed(docs, id_col, text_col).join(first, ["doc", "variant"]).dropDuplicates(["doc", "variant"])
    return kept.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


