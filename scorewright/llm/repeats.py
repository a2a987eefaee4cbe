"""Finding fixed-width windows that occur again, across all documents.

A text of n units (bytes or words) has a window at each start. Comparing every
window with every other would shuffle the text many times over, so windows travel
in *runs*: consecutive windows that hold one shared anchor. A run is known by two
hashes: that of its anchor (equal windows always have a run with the same anchor)
and that of everything its windows cover.

* Runs that agree in both hashes hold the same windows: all but the earliest are
  repeats, and no text needs to travel.
* Runs that share only the anchor may still have some windows in common. They are
  *open*: the caller compares their windows one by one.

Runs meet by anchor in packed rows (one row per block of text and bucket). Each
block first settles what repeats within itself and sends only the earliest run of
every kind, so an anchor that occurs in a third of all documents reaches its task
once per block and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import ragged, text_blocks

#: Columns of a run: anchor and content hash, document (id, variant), first window, windows.
FIELDS = {"anchor": np.int64, "content": np.int64, "doc": np.int64, "variant": np.int32, "start": np.int32, "length": np.int32}
PACKED = "bucket int, " + ", ".join(f"{k} array<{'bigint' if v is np.int64 else 'int'}>" for k, v in FIELDS.items())
RUNS = "doc bigint, variant int, start int, length int, anchor bigint"
LAST = (1 << 63) - 1

Runs = dict[str, np.ndarray]
Finder = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Runs]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as (doc, variant, text, row): ``doc`` is the id (null ids come last),
    ``variant`` tells apart different texts under one id, ``row`` holds all columns."""
    return docs.select(
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST)).alias("doc"),
        (F.crc32(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))) - F.lit(1 << 31)).cast("int").alias("variant"),
        F.col(f"`{text_col}`").alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"),
    )


def settle(runs: Runs, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Masks over the runs: which repeat an earlier one as a whole, and which of the
    others share their anchor with a different run. ``across``: only a run of a
    smaller document counts as earlier."""
    order = np.argsort(runs["anchor"], kind="stable")
    anchor = runs["anchor"][order]
    same = np.zeros(len(anchor) + 1, bool)
    np.equal(anchor[1:], anchor[:-1], out=same[1:-1])
    order = order[same[1:] | same[:-1]]
    repeated, opened = np.zeros(len(anchor), bool), np.zeros(len(anchor), bool)
    if not len(order):
        return repeated, opened
    order = order[np.lexsort([runs[k][order] for k in ("start", "variant", "doc", "content", "anchor")])]
    anchor, content, doc, variant, start = (runs[k][order] for k in ("anchor", "content", "doc", "variant", "start"))
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new = new_anchor | np.r_[True, content[1:] != content[:-1]]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = doc > doc[first]
    if not across:
        later |= (variant != variant[first]) | (start != start[first])
    repeated[order[later]] = True
    group = np.cumsum(new_anchor) - 1
    kinds = np.bincount(group, new)
    opened[order[~later & (kinds[group] > 1)]] = True
    return repeated, opened


def pick(runs: Runs, mask: np.ndarray) -> Runs:
    return {k: v[mask] for k, v in runs.items()}


def joined_up(runs: Runs) -> Runs:
    """Runs of one document that follow each other without a gap, as one run."""
    order = np.lexsort([runs[k] for k in ("start", "variant", "doc")])
    r = pick(runs, order)
    if not len(order):
        return r
    ends = r["start"] + r["length"]
    new = np.r_[True, (r["doc"][1:] != r["doc"][:-1]) | (r["variant"][1:] != r["variant"][:-1]) | (r["start"][1:] > ends[:-1])]
    at = np.flatnonzero(new)
    return pick(r, at) | {"length": (np.maximum.reduceat(ends, at) - r["start"][at]).astype(np.int32)}


def packed(runs: Runs, buckets: int) -> pa.RecordBatch:
    """One row per bucket of the anchor."""
    bucket = runs["anchor"].view(np.uint64) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    counts = np.bincount(bucket.astype(np.int64), minlength=buckets)
    full = np.flatnonzero(counts)
    return pa.record_batch([pa.array(full.astype(np.int32)), *(ragged(runs[k][order].astype(t), counts[full]) for k, t in FIELDS.items())], names=["bucket", *FIELDS])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Runs:
    rows = [{k: b.column(k).flatten().to_numpy(zero_copy_only=False) for k in FIELDS} for b in batches]
    return {k: np.concatenate([np.zeros(0, t), *(r[k] for r in rows)]) for k, t in FIELDS.items()}


def flat(runs: Runs, opened: bool) -> pa.RecordBatch:
    anchor = pa.array(runs["anchor"]) if opened else pa.nulls(len(runs["anchor"]), pa.int64())
    return pa.record_batch([*(pa.array(runs[k]) for k in ("doc", "variant", "start", "length")), anchor], names=["doc", "variant", "start", "length", "anchor"])


def matched_runs(docs: DataFrame, find: Finder, across: bool, crowd: int = 0) -> DataFrame:
    """Runs that repeat as a whole (anchor null) and runs left open (with their anchor).

    docs: columns doc, variant, text and whatever else ``find`` reads to list the
    runs of a block of texts. A run that may repeat itself has an odd content hash, all
    others an even one: such a run stays open even alone. With ``crowd``, the last bit of
    an open run's anchor tells whether more than so many open runs share the anchor."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                runs = find(rows, data, offsets)
                if len(runs["anchor"]):
                    repeated, _ = settle(runs, across)
                    yield packed(pick(runs, ~repeated), buckets)
                    if repeated.any():  # settled here: only passes through, with no anchor to meet others by
                        done = joined_up(pick(runs, repeated))
                        at = np.zeros(len(done["doc"]), np.int64) + int(done["doc"][0] % buckets)
                        yield packed(done | {"anchor": at, "content": at, "length": -done["length"]}, buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = unpacked(batches)
        through = runs["length"] < 0
        done = pick(runs, through)
        yield flat(done | {"length": -done["length"]}, opened=False)
        runs = pick(runs, ~through)
        repeated, opened = settle(runs, across)
        yield flat(joined_up(pick(runs, repeated)), opened=False)
        left = pick(runs, opened | (~repeated & (runs["content"] & 1 == 1)))
        if crowd:
            _, at, number = np.unique(left["anchor"], return_inverse=True, return_counts=True)
            left["anchor"] = left["anchor"] & ~1 | (number[at] > crowd)
        yield flat(left, opened=True)

    return docs.mapInArrow(send, PACKED).repartition(parts, "bucket").mapInArrow(meet, RUNS)


def by_document(runs: DataFrame, name: str) -> DataFrame:
    """The runs of each document as one list column."""
    return runs.groupBy("doc", "variant").agg(F.collect_list(F.struct("start", "length", "anchor")).alias(name))


def run_lists(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per document: starts, lengths, anchors and whether each run is open."""
    offsets, flat_ = column.offsets.to_numpy(), column.values
    start, length, anchor = (flat_.field(i) for i in range(3))
    opened = anchor.is_valid().to_numpy(zero_copy_only=False)
    start, length, anchor = start.to_numpy(), length.to_numpy(), anchor.fill_null(0).to_numpy()
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        at = slice(offsets[i], offsets[i + 1] if valid[i] else offsets[i])
        yield start[at], length[at], anchor[at], opened[at]


def covered(starts: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal stretches [from, to) that the windows of these runs cover."""
    order = np.argsort(starts, kind="stable")
    a, b = starts[order].astype(np.int64), (starts + lengths)[order].astype(np.int64) + width - 1
    if not len(a):
        return a, b
    b = np.maximum.accumulate(b)
    new = np.r_[True, a[1:] > b[:-1]]
    return a[new], b[np.r_[np.flatnonzero(new)[1:] - 1, len(a) - 1]]


