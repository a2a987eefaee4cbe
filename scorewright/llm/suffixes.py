"""Removing byte strings that occurred before (exact substring dedup by suffix sorting).

Every 100-byte window is a suffix cut to 100 bytes; equal suffixes are neighbours in
suffix order. Sorting all suffixes of a corpus in one order would move each byte a
hundred times, so suffixes are first dealt out by the smallest 32-byte hash inside
their window (equal windows agree on it), and stretches that are equal as a whole are
settled by hash (see ``repeats``). The text of the rest is cut out and its suffixes are
sorted deep-shallow:

* shallow: multikey quicksort whose characters are eight bytes wide, to a fixed depth;
* deep: groups that still agree there are ordered by blind tries: each node compares
  its members with one leaf and branches by the first difference only.

A phrase in very many texts, each time with other text around it, would bring all of them
to one task. The windows around such a phrase are dealt out one by one, by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import BYTE_VALUES, Stretches, mix, signed
from scorewright.llm.repeats import by_document, covered, keyed, matched_runs, run_lists

GRAM = 32
SHALLOW = 24
SORT_BYTES = 1 << 20
#: Open runs that may meet in one task by their anchor.
CROWD = 5000


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[: len(h) - (width - size)], h[width - size :])


def holds_twice(h: np.ndarray, low: np.ndarray, starts: np.ndarray, ends: np.ndarray, reach: int) -> np.ndarray:
    """Whether a run's smallest hash occurs twice in it, as in periodic text."""
    # A place is the smallest of some window if the largest of those windows' minima is its own hash.
    padded = np.r_[np.zeros(reach - 1, np.uint64), low, np.zeros(reach - 1, np.uint64)]
    places = np.flatnonzero(~sliding_min(~padded, reach) == h)
    known, rank = np.unique(h[places], return_inverse=True)
    keys = np.sort(rank * len(h) + places)
    base = np.searchsorted(known, low[starts]) * len(h)
    return np.searchsorted(keys, base + np.minimum(ends + reach - 1, len(h))) - np.searchsorted(keys, base + starts) > 1


def byte_runs(width: int):
    """Lists the runs of windows that share their smallest 32-byte hash."""

    def find(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        values = BYTE_VALUES[data]
        h, size = values, 1
        while size < GRAM:
            h = h[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + h[size:]
            size *= 2
        n = len(data) - width + 1
        if n <= 0:
            low, fits = np.zeros(0, np.uint64), np.zeros(0, bool)
        else:
            h = mix(h)
            low = sliding_min(h, width - GRAM + 1)
            fits = np.ones(len(data) + width, bool)
            for back in range(1, width):
                fits[offsets[1:] - back] = False  # a window here would run into the next text
            fits = fits[:n]
        new = np.r_[True, low[1:] != low[:-1]] if n > 0 else fits
        if n > 0:
            new[1:] |= fits[1:] != fits[:-1]
            begins = offsets[:-1][offsets[:-1] < n]
            new[begins] = True
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(low)][: len(starts)]
        starts, ends = starts[fits[starts]], ends[fits[starts]]
        at = np.searchsorted(offsets, starts, side="right") - 1
        twice = holds_twice(h, low, starts, ends, width - GRAM + 1) if len(starts) else np.zeros(0, bool)
        return {
            "anchor": signed(low[starts]),
            "content": signed(Stretches(values)(starts, ends + width - 1) & ~np.uint64(1) | twice.astype(np.uint64)),
            "doc": rows.column("doc").to_numpy()[at], "variant": rows.column("variant").to_numpy()[at],
            "start": (starts - offsets[at]).astype(np.int32), "length": (ends - starts).astype(np.int32),
        }

    return find


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, width: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts``, each cut to ``width`` bytes, and for each
    place in that order whether its suffix equals the one before it. Bytes after the
    end of ``data`` count as 0."""
    padded = np.r_[data, np.zeros(width + 8, np.uint8)]
    wide = np.zeros(len(padded) - 7, np.uint64)  # eight bytes from each position, as one big-endian number
    for k in range(8):
        wide = (wide << np.uint64(8)) | padded[k : len(wide) + k]

    def character(members: np.ndarray, depth: int) -> np.ndarray:
        found = wide[starts[members] + depth]
        return found >> np.uint64(8 * (depth + 8 - width)) if depth + 8 > width else found

    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)  # of each place: the first place of its group
    open_ = np.arange(len(starts))  # places whose group has several members
    for depth in range(0, min(shallow, width), 8):
        char = character(order[open_], depth)
        by = np.lexsort((char, group[open_]))
        order[open_] = order[open_][by]
        char, own = char[by], group[open_][by]
        new = np.r_[True, (own[1:] != own[:-1]) | (char[1:] != char[:-1])]
        group[open_] = open_[np.flatnonzero(new)[np.cumsum(new) - 1]]
        several = np.r_[~new[1:], False] | ~new
        open_ = open_[several]
        if not len(open_):
            break
    agreed = np.full(len(open_), min(shallow, width))
    equal = np.zeros(len(starts), bool)
    while len(open_):  # one level of every blind trie at a time
        members, own = order[open_], group[open_]
        first = np.r_[True, own[1:] != own[:-1]]
        leaf = members[np.flatnonzero(first)[np.cumsum(first) - 1]]
        differs, side, char = np.full(len(open_), width), np.zeros(len(open_), np.int8), np.zeros(len(open_), np.uint64)
        rest = np.flatnonzero(~first)
        for depth in range(shallow, width, 8):
            rest = rest[agreed[rest] <= depth] if depth == shallow else rest
            mine, theirs = character(members[rest], depth), character(leaf[rest], depth)
            apart = mine != theirs
            at = rest[apart]
            differs[at], char[at], side[at] = depth, mine[apart], np.where(mine[apart] < theirs[apart], -1, 1)
            rest = rest[~apart]
            if not len(rest):
                break
        # in order: smaller ones, those that part first being smallest; equal ones; larger ones, the other way round
        by = np.lexsort((char, -side.astype(np.int64) * differs, side, own))
        order[open_] = members[by]
        own, side, differs, char = own[by], side[by], differs[by], char[by]
        new = np.r_[True, (own[1:] != own[:-1]) | (side[1:] != side[:-1]) | (differs[1:] != differs[:-1]) | (char[1:] != char[:-1])]
        group[open_] = open_[np.flatnonzero(new)[np.cumsum(new) - 1]]
        equal[open_] = ~new & (side == 0)
        more = (np.r_[~new[1:], False] | ~new) & (side != 0)
        open_, agreed = open_[more], np.full(int(more.sum()), shallow)
    return order, equal


def cut_runs(width: int):
    """The text under each open run whose anchor is not crowded, with the run's anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc", "variant", "start", "length", "piece"]
        for batch in batches:
            out: list[list] = [[] for _ in names]
            for doc, variant, text, runs in zip(batch.column("doc").to_pylist(), batch.column("variant").to_pylist(), batch.column("text"), run_lists(batch.column("runs")), strict=True):
                start, length, anchor, opened = (x.tolist() for x in runs)
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                for s, n, a, o in zip(start, length, anchor, opened, strict=True):
                    if o and not a & 1:
                        for column, x in zip(out, (a, doc, variant, s, n, data[s : s + n + width - 1]), strict=True):
                            column.append(x)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)], names=names)

    return cut


def crowded_windows(width: int):
    """Lists every window of the open runs with a crowded anchor as a run of its own."""

    def find(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        chosen = [(start[at], length[at]) for start, length, anchor, opened in run_lists(rows.column("runs")) for at in [opened & (anchor & 1 == 1)]]
        start, length = (np.concatenate(x).astype(np.int64) for x in zip(*chosen, strict=True))
        text = np.repeat(np.repeat(np.arange(len(chosen)), [len(x) for x, _ in chosen]), length)
        start = np.repeat(start - np.cumsum(length) + length, length) + np.arange(len(text))
        begin = offsets[text] + start
        hashed = signed(Stretches(BYTE_VALUES[data])(begin, begin + width) & ~np.uint64(1))
        return {
            "anchor": hashed, "content": hashed, "doc": rows.column("doc").to_numpy()[text], "variant": rows.column("variant").to_numpy()[text],
            "start": start.astype(np.int32), "length": np.ones(len(text), np.int32),
        }

    return find


def repeated_windows(rows: dict[str, np.ndarray], pieces: list[bytes], width: int) -> pa.RecordBatch:
    """Windows of these pieces that equal an earlier one, as runs."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    length, begin = rows["length"].astype(np.int64), np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), length)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    order, equal = sorted_suffixes(np.frombuffer(b"".join(pieces), np.uint8), begin[owner] + shift, width)
    several = np.r_[equal[1:], False] | equal if len(equal) else equal
    same, order = np.cumsum(~equal)[several], order[several]
    doc, variant, start = rows["doc"][owner[order]], rows["variant"][owner[order]], (rows["start"][owner] + shift)[order]
    by = np.lexsort((start, variant, doc, same))
    same, doc, variant, start = same[by], doc[by], variant[by], start[by]
    new = np.r_[True, same[1:] != same[:-1]] if len(same) else np.zeros(0, bool)
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(same) else np.zeros(0, np.int64)
    later = (doc != doc[first]) | (variant != variant[first]) | (start != start[first])
    doc, variant, start = doc[later], variant[later], start[later]
    by = np.lexsort((start, variant, doc))
    doc, variant, start = doc[by], variant[by], start[by]
    if len(doc):
        fresh = np.r_[True, (doc[1:] != doc[:-1]) | (variant[1:] != variant[:-1]) | (start[1:] > start[:-1] + 1)]
        at = np.flatnonzero(fresh)
        ends = start[np.r_[at[1:] - 1, len(start) - 1]] + 1
        doc, variant, start = doc[at], variant[at], start[at]
        runs = ends - start
    else:
        runs = start
    return pa.record_batch([pa.array(doc, pa.int64()), pa.array(variant, pa.int32()), pa.array(start.astype(np.int32)), pa.array(runs.astype(np.int32)), pa.nulls(len(doc), pa.int64())], names=["doc", "variant", "start", "length", "anchor"])


def compare_runs(width: int):
    """Sorts the suffixes of runs that share an anchor. Rows come sorted by anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settled(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            rows = {k: table.column(k).to_numpy() for k in ("doc", "variant", "start", "length")}
            return repeated_windows(rows, table.column("piece").to_pylist(), width)

        for batch in batches:
            anchor, sizes = batch.column("anchor").to_numpy(), np.cumsum(np.diff(batch.column("piece").offsets.to_numpy() if hasattr(batch.column("piece"), "offsets") else np.frombuffer(batch.column("piece").buffers()[1], np.int32)[batch.column("piece").offset :][: len(batch) + 1]))
            at = 0
            starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, int)
            if held and len(anchor) and held[-1].column("anchor")[-1].as_py() == anchor[0]:
                starts = starts[1:]
            for s in starts:  # a group of runs never parts
                if (sizes[s - 1] if s else 0) - (sizes[at - 1] if at else 0) + sum(x.nbytes for x in held) > SORT_BYTES:
                    yield settled([*held, batch.slice(at, s - at)])
                    held, at = [], s
            if at < len(anchor):
                held.append(batch.slice(at))
        if held:
            yield settled(held)

    return compare


def without_runs(width: int, names: list[str]):
    """Takes what the runs' windows cover out of each text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, (s1, n1, _, o1), (s2, n2, _, _) in zip(batch.column("text"), run_lists(batch.column("runs")), run_lists(batch.column("more")), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                a, b = covered(np.r_[s1[~o1], s2], np.r_[n1[~o1], n2], width)
                if len(a):
                    edges = zip([0, *b.tolist()], [*a.tolist(), len(data)], strict=True)
                    data = b"".join([data[x:y] for x, y in edges])
                kept.append(data)
                removed.append(int((b - a).sum()))
                spans.append([{"start": x, "end": y} for x, y in zip(a.tolist(), b.tolist(), strict=True)])
            yield pa.record_batch([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=names)

    return remove


def remove_repeated_bytes(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every byte under a ``width``-byte string that starts earlier too.

    Earlier: in a document with a smaller id, or before it in the same document; matches
    never cross documents and all are judged on the texts as given. Returns one row per
    input row: ``row`` (the other columns of docs), ``kept`` (remaining bytes), ``removed``
    (bytes taken out) and ``spans`` (their byte ranges). Null texts count as empty; rows
    without an id come last; different texts under one id are told apart by checksum, and
    a row repeated with the same id and text is the same document (it is no repeat of
    itself). Short texts never match."""
    texts = keyed(docs, id_col, text_col)
    found = matched_runs(texts.select("doc", "variant", "text"), byte_runs(width), across=False, crowd=CROWD)
    dealt = texts.join(by_document(found, "runs"), ["doc", "variant"], "left")
    pieces = dealt.where(F.exists("runs", lambda r: r["anchor"].isNotNull()))  # all columns: the shuffled texts are reused below
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    resolved = (
        pieces.mapInArrow(cut_runs(width), "anchor bigint, doc bigint, variant int, start int, length int, piece binary")
        .repartition(parts, "anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare_runs(width), found.schema)
    )
    crowded = pieces.where(F.exists("runs", lambda r: r["anchor"].bitwiseAND(F.lit(1)) == 1))
    resolved = resolved.union(matched_runs(crowded, crowded_windows(width), across=False))
    kind = texts.schema["row"].dataType.simpleString()
    return dealt.join(by_document(resolved, "more"), ["doc", "variant"], "left").select("text", "row", "runs", "more").mapInArrow(
        without_runs(width, ["row", "kept", "removed", "spans"]), f"row {kind}, kept binary, removed bigint, spans array<struct<start:bigint,end:bigint>>"
    )
