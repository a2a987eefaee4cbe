"""Removing word passages that an earlier document has (substring dedup by difference cover).

A difference cover of period P is a small set of residues such that, for any two
positions, some shift below P brings both onto it. Hashing a short word window only at
positions on the cover (6 of 31) is therefore enough: two documents that share a passage
of at least ``width`` words share an aligned anchor within its first P words.

Anchors then extend to the whole windows that hold them. Where everything around two
anchors agrees, all those windows are settled at once; only windows near an edit or the
end of a passage are hashed and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import SPACED_WORDS, Stretches, signed, word_hashes
from scorewright.llm.repeats import by_document, covered, keyed, matched_runs, run_lists

PERIOD = 31
#: A perfect difference set: every shift from 1 to 30 is the difference of two of its residues.
COVER = (0, 1, 3, 8, 12, 18)


def runs_of(rows: pa.RecordBatch, doc: np.ndarray, anchor: np.ndarray, content: np.ndarray, start: np.ndarray, length: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "anchor": signed(anchor), "content": signed(content & ~np.uint64(1)), "doc": rows.column("doc").to_numpy()[doc],
        "variant": rows.column("variant").to_numpy()[doc], "start": start.astype(np.int32), "length": length.astype(np.int32),
    }


def cover_runs(width: int):
    """For each anchor on the cover: all windows that hold it."""
    reach = width - PERIOD + 1  # words in an anchor

    def find(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        words, first = word_hashes(data, offsets, SPACED_WORDS)
        counts = np.diff(first)
        doc = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(words)) - first[doc]
        on_cover = np.isin(np.arange(PERIOD), COVER)
        at = np.flatnonzero(on_cover[place % PERIOD] & (place + reach <= counts[doc]) & (counts[doc] >= width))
        doc, place = doc[at], place[at]
        start, last = np.maximum(0, place - PERIOD + 1), np.minimum(place, counts[doc] - width)
        stretch = Stretches(words)
        content = stretch(first[doc] + start, first[doc] + last + width) + (place - start).astype(np.uint64) * np.uint64(2)
        return runs_of(rows, doc, stretch(at, at + reach), content, start, last - start + 1)

    return find


def window_runs(width: int):
    """Single windows of the runs left open (column runs)."""

    def find(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        words, first = word_hashes(data, offsets, SPACED_WORDS)
        doc, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (s, n, _, opened) in enumerate(run_lists(rows.column("runs"))):
            a, b = covered(s[opened], n[opened], 1)
            start += [np.arange(x, y) for x, y in zip(a, b, strict=True)]
            doc.append(np.full(int((b - a).sum()), i))
        doc, start = np.concatenate(doc), np.concatenate(start)
        window = Stretches(words)(first[doc] + start, first[doc] + start + width)
        return runs_of(rows, doc, window, window, start, np.ones(len(doc)))

    return find


def without_words(width: int, names: list[str]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, words, removed = [], [], []
            for text, (s1, n1, _, o1), (s2, n2, _, _) in zip(batch.column("text"), run_lists(batch.column("runs")), run_lists(batch.column("more")), strict=True):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                words.append(len(found))
                a, b = covered(np.r_[s1[~o1], s2], np.r_[n1[~o1], n2], width)
                for x, y in zip(a[::-1].tolist(), b[::-1].tolist(), strict=True):
                    del found[x:y]
                removed.append(words[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.record_batch([batch.column("row"), batch.column("text"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())], names=names)

    return remove


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every word under a ``width``-word window that also starts in a document
    with a smaller id.

    Words stand between white space and are compared unchanged; all windows are judged on
    the texts as given. Returns one row per input row: ``row`` (the other columns of
    docs), ``text`` (as given), ``kept`` (remaining words, joined by one space), ``words``
    (in the text) and ``removed`` (words taken out). Null texts have no words; rows
    without an id come last; rows that share an id never count as earlier than each other.
    Texts shorter than a window never match."""
    if width <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    texts = keyed(docs, id_col, text_col)
    found = matched_runs(texts.select("doc", "variant", "text"), cover_runs(width), across=True)
    dealt = texts.join(by_document(found, "runs"), ["doc", "variant"], "left")
    opened = dealt.where(F.exists("runs", lambda r: r["anchor"].isNotNull()))  # all columns: the shuffled texts are reused below
    extended = matched_runs(opened, window_runs(width), across=True)
    kind = texts.schema["row"].dataType.simpleString()
    return dealt.join(by_document(extended, "more"), ["doc", "variant"], "left").select("text", "row", "runs", "more").mapInArrow(
        without_words(width, ["row", "text", "kept", "words", "removed"]), f"row {kind}, text string, kept string, words bigint, removed bigint"
    )
