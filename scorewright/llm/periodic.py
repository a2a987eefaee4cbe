"""Finding periodic runs: stretches of words that repeat one phrase over and over.

A run of period q that goes through its phrase at least three times holds each of its
words at least three times. That allows a cheap first step, *frequency splitting*: a word
that occurs less than three times within its segment cannot lie in a run, so it splits
the segment in two, within which other words may now be too rare. Prose falls apart in
two or three rounds; what survives is scanned for equal words a fixed lag apart.

The scan does not try every lag at every place. For lags from b to 2b - 1 it compares the
b words at every b-th place with the b words each such lag later: every run of such a
period holds one of these places in its first b words. A match is then followed in both
directions to the ends of its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import SPACED_WORDS, Stretches, mix, ragged, text_blocks, word_hashes

MIN_WORDS = 24
MIN_PERIODS = 3
#: Splitting only saves work: segments that still fall apart after so many rounds are scanned as they are.
ROUNDS = 64
RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def frequent_stretches(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places of the words that may lie in a run, ascending. Stretches of neighbouring
    places within one document are the surviving segments."""
    word = np.unique(words, return_inverse=True)[1]
    at, segment, settled = np.arange(len(words)), doc, []
    for _ in range(ROUNDS):
        _, pair, number = np.unique(segment * (len(words) + 1) + word[at], return_inverse=True, return_counts=True)
        common = number[pair] >= MIN_PERIODS
        broken = np.zeros(segment.max(initial=0) + 1, bool)
        broken[segment[~common]] = True
        settled.append(at[~broken[segment]])
        left = common & broken[segment]
        at, segment = at[left], segment[left]
        if not len(at):
            break
        segment = np.cumsum(np.r_[True, (np.diff(at) > 1) | (np.diff(segment) > 0)]) - 1
        wide = np.bincount(segment)[segment] >= MIN_WORDS
        at, segment = at[wide], segment[wide]
    return np.sort(np.concatenate([*settled, at]))


def agreement(stretch: Stretches, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from a on (``back``: before a) equal those from b on, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        same = stretch(a - mid, a) == stretch(b - mid, b) if back else stretch(a, a + mid) == stretch(b, b + mid)
        low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
    return low


def lag_scan(values: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a sequence of word hashes, in
    which no run is longer than ``longest``."""
    stretch, n = Stretches(values), len(values)
    found = [np.zeros((0, 3), np.int64)]
    step = 1
    while MIN_PERIODS * step <= longest:
        window = stretch(np.arange(n - step + 1), np.arange(step, n + 1))
        rows = -(-len(window) // step)
        later = np.zeros((rows + 1) * step, np.uint64)
        later[: len(window)] = window
        row, column = np.nonzero(later[step:].reshape(rows, step) == window[::step, None])
        at, lag = row * step, column + step
        fits = at + 2 * lag <= n
        at, lag = at[fits], lag[fits]
        # A run agrees with itself over a whole period from here on, and an anchor further back has not met it.
        fits = stretch(at, at + lag) == stretch(at + lag, at + 2 * lag)
        before = np.maximum(at - step, 0)
        fits &= (at < step) | (stretch(before, at) != stretch(before + lag, at + lag))
        at, lag = at[fits], lag[fits]
        start = at - agreement(stretch, at, at + lag, np.minimum(at, step), back=True)
        end = at + lag + agreement(stretch, at, at + lag, n - at - lag)
        found.append(np.stack([start, end - start, lag], axis=1))
        step *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The multiples of a run's period cover the same words: the smallest counts.
    new = np.r_[True, (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0)][: len(runs)]
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def runs_of_block(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start (word number in it), length and period of all runs of a block of documents."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = frequent_stretches(words, doc)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    segment = np.cumsum(np.r_[False, (np.diff(at) > 1) | (np.diff(doc[at]) > 0)])
    # One sequence with a value of its own between segments, so that no run crosses from one to the next.
    values = mix(np.arange(1, len(at) + segment[-1] + 1, dtype=np.uint64))
    place = np.arange(len(at)) + segment
    values[place] = words[at]
    start, length, period = lag_scan(values, int(np.bincount(segment).max()))
    start = at[np.searchsorted(place, start)]
    return doc[start], start - first[doc[start]], length, period


def without_repeats(text: pa.Scalar, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words of a text outside all repetitions, joined by one space."""
    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
    if len(start):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        words = [w for w, d in zip(words, np.cumsum(dropped).tolist(), strict=False) if not d]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All periodic runs of every text, and the text with each phrase said once.

    Words stand between white space and are compared unchanged. A run is a stretch of at
    least 24 words that goes through its phrase of ``period`` words (the smallest that
    fits) at least three times and that no neighbouring word continues. Runs may overlap.
    Returns one row per input row: ``row`` (the other columns of docs), ``words`` (in the
    text), ``runs`` (start, length, period; by start, then period) and ``kept`` (the words
    that no run holds after its first phrase, joined by one space). Null and empty texts
    have no words and no runs; repeated rows are treated alike; an empty table gives none.
    A row's result depends on its text alone, so nothing is shuffled."""
    rest = F.struct(F.lit(None).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    texts = docs.select(rest.alias("row"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["row"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                words, first = word_hashes(data, offsets, SPACED_WORDS)
                first = np.append(first[:-1], len(words))
                doc, *run = runs_of_block(words, first)
                ends = np.searchsorted(doc, np.arange(rows.num_rows + 1))
                lists = [ragged(x, np.diff(ends)) for x in run]
                runs = pa.ListArray.from_arrays(lists[0].offsets, pa.StructArray.from_arrays([x.values for x in lists], ["start", "length", "period"]))
                kept = [without_repeats(t, *(x[a:b] for x in run)) for t, a, b in zip(rows.column("text"), ends[:-1], ends[1:], strict=True)]
                yield pa.record_batch([rows.column("row"), pa.array(np.diff(first)), runs, pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "words", "runs", "kept"])

    return texts.mapInArrow(find, f"row {kind}, words bigint, runs {RUN}, kept string")
