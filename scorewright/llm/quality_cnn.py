"""A byte-level convolutional network that tells good text from junk.

A text is read in overlapping chunks that cover all of it. In each chunk, learned filters
slide over the bytes; the strongest response of each filter is kept, and a weighted sum of
these gives the chunk's evidence. The mean over the chunks becomes one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import text_blocks

CHUNK, STEP = 512, 448
WIDTH, STRIDE, SIZE, FILTERS = 8, 2, 8, 32
ENOUGH = 128
#: Training texts of each label, and chunks taken from each, evenly spread over the text.
TEXTS_PER_LABEL = 1500
CHUNKS_PER_TEXT = 4


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of a block of texts, padded with zero bytes, and the number of each
    text's chunks. An empty text is one empty chunk."""
    sizes = np.diff(offsets)
    number = 1 + np.maximum(0, -(-(sizes - CHUNK) // STEP))
    text = np.repeat(np.arange(len(sizes)), number)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STEP
    begin = np.minimum(begin, np.maximum(sizes[text] - CHUNK, 0))  # the last chunk ends with the text
    at = begin[:, None] + np.arange(CHUNK)
    inside = at < sizes[text][:, None]
    padded = np.r_[data, np.uint8(0)]
    return np.where(inside, padded[np.minimum(at + offsets[text][:, None], len(data))], 0), number


@dataclass
class ByteNetwork:
    letters: np.ndarray  # 256 x SIZE: what each byte looks like
    filters: np.ndarray  # WIDTH * SIZE x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, seed: int) -> ByteNetwork:
        r = np.random.default_rng(seed)
        return cls(*(x.astype(np.float32) for x in (r.normal(0, 1, (256, SIZE)), r.normal(0, (WIDTH * SIZE) ** -0.5, (WIDTH * SIZE, FILTERS)), np.zeros(FILTERS), r.normal(0, FILTERS**-0.5, FILTERS), np.zeros(1))))

    @classmethod
    def undecided(cls) -> ByteNetwork:
        """A network that gives every text the same chance."""
        network = cls.new(seed=0)
        network.weights[:] = 0
        return network

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and its place."""
        seen = np.ascontiguousarray(self.letters[data]).reshape(len(data), -1)
        patches = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * SIZE, axis=1)[:, :: STRIDE * SIZE]
        found = (patches.reshape(-1, WIDTH * SIZE) @ self.filters).reshape(len(data), -1, FILTERS)
        place = found.argmax(axis=1) if len(data) <= 64 else None
        return np.maximum(found.max(axis=1) + self.bias, 0), place

    def evidence(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.float32), *(self.pooled(data[i : i + 128])[0] @ self.weights + self.offset for i in range(0, len(data), 128))])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text of a block. Texts of less than ENOUGH bytes
        say little either way: their evidence counts in proportion to their length."""
        parts, number = chunks(data, offsets)
        mean = np.add.reduceat(self.evidence(parts), np.cumsum(number) - number) / number * np.minimum(1, np.diff(offsets) / ENOUGH)
        return 1 / (1 + np.exp(-np.clip(mean.astype(np.float64), -30, 30)))

    def fit(self, data: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.004, seed: int = 1) -> ByteNetwork:
        """Adam on the logistic loss; labels weigh the same in total."""
        r, step = np.random.default_rng(seed), 0
        names = ("letters", "filters", "bias", "weights", "offset")
        first, second = ({k: np.zeros_like(getattr(self, k)) for k in names} for _ in range(2))
        share = np.clip(labels.mean(), 0.01, 0.99)
        worth = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        for epoch in range(epochs):
            order = r.permutation(len(data))
            for i in range(0, len(order), 64):
                at, step = order[i : i + 64], step + 1
                x = data[at]
                pooled, place = self.pooled(x)
                p = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))
                wrong = ((p - labels[at]) * worth[at] / len(at)).astype(np.float32)
                back = wrong[:, None] * self.weights * (pooled > 0)  # only the strongest place of each filter learns
                seen = x[np.arange(len(at))[:, None, None], place[:, :, None] * STRIDE + np.arange(WIDTH)]
                slopes = {
                    "filters": np.einsum("nf,nfk->kf", back, self.letters[seen].reshape(len(at), FILTERS, -1)), "bias": back.sum(axis=0),
                    "weights": pooled.T @ wrong + 1e-4 * self.weights, "offset": wrong.sum(keepdims=True), "letters": np.zeros_like(self.letters)}
                np.add.at(slopes["letters"], seen, (back[:, :, None] * self.filters.T).reshape(len(at), FILTERS, WIDTH, SIZE))
                pace = rate * (1 - epoch / epochs)
                for k in names:
                    first[k] += 0.1 * (slopes[k] - first[k])
                    second[k] += 0.001 * (slopes[k] ** 2 - second[k])
                    getattr(self, k)[...] -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def spread_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            parts, number = chunks(data, offsets)
            starts = np.cumsum(number) - number
            at = [np.unique(np.linspace(s, s + n - 1, CHUNKS_PER_TEXT).astype(int)) for s, n in zip(starts, number, strict=True)]
            label = np.repeat(rows.column("label").to_numpy(), [len(x) for x in at])
            yield pa.record_batch([pa.array([parts[i].astype(np.uint8).tobytes() for x in at for i in x], pa.binary()), pa.array(label.astype(np.int32))], names=["chunk", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: Column | str = "quality", text_col: str = "text") -> ByteNetwork:
    """Learn from a bounded sample: TEXTS_PER_LABEL labelled texts of each label, chosen by
    a hash of their id, and CHUNKS_PER_TEXT chunks of each. Without texts of both labels
    there is nothing to tell apart: every text then scores 0.5."""
    named = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null")
    chosen = None
    for value in (0, 1):
        part = named.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(TEXTS_PER_LABEL)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "label").mapInArrow(spread_chunks, "chunk binary, label int").toPandas()
    if sample["label"].nunique() < 2:
        return ByteNetwork.undecided()
    sample = sample.sort_values(["label", "chunk"])
    data = np.frombuffer(b"".join(sample["chunk"]), np.uint8).reshape(-1, CHUNK)
    return ByteNetwork.new(seed=7).fit(data, sample["label"].to_numpy())


def quality_scores(docs: DataFrame, model: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Score every whole text. Returns ``row`` (the other columns), ``text`` and ``score``
    (probability of label 1). Null texts count as empty."""
    rows_ = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                yield pa.record_batch([*rows.columns, pa.array(model.score(data, offsets))], names=["row", "text", "score"])

    return rows_.mapInArrow(run, f"row {rows_.schema['row'].dataType.simpleString()}, text string, score double")
