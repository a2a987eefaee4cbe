"""Language identification with interpolated Kneser-Ney character models.

Four-character sequences are counted over all training texts of each language in Spark,
and so is what the models of shorter sequences and the discounts need. The counts are
written to the shared folder as sorted hash arrays, one for each language and length, which
every Python worker reads once. A text belongs to the language whose model needs the fewest
bits per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import mix, signed, text_blocks
from scorewright.workspace import shared_root, stored

ORDER = 4
GAP = 0x20
#: Sequences that a worker remembers the scores of (as a power of two).
REMEMBERED = 18


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """16-bit code of every code point: letters keep theirs (those beyond 16 bits share one), all else is a gap."""
    codes = np.full(0x110000, GAP, np.uint64)
    letters = np.fromiter((i for i in range(0x110000) if chr(i).isalpha()), np.int64)
    codes[letters] = np.minimum(letters, 0xFFFF)
    return codes


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-character sequences of a block, the first one of each text, and each
    text's letters. Texts are in lower case, with one gap around every run of letters."""
    text = data.tobytes().decode("utf-8")
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals become two characters: keep those
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    codes = letter_codes()[np.frombuffer(lower.encode("utf-32-le"), np.uint32)]
    first = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    codes = np.insert(codes, first, GAP)  # a gap before each text and after the last
    first = first + np.arange(len(first))
    gap = codes == GAP
    kept = ~(gap & np.r_[False, gap[:-1]])
    kept[first] = True
    place = np.cumsum(kept) - kept
    letters = np.add.reduceat(~gap, first)[:-1] if len(first) > 1 else np.zeros(0, np.int64)
    codes, first = codes[kept], place[first]
    packed = np.zeros(len(codes), np.uint64)
    before = codes.copy()
    for k in range(ORDER):  # the character k places earlier, or a gap before the text's start
        packed |= before << np.uint64(16 * k)
        before = np.r_[np.uint64(GAP), before[:-1]]
        before[first] = GAP
    return packed[: first[-1]], first, letters


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of each language in a partition, with their counts."""
    found: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            for _, data, offsets in text_blocks(batch.filter(pc.equal(batch.column("lang"), lang))):
                keys, counts = np.unique(sequences(data, offsets)[0], return_counts=True)
                if lang in found:
                    keys, at = np.unique(np.r_[found[lang][0], keys], return_inverse=True)
                    counts = np.bincount(at, np.r_[found[lang][1], counts]).astype(np.int64)
                found[lang] = [keys, counts]
    for lang, (keys, counts) in found.items():
        for at in range(0, len(keys), 10_000):
            part = keys[at : at + 10_000]
            yield pa.record_batch([pa.array([lang] * len(part)), pa.array(part.view(np.int64)), pa.array(counts[at : at + 10_000])], names=["lang", "sequence", "n"])


def last(packed: np.ndarray, k: int) -> np.ndarray:
    """The last ``k`` characters of packed sequences."""
    return packed & np.uint64((1 << 16 * k) - 1)


@dataclass(frozen=True)
class Counts:
    """Sorted hashes of sequences, how often each occurs and, for a context, how many
    different characters follow it."""

    hashes: np.ndarray
    n: np.ndarray
    kinds: np.ndarray

    def find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both numbers for each sequence, 0 if it is unknown."""
        if not len(self.hashes):
            return np.zeros(len(packed)), np.zeros(len(packed))
        wanted = signed(mix(packed))
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        known = self.hashes[at] == wanted
        return np.where(known, self.n[at], 0), np.where(known, self.kinds[at], 0)


@lru_cache(maxsize=1)
def read_counts(folder: str, parts: int) -> list[Counts]:
    """The hash arrays in a folder that ``fit_languages`` wrote. A worker reads them once."""
    files, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))  # Hadoop's name for the same store
    names = sorted(f.path for f in files.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet"))
    columns = pa.concat_tables([pq.read_table(name, filesystem=files) for name in names])
    part, hashes, n, kinds = (columns.column(c).to_numpy() for c in ("part", "hash", "n", "kinds"))
    edges = np.searchsorted(part, np.arange(parts + 1))
    return [Counts(hashes[a:b], n[a:b], kinds[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


@lru_cache(maxsize=1)
def remembered(folder: str, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """A worker's latest sequences and their scores, each at the place its hash gives."""
    return np.zeros(1 << REMEMBERED, np.uint64), np.zeros((1 << REMEMBERED, languages), np.float32)


def place(packed: np.ndarray) -> np.ndarray:
    return (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - REMEMBERED)).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Where the counts lie, and the few numbers that hold for a whole language.

    discounts: for each length from 1 and each language, what is taken off every count.
    unknown: the probability of a character before anything is known about it."""

    languages: list[str]
    folder: str = ""
    discounts: tuple[tuple[float, ...], ...] = ()
    unknown: float = 1.0
    accepted: float = float("inf")

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """log2-probability of the last character of each sequence, in every language: the
        discounted share of each length, and what was taken off goes to the next shorter one."""
        counts = read_counts(self.folder, 2 * ORDER * len(self.languages))
        out = np.full((len(self.languages), len(packed)), self.unknown)
        for k in range(1, ORDER + 1):
            for j, discount in enumerate(self.discounts[k - 1]):
                part = 2 * ((k - 1) * len(self.languages) + j)
                n, _ = counts[part].find(last(packed, k))
                total, kinds = counts[part + 1].find(last(packed, k) >> np.uint64(16))
                out[j] = np.where(total > 0, (np.maximum(n - discount, 0) + discount * kinds * out[j]) / np.maximum(total, 1), out[j])
        return np.log2(out).T.astype(np.float32)

    def recalled(self, packed: np.ndarray) -> np.ndarray:
        """The same, but sequences met before are not looked up again."""
        keys, scores = remembered(self.folder, len(self.languages))
        at = place(packed)
        out, new = scores[at], np.flatnonzero(keys[at] != packed)
        if len(new):
            found, of = np.unique(packed[new], return_inverse=True)
            bits, at = self.bits(found), place(found)
            out[new] = bits[of]
            keys[at], scores[at] = found, bits
        return out

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and each text's letters.
        A model without languages finds no letters."""
        if not self.languages:
            return np.zeros((len(offsets) - 1, 1)), np.zeros(len(offsets) - 1)
        packed, first, letters = sequences(data, offsets)
        if not len(packed):
            return np.zeros((len(letters), len(self.languages))), letters
        sums = np.add.reduceat(self.recalled(packed), first[:-1], axis=0, dtype=np.float64)
        return -sums / np.diff(first)[:, None], letters


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The language of each text.

    Returns one row per input row: ``row`` (the other columns), ``language`` (``und`` for
    a text without letters), ``score`` (0 to 1: how clearly it beats the others),
    ``entropy`` (bits per character) and ``accepted`` (whether that is usual for a text in
    a known language). Null and empty texts are ``und`` with score 0, repeated rows get the
    same result each, and an empty table gives an empty result."""
    rows_ = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                bits, letters = model.entropies(data, offsets)
                best = bits.min(axis=1)
                # A text's evidence grows with its length; beyond 20 characters it counts as certain enough.
                score = 1 / np.exp2(-(bits - best[:, None]) * np.clip(letters, 1, 20)[:, None]).sum(axis=1)
                some = letters > 0
                language = names[np.where(some, bits.argmin(axis=1), len(names) - 1)]
                yield pa.record_batch([rows.column("row"), pa.array(language, pa.string()), pa.array(np.where(some, score, 0.0)), pa.array(best), pa.array(some & (best <= model.accepted))], names=["row", "language", "score", "entropy", "accepted"])

    return rows_.mapInArrow(run, f"row {rows_.schema['row'].dataType.simpleString()}, language string, score double, entropy double, accepted boolean")


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = signed(mix(batch.column("sequence").to_numpy().view(np.uint64)))
        yield pa.record_batch([batch.column("part"), pa.array(hashes), batch.column("n"), batch.column("kinds")], names=["part", "hash", "n", "kinds"])


def fit_languages(docs: DataFrame, lang: Column, text: Column) -> LanguageModel:
    """Fit one model per language on all of ``docs``; rows without a text or language are left
    out, repeated rows count each time.

    Every sequence of every language is kept, so the model grows with the texts (more and
    more slowly, as new ones get rare). Its folder stays, since the model reads it.

    Texts that need over one bit per character more than 99 % of all training texts are later
    marked as not accepted. Without any text to learn from, no language is known and every
    text is ``und``."""
    rows = docs.select(lang.alias("lang"), text.alias("text")).where("lang is not null and text is not null")
    found = rows.mapInArrow(count, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    follow = F.shiftrightunsigned("sequence", 16).alias("sequence")
    with ExitStack() as steps:
        level = steps.enter_context(stored(found))
        languages = sorted(r["lang"] for r in level.select("lang").distinct().collect())
        if not languages:
            return LanguageModel([])
        number = F.array_position(F.lit(languages), F.col("lang")) - 1
        discounts, tables = [], []
        for k in range(ORDER, 0, -1):
            rare = {r["lang"]: (r["once"], r["twice"]) for r in level.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()}
            discounts.insert(0, tuple(once / (once + 2 * twice) if once and twice else 0.5 for once, twice in map(rare.get, languages)))
            part = (2 * ((k - 1) * len(languages) + number)).cast("int")
            contexts = level.groupBy("lang", follow).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
            tables += [level.select(part.alias("part"), "sequence", "n", F.lit(0).cast("bigint").alias("kinds")), contexts.select((part + 1).alias("part"), "sequence", "n", "kinds")]
            if k > 1:  # a shorter sequence counts once for each character that stands before it
                shorter = F.col("sequence").bitwiseAND(F.lit((1 << 16 * (k - 1)) - 1)).alias("sequence")
                level = steps.enter_context(stored(level.groupBy("lang", shorter).agg(F.count("*").alias("n"))))
        characters = level.select("sequence").distinct().count()
        folder = f"{shared_root(docs.sparkSession)}/languages-{uuid4().hex}"
        counts = tables[0]
        for table in tables[1:]:
            counts = counts.union(table)
        counts.mapInArrow(hashed, "part int, hash bigint, n bigint, kinds bigint").orderBy("part", "hash").write.parquet(folder)
    model = LanguageModel(languages, folder, tuple(discounts), 1 / (characters + 1))
    # Rounded entropies take few different values, whose counts are all that the exact percentile needs.
    usual = identify(rows.select("text"), model).where("language != 'und'").agg(F.percentile(F.round("entropy", 3), 0.99)).first()[0]
    return model if usual is None else replace(model, accepted=usual + 1)
