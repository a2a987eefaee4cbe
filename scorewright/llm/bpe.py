"""Byte-level BPE encoding and decoding with a DuckDB query inside each task.

Each text is split into pieces by the usual pattern for these vocabularies. Every
distinct piece is encoded once: it starts as one token per byte, and a recursive query
joins its token positions with the merge table and contracts the leftmost pair of the
smallest rank until no pair is left. In long pieces, such as texts without spaces, one step
contracts every occurrence of that pair. Decoding joins ids with the vocabulary and
aggregates the tokens' bytes in order; what a piece's ids decode to is kept beside them,
so that encoding also returns each text as its ids give it back.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.blocks import text_blocks

#: The pattern that ``piece_starts`` follows: 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Unicode white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces remembered between batches, at about 200 bytes each.
REMEMBERED = 400_000
CHUNK = 25_000
#: Bytes from which a piece is long.
LONG = 500

ENCODE = """
WITH RECURSIVE contracted(step, piece, toks) AS (
    SELECT 0, piece, list(tok ORDER BY place) FROM start GROUP BY piece
    UNION ALL
    SELECT step + 1, c.piece, toks[:(best & 1048575) - 1] || [(best >> 20)::INTEGER] || toks[(best & 1048575) + 2:]
    FROM contracted c JOIN (
        SELECT piece, min((merged::BIGINT << 20) | place) AS best
        FROM (
            SELECT piece, unnest(range(1, len(toks))) AS place,
                unnest(list_transform(list_zip(toks[:-2], toks[2:]), lambda x: (x[1]::BIGINT << 20) | x[2])) AS pair
            FROM contracted
        ) JOIN merges USING (pair)
        GROUP BY piece
    ) s ON s.piece = c.piece
)
SELECT piece, arg_max(toks, step) AS ids FROM contracted GROUP BY piece ORDER BY piece
"""

#: Equal pairs are contracted together from left to right, every second one where they overlap. That is what
#: contracting them one by one gives, unless a new token could then join a neighbour under a smaller rank. If one
#: can, the step is taken back and only its first pair contracted; merges.alone marks tokens that might join the
#: start of their own next occurrence, which the outcome would not show.
ENCODE_LONG = """
WITH RECURSIVE contracted(piece, toks, before, first, last) USING KEY (piece) AS (
    SELECT piece, list(tok ORDER BY place), NULL::INTEGER[], 0::BIGINT, -1 FROM start GROUP BY piece
    UNION ALL
    (WITH smallest AS MATERIALIZED (
        SELECT piece, merged AS best, CASE WHEN bool_or(alone) THEN [min(place)] ELSE list(place ORDER BY place) FILTER ((place - island) % 2 = 0) END AS places
        FROM (
            SELECT *, min(place) OVER (PARTITION BY piece, place - number) AS island
            FROM (
                SELECT *, row_number() OVER (PARTITION BY piece ORDER BY place) AS number
                FROM (
                    SELECT piece, merged, any_value(alone) AS alone, unnest(list(place)) AS place
                    FROM (
                        SELECT piece, unnest(range(1, len(toks))) AS place,
                            unnest(list_transform(list_zip(toks[:-2], toks[2:]), lambda x: (x[1]::BIGINT << 20) | x[2])) AS pair
                        FROM contracted
                    ) JOIN merges USING (pair)
                    GROUP BY piece, merged
                    QUALIFY merged = min(merged) OVER (PARTITION BY piece)
                )
            )
        )
        GROUP BY piece, merged
    ), steps AS MATERIALIZED (
        SELECT c.*, best, places, c.before IS NOT NULL AND best < c.last AS back FROM contracted c JOIN smallest s ON s.piece = c.piece
    ), many AS (
        SELECT piece, list(coalesce(best, tok) ORDER BY place) AS toks
        FROM (SELECT piece, unnest(range(1, len(toks) + 1)) AS place, unnest(toks) AS tok FROM steps WHERE NOT back AND len(places) > 32)
        LEFT JOIN (SELECT piece, unnest(places) AS place, best FROM steps WHERE NOT back AND len(places) > 32) USING (piece, place)
        ANTI JOIN (SELECT piece, unnest(places) + 1 AS place FROM steps WHERE NOT back AND len(places) > 32) USING (piece, place)
        GROUP BY piece
    )
    SELECT piece, before[:first - 1] || [last] || before[first + 2:], NULL, first, last FROM steps WHERE back
    UNION ALL
    SELECT piece, flatten(list_transform(list_zip([-1::BIGINT] || places, places || [len(toks) + 1]),
        lambda x: toks[x[1] + 2 : x[2] - 1] || CASE WHEN x[2] > len(toks) THEN [] ELSE [best] END)),
        CASE WHEN len(places) > 1 THEN toks END, places[1], best
    FROM steps WHERE NOT back AND len(places) <= 32
    UNION ALL
    SELECT piece, many.toks, steps.toks, places[1], best FROM steps JOIN many USING (piece))
)
SELECT piece, toks AS ids FROM contracted ORDER BY piece
"""

DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM ids JOIN tokens USING (id) GROUP BY text ORDER BY text
"""


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    classes[SPACES] = SPACE
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which the pieces of a block of texts start."""
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(chars)
    if not n:
        return np.zeros(0, np.int64)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    kind = character_classes()[chars]
    text_start = np.zeros(n + 3, bool)
    text_start[np.searchsorted(at_byte, offsets)] = True
    start = np.r_[True, kind[1:] != kind[:-1]] | text_start[:n]
    # White space before a word: its last character stands alone, or joins the word if it is a space.
    after = np.flatnonzero(start[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~text_start[1:n]) + 1
    start[after - 1] = True
    start[after[chars[after - 1] == 0x20]] = False
    # Contractions: an apostrophe that starts a piece and the letters after it.
    quote = np.flatnonzero(start & (chars == ord("'")))
    following = np.r_[chars, np.zeros(2, np.uint32)]
    one, two = following[quote + 1], following[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~text_start[quote + 1]
    long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & ~text_start[quote + 1] & ~text_start[quote + 2]
    start[quote[short | long] + 1] = False
    ends = np.r_[quote[short] + 2, quote[long] + 3]
    start[ends[ends < n]] = True
    return at_byte[start]


class Encoder:
    """One vocabulary in a DuckDB database of its own, and the pieces met so far."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        if max(self.ranks.values()) >= 1 << 20:
            raise ValueError("a vocabulary may have a million tokens at most")
        ranks = self.ranks
        merges = [((ranks[t[:i]] << 20) | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        alone = {rank for t, rank in ranks.items() if any(ranks.get(t + t[:i], rank) < rank for i in range(1, len(t)))}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "preserve_insertion_order": "false"})
        for name, columns in (
            ("merges", {"pair": pa.array([m[0] for m in merges], pa.int64()), "merged": pa.array([m[1] for m in merges], pa.int32()), "alone": [m[1] in alone for m in merges]}),
            ("tokens", {"id": pa.array(list(ranks.values()), pa.int32()), "hex": [t.hex() for t in ranks]}),
        ):
            self.db.register("loaded", pa.table(columns))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
            self.db.unregister("loaded")
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.decoded = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(0, object)]

    def contract(self, pieces: list[bytes], query: str) -> pa.ListArray:
        """Token ids of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.db.register("start", pa.table({"piece": np.repeat(np.arange(len(pieces)), sizes), "place": place, "tok": self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]}))
        return self.db.sql(query).to_arrow_table().column("ids").combine_chunks()

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet."""
        for at in range(0, len(pieces), CHUNK):
            chunk = pieces[at : at + CHUNK]
            raw = [p.encode() for p in chunk]
            whole = [self.ranks.get(p) for p in raw]
            split = [i for i, rank in enumerate(whole) if rank is None and len(raw[i]) < LONG]
            long = [i for i, rank in enumerate(whole) if rank is None and len(raw[i]) >= LONG]
            order = [i for i, rank in enumerate(whole) if rank is not None] + split + long
            ids = [np.array([r for r in whole if r is not None], np.int32)]
            lengths = [np.ones(len(ids[0]), np.int64)]
            for group, query in ((split, ENCODE), (long, ENCODE_LONG)):
                if group:
                    found = self.contract([raw[i] for i in group], query)
                    ids.append(found.flatten().to_numpy())
                    lengths.append(np.diff(found.offsets.to_numpy()))
            base = len(self.known)
            self.known.update((chunk[i], base + k) for k, i in enumerate(order))
            ends = np.cumsum(np.concatenate(lengths))
            self.ids.append(np.concatenate(ids))
            self.ends.append(self.ends[-1][-1] + ends)
            self.decoded.append(self.decode(pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), self.ids[-1])).to_numpy(zero_copy_only=False))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.ListArray, pa.Array]:
        """Token ids of each text of a block, and the bytes they decode to."""
        starts = piece_starts(data, offsets)
        edges = pa.array(np.r_[starts, len(data)].astype(np.int32))
        coded = pa.StringArray.from_buffers(len(starts), edges.buffers()[1], pa.py_buffer(data)).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn([p for p in pieces if p not in self.known])
        self.ids, self.ends, self.decoded = [np.concatenate(self.ids)], [np.concatenate(self.ends)], [np.concatenate(self.decoded)]
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        begin, end = self.ends[0][number], self.ends[0][number + 1]
        total = np.r_[0, np.cumsum(end - begin)]
        flat = self.ids[0][np.arange(total[-1]) + np.repeat(begin - total[:-1], end - begin)]
        first = np.searchsorted(starts, offsets)
        back = self.decoded[0][number].tolist()
        texts = [b"".join(back[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        return pa.ListArray.from_arrays(total[first].astype(np.int32), flat), pa.array(texts, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that lists of ids stand for."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        text = np.repeat(np.arange(len(ids)), counts)
        flat = ids.flatten()
        self.db.register("ids", pa.table({"text": text, "place": np.arange(len(flat)), "id": flat}))
        found = self.db.sql(DECODE).to_arrow_table()
        out = np.full(len(ids), b"", object)
        out[found.column("text").to_numpy()] = found.column("bytes").to_numpy()
        return pa.array(out, pa.binary())


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def encode(docs: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """Token ids of each text, without special tokens.

    vocabulary: the contents of a rank file (base64 token and rank on each line). Returns
    one row per input row: ``row`` (the other columns of docs), ``ids`` and ``decoded``
    (the bytes that the ids stand for). Null and empty texts have no tokens."""
    rows_ = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                yield pa.record_batch([rows.column("row"), *encoder(vocabulary).encode(data, offsets)], names=["row", "ids", "decoded"])
        encoder.cache_clear()  # workers live on after their task

    return rows_.mapInArrow(run, f"row {rows_.schema['row'].dataType.simpleString()}, ids array<int>, decoded binary")


def decode(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the column ids stands for (null ids: none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                yield pa.record_batch([*rows.columns, encoder(vocabulary).decode(rows.column("ids"))], names=[*rows.schema.names, "decoded"])

    return tokens.mapInArrow(run, tokens.withColumn("decoded", F.lit(b"")).schema)
