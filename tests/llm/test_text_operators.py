"""Each text operator against a brute-force computation over rows made up here."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from scorewright.llm import bpe, suffixes
from scorewright.llm.decontamination import benchmark_hits, without_benchmarks
from scorewright.llm.language import fit_languages, identify
from scorewright.llm.licenses import SHIFT, TEMPLATES, license_scan
from scorewright.llm.order_minhash import keep_one_of_each_class, near_duplicate_classes
from scorewright.llm.passages import COVER, PERIOD, remove_repeated_passages
from scorewright.llm.quality_cnn import fit_quality, quality_scores
from scorewright.llm.quality_rules import quality_rules
from scorewright.llm.repeats import by_document, keyed, matched_runs
from scorewright.llm.sharding import curve_shards, hilbert_index
from scorewright.llm.suffixes import remove_repeated_bytes, sorted_suffixes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, row string, doc int"  # clashes with names used inside


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages, periodic and odd ones."""
    r = random.Random(4)
    vocabulary = ["".join(r.choice("aeioustrn") for _ in range(r.randint(2, 8))) for _ in range(900)]
    fresh = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, base = fresh(70), fresh(400)
    near = base[:200] + ["changed"] + base[201:]
    out = [" ".join(fresh(r.randint(1, 300))) for _ in range(30)]
    out += [" ".join(x) for x in (base, near, base, fresh(40) + passage + fresh(30), fresh(5) + passage, passage[:55] + fresh(60))]
    out += ["Te " * 200, "the " * 45, "a" * 350, "ab" * 120 + " end", "é漢🙂 " * 60, None, "", " \n\t ", "!!! ...", "x", " ".join(fresh(9000))]
    out += ["Line one here\nLine one here\n\nother", "This work uses the MIT License. " + " ".join(fresh(20)), "cc-BY gnu General PUBLIC license mit"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "r", 7) for i, t in enumerate(texts)]
    rows += [rows[31], rows[31], (None, texts[33], None, None), (rows[3][0], texts[5], None, 1)]  # repeated rows, no id, one id twice
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def pairs(docs):
    """(sort key, id, text) of each row; rows without an id come last."""
    return [(r.doc_id if r.doc_id is not None else 1 << 62, r.doc_id, r.text or "") for r in docs.collect()]


def cut(items, starts, width):
    gone = {k for s in starts for k in range(s, s + width)}
    return [x for k, x in enumerate(items) if k not in gone], len(gone)


@pytest.mark.parametrize("letters", [b"ab", b"a", bytes(range(256))])
def test_suffix_order(letters):
    r = random.Random(1)
    data = bytes(r.choice(letters) for _ in range(900))
    data += data[:300]
    order, equal = sorted_suffixes(np.frombuffer(data, np.uint8), np.arange(len(data) - 60), 60)
    found = [data[i : i + 60] for i in order]
    assert found == sorted(found)
    assert equal.tolist() == [False, *(a == b for a, b in zip(found, found[1:]))]


def test_repeated_bytes(docs):
    got = Counter((r.row.doc_id, bytes(r.kept), r.removed) for r in remove_repeated_bytes(docs).collect())
    seen, results = set(), {}
    for _, doc_id, text in sorted({(k, i, t) for k, i, t in pairs(docs)}, key=lambda x: (x[0], hash_of(x[2]))):
        data, starts = text.encode(), []
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                starts.append(s)
            seen.add(data[s : s + 100])
        kept, gone = cut(data, starts, 100)
        results[doc_id, text] = doc_id, bytes(kept), gone
    assert got == Counter(results[i, t] for _, i, t in pairs(docs))


def test_repeated_bytes_around_a_common_phrase(spark, monkeypatch):
    """Made-up texts that share one phrase; some also share what stands around it."""
    r = random.Random(6)
    fresh = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    phrase, before = fresh(60), fresh(30)
    texts = [fresh(150) + (before if i % 5 == 0 else fresh(30)) + phrase + (before if i % 7 == 0 else fresh(30)) + fresh(150) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(suffixes, "CROWD", 20)
    given = keyed(docs, "doc_id", "text")
    found = matched_runs(given.select("doc", "variant", "text"), suffixes.byte_runs(100), across=False, crowd=20)
    pieces = given.join(by_document(found, "runs"), ["doc", "variant"]).mapInArrow(suffixes.cut_runs(100), "anchor bigint, doc bigint, variant int, start int, length int, piece binary")
    assert max((x["count"] for x in pieces.groupBy("anchor").count().collect()), default=0) <= 20
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = text.encode()
        windows = [data[s : s + 100] for s in range(len(data) - 99)]
        want[i] = bytes(cut(data, [s for s, w in enumerate(windows) if w in seen], 100)[0])
        seen.update(windows)
    assert sum(map(len, want.values())) < sum(map(len, texts))
    assert {x.row.doc_id: bytes(x.kept) for x in remove_repeated_bytes(docs).collect()} == want


def hash_of(text):
    return zlib.crc32(text.encode())


def test_difference_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(docs):
    got = Counter((r.row.doc_id, r.kept, r.words, r.removed) for r in remove_repeated_passages(docs).collect())
    first, want = {}, Counter()
    for key, _, text in pairs(docs):
        w = text.split()
        for s in range(len(w) - 49):
            first[tuple(w[s : s + 50])] = min(first.get(tuple(w[s : s + 50]), key), key)
    for key, doc_id, text in pairs(docs):
        w = text.split()
        kept, gone = cut(w, [s for s in range(len(w) - 49) if first[tuple(w[s : s + 50])] < key], 50)
        want[doc_id, " ".join(kept), len(w), gone] += 1
    assert got == want


def test_near_duplicates(docs):
    unique = docs.where("doc_id is not null and row is not null")
    got = {r.doc: r.class_id for r in near_duplicate_classes(unique).collect()}
    shingles = {}
    for _, doc_id, text in pairs(unique):
        w = words(text)
        shingles[doc_id] = Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()
    root = {i: i for i in shingles}
    for a in sorted(shingles):
        for b in sorted(shingles):
            union = sum((shingles[a] | shingles[b]).values())
            if b < a and union and sum((shingles[a] & shingles[b]).values()) >= 0.8 * union:
                root = {k: min(root[a], root[b]) if v in (root[a], root[b]) else v for k, v in root.items()}
    assert got == root
    kept = keep_one_of_each_class(unique)
    assert kept.columns == unique.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_near_duplicates_within_a_template(spark):
    """Made-up texts from one template: pairs of near copies (0.82), each pair unlike all others (0.79)."""
    r = random.Random(8)
    fresh = lambda n: ["".join(r.choice("aeioustrn") for _ in range(9)) for _ in range(n)]
    template, rows = fresh(300), []
    for pair in range(500):
        one = template.copy()
        for at in range(10, 150, 20):
            one[at] = fresh(1)[0]
        other = one.copy()
        for at in range(170, 290, 20):
            other[at] = fresh(1)[0]
        rows += [(pair, " ".join(one)), (pair + 1000, " ".join(other))]
    r.shuffle(rows)
    got = {x.doc: x.class_id for x in near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: i % 1000 for i, _ in rows}


def test_benchmark_hits(spark, docs, texts):
    items = [(1, " ".join(words(texts[0])[:14])), (2, " ".join(texts[30].upper().split()[100:112])), (3, "changed"), (4, None), (5, "..."), (5, "mit")]
    found = benchmark_hits(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    grams = defaultdict(set)
    for item, text in items:
        w = words(text)
        for s in range(len(w) - min(10, len(w)) + 1 if w else 0):
            grams[tuple(w[s : s + 10])].add(str(item))
    want = Counter()
    for _, doc_id, text in pairs(docs):
        w = words(text)
        hits = [(s, s + n) for n in {len(g) for g in grams} for s in range(len(w) - n + 1) if tuple(w[s : s + n]) in grams]
        covered = {k for a, b in hits for k in range(a, b)}
        want[doc_id, len(w), len(covered), tuple(sorted(set().union(*(grams[tuple(w[a:b])] for a, b in hits))))] += 1
    assert Counter((r.id, r.words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in found) == want
    clean = without_benchmarks(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in want.items() if not k[2])


def test_license_names(docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = Counter()
    for _, doc_id, text in pairs(docs):
        w = words(text)
        want[doc_id, len(w), tuple(sorted((s, label) for p, label in phrases.items() for s in range(len(w)) if w[s : s + len(p.split())] == p.split()))] += 1
    assert Counter((r.id, r.words, tuple(sorted((x.start, x.label) for x in r.found if x.name))) for r in license_scan(docs).collect()) == want


def test_shortened_and_reworded_notices(spark):
    """Made-up texts around whole notices, notices with words left out or added, and lone key phrases."""
    r = random.Random(3)
    fresh = lambda n: ["".join(r.choice("aeioustrn") for _ in range(r.randint(2, 8))) + "x" for _ in range(n)]
    notices = [t for t in TEMPLATES if not t.name]
    rows, want = [], {}
    for t in notices:
        end = t.key_at + len(t.key)
        for change in ("whole", "shortened", "reworded"):
            before, after = fresh(r.randint(0, 50)), t.words[end:]
            after = {"whole": after, "shortened": after[: len(after) // 2], "reworded": after[:3] + fresh(4) + after[5:]}[change]
            text = before + t.words[: t.key_at] + t.key + after + fresh(30)
            around = text[max(len(before) - SHIFT, 0) : len(before) + len(t.words) + SHIFT]
            want[len(rows)] = t.label, len(before) + t.key_at, len(set(t.words) & set(around)) / len(set(t.words))
            rows.append((len(rows), " ".join(text)))
    rows.append((-1, "permission license software conditions " * 30))
    found = {x.id: {(f.label, f.start): f.score for f in x.found} for x in license_scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert not found[-1]
    for i, (label, start, score) in want.items():
        assert found[i][label, start] == pytest.approx(score)


def test_quality_counts(docs):
    want = Counter()
    for _, doc_id, text in pairs(docs):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = Counter(tuple(w[s : s + 5]) for s in range(len(w) - 4))
        repeated = {k for s in range(len(w) - 4) if count[tuple(w[s : s + 5])] > 1 for k in range(s, s + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[doc_id, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated), len(w) < 10 or len(repeated) > 0.2 * len(w)] += 1
    got = quality_rules(docs, groups=("row", "doc")).collect()
    assert Counter((r.id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == want


@pytest.mark.parametrize("junk", [20, 30, 40])
def test_much_junk_does_not_widen_the_limits(spark, junk):
    """Made-up texts of one source, a part of them full of symbols."""
    r = random.Random(junk)
    text = lambda symbols: " ".join(["".join(r.choice("aeioustrn") for _ in range(5)) for _ in range(100)] + ["#" * symbols])
    rows = [(i, text(r.randint(130, 350) if i < junk else r.randint(0, 8)), "en") for i in range(100)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), groups=("lang",)).collect()
    assert {x.id for x in got if x.kept} == set(range(junk, 100))


def test_limits_follow_their_source(spark):
    """Made-up texts of two sources, one of which uses many more symbols; each also has one text with 70."""
    r = random.Random(5)
    text = lambda symbols: " ".join(["".join(r.choice("aeioustrn") for _ in range(r.randint(1, 9))) for _ in range(100)] + ["#" * symbols])
    rows = [(i, text(r.randint(5, 9) * (10 if i % 2 else 1)), i % 2) for i in range(200)] + [(200, text(70), 0), (201, text(70), 1)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source int"), groups=("source",)).collect()
    assert {x.id for x in got if not x.kept} == {200}


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    place = hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()


def test_shards(docs):
    placed = curve_shards(docs, {"size": F.length("text"), "doc": F.col("doc")}, 4).collect()
    counts = Counter(r.shard for r in placed)
    assert len(placed) == docs.count() and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_tokens_match_the_library_and_decode(docs):
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(2)
    odd = ["".join(r.choice(" '\nstrevmlld1!\t é　") for _ in range(r.randint(0, 30))) for _ in range(500)]
    odd += ["a" * 1_000_000, "ab" * 3000, "-=" * 900 + "-" * 1201, " " * 5000, *("".join(r.choice(letters) for _ in range(2000)) for letters in ("ab", "acgt", "aeinrst", "éè漢字語"))]  # unbroken runs
    frame = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(-i, t) for i, t in enumerate(odd)], "doc_id bigint, text string"))
    got = bpe.decode(bpe.encode(frame, vocabulary).withColumnRenamed("decoded", "back"), vocabulary).collect()
    assert Counter((x.row.doc_id, tuple(x.ids)) for x in got) == Counter((x.doc_id, tuple(library.encode_ordinary(x.text or ""))) for x in frame.collect())
    assert Counter((x.row.doc_id, bytes(x.decoded), bytes(x.back)) for x in got) == Counter((x.doc_id, *[(x.text or "").encode()] * 2) for x in frame.collect())


def test_languages_and_quality_on_held_out_documents(spark, sf):
    documents, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    test = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_languages(documents.where(~test), F.col("lang"), F.col("text"))
    found = identify(documents.where(test), model)
    assert found.where("language = row.lang").count() >= 0.97 * found.count()
    odd = identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id int, text string"), model).collect()
    assert {r.language for r in odd} == {"und"}
    network = fit_quality(documents, labels.where(~test))
    scored = quality_scores(documents.where(test), network).select("row.doc_id", "score").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.95


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    items = spark.createDataFrame([], "item_id int, text string")
    for out in (remove_repeated_bytes(none), remove_repeated_passages(none), near_duplicate_classes(none), benchmark_hits(none, items), license_scan(none), quality_rules(none, groups=("row",)), curve_shards(none, {"doc": F.col("doc")}), bpe.encode(none, vocabulary)):
        assert out.count() == 0
    assert benchmark_hits(docs, items).where("size(spans) > 0").count() == 0
